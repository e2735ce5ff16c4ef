"""On-time performance reports built from cleaned flights."""
