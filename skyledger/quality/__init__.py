"""Data quality checks for completeness, duplicates, consistency and reconciliation between layers."""
