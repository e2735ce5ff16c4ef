"""Skyledger: Spark pipelines for flight on-time records, from raw CSV files to route statistics."""

__version__ = "0.1.0"
