"""Data sources and sinks: Parquet datasets, CSV deliveries, the warehouse and SQL databases."""
