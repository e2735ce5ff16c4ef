"""Read a dataset directory with one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schema

TABLE_SCHEMAS = {
    "flights_raw": schema.RAW_SCHEMA,
    "flight_changes": schema.CHANGE_SCHEMA,
    "flight_csv_lines": schema.CSV_LINE_SCHEMA,
    "airports": schema.AIRPORT_SCHEMA,
    "carriers": schema.CARRIER_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` in the dataset directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the dataset's tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))
