"""Run layer jobs on a dataset directory. Jobs that write a table use a temporary warehouse and return the table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import changes, tables
from skyledger.plans.cleaning import read_clean_flights
from skyledger.plans.gold import MIN_FLIGHTS, load_gold
from skyledger.sources.dataset import read_table, table_path
from skyledger.sources.warehouse import Warehouse


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with the dataset's `flights_raw` attached as the bronze table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.attach(tables.BRONZE, table_path(data_dir, "flights_raw"))
    return warehouse


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the history table of versions and validity intervals for each flight in the change feed."""
    warehouse = Warehouse.temporary(spark)
    changes.load_history(warehouse, read_table(spark, data_dir, "flight_changes"))
    return warehouse.read(tables.FLIGHT_HISTORY)


def gold_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2023, 10, 31)
) -> DataFrame:
    """Compute the gold table as of the end of `day`, excluding changes received later."""
    return changes.gold_as_of(
        read_clean_flights(spark, data_dir),
        read_table(spark, data_dir, "flight_changes"),
        day,
    )
