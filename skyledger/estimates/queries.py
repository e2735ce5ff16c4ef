"""Sketch and sampling queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.estimates import samples, sketches
from skyledger.plans.cleaning import read_clean_flights, read_clean_flights_in_batches
from skyledger.plans.tables import SERVICE_SKETCHES
from skyledger.sources.warehouse import Warehouse


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quantiles per airline, by year and overall."""
    return sketches.approx_delay_quantiles(read_clean_flights(spark, data_dir))


def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes with the largest estimated shares of all late arrivals."""
    return sketches.approx_frequent_late_routes(read_clean_flights(spark, data_dir))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct services per airport from stored monthly sketches."""
    warehouse = Warehouse.temporary(spark)
    sketches.load_service_sketches(warehouse, read_clean_flights(spark, data_dir))
    return sketches.approx_distinct_services(warehouse.read(SERVICE_SKETCHES))


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of flights, stratified by airline and year."""
    return samples.stratified_flight_sample(
        read_clean_flights_in_batches(spark, data_dir)
    )


def bootstrap_route_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the mean delay of low-volume routes."""
    return samples.bootstrap_route_intervals(read_clean_flights(spark, data_dir))
