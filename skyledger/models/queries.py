"""Entry points that train and apply each model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import causes, punctuality, route_types
from skyledger.plans.cleaning import read_clean_flights
from skyledger.plans.gold import route_stats


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-arrival probability of each held-out flight."""
    return punctuality.late_arrival_model(read_clean_flights(spark, data_dir))


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each held-out flight, with a prediction interval."""
    return punctuality.arrival_delay_model(read_clean_flights(spark, data_dir))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each held-out flight."""
    return punctuality.cancellation_risk_model(read_clean_flights(spark, data_dir))


def airline_late_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airline's late-arrival rate for twelve months, alongside the actuals."""
    return punctuality.airline_late_rate_forecast(read_clean_flights(spark, data_dir))


def delay_cause_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary delay cause of late flights."""
    return causes.delay_cause_imputation(read_clean_flights(spark, data_dir))


def route_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gold-layer routes into six clusters."""
    return route_types.route_delay_clusters(
        route_stats(read_clean_flights(spark, data_dir))
    )
