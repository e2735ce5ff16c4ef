"""Impute missing arrival delays from other fields in the record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.schema import ROUTE_GROUP_KEY


def implied_arr_delay() -> Column:
    """Return departure delay plus en-route delay, or null if the flight did not reach its destination."""
    actual_elapsed = F.col("elapsed_time")
    scheduled_elapsed = F.col("crs_elapsed_time")
    has_arrived = (
        (F.col("cancelled") == 0)
        & (F.col("diverted") == 0)
        & (actual_elapsed > 0)
        & (scheduled_elapsed > 0)
    )
    return F.when(has_arrived, F.col("dep_delay") + actual_elapsed - scheduled_elapsed)


def recovered_route_delays(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return route groups with recoverable arrival delays, with their averages before and after imputation.

    Gold ignores null delays and excludes routes that never report one, no matter how late they run.
    Those routes have a null `reported_avg_delay` here.
    """
    filled_arr_delay = F.coalesce("arr_delay", implied_arr_delay())
    return (
        flights.groupBy(*ROUTE_GROUP_KEY)
        .agg(
            F.count("*").alias("total_flights"),
            F.count("arr_delay").alias("reported_delays"),
            (F.count(filled_arr_delay) - F.count("arr_delay")).alias(
                "recovered_delays"
            ),
            F.avg("arr_delay").alias("reported_avg_delay"),
            F.avg(filled_arr_delay).alias("completed_avg_delay"),
        )
        .where(
            (F.col("total_flights") >= min_flights) & (F.col("recovered_delays") > 0)
        )
    )
