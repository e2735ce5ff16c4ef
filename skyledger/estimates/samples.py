"""Stratified sampling for analysts, and confidence intervals for small-sample means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_year
from skyledger.operators.joins import null_safe_join
from skyledger.operators.sampling import bootstrap_mean_interval, stratified_sample
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.reports.routes import MIN_RELIABLE_FLIGHTS
from skyledger.schema import FLIGHT_COLUMNS, ROUTE_GROUP_KEY
from skyledger.sources.scratch import materialize


def stratified_flight_sample(
    flights: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in every `one_in` flights per airline and year. Multiply by `weight` to estimate totals."""
    sample = stratified_sample(
        flights.select(*FLIGHT_COLUMNS, flight_year()),
        ["airline_code", "flight_year"],
        one_in,
        seed,
    )
    return sample.withColumnRenamed("stratum_rows", "stratum_flights")


def bootstrap_route_intervals(
    flights: DataFrame, confidence: float = 0.95, resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for the mean delay of each low-volume route in gold.

    Delays are too skewed for a normal approximation at these sample sizes. Flights are counted per
    route first, so delay arrays are only collected for routes below `MIN_RELIABLE_FLIGHTS`.
    """
    frequency = F.col("count")
    delay_counts = materialize(
        flights.where(F.isnotnull("arr_delay"))
        .groupBy(*ROUTE_GROUP_KEY, "arr_delay")
        .count()
    )
    route_counts = delay_counts.groupBy(*ROUTE_GROUP_KEY).agg(
        F.sum(frequency).alias("flights")
    )
    low_volume_routes = route_counts.where(
        F.col("flights").between(MIN_FLIGHTS, MIN_RELIABLE_FLIGHTS - 1)
    )
    return (
        null_safe_join(delay_counts, low_volume_routes, ROUTE_GROUP_KEY, "semi")
        .groupBy(*ROUTE_GROUP_KEY)
        .agg(
            F.sum(frequency).alias("flights"),
            (F.sum(frequency * F.col("arr_delay")) / F.sum(frequency)).alias(
                "avg_arr_delay"
            ),
            F.flatten(
                F.collect_list(F.array_repeat("arr_delay", frequency.cast("int")))
            ).alias("delays"),
        )
        .withColumn(
            "bounds",
            bootstrap_mean_interval(F.col("delays"), confidence, resamples, seed),
        )
        .withColumns(
            {"interval_low": F.col("bounds.low"), "interval_high": F.col("bounds.high")}
        )
        .drop("delays", "bounds")
    )
