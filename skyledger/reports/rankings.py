"""Airline and route rankings by delays and cancellations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import (
    exact_sum,
    percent,
    rounded_mean,
    rounded_rate_pct,
)
from skyledger.functions.clock import flight_year
from skyledger.operators import quantiles
from skyledger.operators.joins import null_safe_join
from skyledger.operators.ranking import rank_by, top_k
from skyledger.plans.gold import (
    MIN_FLIGHTS,
    derive_route_metrics,
    compute_route_aggregates,
)
from skyledger.quality.profiles import size_band
from skyledger.schema import AIRLINE_ROUTE_KEY, ROUTE_KEY, ROUTE_GROUP_KEY
from skyledger.sources.scratch import materialize


def worst_routes_by_delay(route_stats: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` gold routes with the highest average arrival delay."""
    route_metrics = route_stats.select(
        *ROUTE_GROUP_KEY, "total_flights", "avg_arr_delay_min", "cancellation_rate_pct"
    )
    return top_k(route_metrics, k, "avg_arr_delay_min", ROUTE_GROUP_KEY)


def worst_routes_by_cancellation(
    flights: DataFrame, k: int = 20, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return the `k` routes with the highest cancellation rate.

    Rates are computed from flights because gold excludes the worst cases: routes with no arrivals.
    """
    route_metrics = (
        derive_route_metrics(compute_route_aggregates(flights), min_flights)
        .where(F.isnotnull("total_cancelled"))
        .select(
            *ROUTE_GROUP_KEY,
            "total_flights",
            "total_cancelled",
            "cancellation_rate_pct",
        )
    )
    return top_k(route_metrics, k, "cancellation_rate_pct", ROUTE_GROUP_KEY)


def worst_airlines(flights: DataFrame, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """Rank airlines by average arrival delay and by cancellation rate, where rank 1 is the worst.

    All flights are weighted equally. Averaging gold's route averages would give a route with ten
    flights the same weight as one with ten thousand, and would miss the routes that gold excludes.
    """
    return (
        flights.groupBy("airline", "airline_code")
        .agg(
            F.count("*").alias("total_flights"),
            rounded_mean("arr_delay").alias("avg_arr_delay_min"),
            rounded_rate_pct("cancelled").alias("cancellation_rate_pct"),
        )
        .where(F.col("total_flights") >= min_flights)
        .withColumn("delay_rank", rank_by("avg_arr_delay_min", descending=True))
        .withColumn(
            "cancellation_rank", rank_by("cancellation_rate_pct", descending=True)
        )
    )


def worst_routes_per_airline_year(flights: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` routes by delay minutes per airline and year, with their share of the total.

    Totals are aggregated separately so that the ranking remains a plain top-k, in which each task
    emits only its local top `k` rows per airline and year.
    """
    group_keys = ["airline_code", "flight_year"]
    delay_minutes = F.col("delay_minutes")
    route_delays = (
        flights.where(F.col("arr_delay") > 0)
        .groupBy("airline_code", flight_year(), *ROUTE_KEY)
        .agg(
            F.count("*").alias("delayed_flights"),
            exact_sum("arr_delay").cast("double").alias("delay_minutes"),
        )
    )
    airline_totals = route_delays.groupBy(*group_keys).agg(
        F.sum(delay_minutes).alias("all_minutes")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        delay_minutes.desc(), *ROUTE_KEY
    )
    worst_routes = (
        route_delays.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .withColumn("running_minutes", F.sum(delay_minutes).over(rank_window))
    )
    return null_safe_join(worst_routes, airline_totals, group_keys).select(
        *group_keys,
        "place",
        *ROUTE_KEY,
        "delayed_flights",
        delay_minutes,
        percent(delay_minutes, F.col("all_minutes")).alias("share_pct"),
        percent(F.col("running_minutes"), F.col("all_minutes")).alias(
            "running_share_pct"
        ),
    )


def worst_route_persistence(
    flights: DataFrame, one_in: int = 10, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Count the worst airline routes that remain among the worst a year later, by year and route size.

    This shows the sample size at which a ranking reflects more than noise. Routes need `min_flights` non-null
    arrival delays in both years. The worst are the top `1 / one_in` by average arrival delay, including ties.
    `carry_over` is the regression slope of next year's average on this year's: 0 for noise, 1 for full persistence.
    """
    cohort_keys = ["flight_year", "size_band"]
    delay = F.col("delay")
    next_delay = F.col("next_delay")
    next_year_window = (
        Window.partitionBy(*AIRLINE_ROUTE_KEY).orderBy("flight_year").rangeBetween(1, 1)
    )
    routes = materialize(
        flights.where(F.isnotnull("arr_delay"))
        .groupBy(*AIRLINE_ROUTE_KEY, flight_year())
        .agg(F.count("*").alias("flights"), rounded_mean("arr_delay").alias("delay"))
        .where(F.col("flights") >= min_flights)
        .select(
            "flight_year",
            size_band("flights"),
            delay,
            F.max(delay).over(next_year_window).alias("next_delay"),
        )
        .where(next_delay.isNotNull())
    )
    delay_columns = ["delay", "next_delay"]
    thresholds = (
        quantiles.build_histogram(
            routes.unpivot(cohort_keys, delay_columns, "year", "average"),
            [*cohort_keys, "year"],
            F.col("average"),
        )
        .groupBy(*cohort_keys, "year")
        .agg(quantiles.top_fraction_threshold(one_in).alias("fence"))
        .groupBy(*cohort_keys)
        .agg(
            *[
                F.max(F.when(F.col("year") == name, F.col("fence"))).alias(
                    f"{name}_fence"
                )
                for name in delay_columns
            ]
        )
    )
    is_worst = delay >= F.col("delay_fence")
    return (
        null_safe_join(routes, thresholds, cohort_keys)
        .groupBy(*cohort_keys)
        .agg(
            F.count("*").alias("routes"),
            F.count_if(is_worst).alias("worst_routes"),
            F.count_if(is_worst & (next_delay >= F.col("next_delay_fence"))).alias(
                "still_worst"
            ),
            F.avg(F.when(is_worst, delay)).alias("worst_avg_delay"),
            F.avg(F.when(is_worst, next_delay)).alias("worst_next_avg_delay"),
            F.when(F.min(delay) < F.max(delay), F.regr_slope(next_delay, delay)).alias(
                "carry_over"
            ),
        )
    )
