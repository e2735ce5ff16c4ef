"""Route statistics: standard errors, percentiles, rolling metrics and shrinkage estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import percent, rounded_mean
from skyledger.functions.outcomes import was_cancelled
from skyledger.operators import quantiles
from skyledger.operators.joins import null_safe_join
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.schema import AIRLINE_ROUTE_KEY, CAUSE_COLUMNS, CAUSES, ROUTE_GROUP_KEY

MIN_RELIABLE_FLIGHTS = 100


def reliable_route_stats(
    flights: DataFrame, min_flights: int = MIN_RELIABLE_FLIGHTS
) -> DataFrame:
    """Compute average delays and their sample sizes for routes with at least `min_flights` flights."""
    cause_metrics = [
        metric
        for cause, column in zip(CAUSES, CAUSE_COLUMNS)
        for metric in (
            F.count(column).alias(f"n_{cause}"),
            rounded_mean(column).alias(f"avg_{cause}_delay"),
        )
    ]
    return (
        flights.groupBy(*ROUTE_GROUP_KEY)
        .agg(
            F.count("*").alias("total_flights"),
            F.count("arr_delay").alias("n_arr_delay"),
            rounded_mean("arr_delay").alias("avg_arr_delay_min"),
            F.try_divide(
                F.stddev_samp("arr_delay"), F.sqrt(F.count("arr_delay"))
            ).alias("arr_delay_std_error"),
            *cause_metrics,
        )
        .where((F.col("total_flights") >= min_flights) & (F.col("n_arr_delay") > 0))
    )


def route_delay_percentiles(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Compute exact percentiles, the mean and the 5% trimmed mean of arrival delay per airline route."""
    return (
        quantiles.build_histogram(
            flights.where(F.isnotnull("arr_delay")),
            AIRLINE_ROUTE_KEY,
            F.col("arr_delay"),
        )
        .where(F.col("total") >= min_flights)
        .groupBy(*AIRLINE_ROUTE_KEY)
        .agg(
            F.sum("copies").alias("flights"),
            quantiles.quantile(0.5).alias("p50"),
            quantiles.quantile(0.9).alias("p90"),
            quantiles.quantile(0.99).alias("p99"),
            quantiles.mean().alias("mean_delay"),
            quantiles.trimmed_mean(one_in=20).alias("trimmed_mean"),
        )
    )


def route_rolling_delay(flights: DataFrame, days: int = 28) -> DataFrame:
    """Compute average delay and cancellation rate per airline route and flight date over a trailing window.

    The window spans `days` calendar days, including the flight date.
    """
    window = (
        Window.partitionBy(*AIRLINE_ROUTE_KEY)
        .orderBy(F.unix_date("fl_date"))
        .rangeBetween(1 - days, 0)
    )

    def rolling_sum(name: str) -> Column:
        return F.sum(name).over(window)

    return (
        flights.groupBy(*AIRLINE_ROUTE_KEY, "fl_date")
        .agg(*_additive_aggregates())
        .select(
            *AIRLINE_ROUTE_KEY,
            "fl_date",
            F.col("flights").alias("day_flights"),
            F.count("*").over(window).cast("int").alias("period_days"),
            rolling_sum("flights").alias("period_flights"),
            F.try_divide(rolling_sum("minutes"), rolling_sum("timed_flights")).alias(
                "period_avg_delay"
            ),
            percent(rolling_sum("cancelled_flights"), rolling_sum("flights")).alias(
                "period_cancelled_pct"
            ),
        )
    )


def small_sample_adjusted_routes(
    flights: DataFrame, prior_flights: int = MIN_RELIABLE_FLIGHTS
) -> DataFrame:
    """Shrink each route's metrics toward the airline mean, using `prior_flights` pseudo-observations.

    Low-volume routes end up near the airline mean while high-volume routes stay near their own,
    so no route has to be dropped for having a small sample.
    """
    route_totals = flights.groupBy(*AIRLINE_ROUTE_KEY).agg(*_additive_aggregates())
    airline_means = route_totals.groupBy("airline_code").agg(
        F.try_divide(F.sum("minutes"), F.sum("timed_flights")).alias("airline_delay"),
        (F.sum("cancelled_flights") / F.sum("flights")).alias("airline_cancelled"),
    )

    def smoothed_mean(
        sum_column: str, count_column: str, prior_mean_column: str
    ) -> Column:
        sum_with_prior = F.coalesce(sum_column, F.lit(0)) + prior_flights * F.col(
            prior_mean_column
        )
        return F.try_divide(sum_with_prior, F.col(count_column) + prior_flights)

    return null_safe_join(route_totals, airline_means, ["airline_code"]).select(
        *AIRLINE_ROUTE_KEY,
        "flights",
        "timed_flights",
        "cancelled_flights",
        F.try_divide("minutes", "timed_flights").alias("avg_arr_delay"),
        smoothed_mean("minutes", "timed_flights", "airline_delay").alias(
            "adjusted_delay"
        ),
        (
            100 * smoothed_mean("cancelled_flights", "flights", "airline_cancelled")
        ).alias("adjusted_cancelled_pct"),
    )


def _additive_aggregates() -> list[Column]:
    """Return counts and sums that can be rolled up over longer periods or larger groups."""
    return [
        F.count("*").alias("flights"),
        F.count("arr_delay").alias("timed_flights"),
        F.count_if(was_cancelled()).alias("cancelled_flights"),
        F.sum("arr_delay").alias("minutes"),
    ]
