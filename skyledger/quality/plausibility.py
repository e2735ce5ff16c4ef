"""Consistency checks and outlier detection for cleaned flights that are well-formed but likely incorrect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import is_valid_hhmm
from skyledger.functions.outcomes import was_cancelled
from skyledger.operators import quantiles
from skyledger.operators.joins import null_safe_join
from skyledger.schema import CANCELLATION_REASONS, CAUSE_COLUMNS, FLIGHT_KEY, ROUTE_KEY
from skyledger.sources.scratch import materialize

# Times are reported in whole minutes, so two calculations of the same value may differ by one.
_TOLERANCE_MINUTES = 1


def broken_rules() -> dict[str, Column]:
    """Return a boolean violation flag per consistency rule. Null means the rule cannot be evaluated."""
    cancelled = F.col("cancelled")
    diverted = F.col("diverted")
    arr_delay = F.col("arr_delay")
    has_causes = F.coalesce(*CAUSE_COLUMNS).isNotNull()
    cause_minutes = F.when(
        has_causes, sum(F.coalesce(name, F.lit(0)) for name in CAUSE_COLUMNS)
    )
    en_route_delay = F.col("elapsed_time") - F.col("crs_elapsed_time")
    has_known_reason = F.col("cancellation_code").isin(*CANCELLATION_REASONS)
    return {
        "flag": ~(cancelled.isin(0, 1) & diverted.isin(0, 1)).eqNullSafe(True),
        "cancelled_but_arrived": was_cancelled() & arr_delay.isNotNull(),
        "cancellation_code": was_cancelled() & ~has_known_reason.eqNullSafe(True),
        "delay_missing": (cancelled == 0) & (diverted == 0) & arr_delay.isNull(),
        "cause_sum": _exceeds_tolerance(cause_minutes, arr_delay),
        "elapsed": _exceeds_tolerance(arr_delay - F.col("dep_delay"), en_route_delay),
        "clock": ~is_valid_hhmm("crs_dep_time") | ~is_valid_hhmm("crs_arr_time"),
        "distance": F.col("distance") <= 0,
    }


def flight_rule_violations(flights: DataFrame) -> DataFrame:
    """Return one row per flight and violated consistency rule."""
    violated_rules = F.array(
        *[F.when(is_violated, name) for name, is_violated in broken_rules().items()]
    )
    return flights.select(
        *FLIGHT_KEY, F.explode(violated_rules).alias("rule_name")
    ).where(F.isnotnull("rule_name"))


def route_delay_outliers(
    flights: DataFrame, min_flights: int = 10, max_score: float = 20
) -> DataFrame:
    """Return flights whose arrival delay is more than `max_score` MADs from their route's median.

    The median absolute deviation (MAD) has a lower bound of one minute when scoring. Unlike the
    standard deviation, it is not inflated by the outliers being detected.
    """
    delays_df = materialize(
        flights.where(F.isnotnull("arr_delay")).select(*FLIGHT_KEY, "arr_delay")
    )
    histogram_df = quantiles.build_histogram(
        delays_df, ROUTE_KEY, F.col("arr_delay")
    ).where(F.col("total") >= min_flights)
    medians_df = histogram_df.groupBy(*ROUTE_KEY).agg(
        quantiles.quantile(0.5).alias("route_median")
    )

    group_cols = [*ROUTE_KEY, "route_median"]
    abs_deviation = F.abs(F.col("value") - F.col("route_median"))
    route_stats_df = (
        quantiles.build_histogram(
            null_safe_join(histogram_df, medians_df, ROUTE_KEY),
            group_cols,
            abs_deviation,
            weight="copies",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("route_flights"),
            quantiles.quantile(0.5).alias("route_mad"),
        )
    )
    score = (F.col("arr_delay") - F.col("route_median")) / F.greatest(
        "route_mad", F.lit(1)
    )
    return (
        delays_df.join(materialize(route_stats_df), list(ROUTE_KEY))
        .select(
            *delays_df.columns,
            "route_flights",
            "route_median",
            "route_mad",
            score.alias("score")
        )
        .where(F.abs("score") > max_score)
    )


def _exceeds_tolerance(left: Column, right: Column) -> Column:
    """Check whether two values differ by more than the tolerance, allowing for floating-point error."""
    return F.abs(left - right) > _TOLERANCE_MINUTES + 1e-9
