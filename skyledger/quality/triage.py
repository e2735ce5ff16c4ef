"""Root cause analysis for routes whose average delay is an outlier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import percent
from skyledger.functions.clock import flight_month
from skyledger.operators import quantiles
from skyledger.operators.joins import null_safe_join
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.quality.plausibility import broken_rules
from skyledger.schema import ROUTE_GROUP_KEY
from skyledger.sources.scratch import materialize

# Consistency rules whose violation makes the arrival delay itself unreliable.
_DELAY_RULES = ("cancelled_but_arrived", "cause_sum", "elapsed")


def route_anomaly_triage(
    flights: DataFrame,
    min_flights: int = MIN_FLIGHTS,
    fence: float = 1.5,
    event_days: int = 3,
) -> DataFrame:
    """Classify the likely cause for each route group whose average arrival delay is an outlier.

    An average is an outlier if it is more than `fence` interquartile ranges below Q1 or above Q3 of
    all route averages. Its excess is the delay minutes beyond `typical_avg_delay`, the median route
    average. The `finding` depends on what explains at least half of that excess:

    * `data_error`: flights whose arrival delay is inconsistent with their other fields;
    * `one_off_event`: those flights plus the most extreme window of `event_days` days;
    * `lasting_pattern`: neither of the above.

    The remaining columns provide supporting evidence, including the average with both excluded
    and the number of months in which the route was an outlier.
    """
    flight_count = F.col("flights")
    delay_minutes = F.col("minutes")
    violation_flags = broken_rules()
    is_suspect = F.array_contains(
        F.array(*[violation_flags[name] for name in _DELAY_RULES]), True
    ).eqNullSafe(True)
    daily_df = materialize(
        flights.where(F.isnotnull("arr_delay"))
        .withColumn("suspect", is_suspect)
        .groupBy(*ROUTE_GROUP_KEY, "fl_date")
        .agg(
            F.count("*").alias("flights"),
            F.sum("arr_delay").alias("minutes"),
            F.count_if(~F.col("suspect")).alias("sound_flights"),
            F.sum(F.when(F.col("suspect"), 0).otherwise(F.col("arr_delay"))).alias(
                "sound_minutes"
            ),
        )
    )
    route_stats_df = (
        daily_df.groupBy(*ROUTE_GROUP_KEY)
        .agg(
            F.sum(flight_count).alias("flights"),
            (F.sum(delay_minutes) / F.sum(flight_count)).alias("average"),
        )
        .where(flight_count >= min_flights)
    )
    q1, median, q3 = (
        value or 0.0
        for value in quantiles.compute_global_quantiles(
            route_stats_df, F.col("average"), [0.25, 0.5, 0.75]
        )
    )
    margin = fence * max(q3 - q1, 1)

    def get_outlier_direction(average: Column) -> Column:
        return F.when(average > q3 + margin, 1).when(average < q1 - margin, -1)

    flagged_df = route_stats_df.select(
        *ROUTE_GROUP_KEY, get_outlier_direction(F.col("average")).alias("side")
    )
    outliers_df = materialize(flagged_df.dropna(subset="side"))
    monthly_df = (
        _with_event_windows(
            null_safe_join(daily_df, outliers_df, ROUTE_GROUP_KEY), median, event_days
        )
        .groupBy(*ROUTE_GROUP_KEY, "side", flight_month())
        .agg(*_total_aggregates())
    )
    evidence_df = monthly_df.groupBy(*ROUTE_GROUP_KEY).agg(
        F.count("*").alias("months"),
        F.count_if(
            get_outlier_direction(delay_minutes / flight_count) == F.col("side")
        ).alias("extreme_months"),
        *_total_aggregates(),
    )

    def compute_excess(prefix: str) -> Column:
        return F.col(f"{prefix}minutes") - median * F.col(f"{prefix}flights")

    suspect_pct = percent(
        compute_excess("") - compute_excess("sound_"), compute_excess("")
    )
    event_pct = percent(compute_excess("event."), compute_excess(""))
    finding = F.when(suspect_pct >= 50, "data_error").when(
        suspect_pct + event_pct >= 50, "one_off_event"
    )
    return evidence_df.select(
        *ROUTE_GROUP_KEY,
        flight_count,
        (delay_minutes / flight_count).alias("avg_arr_delay"),
        F.lit(median).alias("typical_avg_delay"),
        finding.otherwise("lasting_pattern").alias("finding"),
        (flight_count - F.col("sound_flights")).alias("suspect_flights"),
        suspect_pct.alias("suspect_excess_pct"),
        F.col("event.first_day").alias("event_first_day"),
        F.col("event.last_day").alias("event_last_day"),
        event_pct.alias("event_excess_pct"),
        F.expr(
            "try_divide(sound_minutes - event.minutes, sound_flights - event.flights) AS remaining_avg_delay"
        ),
        "months",
        "extreme_months",
    )


def _with_event_windows(
    daily_df: DataFrame, median_delay: float, event_days: int
) -> DataFrame:
    """Add an `event` struct of non-suspect flight totals for the window starting each day; most severe sorts last."""
    event_window = (
        Window.partitionBy(*ROUTE_GROUP_KEY)
        .orderBy(F.unix_date("fl_date"))
        .rangeBetween(0, event_days - 1)
    )
    flight_count = F.sum("sound_flights").over(event_window)
    delay_minutes = F.sum("sound_minutes").over(event_window)
    event = F.struct(
        (F.col("side") * (delay_minutes - median_delay * flight_count)).alias(
            "severity"
        ),
        F.col("fl_date").alias("first_day"),
        F.max("fl_date").over(event_window).alias("last_day"),
        flight_count.alias("flights"),
        delay_minutes.alias("minutes"),
    )
    return daily_df.withColumn("event", event)


def _total_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("flights", "minutes", "sound_flights", "sound_minutes")
    ]
    return [*sums, F.max("event").alias("event")]
