"""Continuity checks for airline reporting: gaps, distribution drift and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_month, utc_date
from skyledger.functions.outcomes import LATE_THRESHOLD_MINUTES
from skyledger.operators.joins import null_safe_join
from skyledger.plans.changes import change_sort_key, parse_valid_changes
from skyledger.schema import FLIGHT_KEY
from skyledger.sources.scratch import materialize

# Arrival delay bin edges for the drift check, in minutes.
DRIFT_BIN_EDGES = (0, 15, 60, 180)


def reporting_gaps(flights: DataFrame) -> DataFrame:
    """Find gaps of one or more days with no records between an airline's reporting days."""
    date_window = Window.partitionBy("airline_code").orderBy("fl_date")
    next_report_date = F.lead("fl_date").over(date_window)
    return (
        flights.where(F.isnotnull("airline_code"))
        .groupBy("airline_code", "fl_date")
        .agg(F.count("*").alias("flights"))
        .select(
            "airline_code",
            F.date_add("fl_date", 1).alias("gap_start"),
            F.date_sub(next_report_date, 1).alias("gap_end"),
            (F.datediff(next_report_date, "fl_date") - 1).alias("missing_days"),
            F.col("flights").alias("flights_before"),
            F.lead("flights").over(date_window).alias("flights_after"),
        )
        .where(F.col("missing_days") > 0)
    )


def monthly_delay_drift(
    flights: DataFrame, min_flights: int = 30, threshold: float = 0.2
) -> DataFrame:
    """Measure month-over-month drift in each airline's arrival delay distribution.

    Drift is the population stability index (PSI) over the bins defined by `DRIFT_BIN_EDGES`.
    Add-one smoothing prevents empty bins from making the index infinite.
    """
    bins = range(len(DRIFT_BIN_EDGES) + 1)
    delay_bin = sum(
        (F.col("arr_delay") >= edge).cast("int") for edge in DRIFT_BIN_EDGES
    )
    bin_shares = F.array(
        *[(F.count_if(delay_bin == i) + 1) / (F.count("*") + len(bins)) for i in bins]
    )
    month_window = Window.partitionBy("airline_code").orderBy("flight_month")
    current_shares = F.col("shares")
    previous_shares = F.col("previous.shares")
    psi = sum(
        (current_shares[i] - previous_shares[i])
        * F.log(current_shares[i] / previous_shares[i])
        for i in bins
    )
    return (
        flights.dropna(subset=["airline_code", "arr_delay"])
        .groupBy("airline_code", flight_month())
        .agg(F.count("*").alias("flights"), bin_shares.alias("shares"))
        .where(F.col("flights") >= min_flights)
        .withColumn(
            "previous",
            F.lag(F.struct("flight_month", "flights", "shares")).over(month_window),
        )
        .where(F.add_months("previous.flight_month", 1) == F.col("flight_month"))
        .select(
            "airline_code",
            "flight_month",
            "flights",
            F.col("previous.flights").alias("previous_flights"),
            psi.alias("stability_index"),
            (psi > threshold).alias("drifted"),
        )
    )


def monthly_restatement(bulk: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare month-end and current metrics for each airline and month affected by the change feed.

    `bulk` contains the clean flights from the bulk load. A month closes at midnight UTC after its
    last day, and the closing metrics include only changes received before that cutoff.
    """
    month_keys = ["airline_code", "flight_month"]
    snapshots = ["closing", "final"]
    received_before_close = utc_date("received_at") <= F.last_day("fl_date")
    flight_state = F.struct(change_sort_key().alias("order"), "withdrawn", "arr_delay")
    changed_flights = materialize(
        parse_valid_changes(changes)
        .groupBy(*FLIGHT_KEY, flight_month())
        .agg(
            F.max(F.when(received_before_close, flight_state)).alias("closing"),
            F.max(flight_state).alias("final"),
            F.count_distinct(F.when(~received_before_close, F.col("change_id"))).alias(
                "after_close"
            ),
        )
    )
    affected_months = materialize(
        changed_flights.groupBy(*month_keys).agg(
            F.sum("after_close").alias("changes_after_close")
        )
    )

    # A bulk row counts towards a snapshot only if that snapshot has no change for the same flight.
    bulk_flights = null_safe_join(
        bulk.select(*FLIGHT_KEY, flight_month(), "arr_delay"),
        affected_months,
        month_keys,
        "semi",
    )
    bulk_states = null_safe_join(
        bulk_flights,
        changed_flights.select(*FLIGHT_KEY, *snapshots),
        FLIGHT_KEY,
        "left",
    ).select(
        *month_keys,
        *[
            F.when(F.isnull(name), F.struct("arr_delay")).alias(name)
            for name in snapshots
        ],
    )
    changed_states = changed_flights.select(
        *month_keys,
        *[
            F.when(~F.col(f"{name}.withdrawn"), F.struct(f"{name}.arr_delay")).alias(
                name
            )
            for name in snapshots
        ],
    )

    def aggregate_per_snapshot(metric: str, sql_template: str) -> list[Column]:
        return [
            F.expr(sql_template.format(flight=name)).alias(f"{name}_{metric}")
            for name in snapshots
        ]

    return (
        bulk_states.unionByName(changed_states)
        .unionByName(affected_months, allowMissingColumns=True)
        .groupBy(*month_keys)
        .agg(
            *aggregate_per_snapshot("flights", "count({flight})"),
            *aggregate_per_snapshot(
                "late", f"count_if({{flight}}.arr_delay >= {LATE_THRESHOLD_MINUTES})"
            ),
            *aggregate_per_snapshot("avg_delay", "avg({flight}.arr_delay)"),
            F.sum("changes_after_close").alias("changes_after_close"),
        )
    )
