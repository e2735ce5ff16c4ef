"""Streaming aggregations over the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.arithmetic import floor_divide
from skyledger.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    flight_month,
    utc_date,
)
from skyledger.functions.outcomes import arrived_late, departed_late, was_cancelled
from skyledger.plans import tables
from skyledger.plans.changes import (
    CHANGE_ORDER,
    get_latest_changes,
    parse_valid_changes,
)
from skyledger.plans.cleaning import is_valid_record
from skyledger.schema import FLIGHT_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.updates import (
    rebalance_for_write,
    stage_upsert,
    upsert,
    union_stored_partitions,
)
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runtime import deduplicate_stream, start, make_upsert_writer

LATE_CHANGE_HOURS = 24
BURST_GAP_HOURS = 2
ISSUE_MONTH = "issue_month"

_ISSUE_DAY = "issue_day"


def stream_airline_days(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `gold.airline_days`: daily metrics per airline, based on the latest version of each flight.

    `silver.reported_flights` holds the latest change per flight, partitioned by day. Only the days affected
    by a batch are read, rewritten and re-aggregated, which retracts the earlier contribution of corrected or
    withdrawn flights. Days with no remaining flights are deleted.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(batch_df)
        combined_df = union_stored_partitions(
            warehouse, tables.REPORTED_FLIGHTS, "fl_date", incoming_df
        )
        latest_df = materialize(get_latest_changes(combined_df))
        metrics_df = (
            latest_df.where(~F.col("withdrawn"))
            .groupBy("airline_code", "fl_date", flight_month())
            .agg(
                F.count("*").alias("flights"),
                F.count_if(arrived_late()).alias("late_flights"),
                F.count_if(was_cancelled()).alias("cancelled_flights"),
                F.avg("arr_delay").alias("avg_arr_delay"),
            )
        )
        affected_days_df = incoming_df.select("fl_date", flight_month()).distinct()
        warehouse.publish(
            warehouse.stage(
                tables.REPORTED_FLIGHTS,
                rebalance_for_write(latest_df, "fl_date"),
                "fl_date",
            ).as_update(),
            stage_upsert(
                warehouse,
                tables.AIRLINE_DAYS,
                metrics_df,
                ["fl_date"],
                affected_days_df,
                tables.MONTH_COLUMN,
            ),
        )

    valid_df = parse_valid_changes(changes).select(
        *FLIGHT_KEY, *CHANGE_ORDER, "withdrawn", "arr_delay", "cancelled"
    )
    return start(warehouse, tables.AIRLINE_DAYS, valid_df, write_batch, every)


def stream_airport_windows(
    warehouse: Warehouse,
    changes: DataFrame,
    every: str | None = None,
    length: str = "6 hours",
    slide: str = "2 hours",
) -> StreamingQuery:
    """Maintain `gold.airport_delay_windows`: reported delays and cancellations per origin in sliding windows."""
    reports_df = _filter_reports(changes).select(
        "change_id", "issued_at", "origin", "dep_delay", "cancelled"
    )
    windows_df = (
        deduplicate_stream(reports_df, ["change_id"])
        .withColumn("window", F.window("issued_at", length, slide))
        .groupBy(
            "origin",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.count_if(departed_late()).alias("delayed_reports"),
            F.count_if(was_cancelled()).alias("cancelled_reports"),
            F.avg("dep_delay").alias("avg_dep_delay"),
            F.max("dep_delay").alias("max_dep_delay"),
        )
        .withColumn("window_month", F.trunc(utc_date("window_start"), "month"))
    )
    write_batch = make_upsert_writer(
        warehouse,
        tables.AIRPORT_DELAY_WINDOWS,
        ["origin", "window_start"],
        "window_month",
    )
    return start(
        warehouse, tables.AIRPORT_DELAY_WINDOWS, windows_df, write_batch, every
    )


def stream_cancellation_bursts(
    warehouse: Warehouse,
    changes: DataFrame,
    every: str | None = None,
    gap_hours: int = BURST_GAP_HOURS,
) -> StreamingQuery:
    """Maintain `gold.cancellation_bursts`: per-airline sessions of cancellation reports at most `gap_hours` apart.

    A session window would shuffle all of an airline's reports to one task. Instead, `silver.cancellation_reports`
    stores reports by day and `silver.daily_bursts` stores each day's bursts. Each batch recomputes its affected days
    and merges them with adjacent bursts, so a late report can bridge two bursts without rebuilding any others.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR

    def write_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(batch_df)
        combined_df = materialize(
            union_stored_partitions(
                warehouse, tables.CANCELLATION_REPORTS, _ISSUE_DAY, incoming_df
            ).distinct()
        )
        affected_days_df = incoming_df.select(_ISSUE_DAY, _issue_month()).distinct()
        daily_bursts_df = _merge_adjacent_runs(
            combined_df, ["airline_code", _ISSUE_DAY], gap_micros
        )
        warehouse.publish(
            warehouse.stage(
                tables.CANCELLATION_REPORTS,
                rebalance_for_write(combined_df, _ISSUE_DAY),
                _ISSUE_DAY,
            ).as_update(),
            stage_upsert(
                warehouse,
                tables.DAILY_BURSTS,
                daily_bursts_df,
                [_ISSUE_DAY],
                affected_days_df,
                ISSUE_MONTH,
            ),
        )
        _rebuild_affected_bursts(warehouse, incoming_df, gap_micros)

    reports_df = (
        _filter_reports(changes)
        .where(was_cancelled())
        .select(
            "change_id",
            "airline_code",
            F.col("issued_at").alias("first_issued"),
            F.col("issued_at").alias("last_issued"),
            F.lit(1).alias("reports"),
            F.array("origin").alias("origins"),
            F.col("cancellation_code")
            .eqNullSafe("B")
            .cast("int")
            .alias("weather_reports"),
            utc_date("issued_at").alias(_ISSUE_DAY),
        )
    )
    return start(warehouse, tables.CANCELLATION_BURSTS, reports_df, write_batch, every)


def stream_feed_health(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `gold.feed_health`: data quality and latency metrics per UTC receipt date and airline.

    `deliveries` counts every row, including duplicates. All other metrics are deduplicated by `change_id`.
    """
    lag = F.col("lag_micros")
    deliveries_df = changes.select(
        utc_date("received_at").alias("received_day"),
        "airline_code",
        "change_id",
        "withdrawn",
        (~is_valid_record()).alias("unusable"),
        (F.col("arr_delay") == "NaN").alias("nan_arr_delay"),
        (F.unix_micros("received_at") - F.unix_micros("issued_at")).alias("lag_micros"),
    )
    keys = ["received_day", "airline_code"]
    health_df = (
        deduplicate_stream(deliveries_df, ["change_id"])
        .unionByName(
            deliveries_df.select(*keys, F.lit(True).alias("delivery")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.count("delivery").alias("deliveries"),
            F.count("change_id").alias("changes"),
            F.count_if("withdrawn").alias("withdrawals"),
            F.count_if("unusable").alias("unusable"),
            F.count_if("nan_arr_delay").alias("nan_arr_delay"),
            F.count_if(lag > LATE_CHANGE_HOURS * MICROS_PER_HOUR).alias("late_changes"),
            (F.max(lag) / MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )
    return start(
        warehouse,
        tables.FEED_HEALTH,
        health_df,
        make_upsert_writer(warehouse, tables.FEED_HEALTH, keys),
        every,
    )


def _filter_reports(changes: DataFrame) -> DataFrame:
    return parse_valid_changes(changes).where(~F.col("withdrawn"))


def _issue_month() -> Column:
    return F.trunc(utc_date("first_issued"), "month").alias(ISSUE_MONTH)


def _rebuild_affected_bursts(
    warehouse: Warehouse, reports_df: DataFrame, gap_micros: int
) -> None:
    """Use the daily bursts to rebuild stored bursts within `gap_micros` of each day's new reports."""

    def filter_adjacent(bursts_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Return bursts within the gap of any time range. Both join sides have at most a few rows per airline and day."""
        ranges_df = ranges_df.select(
            "airline_code", "first_issued", "last_issued"
        ).toDF("span_airline", "since", "until")
        within_gap = (
            F.unix_micros("first_issued") - F.unix_micros("until") <= gap_micros
        ) & (F.unix_micros("since") - F.unix_micros("last_issued") <= gap_micros)
        return bursts_df.join(
            ranges_df,
            F.col("airline_code").eqNullSafe(F.col("span_airline")) & within_gap,
            "semi",
        )

    ranges_df = (
        reports_df.groupBy("airline_code", _ISSUE_DAY)
        .agg(*_time_range_aggregates())
        .drop(_ISSUE_DAY)
    )
    if warehouse.exists(tables.CANCELLATION_BURSTS):
        ranges_df = ranges_df.unionByName(
            filter_adjacent(
                warehouse.read(tables.CANCELLATION_BURSTS), ranges_df
            ).select(ranges_df.columns)
        )
    ranges_df = materialize(ranges_df)
    bursts_df = materialize(
        _merge_adjacent_runs(
            filter_adjacent(warehouse.read(tables.DAILY_BURSTS), ranges_df),
            ["airline_code"],
            gap_micros,
        )
    )
    keys = ["airline_code", "first_issued"]
    affected_keys_df = (
        bursts_df.select(*keys)
        .union(ranges_df.select(*keys))
        .select("*", _issue_month())
    )
    updates_df = bursts_df.withColumn("origins", F.size("origins").cast("long"))
    upsert(
        warehouse,
        tables.CANCELLATION_BURSTS,
        updates_df,
        keys,
        affected_keys_df,
        ISSUE_MONTH,
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, keys: Sequence[str], gap_micros: int
) -> DataFrame:
    """Merge runs of reports that are at most `gap_micros` apart into bursts.

    Runs starting in the same time bucket of width `gap_micros` always belong to one burst. Pre-aggregating them
    leaves one row per bucket, so window partition size is bounded by the time range rather than the data volume.
    """
    aggregates = [
        *_time_range_aggregates(),
        F.sum("reports").alias("reports"),
        F.array_distinct(F.flatten(F.collect_set("origins"))).alias("origins"),
        F.sum("weather_reports").alias("weather_reports"),
    ]
    window_spec = Window.partitionBy(*keys).orderBy("first_issued")
    micros_since_previous = F.unix_micros("first_issued") - F.unix_micros(
        F.lag("last_issued").over(window_spec)
    )
    return (
        runs_df.groupBy(
            *keys, floor_divide(F.unix_micros("first_issued"), gap_micros).alias("slot")
        )
        .agg(*aggregates)
        .withColumn("opens", micros_since_previous > gap_micros)
        .withColumn("burst", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "burst")
        .agg(*aggregates)
        .select("*", _issue_month())
        .drop("burst")
    )


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_issued").alias("first_issued"),
        F.max("last_issued").alias("last_issued"),
    ]
