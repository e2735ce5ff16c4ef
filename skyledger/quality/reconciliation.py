"""Reconcile the bronze, silver and gold layers, and compare versions of the gold table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.copies import COPIES, tasks_for, thinned
from skyledger.operators.joins import null_safe_join
from skyledger.plans.changes import get_latest_changes, parse_valid_changes
from skyledger.plans.cleaning import clean_flights, is_valid_record, cast_columns
from skyledger.plans.gold import (
    MIN_FLIGHTS,
    merge_route_aggregates,
    raw_route_stats,
    route_stats,
    compute_route_aggregates,
    finalise_route_stats,
)
from skyledger.schema import FLIGHT_COLUMNS, FLIGHT_KEY, RAW_COLUMNS, ROUTE_GROUP_KEY
from skyledger.sources.scratch import materialize

_COMPARED_METRICS = {
    "flights": "total_flights",
    "avg_arr_delay": "avg_arr_delay_min",
    "cancellation_pct": "cancellation_rate_pct",
}


def layer_reconciliation(
    records: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Reconcile row counts from bronze to gold for each airline code.

    A bronze row is rejected, dropped as a duplicate (exact or after casting), or loaded into silver.
    A silver row is counted in gold unless its route group is too small or has no arrival delays.
    Counts are rolled up through successively coarser groupings. Valid records are partitioned by a
    hash of their typed values, so a single shuffle co-locates both kinds of duplicate.
    """
    partition_key = F.when(F.col("kept"), F.hash(*cast_columns())).otherwise(
        F.hash(*RAW_COLUMNS)
    )
    raw_counts_df = (
        thinned(records.select(*RAW_COLUMNS))
        .withColumn("kept", is_valid_record())
        .withColumn("share", partition_key)
        .repartition(tasks_for(records), "share")
        .groupBy("share", *RAW_COLUMNS, "kept")
        .agg(F.sum(COPIES).alias("records"))
    )
    typed_counts_df = (
        raw_counts_df.select("share", *cast_columns(), "kept", "records")
        .groupBy("share", *FLIGHT_COLUMNS, "kept")
        .agg(F.sum("records").alias("records"), F.count("*").alias("spellings"))
    )
    route_groups_df = typed_counts_df.groupBy(*ROUTE_GROUP_KEY, "kept").agg(
        F.sum("records").alias("records"),
        F.sum("spellings").alias("spellings"),
        F.count("*").alias("flights"),
        (F.count("arr_delay") > 0).alias("timed"),
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    row_count = F.col("records")
    distinct_raw_count = F.col("spellings")
    flight_count = F.col("flights")
    is_valid = F.col("kept")
    has_arr_delay = F.col("timed")
    meets_min_flights = flight_count >= min_flights
    return route_groups_df.groupBy("airline_code").agg(
        F.sum(row_count).alias("bronze_rows"),
        sum_if(row_count, ~is_valid).alias("rejected_rows"),
        sum_if(row_count - distinct_raw_count, is_valid).alias("exact_repeats"),
        sum_if(distinct_raw_count - flight_count, is_valid).alias("typed_repeats"),
        sum_if(flight_count, is_valid).alias("silver_rows"),
        sum_if(flight_count, is_valid & ~meets_min_flights).alias("small_group_rows"),
        sum_if(flight_count, is_valid & meets_min_flights & ~has_arr_delay).alias(
            "no_delay_rows"
        ),
        sum_if(flight_count, is_valid & meets_min_flights & has_arr_delay).alias(
            "gold_flights"
        ),
    )


def reconcile_routes(
    bronze: DataFrame, rejected: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile the stored tables for each bronze route group, exposing missing or duplicated batches."""

    def count_by_route_group(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*ROUTE_GROUP_KEY).agg(F.count("*").alias(count_col))

    reconciled_df = count_by_route_group(bronze, "bronze_rows")
    gold_metrics_df = gold.select(*ROUTE_GROUP_KEY, *_COMPARED_METRICS.values())
    for layer_df in (
        count_by_route_group(rejected, "rejected_rows"),
        count_by_route_group(silver, "silver_rows"),
        gold_metrics_df,
    ):
        reconciled_df = null_safe_join(reconciled_df, layer_df, ROUTE_GROUP_KEY, "left")
    return reconciled_df.fillna(0, ["rejected_rows", "silver_rows"])


def gold_variant_diff(records: DataFrame, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """Return route groups that differ between gold built from silver and gold built from raw records."""
    gold_from_silver_df = route_stats(clean_flights(records), min_flights)
    return _diff_gold_tables(
        silver=gold_from_silver_df, raw=raw_route_stats(records, min_flights)
    )


def gold_change_log(
    bulk: DataFrame, changes: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return the gold route groups that the change feed inserts, deletes or updates.

    `bulk` is aggregated once, split by whether the feed replaces a flight, and reused for the before and after states.
    """
    latest_changes_df = materialize(get_latest_changes(parse_valid_changes(changes)))
    flagged_df = null_safe_join(
        bulk,
        latest_changes_df.select(*FLIGHT_KEY, F.lit(True).alias("replaced")),
        FLIGHT_KEY,
        "left",
    )
    before_df = materialize(compute_route_aggregates(flagged_df, "replaced"))
    unchanged_df = before_df.where(F.isnull("replaced")).drop("replaced")
    after_df = unchanged_df.unionByName(
        compute_route_aggregates(latest_changes_df.where(~F.col("withdrawn")))
    )
    return _diff_gold_tables(
        before=finalise_route_stats(merge_route_aggregates(before_df), min_flights),
        after=finalise_route_stats(merge_route_aggregates(after_df), min_flights),
    )


def _diff_gold_tables(**tables: DataFrame) -> DataFrame:
    """Return route groups that are in only one of two named gold tables or differ on `_COMPARED_METRICS`."""
    left_name, right_name = tables
    metrics = F.struct(
        *[F.col(column).alias(metric) for metric, column in _COMPARED_METRICS.items()]
    )
    left_df, right_df = (
        df.select(*ROUTE_GROUP_KEY, metrics.alias(name)) for name, df in tables.items()
    )
    status = (
        F.when(F.isnull(right_name), f"{left_name}_only")
        .when(F.isnull(left_name), f"{right_name}_only")
        .otherwise("differs")
    )
    return (
        null_safe_join(left_df, right_df, ROUTE_GROUP_KEY, "full")
        .where(~F.col(left_name).eqNullSafe(F.col(right_name)))
        .select(
            *ROUTE_GROUP_KEY,
            status.alias("status"),
            *[
                F.col(name)[metric].alias(f"{name}_{metric}")
                for metric in _COMPARED_METRICS
                for name in tables
            ],
        )
    )
