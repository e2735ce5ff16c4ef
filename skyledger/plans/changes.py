"""Change data capture (CDC) for flights inserted, corrected or withdrawn after the bulk load.

Each change contains the full flight record. Versions of a flight are ordered by the time the
carrier issued them and then by change ID, regardless of arrival order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.operators.joins import null_safe_join
from skyledger.operators.sequences import Sequences
from skyledger.plans.cleaning import parse_valid_flights
from skyledger.plans.gold import MIN_FLIGHTS, route_stats
from skyledger.plans.tables import FLIGHT_HISTORY
from skyledger.schema import CHANGE_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.warehouse import Warehouse

CHANGE_ORDER = ("issued_at", "change_id")


def parse_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass silver validation, typed but not deduplicated."""
    return parse_valid_flights(changes, keep=CHANGE_COLUMNS)


def change_sort_key() -> Column:
    """Return a sort key that orders a flight's changes from earliest to latest."""
    return F.struct(*CHANGE_ORDER)


def get_latest_changes(valid_changes: DataFrame) -> DataFrame:
    """Return the latest change for each flight. Partial aggregation reduces hot keys before the shuffle."""
    payload = F.struct(
        *[name for name in valid_changes.columns if name not in FLIGHT_KEY]
    )
    latest_changes = valid_changes.groupBy(*FLIGHT_KEY).agg(
        F.max_by(payload, change_sort_key()).alias("latest")
    )
    return latest_changes.select(*FLIGHT_KEY, "latest.*")


def flights_as_of(
    bulk: DataFrame, changes: DataFrame, day: date | None = None
) -> DataFrame:
    """Apply the changes received by the end of `day` (UTC) to the clean `bulk` flights. Defaults to all changes.

    The bulk load has no ingestion timestamps, so a `day` before its end date raises ValueError.
    """
    if day and (bulk_end := _infer_bulk_load_end(bulk, changes)) and day < bulk_end:
        raise ValueError(
            f"nothing is known of {day}: the bulk load holds flights up to {bulk_end}"
        )
    received_changes = changes.where(utc_date("received_at") <= day) if day else changes
    latest_changes = materialize(
        get_latest_changes(parse_valid_changes(received_changes))
    )
    unchanged_flights = null_safe_join(
        bulk, latest_changes.select(*FLIGHT_KEY), FLIGHT_KEY, "anti"
    )
    return unchanged_flights.unionByName(
        latest_changes.where(~F.col("withdrawn")).select(*FLIGHT_COLUMNS)
    )


def gold_as_of(
    bulk: DataFrame,
    changes: DataFrame,
    day: date | None = None,
    min_flights: int = MIN_FLIGHTS,
) -> DataFrame:
    """Compute the gold table as of the end of `day`, to reproduce previously reported metrics."""
    return route_stats(flights_as_of(bulk, changes, day), min_flights)


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's versions and their validity intervals.

    A change creates a new version unless its content matches the previous one. A withdrawal also
    creates a version, but is never marked as current.
    """
    tracked_cols = [
        "withdrawn",
        *[name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY],
    ]
    distinct_changes = parse_valid_changes(changes).drop("received_at").distinct()
    versions = (
        Sequences.of(distinct_changes, FLIGHT_KEY, CHANGE_ORDER)
        .with_previous("before", tracked_cols)
        .where(~F.struct(*tracked_cols).eqNullSafe(F.col("before")))
        .with_total_before("earlier_versions", F.lit(1))
        .with_next("after", ["issued_at"])
    )
    return versions.rows.select(
        *FLIGHT_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        "change_id",
        F.col("issued_at").alias("valid_from"),
        F.col("after.issued_at").alias("valid_to"),
        "withdrawn",
        (F.isnull("after") & ~F.col("withdrawn")).alias("is_current"),
        "dep_delay",
        "arr_delay",
        "cancelled",
    )


@scratch_scope()
def load_history(warehouse: Warehouse, changes: DataFrame) -> int:
    """Overwrite `silver.flight_history` with the output of `build_version_history` and return its row count."""
    return warehouse.replace(FLIGHT_HISTORY, build_version_history(changes))


def _infer_bulk_load_end(bulk: DataFrame, changes: DataFrame) -> date | None:
    """Return the latest bulk flight date, capped at the feed's first day because later dates are data errors."""
    candidate_dates = bulk.agg(F.max("fl_date").alias("day")).union(
        changes.agg(F.min(utc_date("received_at")))
    )
    return candidate_dates.agg(F.min("day")).first()[0]
