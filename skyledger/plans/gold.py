"""The gold layer: delays, cancellations and diversions per airline and route."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import cells
from skyledger.functions.arithmetic import exact_sum, rounded_percent, rounded_ratio
from skyledger.plans.bronze import read_deliveries
from skyledger.plans.cleaning import has_required_fields
from skyledger.plans.tables import GOLD, SILVER
from skyledger.schema import ROUTE_GROUP_KEY
from skyledger.sources.warehouse import Staged, Warehouse

logger = logging.getLogger(__name__)

MIN_FLIGHTS = 10

# Maps each published average to its source column.
AVERAGES = {
    "avg_dep_delay_min": "dep_delay",
    "avg_arr_delay_min": "arr_delay",
    "avg_distance_miles": "distance",
    "avg_carrier_delay": "delay_due_carrier",
    "avg_weather_delay": "delay_due_weather",
    "avg_nas_delay": "delay_due_nas",
    "avg_late_aircraft_delay": "delay_due_late_aircraft",
}
_SUM_COLUMNS = (*AVERAGES.values(), "cancelled", "diverted")


@dataclass(frozen=True)
class GoldLoadResult:
    """Result of a gold load. `rows` is the number of route groups written."""

    rows: int


def compute_route_aggregates(flights: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the exact counts, sums and date range per route group, from which gold metrics are derived."""
    return flights.groupBy(*ROUTE_GROUP_KEY, *extra_keys).agg(
        F.count("*").alias("total_flights"),
        *[exact_sum(name).alias(f"{name}_sum") for name in _SUM_COLUMNS],
        *[F.count(name).alias(f"{name}_count") for name in AVERAGES.values()],
        F.min("fl_date").alias("first_flight_date"),
        F.max("fl_date").alias("last_flight_date"),
    )


def merge_route_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_route_aggregates` into one row per route group."""
    additive_cols = [
        "total_flights",
        *[name for name in aggregates.columns if name.endswith(("_sum", "_count"))],
    ]
    return aggregates.groupBy(*ROUTE_GROUP_KEY).agg(
        *[F.sum(name).alias(name) for name in additive_cols],
        F.min("first_flight_date").alias("first_flight_date"),
        F.max("last_flight_date").alias("last_flight_date"),
    )


def derive_route_metrics(
    aggregates: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Derive the gold columns from `aggregates` for each route group with at least `min_flights` flights."""
    flight_count = F.col("total_flights")
    return aggregates.where(flight_count >= min_flights).select(
        *ROUTE_GROUP_KEY,
        flight_count,
        *[
            rounded_ratio(F.col(f"{col}_sum"), F.col(f"{col}_count")).alias(name)
            for name, col in AVERAGES.items()
        ],
        F.col("cancelled_sum").cast("double").alias("total_cancelled"),
        rounded_percent(F.col("cancelled_sum"), flight_count).alias(
            "cancellation_rate_pct"
        ),
        F.col("diverted_sum").cast("double").alias("total_diverted"),
        "first_flight_date",
        "last_flight_date",
    )


def finalise_route_stats(
    aggregates: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return gold rows for route groups with at least `min_flights` flights and any non-null arrival delay."""
    return derive_route_metrics(
        aggregates.where(F.col("arr_delay_count") > 0), min_flights
    )


def route_stats(flights: DataFrame, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """Compute the gold table rows from `flights`."""
    return finalise_route_stats(compute_route_aggregates(flights), min_flights)


def raw_route_stats(records: DataFrame, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """Compute route statistics directly from raw records, as a preview that needs no silver table.

    All records with the required fields are counted, including duplicates. Unparseable dates and
    numbers become null. Groups without arrival delay values are retained, and diversions are omitted.
    """
    cols_to_cast = ["fl_date", *_SUM_COLUMNS]
    flights = records.where(has_required_fields()).select(
        *ROUTE_GROUP_KEY, *map(cells.typed_or_null, cols_to_cast)
    )
    metrics = derive_route_metrics(compute_route_aggregates(flights), min_flights)
    return metrics.withColumn("total_cancelled", F.round("total_cancelled")).drop(
        "total_diverted"
    )


def load_gold(warehouse: Warehouse, min_flights: int = MIN_FLIGHTS) -> GoldLoadResult:
    """Overwrite the gold table with route statistics computed from the silver table."""
    return write_gold(warehouse, route_stats(warehouse.read(SILVER), min_flights))


def load_gold_from_files(
    warehouse: Warehouse, input_dir: str, min_flights: int = MIN_FLIGHTS
) -> GoldLoadResult:
    """Overwrite the gold table with the `raw_route_stats` of the CSV files in `input_dir`."""
    records, files = read_deliveries(warehouse, input_dir)
    return write_gold(warehouse, raw_route_stats(records, min_flights), files)


def write_gold(
    warehouse: Warehouse, stats: DataFrame, *extra_writes: Staged
) -> GoldLoadResult:
    """Overwrite the gold table with `stats` and publish it together with any staged `extra_writes`."""
    staged = warehouse.stage(GOLD, stats)
    warehouse.publish(staged, *extra_writes)
    result = GoldLoadResult(staged.row_count)
    logger.info("%s: %s", GOLD, result)
    return result
