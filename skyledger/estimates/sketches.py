"""Approximate quantiles, distinct counts and heavy hitters using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_month, flight_year
from skyledger.functions.outcomes import arrived_late
from skyledger.operators.sampling import content_hash
from skyledger.plans.tables import SERVICE_SKETCHES
from skyledger.schema import AIRLINE_ROUTE_KEY, string_schema
from skyledger.sources.warehouse import Warehouse

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 13 registers: about 8 KB per sketch at most, and a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13


def approx_delay_quantiles(flights: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate arrival delay quantiles per airline, by year and overall (null `flight_year`).

    Each estimate is an observed delay with a relative rank error of at most `rank_error`.
    """
    quantiles = F.percentile_approx(
        "arr_delay", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        flights.where(F.isnotnull("arr_delay"))
        .select("airline_code", flight_year(), "arr_delay")
        .groupingSets(
            [["airline_code", "flight_year"], ["airline_code"]],
            "airline_code",
            "flight_year",
        )
        .agg(
            F.count("*").alias("flights"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def build_service_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of services (airline, flight number, destination) per origin and month."""
    service_hash = content_hash(["airline_code", "fl_number", "dest"])
    return flights.groupBy("origin", flight_month()).agg(
        F.count("*").alias("flights"),
        F.hll_sketch_agg(service_hash, _HLL_LG_CONFIG_K).alias("services"),
    )


def load_service_sketches(warehouse: Warehouse, flights: DataFrame) -> int:
    """Overwrite `gold.service_sketches` with sketches built from `flights` and return the row count."""
    return warehouse.replace(SERVICE_SKETCHES, build_service_sketches(flights))


def approx_distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate distinct services per origin, by year and overall, using only the monthly sketches.

    Monthly distinct counts are not additive because most services span many months. Sketches are
    mergeable, so callers can filter them first to get the same metric for any other period.
    """
    return (
        sketches.withColumn("flight_year", F.year("flight_month"))
        .groupingSets([["origin", "flight_year"], ["origin"]], "origin", "flight_year")
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("services")).alias("approx_services"),
        )
    )


def approx_frequent_late_routes(
    flights: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the airline routes that account for at least `min_share` of all late arrivals.

    There are no false negatives, and every returned route has a share of at least `min_share - error`.
    Counts are accurate to within `error` times the total. Each task keeps one fixed-size frequent-items sketch.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # A sketch tracking m items has a count error below 3.5 / m of the total, so this size bounds it at error / 2.
    max_tracked = math.ceil(7 / error)
    k = math.ceil(1 / (min_share - error))
    total_late = F.col("total_late")
    return (
        flights.where(arrived_late())
        .select(F.to_json(F.struct(*AIRLINE_ROUTE_KEY)).alias("route"))
        .agg(
            F.expr(f"approx_top_k(route, {k}, {max(k, max_tracked)}) AS top"),
            F.count("*").alias("total_late"),
        )
        .select(F.inline("top"), total_late)
        .where(F.col("count") >= (min_share - error / 2) * total_late)
        .withColumn("route", F.from_json("item", string_schema(AIRLINE_ROUTE_KEY)))
        .select("route.*", F.col("count").alias("approx_late_flights"), total_late)
    )
