"""Route network analyses: delay centrality, shortest paths, delay attribution and disruption clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import exact_sum
from skyledger.functions.clock import flight_month
from skyledger.functions.outcomes import arrived_late, was_disrupted
from skyledger.operators.components import label_components
from skyledger.operators.effects import additive_effects
from skyledger.operators.joins import null_safe_join
from skyledger.operators.pagerank import pagerank
from skyledger.operators.shortest_paths import find_shortest_paths
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.schema import ROUTE_KEY
from skyledger.sources.scratch import materialize


def airport_delay_centrality(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's monthly PageRank, weighting routes by the total delay of their late arrivals."""
    edges = materialize(
        flights.groupBy(flight_month(), *ROUTE_KEY)
        .agg(F.sum(F.when(arrived_late(), F.col("arr_delay")).otherwise(0)))
        .toDF("graph", "src", "dst", "weight")
    )
    delay_totals = (
        edges.selectExpr(
            "graph",
            "stack(2, dst, weight, 0D, src, 0D, weight) AS (node, minutes_in, minutes_out)",
        )
        .groupBy("graph", "node")
        .agg(
            F.sum("minutes_in").alias("minutes_in"),
            F.sum("minutes_out").alias("minutes_out"),
        )
    )
    scored = delay_totals.join(pagerank(edges, damping), ["graph", "node"])
    return scored.withColumnsRenamed({"graph": "flight_month", "node": "airport_code"})


def least_delay_paths(
    flights: DataFrame, min_flights: int = MIN_FLIGHTS, change_minutes: int = 45
) -> DataFrame:
    """Find the fastest path between each pair of connected airports, including mean delays and transfer time.

    A leg's cost is its mean scheduled duration plus its mean arrival delay, rounded up to whole minutes.
    Early arrivals count as zero delay.
    """
    total_minutes = exact_sum("crs_elapsed_time") + exact_sum("lateness")
    legs = materialize(
        flights.where(
            (F.col("crs_elapsed_time") > 0)
            & F.isnotnull("arr_delay")
            & (F.col("origin") != F.col("dest"))
        )
        .selectExpr(
            "origin AS src",
            "dest AS dst",
            "crs_elapsed_time",
            "greatest(arr_delay, 0) AS lateness",
        )
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("flights"),
            F.ceil(total_minutes / F.count("*")).cast("long").alias("cost"),
        )
        .where(F.col("flights") >= min_flights)
    )
    return (
        find_shortest_paths(legs, change_minutes)
        .join(
            legs.selectExpr("src", "dst", "cost AS direct_minutes"),
            ["src", "dst"],
            "left",
        )
        .selectExpr(
            "src AS origin",
            "dst AS dest",
            "cost AS expected_minutes",
            "legs",
            "direct_minutes",
        )
    )


def airline_airport_effects(flights: DataFrame, penalty: float = 100) -> DataFrame:
    """Estimate the minutes of arrival delay attributable to each airline, origin, destination and month.

    All four factors are fitted jointly, so airline effects control for airports and vice versa.
    `penalty` shrinks each effect toward 0 with the weight of that many flights.
    """
    month = F.col("fl_date").cast("string").substr(1, len("yyyy-mm"))
    observations = flights.dropna(subset=["airline_code", "arr_delay"]).select(
        F.col("airline_code").alias("airline"),
        *ROUTE_KEY,
        month.alias("month"),
        "arr_delay"
    )
    effects = additive_effects(
        observations, ["airline", *ROUTE_KEY, "month"], "arr_delay", penalty
    )
    return effects.withColumnsRenamed(
        {"level": "factor_level", "rows": "flights", "mean": "avg_arr_delay"}
    )


def disruption_clusters(flights: DataFrame, min_hit_flights: int = 2) -> DataFrame:
    """Cluster disrupted airport-days into network-wide events, each identified by its earliest member.

    An airport-day is disrupted if at least half of its departures, and at least `min_hit_flights`, were
    cancelled or late. Two such days are connected if they are consecutive at one airport, or if a
    cancelled or late flight links their airports on the same date.
    """
    date = F.col("fl_date")
    flight_count = F.col("flights")
    disrupted_count = F.col("hit_flights")
    route_days = materialize(
        flights.groupBy(date, *ROUTE_KEY).agg(
            F.count("*").alias("flights"),
            F.count_if(was_disrupted()).alias("hit_flights"),
        )
    )
    disrupted_days = materialize(
        route_days.groupBy("origin", date)
        .agg(
            F.sum(flight_count).alias("flights"),
            F.sum(disrupted_count).alias("hit_flights"),
        )
        .where(
            (disrupted_count >= min_hit_flights) & (2 * disrupted_count >= flight_count)
        )
        .withColumn("node", _airport_day_key(date, "origin"))
    )
    flight_edges = route_days.where(disrupted_count > 0).select(
        _airport_day_key(date, "origin"), _airport_day_key(date, "dest")
    )
    next_day_edges = disrupted_days.select(
        "node", _airport_day_key(F.date_add(date, 1), "origin")
    )
    edges = flight_edges.union(next_day_edges).toDF("src", "dst")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            disrupted_days.select(F.col("node").alias(endpoint)), endpoint, "semi"
        )

    members = label_components(disrupted_days, edges)
    events = members.groupBy("component").agg(
        F.min(F.struct(date, "origin")).alias("first"),
        F.count("*").alias("event_days"),
        F.count_distinct("origin").alias("event_airports"),
    )
    return null_safe_join(members, events, ["component"]).select(
        "origin",
        date,
        flight_count,
        disrupted_count,
        F.col("first.fl_date").alias("event_date"),
        F.col("first.origin").alias("event_airport"),
        "event_days",
        "event_airports",
    )


def _airport_day_key(date: Column, airport_col: str) -> Column:
    """Build a node ID that sorts by date, which keeps the members of an event close together."""
    return F.concat_ws(" ", date.cast("string"), airport_col)
