"""Aircraft rotation inference and root-cause tracing of propagated delays.

The source data has no tail numbers, so each arrival is matched to the departure most likely to
have used the same aircraft. Matching is one-to-one: each arrival has at most one departure, and
each departure has at most one arrival.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import (
    primary_delay_cause,
    was_cancelled,
    was_diverted,
)
from skyledger.network.timetable import INSTANT_COLUMNS, with_utc_minutes
from skyledger.operators.chains import trace_by_region
from skyledger.operators.copies import TASK_ROWS, tasks_for
from skyledger.operators.joins import null_safe_join
from skyledger.operators.sampling import content_hash
from skyledger.operators.sequences import SLICE_ROWS, Sequences
from skyledger.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from skyledger.sources.scratch import materialize

# Rotations rarely last more than a day, so few cross a boundary between an airline's periods of this length.
REGION_DAYS = 32

_STATION_KEYS = ("airline_code", "airport_code")
_SEGMENT_KEYS = (*_STATION_KEYS, "stretch")


def aircraft_rotation_inference(
    flights: DataFrame,
    airports: DataFrame,
    min_turn_minutes: int = 25,
    max_turn_minutes: int = 240,
) -> DataFrame:
    """Return one row per operated flight with known UTC times, assigned to an inferred aircraft rotation.

    An aircraft's flights share a `rotation_id` until its ground time exceeds `max_turn_minutes`, and
    `leg_no` numbers them. `link_basis` records how the inbound flight was matched: by a shared
    `flight_number`, which is strong evidence, or otherwise as the airline's latest arrival that
    left time for a `turnaround`. In both cases it must have landed before this flight departed.

    A flight with `late_aircraft_minutes` is traced back through legs that also reported late-aircraft
    delay to the originating flight, given in the `source_` columns. `source_cause` is that flight's
    primary delay cause, or `unrecorded`; it is `untraced` if the chain ends at a flight whose inbound
    leg is unknown.
    """
    legs = materialize(_build_timed_legs(flights, airports))
    return _trace_rotations_and_delays(
        legs,
        materialize(
            _link_movements(
                _build_movements(legs),
                _build_match_rules(min_turn_minutes, max_turn_minutes),
            )
        ),
    )


@dataclass(frozen=True)
class _MatchRule:
    """A rule for matching eligible `arrivals` and `departures` on `keys`.

    `ready` and `needed` are SQL expressions for the minute an arriving aircraft becomes available and the
    minute a departure requires it. A match is valid if the scheduled turnaround is between `min_turn`
    and `max_turn` minutes.
    """

    basis: str
    keys: tuple[str, ...]
    arrivals: Column
    departures: Column
    ready: str
    needed: str
    min_turn: int
    max_turn: int


def _build_match_rules(min_turn: int, max_turn: int) -> list[_MatchRule]:
    """Return the match rules, strongest evidence first. Each applies to the flights still unmatched.

    Under the turnaround rules, a flight reporting late-aircraft delay matches only a late arrival. The last rule
    checks both scheduled and actual times, so an ineligible arrival no longer masks an eligible one.
    """
    has_flight_number = F.isnotnull("fl_number")
    any_arrival = F.lit(True)
    is_late_arrival = has_inherited_delay = F.col("late")

    def build_turnaround_rule(
        arrivals: Column, departures: Column, arrival_time: str, departure_time: str
    ) -> _MatchRule:
        return _MatchRule(
            "turnaround",
            (),
            arrivals,
            departures,
            f"{arrival_time} + {min_turn}",
            departure_time,
            min_turn,
            max_turn,
        )

    scheduled_times = ("scheduled", "scheduled")
    actual_times = ("actual", "actual")
    conservative_times = ("greatest(scheduled, actual)", "least(scheduled, actual)")
    return [
        _MatchRule(
            "flight_number",
            ("fl_number",),
            has_flight_number,
            has_flight_number,
            *scheduled_times,
            0,
            max_turn,
        ),
        build_turnaround_rule(is_late_arrival, has_inherited_delay, *actual_times),
        build_turnaround_rule(any_arrival, ~has_inherited_delay, *actual_times),
        build_turnaround_rule(any_arrival, ~has_inherited_delay, *conservative_times),
    ]


def _build_timed_legs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return operated flights with their UTC times and a content-hash ID, `node`."""
    is_valid_leg = (
        ~was_cancelled().eqNullSafe(True)
        & F.isnotnull("airline_code")
        & (F.col("crs_elapsed_time") >= 1)
    )
    hash_parts = [
        F.lpad(F.hex(content_hash(FLIGHT_COLUMNS, seed)), 16, "0") for seed in range(2)
    ]
    return (
        with_utc_minutes(flights.where(is_valid_leg), airports)
        .where(F.isnotnull("scheduled_departure"))
        .withColumn(
            "actual_departure", F.coalesce("actual_departure", "scheduled_departure")
        )
        .withColumn("actual_arrival", F.coalesce("actual_arrival", "scheduled_arrival"))
        .select(
            F.unhex(F.concat(*hash_parts)).alias("node"),
            *FLIGHT_KEY,
            *INSTANT_COLUMNS,
            was_diverted().eqNullSafe(True).alias("diverted"),
            F.greatest("delay_due_late_aircraft", F.lit(0)).alias(
                "late_aircraft_minutes"
            ),
            primary_delay_cause().alias("cause"),
        )
    )


def _build_movements(legs: DataFrame) -> DataFrame:
    """Split each leg into a departure (`late` if it reports late-aircraft delay) and, unless diverted, an arrival."""
    common_columns = [
        "airline_code",
        "fl_number",
        "node",
        f"unix_date(fl_date) div {REGION_DAYS} AS period",
    ]
    arrivals = legs.where(~F.col("diverted")).selectExpr(
        *common_columns,
        "dest AS airport_code",
        "false AS departs",
        "actual_arrival > scheduled_arrival AS late",
        "scheduled_arrival AS scheduled",
        "actual_arrival AS actual",
    )
    departures = legs.selectExpr(
        *common_columns,
        "origin AS airport_code",
        "true AS departs",
        "late_aircraft_minutes > 0 AS late",
        "scheduled_departure AS scheduled",
        "actual_departure AS actual",
    )
    return arrivals.unionByName(departures)


def _link_movements(movements: DataFrame, rules: list[_MatchRule]) -> DataFrame:
    """Return each departure (`node`) that one of the `rules` matches to an arrival (`parent`).

    Rules never match across segments, so they all share a single shuffle. Only segments too large
    for one task are sliced, once per rule.
    """

    def find_links(
        df: DataFrame, sequence_factory: Callable[..., Sequences]
    ) -> DataFrame:
        df = df.withColumn("link", F.lit(None))
        for rule in rules:
            df = _apply_match_rule(df, rule, sequence_factory)
        matched = df.where(~F.col("margin") & F.isnotnull("link"))
        return matched.selectExpr(
            "node", "hash(airline_code, period) AS region", "link.*"
        )

    segments = _assign_segments(movements, rules)
    hot_keys = materialize(
        segments.groupBy(*_SEGMENT_KEYS).count().where(F.col("count") > SLICE_ROWS)
    )
    small_segments = null_safe_join(
        segments, hot_keys, _SEGMENT_KEYS, "anti"
    ).repartition(tasks_for(movements), *_SEGMENT_KEYS)
    links = find_links(small_segments, partial(Sequences, has_hot_keys=False))
    if hot_keys.isEmpty():
        return links
    return links.unionByName(
        find_links(
            null_safe_join(segments, hot_keys, _SEGMENT_KEYS, "semi"), Sequences.of
        )
    )


def _assign_segments(movements: DataFrame, rules: list[_MatchRule]) -> DataFrame:
    """Split each high-volume station (one airline at one airport) into overlapping time segments (`stretch`).

    A movement's match depends on its candidates and on all movements in between, a time range bounded by the
    station's maximum delay. Each segment is padded with the movements within the combined range of all rules,
    flagged as `margin`, so its own movements match exactly as they would without segmentation.
    """
    scheduled = F.col("scheduled")
    overlap = F.col("reach")
    max_delay = F.max(F.abs(F.col("actual") - scheduled))
    required_overlap = sum(
        2 * max_delay + 3 * abs(rule.min_turn) + abs(rule.max_turn) for rule in rules
    )
    target_length = F.ceil(
        (F.max(scheduled) - F.min(scheduled) + 1) / F.count("*") * TASK_ROWS
    )
    hot_stations = (
        movements.groupBy(*_STATION_KEYS)
        .agg(
            F.count("*").alias("rows"),
            required_overlap.alias("reach"),
            target_length.alias("length"),
        )
        .where(F.col("rows") > TASK_ROWS)
        .select(
            *_STATION_KEYS, overlap, F.greatest("length", 4 * overlap).alias("length")
        )
    )

    def get_segment_id(minute: Column) -> Column:
        return F.coalesce(F.floor(minute / F.col("length")), F.lit(0))

    return (
        null_safe_join(movements, materialize(hot_stations), _STATION_KEYS, "left")
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    get_segment_id(scheduled - overlap),
                    get_segment_id(scheduled + overlap),
                )
            ),
        )
        .withColumn("margin", F.col("stretch") != get_segment_id(scheduled))
        .drop("reach", "length")
    )


def _apply_match_rule(
    movements: DataFrame, rule: _MatchRule, sequence_factory: Callable[..., Sequences]
) -> DataFrame:
    """Match each departure without a `link` to the latest ready, unmatched arrival, and drop that arrival.

    Aircraft on the ground are modelled as a LIFO stack whose height is a running sum over the movements.
    A departure pops the aircraft most recently pushed at the current height. Both steps use window
    functions, so no arrival is compared with more than one departure.
    """

    def is_valid_match(arrival: Column, departure: Column) -> Column:
        turn_minutes = departure["scheduled"] - arrival["scheduled"]
        is_candidate = F.col("takes_part") & ~arrival["departs"] & departure["departs"]
        return (
            is_candidate
            & (arrival["actual"] < departure["actual"])
            & turn_minutes.between(rule.min_turn, rule.max_turn)
        )

    partition_keys = (*_SEGMENT_KEYS, "takes_part", *rule.keys)
    sort_keys = ("minute", "departs", "node")
    match_columns = ["departs", "scheduled", "actual"]
    is_departure = F.col("departs")
    inbound = F.col("inbound")
    current = F.struct(*match_columns)
    is_eligible = F.when(is_departure, F.isnull("link") & rule.departures).otherwise(
        rule.arrivals
    )
    minute = F.expr(f"if(departs, {rule.needed}, {rule.ready})")
    with_height = (
        sequence_factory(
            movements.withColumns({"takes_part": is_eligible, "minute": minute}),
            partition_keys,
            sort_keys,
        )
        .with_total_before("height", F.when(is_departure, -1).otherwise(1))
        .rows.withColumn("height", F.col("height") + (~is_departure).cast("int"))
    )
    link = F.struct(
        inbound["node"].alias("parent"),
        (inbound["period"] != F.col("period")).alias("outside"),
        (F.col("scheduled") - inbound["scheduled"]).alias("turn_minutes"),
        (inbound["late"] & F.col("late")).alias("passes_delay"),
        F.lit(rule.basis).alias("link_basis"),
    )
    return (
        sequence_factory(with_height, (*partition_keys, "height"), sort_keys)
        .with_previous("inbound", [*match_columns, "node", "period", "late"])
        .with_next("outbound", match_columns)
        .rows.where(~is_valid_match(current, F.col("outbound")).eqNullSafe(True))
        .withColumn(
            "link",
            F.when(is_valid_match(inbound, current), link).otherwise(F.col("link")),
        )
        .select(*movements.columns)
    )


def _trace_rotations_and_delays(legs: DataFrame, links: DataFrame) -> DataFrame:
    """Trace rotations over all links, and trace delays over delay-propagating links back to a late arrival."""

    def trace_roots(prefix: str, edges: DataFrame) -> DataFrame:
        return trace_by_region(edges).selectExpr(
            "node", f"root AS {prefix}_root", f"steps AS {prefix}_steps"
        )

    late_arrivals = legs.where("actual_arrival > scheduled_arrival")
    sources = late_arrivals.selectExpr(
        "node AS delay_root", f"struct({', '.join(FLIGHT_KEY)}, cause) AS source"
    )
    is_untraced = F.isnull("source") | (F.col("source.cause") == "late_aircraft")
    source_cause = F.when(is_untraced, "untraced").otherwise(
        F.coalesce("source.cause", F.lit("unrecorded"))
    )
    return (
        legs.join(links, "node", "left")
        .join(trace_roots("rotation", links), "node", "left")
        .join(
            trace_roots("delay", links.where("passes_delay")).join(
                sources, "delay_root"
            ),
            "node",
            "left",
        )
        .select(
            *FLIGHT_KEY,
            *[
                F.timestamp_seconds(F.col(name) * 60).alias(name)
                for name in INSTANT_COLUMNS
            ],
            F.hex(F.coalesce("rotation_root", "node")).alias("rotation_id"),
            (F.coalesce("rotation_steps", F.lit(0)) + 1).cast("int").alias("leg_no"),
            "link_basis",
            F.col("turn_minutes").cast("int"),
            "late_aircraft_minutes",
            *[
                F.col("source")[name].alias(f"source_{name}")
                for name in FLIGHT_KEY
                if name != "airline_code"
            ],
            F.col("delay_steps").cast("int").alias("source_legs_back"),
            F.when(F.col("late_aircraft_minutes") > 0, source_cause).alias(
                "source_cause"
            ),
        )
    )
