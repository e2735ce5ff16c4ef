"""Test aircraft rotation inference and the tracing of propagated delays."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.definitions import load_sql_definitions
from skyledger.network import queries
from skyledger.network.rotations import aircraft_rotation_inference
from skyledger.network.timetable import INSTANT_COLUMNS
from tests.builders import (
    make_airports_df,
    make_flight,
    make_flights_df,
    collect_sorted_rows,
)
from tests.comparison import group_by_key, run_sql


def make_leg(
    number: int | None, route: str, dep_time: int, delay: float = 0.0, **fields: object
) -> dict:
    origin, dest = route
    times = {
        "crs_dep_time": dep_time,
        "dep_delay": float(delay),
        "arr_delay": float(delay),
    }
    return make_flight(fl_number=number, origin=origin, dest=dest, **times, **fields)


def infer_rotations(spark, legs: list[dict]):
    return aircraft_rotation_inference(
        make_flights_df(spark, legs), make_airports_df(spark, A=0, B=60, C=0, D=0)
    )


def test_propagated_delay_is_traced_across_flight_numbers_and_time_zones(spark):
    result = infer_rotations(
        spark,
        [
            make_leg(1, "DA", 600),
            make_leg(1, "AB", 800, 90, delay_due_weather=90.0),
            make_leg(1, "BC", 1100, 60, delay_due_late_aircraft=60.0),
            make_leg(2, "CD", 1200, 30, delay_due_late_aircraft=30.0),
            make_leg(9, "AC", 2200, 40, delay_due_late_aircraft=40.0),
        ],
    )
    columns = [
        "fl_number",
        "leg_no",
        "link_basis",
        "turn_minutes",
        "source_origin",
        "source_legs_back",
        "source_cause",
    ]
    assert collect_sorted_rows(result, *columns) == [
        (1, 1, None, None, None, None, None),
        (1, 2, "flight_number", 60, None, None, None),
        (1, 3, "flight_number", 60, "A", 1, "weather"),
        (2, 4, "turnaround", 60, "A", 2, "weather"),
        (9, 1, None, None, None, None, "untraced"),
    ]
    assert sorted(
        count for _, count in result.groupBy("rotation_id").count().collect()
    ) == [1, 4]


def test_inbound_aircraft_is_matched_once_and_only_after_arrival(spark):
    result = infer_rotations(
        spark,
        [
            make_leg(1, "AC", 800),
            make_leg(2, "AC", 810, cancelled=1.0),
            make_leg(3, "AC", 820, diverted=1.0),
            make_leg(4, "AC", 830, airline_code="WY"),
            make_leg(5, "AC", 840, 300),
            make_leg(None, "CD", 1100),
            make_leg(7, "CD", 1110),
        ],
    )
    assert collect_sorted_rows(
        result.where("origin = 'C'"), "fl_number", "turn_minutes"
    ) == [(None, 120), (7, None)]


def test_flight_number_match_excludes_airborne_aircraft(spark):
    result = infer_rotations(
        spark,
        [make_leg(1, "AC", 800, 200), make_leg(1, "CD", 1000), make_leg(2, "DC", 830)],
    )
    assert collect_sorted_rows(
        result.where("origin = 'C'"), "link_basis", "turn_minutes"
    ) == [("turnaround", 30)]


def test_ineligible_arrival_does_not_block_valid_match(spark):
    short_turnaround_leg = make_leg(2, "AC", 930, -20)
    late_aircraft_leg = make_leg(6, "DA", 1100, 30, delay_due_late_aircraft=30.0)
    legs = [
        make_leg(1, "AC", 800),
        short_turnaround_leg,
        make_leg(3, "CA", 1045),
        make_leg(4, "AD", 800, 50),
        make_leg(5, "AD", 900),
        late_aircraft_leg,
    ]
    result = infer_rotations(spark, legs).where("link_basis = 'turnaround'")
    assert collect_sorted_rows(result, "fl_number", "turn_minutes") == [
        (3, 105),
        (6, 120),
    ]


def test_inferred_rotations_are_feasible(spark, data_dir):
    epoch_columns = {name: F.unix_seconds(name) for name in INSTANT_COLUMNS}
    result = (
        queries.aircraft_rotation_inference(spark, data_dir)
        .withColumns(epoch_columns)
        .collect()
    )
    operated_flights_sql = f"""SELECT 1 FROM ({load_sql_definitions()["timed_flights"]})
        WHERE scheduled_departure IS NOT NULL AND crs_elapsed_time >= 1
          AND airline_code IS NOT NULL AND cancelled IS DISTINCT FROM 1"""
    assert len(result) == run_sql(operated_flights_sql, data_dir).num_rows
    for rotation in group_by_key(result, lambda row: row.rotation_id).values():
        legs = sorted(rotation, key=lambda row: row.leg_no)
        assert [row.leg_no for row in legs] == list(range(1, len(legs) + 1))
        for inbound, outbound in zip(legs, legs[1:]):
            assert (inbound.airline_code, inbound.dest) == (
                outbound.airline_code,
                outbound.origin,
            )
            assert (
                0 <= outbound.turn_minutes <= 240
                and inbound.actual_arrival < outbound.actual_departure
            )
            if outbound.source_legs_back:
                assert (
                    legs[outbound.leg_no - 1 - outbound.source_legs_back].origin
                    == outbound.source_origin
                )


@pytest.mark.parametrize("limit", ["TASK_ROWS", "SLICE_ROWS"])
def test_splitting_skewed_airport_partitions_preserves_rotations(
    spark, monkeypatch, limit
):
    rng = random.Random(3)
    legs = [
        make_leg(
            rng.randrange(12),
            rng.choice(["AC", "CA"]),
            100 * rng.randrange(24) + rng.randrange(60),
            rng.randrange(-10, 50),
            fl_date=make_flight()["fl_date"].replace(day=rng.randint(1, 31)),
            delay_due_late_aircraft=rng.choice([None, 20.0]),
        )
        for _ in range(1500)
    ]
    expected = collect_sorted_rows(infer_rotations(spark, legs))
    monkeypatch.setattr(f"skyledger.network.rotations.{limit}", 50)
    assert collect_sorted_rows(infer_rotations(spark, legs)) == expected
