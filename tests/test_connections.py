"""Tests for timetables and connections against small, hand-computed examples."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from skyledger.network.connections import (
    cancelled_flight_next_departure,
    missed_connections,
    through_flight_knock_on,
)
from skyledger.network.timetable import INSTANT_COLUMNS, flight_utc_times
from tests.builders import make_airports_df, make_flight, make_flights_df
from tests.comparison import assert_rows_equal


def test_utc_timestamps_derive_from_local_time_offset_and_rounded_durations(spark):
    invalid_flights = [make_flight(crs_dep_time=960), make_flight(origin="UNLISTED")]
    flights = [
        make_flight(crs_dep_time=2400, dep_delay=-0.5, arr_delay=2880.5),
        *invalid_flights,
    ]
    utc_times = flight_utc_times(
        make_flights_df(spark, flights), make_airports_df(spark, AAA=-300)
    )
    midnight = datetime(2022, 3, 1, tzinfo=UTC).timestamp()
    minutes = utc_times.select(
        *((F.unix_seconds(column) - midnight) / 60 for column in INSTANT_COLUMNS)
    )
    assert_rows_equal(minutes, [(1740, 1800, 1739, 4681), (None,) * 4, (None,) * 4])


def make_through_flight(
    flight_number: int,
    stopover: str,
    inbound_delay: float | None,
    outbound_delay: float,
) -> list[dict]:
    outbound_leg = make_flight(
        fl_number=flight_number,
        origin=stopover,
        dest="END",
        crs_dep_time=1200,
        dep_delay=outbound_delay,
    )
    return [
        make_flight(fl_number=flight_number, dest=stopover, arr_delay=inbound_delay),
        outbound_leg,
    ]


def test_slope_is_numerically_stable_and_null_only_for_constant_delays(spark):
    flights = [
        *(
            leg
            for number in (1, 2, 3)
            for leg in make_through_flight(number, "HUGE", 999_999_996 + number, number)
        ),
        *make_through_flight(4, "EQUAL", 15, 15),
        *make_through_flight(5, "EQUAL", 15, 14),
        make_flight(fl_number=5, dest="EQUAL", arr_delay=2),
        *make_through_flight(6, "EQUAL", None, 99),
        make_flight(fl_number=6, dest="EQUAL", crs_dep_time=800, arr_delay=99),
    ]
    assert_rows_equal(
        through_flight_knock_on(make_flights_df(spark, flights)).drop("airline_code"),
        [("HUGE", 3, 3, 0, 999_999_998, 2, 1), ("EQUAL", 2, 2, 1, 15, 14.5, None)],
    )


def test_next_departure_is_strictly_later_and_within_48_hours(spark):
    two_days_later = date(2022, 3, 3)
    flights = [
        *(make_flight(cancelled=1, crs_dep_time=dep_time) for dep_time in (900, 859)),
        make_flight(cancelled=None, crs_dep_time=1000),
        make_flight(fl_date=two_days_later, airline_code="AA", fl_number=5),
        make_flight(fl_date=two_days_later, airline_code=None, fl_number=7),
        make_flight(fl_date=two_days_later, cancelled=1),
    ]
    result = cancelled_flight_next_departure(make_flights_df(spark, flights))
    assert_rows_equal(
        result.select(
            F.day("fl_date"), "crs_dep_time", "next_fl_number", "wait_minutes"
        ),
        [(1, 900, 7, 2880), (1, 859, None, None), (3, 900, None, None)],
    )


def test_connection_window_is_inclusive_and_layovers_under_30_minutes_are_missed(spark):
    departures = [
        (1044, {}),
        (1045, {}),
        (1046, {}),
        (1045, {"dep_delay": None}),
        (1300, {"cancelled": 1}),
        (1301, {}),
    ]
    flights = [
        make_flight(origin="BBB", dest="CCC", crs_dep_time=dep_time, **overrides)
        for dep_time, overrides in departures
    ]
    flights += [make_flight(arr_delay=16), make_flight(airline_code="WY")]
    result = missed_connections(
        make_flights_df(spark, flights), make_airports_df(spark, AAA=0, BBB=0)
    )
    assert_rows_equal(result, [("EX", "BBB", 4, 1, 1)])
