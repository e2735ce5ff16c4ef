"""Tests for classifying synthetic route anomalies as data errors, one-off events or lasting patterns."""

from datetime import date, timedelta

import numpy as np
import pytest

from skyledger.quality import queries
from skyledger.quality.triage import route_anomaly_triage
from tests.builders import make_flight, make_flights_df

START_DATE = date(2022, 1, 1)


def make_route_flight(dest: str, day_offset: int, delay: float) -> dict:
    return make_flight(
        dest=dest,
        dest_city=None,
        fl_date=START_DATE + timedelta(day_offset),
        dep_delay=delay,
        arr_delay=delay,
    )


def make_monthly_flights(dest: str, delay: float) -> list[dict]:
    return [make_route_flight(dest, 30 * month, delay) for month in range(12)]


def test_classifies_each_anomaly_type(spark):
    flights = [
        *(
            row
            for route_index in range(30)
            for row in make_monthly_flights(
                f"ordinary {route_index}", float(route_index % 10)
            )
        ),
        *make_monthly_flights("typo", 5.0),
        make_route_flight("typo", 7, 0.0) | {"arr_delay": 3000.0},
        *make_monthly_flights("storm", 5.0),
        *(
            make_route_flight("storm", day_offset, 400.0)
            for day_offset in (100, 101, 102)
        ),
        *make_monthly_flights("always late", 70.0),
        *make_monthly_flights("always early", -40.0),
        *make_monthly_flights("too small", 500.0)[:9],
    ]
    anomalies_by_dest = {
        row.dest: row
        for row in route_anomaly_triage(make_flights_df(spark, flights)).collect()
    }
    assert {dest: row.finding for dest, row in anomalies_by_dest.items()} == {
        "typo": "data_error",
        "storm": "one_off_event",
        "always late": "lasting_pattern",
        "always early": "lasting_pattern",
    }
    storm = anomalies_by_dest["storm"]
    assert (storm.event_first_day, storm.event_last_day) == (
        START_DATE + timedelta(100),
        START_DATE + timedelta(102),
    )
    assert (
        storm.remaining_avg_delay,
        storm.extreme_months,
        anomalies_by_dest["typo"].suspect_flights,
    ) == (5.0, 1, 1)
