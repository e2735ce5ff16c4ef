"""Tests for streaming jobs across restarts. Each `deliver` call restarts the job from its checkpoint."""

import itertools
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans import tables
from skyledger.schema import CHANGE_SCHEMA, RAW_SCHEMA
from skyledger.streaming import feed, layers
from skyledger.streaming.runtime import watch_changes, watch_csv_files, watch_records
from tests.builders import (
    FEED_START,
    HEADER,
    make_change,
    make_record,
    collect_sorted_rows,
    write_delivery,
    write_lines,
    write_parquet,
)
from tests.faults import INJECTED_FAULT_MESSAGE, fail_writes


@pytest.fixture
def deliver(spark, warehouse, tmp_path) -> Callable:
    file_counter = itertools.count()

    def write_and_run(rows: list[dict], job: Callable) -> StreamingQuery:
        schema, read_stream = (
            (CHANGE_SCHEMA, watch_changes)
            if "change_id" in rows[0]
            else (RAW_SCHEMA, watch_records)
        )
        write_parquet(
            tmp_path / "inbox" / f"{next(file_counter)}.parquet", rows, schema
        )
        query = job(warehouse, read_stream(spark, str(tmp_path / "inbox")))
        query.awaitTermination()
        return query

    return write_and_run


def list_table_files(warehouse, table: str, partition: str = "") -> set[str]:
    return {path for path in warehouse.read(table).inputFiles() if partition in path}


def feed_hour(column: str):
    return (F.unix_seconds(column) - FEED_START.timestamp()) / 3600


def test_bronze_ingests_each_file_once(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"

    def ingest_and_list_files() -> list[tuple]:
        layers.stream_bronze(
            warehouse, watch_csv_files(spark, str(input_dir))
        ).awaitTermination()
        return collect_sorted_rows(warehouse.read(tables.BRONZE), "file_name")

    write_delivery(input_dir / "a.csv", [make_record()])
    write_lines(input_dir / "refused.csv", ["other,columns", "1,2"])
    assert ingest_and_list_files() == [("a.csv",)]
    write_delivery(input_dir / "a_again.csv", [make_record()])
    write_lines(input_dir / "b.csv", [HEADER, "short"])
    assert (
        ingest_and_list_files()
        == ingest_and_list_files()
        == [("a.csv",), ("a_again.csv",), ("b.csv",)]
    )
    assert collect_sorted_rows(
        warehouse.read(tables.DELIVERED_FILES).where("NOT accepted"), "file_name"
    ) == [("refused.csv",)]
    assert collect_sorted_rows(warehouse.read(tables.MALFORMED_RECORDS)) == [
        ("b.csv", "short", 1)
    ]


def test_micro_batch_reads_only_affected_months_and_is_stateless(warehouse, deliver):
    deliver([make_record(), make_record(fl_date="2022-05-01")], layers.stream_gold)
    initial_files = list_table_files(warehouse, tables.SILVER)
    for path in list_table_files(warehouse, tables.SILVER, "2022-05-01"):
        Path(path.removeprefix("file://")).write_text("damage made up for the test")
    query = deliver([make_record(), make_record(fl_number=2)], layers.stream_gold)
    assert len(
        list_table_files(warehouse, tables.SILVER) - initial_files
    ) == 1 and initial_files < list_table_files(warehouse, tables.SILVER)
    assert collect_sorted_rows(
        warehouse.read(tables.ROUTE_TOTALS), "total_flights"
    ) == [(3,)]
    assert (
        not query.lastProgress.stateOperators
        and "Arrow" not in query._jsq.explainInternal(False)
    )


def test_silver_deduplicates_across_restarts(warehouse, deliver):
    job = layers.stream_silver
    deliver(
        [
            make_record(),
            make_record(),
            make_record(fl_number=None),
            make_record(dest=None),
        ],
        job,
    )
    deliver(
        [
            make_record(arr_delay="-0"),
            make_record(fl_number="NaN"),
            make_record(dest=None),
            make_record(fl_date="1999-01-01"),
        ],
        job,
    )
    assert collect_sorted_rows(
        warehouse.read(tables.SILVER), "fl_date", "fl_number"
    ) == [
        (date(1999, 1, 1), 1),
        (date(2022, 3, 1), None),
        (date(2022, 3, 1), 1),
    ]
    assert warehouse.read(tables.REJECTED_ROWS).count() == 2


def test_gold_includes_earlier_flights_once_route_reaches_threshold(warehouse, deliver):
    deliver(
        [make_record(fl_number=number, arr_delay=1) for number in range(9)],
        layers.stream_gold,
    )
    assert warehouse.read(tables.GOLD).isEmpty()
    deliver(
        [
            make_record(fl_number=0, arr_delay=1),
            make_record(fl_number=9, arr_delay=1.05),
        ],
        layers.stream_gold,
    )
    assert collect_sorted_rows(
        warehouse.read(tables.GOLD), "total_flights", "avg_arr_delay_min"
    ) == [(10, 1.01)]


def test_updates_and_deletes_are_applied_after_crash(warehouse, deliver, monkeypatch):
    job = feed.stream_airline_days
    deliver(
        [
            make_change(1, hour=2, arr_delay=60),
            make_change(2, hour=2, fl_date="2022-04-01", airline_code=None),
        ],
        job,
    )
    assert collect_sorted_rows(
        warehouse.read(tables.AIRLINE_DAYS), "airline_code", "late_flights"
    ) == [(None, 0), ("EX", 1)]

    fail_writes(monkeypatch, warehouse, tables.AIRLINE_DAYS)
    withdrawal = make_change(
        4, hour=3, withdrawn=True, fl_date="2022-04-01", airline_code=None
    )
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        deliver([make_change(3, hour=3, arr_delay=5), withdrawal], job)
    deliver(
        [
            make_change(5, hour=1, arr_delay=99),
            make_change(6, hour=1, fl_date="2022-04-01", airline_code=None),
        ],
        job,
    )
    assert collect_sorted_rows(
        warehouse.read(tables.AIRLINE_DAYS), "airline_code", "flights", "avg_arr_delay"
    ) == [("EX", 1, 5.0)]


def test_late_event_updates_all_three_sliding_windows(warehouse, deliver):
    deliver(
        [make_change(1, hour=6, dep_delay=10), make_change(2, hour=2000)],
        feed.stream_airport_windows,
    )
    deliver(
        [make_change(1, hour=6, dep_delay=10), make_change(3, hour=5.9, dep_delay=30)],
        feed.stream_airport_windows,
    )
    windows_df = warehouse.read(tables.AIRPORT_DELAY_WINDOWS).withColumn(
        "hour", feed_hour("window_start")
    )
    assert collect_sorted_rows(
        windows_df.where("hour < 99"), "hour", "avg_dep_delay"
    ) == [(0, 30), (2, 20), (4, 20), (6, 10)]


def test_late_event_merges_two_cancellation_bursts(warehouse, deliver):
    def collect_bursts() -> list[tuple]:
        bursts_df = warehouse.read(tables.CANCELLATION_BURSTS).withColumn(
            "hour", feed_hour("first_issued")
        )
        return collect_sorted_rows(bursts_df, "hour", "reports", "origins")

    deliver(
        [make_change(1, hour=1, cancelled=1), make_change(2, hour=5, cancelled=1)],
        feed.stream_cancellation_bursts,
    )
    assert collect_bursts() == [(1, 1, 1), (5, 1, 1)]
    event_within_gap = make_change(3, hour=3, cancelled=1, origin="CCC")
    event_beyond_gap = make_change(4, hour=7.001, cancelled=1)
    deliver([event_within_gap, event_beyond_gap], feed.stream_cancellation_bursts)
    assert collect_bursts() == [(1, 3, 2), (pytest.approx(7.001, abs=1e-3), 1, 1)]


def test_cancellation_burst_extends_across_month_boundary(warehouse, deliver):
    def make_cancellation(change_id: int, hour: float, **fields: object) -> dict:
        return make_change(change_id, hour, cancelled=1, airline_code=None, **fields)

    deliver(
        [
            make_cancellation(1, 720.5),
            make_cancellation(2, 722, cancellation_code="B"),
            make_cancellation(3, 730),
        ],
        feed.stream_cancellation_bursts,
    )
    deliver(
        [make_cancellation(4, 718.5, origin="CCC"), make_cancellation(1, 720.5)],
        feed.stream_cancellation_bursts,
    )
    bursts_df = warehouse.read(tables.CANCELLATION_BURSTS).withColumn(
        "hour", feed_hour("first_issued")
    )
    assert collect_sorted_rows(
        bursts_df, "hour", "reports", "origins", "weather_reports"
    ) == [(718.5, 3, 2, 1), (730, 1, 1, 0)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feed.stream_airline_days, tables.REPORTED_FLIGHTS),
        (feed.stream_cancellation_bursts, tables.CANCELLATION_REPORTS),
    ],
)
def test_unaffected_daily_partitions_are_not_read_or_rewritten(
    warehouse, deliver, job, table
):
    deliver(
        [
            make_change(day, hour=24 * day - 12, cancelled=1, fl_date=f"2023-09-0{day}")
            for day in (1, 2)
        ],
        job,
    )
    [first_day_file] = list_table_files(warehouse, table, "2023-09-01")
    Path(first_day_file.removeprefix("file://")).write_text(
        "damage made up for the test"
    )
    query = deliver([make_change(3, hour=37, cancelled=1, fl_date="2023-09-02")], job)
    assert (
        list_table_files(warehouse, table, "2023-09-01") == {first_day_file}
        and not query.lastProgress.stateOperators
    )


def test_feed_health_counts_duplicate_change_once(warehouse, deliver):
    late_change = make_change(1, hour=0, lag_hours=47.5, arr_delay="NaN", dest=None)
    deliver(
        [late_change, make_change(2, hour=48, withdrawn=True, lag_hours=-1)],
        feed.stream_feed_health,
    )
    deliver([late_change], feed.stream_feed_health)
    assert collect_sorted_rows(warehouse.read(tables.FEED_HEALTH)) == [
        (date(2023, 9, 2), "EX", 3, 2, 1, 1, 1, 1, 47.5 * 3600)
    ]
