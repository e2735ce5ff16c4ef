"""Tests for CSV ingestion into the bronze layer. The malformed lines are synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from skyledger.plans.tables import BRONZE, DELIVERED_FILES, MALFORMED_RECORDS
from skyledger.sources.deliveries import read_ordered_lines
from tests.builders import HEADER, make_record, write_delivery


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_file_splits_are_read_by_separate_tasks(spark, inbox):
    write_delivery(
        inbox / "large.csv", [make_record(fl_number=number) for number in range(1000)]
    )
    for number in range(30):
        write_delivery(inbox / f"small_{number}.csv", [make_record()])
    session, split_bytes = spark.newSession(), 16_000
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = read_ordered_lines(session, str(inbox))
    line_sizes = lines.selectExpr(
        "spark_partition_id() AS task", "octet_length(line_text) + 1 AS bytes"
    )
    bytes_per_task = [
        size for _, size in line_sizes.groupBy("task").sum("bytes").collect()
    ]
    assert sum(bytes_per_task) == sum(path.stat().st_size for path in inbox.iterdir())
    assert max(bytes_per_task) <= split_bytes + len(HEADER) and len(bytes_per_task) < 15
