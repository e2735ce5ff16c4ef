"""Read delivered CSV files with per-file header validation.

Spark's CSV source can only ignore headers or fail the whole job on a mismatch. This module lists the files
and has the executors fetch just the first line of each. Accepted files are then scanned once as text and
parsed without a shuffle or join, while rejected files are not read any further. Large files are split
across tasks, and the same code handles both a directory and a streaming micro-batch.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import csv_text
from skyledger.functions.csv_text import MALFORMED_COLUMN
from skyledger.schema import RAW_COLUMNS, REQUIRED_COLUMNS
from skyledger.sources.folders import resolve_hadoop_path

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_MAX_PARTITIONS = "spark.sql.files.maxPartitionNum"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class DeliveredFile:
    """Metadata of a listed file. Spark skips `hidden` files, such as uploads in progress."""

    uri: str
    size: int
    hidden: bool = False

    @property
    def name(self) -> str:
        """The base name of the file."""
        return _uri_to_path(self.uri).rpartition("/")[2]


@dataclass(frozen=True)
class Delivery:
    """Per-file validation results and the records parsed from the accepted files.

    `files` holds each file's `header`, its differences from the expected header and, if the file is not
    `accepted`, the reason in `refusal`: `hidden`, `empty` or `header`. `records` holds `file_name`, the raw
    string columns and `MALFORMED_COLUMN`, which contains the source line if its field count is wrong.
    """

    files: DataFrame
    records: DataFrame


def list_files(spark: SparkSession, folder: str) -> list[DeliveredFile]:
    """Recursively list the files in `folder` (a path or glob), including empty and hidden files."""
    file_system, pattern = resolve_hadoop_path(spark, folder)

    def walk(status: Any, hidden: bool) -> Iterator[DeliveredFile]:
        path = status.getPath()
        if status.isDirectory():
            for child in file_system.listStatus(path):
                yield from walk(child, hidden or _is_hidden(child.getPath().getName()))
        else:
            yield DeliveredFile(path.toUri().toString(), status.getLen(), hidden)

    matches = file_system.globStatus(pattern)
    if not matches:
        raise FileNotFoundError(f"nothing matches {folder}")
    return [
        file
        for root in matches
        for file in walk(root, root.isFile() and _is_hidden(root.getPath().getName()))
    ]


def read_delivery(
    spark: SparkSession, files: Sequence[DeliveredFile], by_name: bool = False
) -> Delivery:
    """Validate the headers of `files` and parse the accepted files.

    By default, a header must match the expected one. With `by_name`, columns are resolved by name, and the
    header only needs to contain the required columns and no duplicate raw columns.
    """
    reader = _LineReader(spark)
    validation = _validate_headers(
        spark, files, reader.first_lines(_filter_readable(files)), by_name
    )
    by_layout = defaultdict(list)
    for uri, size, names in (
        validation.where("accepted")
        .select("file_path", "file_bytes", "header_names")
        .collect()
    ):
        fields = (
            name if name in RAW_COLUMNS else f"unknown_{index}"
            for index, name in enumerate(names)
        )
        by_layout[tuple(fields)].append(DeliveredFile(uri, size))
    dfs = [
        _parse_records(reader.lines(group), fields)
        for fields, group in (by_layout or {RAW_COLUMNS: []}).items()
    ]
    return Delivery(validation.coalesce(1), reduce(DataFrame.union, dfs))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records in `folder` for inspection without ingesting them, resolving columns by name."""
    return read_delivery(spark, list_files(spark, folder), by_name=True).records


def read_ordered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the files in `folder`, with `file_name` and a `line_no` sort key."""
    lines = _LineReader(spark).lines(_filter_readable(list_files(spark, folder)))
    return lines.select(
        _file_name(), F.struct("split_start", "row").alias("line_no"), "line_text"
    )


class _LineReader:
    """Reads text files with one file split per partition, so that each line's position can be derived.

    Spark takes the split size from the session that defines a scan. The reader therefore defines its scans
    in a separate session that copies the caller's other settings, then rebinds them to the caller's session.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._session = spark.newSession()
        for key, value in spark.conf.getAll.items() - self._session.conf.getAll.items():
            self._session.conf.set(key, value)
        self._session.conf.unset(_MAX_PARTITIONS)

    def lines(self, files: Sequence[DeliveredFile]) -> DataFrame:
        """Read lines as `file_path`, `split_start` (byte offset), `row` (index in the split) and `line_text`.

        Small files are coalesced after their lines are numbered. `coalesce` counts partitions, not bytes, so it is
        applied per group of similarly sized files. Otherwise, all splits of a large file would end up in one task.
        """
        utils = self._spark._jvm.org.apache.spark.network.util.JavaUtils
        max_bytes, open_cost = (
            utils.byteStringAsBytes(self._spark.conf.get(k))
            for k in (_SPLIT_BYTES, _OPEN_COST)
        )
        total_bytes = sum(file.size for file in files)
        parallelism = self._spark.sparkContext.defaultParallelism
        split_bytes = max(min(max_bytes, max(open_cost, total_bytes // parallelism)), 1)
        size_buckets = defaultdict(list)
        for file in files:
            size_buckets[_files_per_task(file.size, split_bytes)].append(file)
        scans = []
        for files_per_task, bucket in (size_buckets or {1: []}).items():
            scan = self._scan(bucket, split_bytes)
            scans.append(
                scan.coalesce(math.ceil(len(bucket) / files_per_task))
                if files_per_task > 1
                else scan
            )
        return reduce(DataFrame.union, scans)

    def first_lines(self, files: Sequence[DeliveredFile]) -> dict[str, str]:
        """Return the first line of each non-empty file, keyed by path.

        Each file is one partition. A limit stops every task after one line, and an observation below the
        limit collects those lines. Files that yield no line are retried until a pass finds no new lines, so
        a file is never misclassified as empty because of the query plan that Spark chose.
        """
        headers = {}
        while pending := [
            file for file in files if _uri_to_path(file.uri) not in headers
        ]:
            observation, first_line = Observation(), F.when(
                F.col("row") == 0, F.array("file_path", "line_text")
            )
            lines = self._scan(pending, max(file.size for file in pending))
            # Add a dummy row: if the input were empty, Spark would drop the observation from the plan.
            lines = lines.unionByName(
                self._spark.range(1, numPartitions=1).select(), allowMissingColumns=True
            )
            lines.observe(observation, F.collect_set(first_line).alias("lines")).limit(
                1
            ).write.format("noop").mode("append").save()
            if not observation.get["lines"]:
                break
            headers |= {
                _uri_to_path(uri): line for uri, line in observation.get["lines"]
            }
        return headers

    def _scan(self, files: Sequence[DeliveredFile], split_bytes: int) -> DataFrame:
        empty_df = self._spark.sql(
            "SELECT '' AS file_path, 0L AS split_start, 0L AS row, '' AS line_text LIMIT 0"
        )
        if not files:
            return empty_df
        for key in (_SPLIT_BYTES, _OPEN_COST):
            self._session.conf.set(key, split_bytes)
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri)) for file in files
        ]
        lines = self._session.read.option("lineSep", "\n").text(escaped_paths)
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        return empty_df.union(
            lines.select(
                "_metadata.file_path", "_metadata.file_block_start", row_index, "value"
            )
        )


def _validate_headers(
    spark: SparkSession,
    files: Sequence[DeliveredFile],
    headers: dict[str, str],
    by_name: bool,
) -> DataFrame:
    listing = {
        "file_name": pa.array([file.name for file in files], pa.string()),
        "file_path": pa.array([file.uri for file in files], pa.string()),
        "file_bytes": pa.array([file.size for file in files], pa.int64()),
        "hidden": pa.array([file.hidden for file in files], pa.bool_()),
        "line": pa.array(
            [headers.get(_uri_to_path(file.uri)) for file in files], pa.string()
        ),
    }
    header = csv_text.strip_carriage_return(F.col("line"))
    names = csv_text.parse_header(header)
    expected_names = F.split(F.lit(",".join(RAW_COLUMNS)), ",")
    known_names = F.filter(names, lambda name: F.array_contains(expected_names, name))
    is_valid_by_name = (
        F.size(known_names) == F.size(F.array_distinct(known_names))
    ) & (F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), names)) == 0)
    is_valid = is_valid_by_name if by_name else csv_text.is_expected_header(header)
    rejection_reason = (
        F.when(F.col("hidden"), "hidden")
        .when(header.isNull(), "empty")
        .when(~is_valid, "header")
    )
    return spark.createDataFrame(pa.table(listing)).select(
        "file_name",
        rejection_reason.isNull().alias("accepted"),
        rejection_reason.alias("refusal"),
        F.array_except(names, expected_names).alias("unknown_columns"),
        F.array_except(expected_names, names).alias("missing_columns"),
        "file_path",
        "file_bytes",
        header.alias("header"),
        names.alias("header_names"),
    )


def _parse_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse non-blank lines as `fields`, skipping each file's first line. Repeated headers are kept as records."""
    line = F.col("line")
    column_exprs = [
        name if name in fields else f"cast(NULL AS string) AS {name}"
        for name in RAW_COLUMNS
    ]
    return (
        lines.where((F.col("split_start") > 0) | (F.col("row") > 0))
        .select(
            _file_name(),
            csv_text.strip_carriage_return(F.col("line_text")).alias("line"),
        )
        .where(~csv_text.is_blank(line))
        .select("*", csv_text.parse_fields(line, fields))
        .selectExpr(
            "file_name",
            *column_exprs,
            f"if({MALFORMED_COLUMN} IS NULL, NULL, line) AS {MALFORMED_COLUMN}",
        )
    )


def _files_per_task(file_bytes: int, split_bytes: int) -> int:
    """Return how many files of this size fit in a split, rounded down to a power of four to limit the scan count."""
    return 4 ** int(math.log2(max(split_bytes // file_bytes, 1)) // 2)


def _filter_readable(files: Sequence[DeliveredFile]) -> list[DeliveredFile]:
    return [file for file in files if file.size and not file.hidden]


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or name.startswith("_")
        and "=" not in name
    )


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _file_name() -> Column:
    """Extract the decoded base name from `file_path`, which Spark reports as a URI."""
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded_name).alias("file_name")
