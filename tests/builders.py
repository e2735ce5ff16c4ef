"""Test data builders. All airlines, airports and flights are fictional."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schema import (
    AIRPORT_SCHEMA,
    CHANGE_SCHEMA,
    FLIGHT_TYPES,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from skyledger.sources.dataset import TABLE_SCHEMAS, table_path

HEADER = ",".join(RAW_COLUMNS).upper()
FEED_START = datetime(2023, 9, 1, tzinfo=UTC)

_DEFAULT_FLIGHT = {
    "fl_date": date(2022, 3, 1),
    "airline": "Example Air",
    "airline_code": "EX",
    "fl_number": 1,
    "origin": "AAA",
    "origin_city": "Aton, AA",
    "dest": "BBB",
    "dest_city": "Beeton, BB",
    "crs_dep_time": 900,
    "dep_time": 900.0,
    "dep_delay": 0.0,
    "crs_arr_time": 1000,
    "arr_time": 1000.0,
    "arr_delay": 0.0,
    "distance": 300.0,
    "crs_elapsed_time": 60.0,
    "elapsed_time": 60.0,
    "air_time": 45.0,
    "cancelled": 0.0,
    "diverted": 0.0,
}
_ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
}


def make_flight(**overrides: object) -> dict:
    """Build a typed flight record by applying `overrides` to a default on-time flight."""
    return {**dict.fromkeys(FLIGHT_TYPES), **_DEFAULT_FLIGHT, **overrides}


def make_delayed_flights(
    *delay_minutes: float | None, **overrides: object
) -> list[dict]:
    """Build one typed flight record per arrival delay."""
    return [make_flight(arr_delay=delay, **overrides) for delay in delay_minutes]


def make_record(**overrides: object) -> dict:
    """Build a bronze record of string values with the same defaults as `make_flight`."""
    values = {**dict.fromkeys(RAW_COLUMNS), **_DEFAULT_FLIGHT, **overrides}
    return {
        name: None if value is None else str(value) for name, value in values.items()
    }


def make_change(
    change_id: int,
    hour: float,
    withdrawn: bool = False,
    lag_hours: float = 0,
    **overrides: object
) -> dict:
    """Build a change event for a bronze record, issued `hour` hours after `FEED_START`."""
    issued_at = FEED_START + timedelta(hours=hour)
    envelope = {
        "change_id": change_id,
        "issued_at": issued_at,
        "received_at": issued_at + timedelta(hours=lag_hours),
    }
    return {**envelope, "withdrawn": withdrawn, **make_record(**overrides)}


def make_flights_df(spark: SparkSession, flights: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of typed flight records."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in FLIGHT_TYPES.items()]
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(flights), schema))


def make_records_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of bronze records."""
    return spark.createDataFrame(_to_arrow_table(records, RAW_SCHEMA))


def make_changes_df(spark: SparkSession, changes: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of change events."""
    return spark.createDataFrame(_to_arrow_table(changes, CHANGE_SCHEMA))


def make_airports_df(spark: SparkSession, **utc_offsets: int) -> DataFrame:
    """Create an airports DataFrame with the given UTC offsets in minutes."""
    airports = [
        {"airport_code": code, "utc_offset_min": offset}
        for code, offset in utc_offsets.items()
    ]
    return spark.createDataFrame(_to_arrow_table(airports, AIRPORT_SCHEMA))


def csv_line(values: Iterable[str | None], quote_all: bool = False) -> str:
    """Format `values` as a CSV line without a line terminator."""
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def write_lines(path: Path, lines: Sequence[str], line_terminator: str = "\n") -> None:
    """Write a text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_terminator for line in lines).encode())


def write_delivery(path: Path, records: Iterable[Mapping]) -> None:
    """Write `records` to a well-formed CSV file."""
    write_lines(path, [HEADER, *(csv_line(row.values()) for row in records)])


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Write a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a dataset to `data_dir`. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(table_path(data_dir, name)), tables.get(name, []), schema)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
