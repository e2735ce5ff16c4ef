"""Helpers for comparing Spark results with reference SQL or hand-computed expected rows."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from functools import cache
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.definitions import load_sql_definitions
from skyledger.sources.dataset import TABLE_SCHEMAS, table_path


@cache
def database_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with one view per dataset table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` against the dataset in DuckDB."""
    return pa.table(database_over(data_dir).sql(sql))


@cache
def rows_defined_by(name: str, data_dir: str) -> list[SimpleNamespace]:
    """Run the named SQL definition and return its rows as input for a brute-force calculation."""
    return [
        SimpleNamespace(**row)
        for row in run_sql(load_sql_definitions()[name], data_dir).to_pylist()
    ]


def group_by_key(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    """Group `rows` by `key(row)`."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and rounding floats to nine decimal places."""

    def round_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual = round_rows(actual_df.collect())
    assert actual == round_rows(expected), f"got {list(actual.elements())}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and float rounding error."""
    actual = _normalize_table(actual_df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                actual_value, expected_value
            ), f"{name}: {actual_value!r} instead of {expected_value!r} in {expected.slice(i, 1).to_pylist()}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to int64 and sort by all columns, non-float columns first."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, names=table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
