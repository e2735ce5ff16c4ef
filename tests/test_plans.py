"""Test the query plan properties that keep full-scan jobs efficient on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from skyledger.plans.cleaning import clean_flights, rejected_records
from skyledger.plans.gold import raw_route_stats, route_stats
from skyledger.quality.profiles import measure_profile, missing_value_profile
from skyledger.quality.reconciliation import layer_reconciliation
from skyledger.reports.rankings import (
    worst_routes_by_cancellation,
    worst_routes_by_delay,
)
from skyledger.schema import REQUIRED_COLUMNS, ROUTE_GROUP_KEY
from skyledger.sources.dataset import read_table
from skyledger.sources.scratch import materialize
from tests.builders import make_flight, make_flights_df, make_record

# The JVM does not JIT-compile methods above this bytecode size, so they are interpreted for every row.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(autouse=True)
def final_plans(spark):
    """Disable adaptive query execution, which only finalizes a plan when the query runs."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def records(spark, awkward_dir) -> DataFrame:
    return read_table(spark, awkward_dir, "flights_raw")


@pytest.fixture(scope="module")
def stored_flights(spark) -> DataFrame:
    return materialize(make_flights_df(spark, [make_flight()]))


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def max_method_size(df: DataFrame) -> int:
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")))
    )


@pytest.mark.parametrize(
    "job",
    [
        rejected_records,
        raw_route_stats,
        missing_value_profile,
        layer_reconciliation,
        pytest.param(
            lambda records: route_stats(clean_flights(records)), id="route_stats"
        ),
        pytest.param(
            lambda records: measure_profile(clean_flights(records)),
            id="measure_profile",
        ),
    ],
)
def test_job_scans_once_without_python_udfs_and_fits_jit_limit(records, job):
    result = job(records)
    assert explain_plan(result).count("FileScan") == 1 and "Python" not in explain_plan(
        result
    )
    assert max_method_size(result) <= JIT_METHOD_SIZE_LIMIT


def test_required_column_filters_are_pushed_down(records):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)", explain_plan(clean_flights(records), "formatted")
    )
    assert all(f"IsNotNull({name})" in pushed_filters for name in REQUIRED_COLUMNS)


def test_ranking_prunes_unused_columns(stored_flights):
    plan = explain_plan(worst_routes_by_cancellation(stored_flights), "formatted")
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [*ROUTE_GROUP_KEY, "cancelled"]


def test_ranking_avoids_global_sort(stored_flights):
    plan = explain_plan(worst_routes_by_delay(route_stats(stored_flights)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
