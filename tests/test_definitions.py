"""Tests that each query with a SQL definition returns the same result as that SQL."""

import pytest

from skyledger.definitions import load_sql_definitions
from skyledger.network import queries as network
from skyledger.plans import queries as plans
from skyledger.quality import queries as quality
from skyledger.reports import queries as reports
from tests.comparison import assert_matches_sql

DEFINITIONS = load_sql_definitions()
QUERIES = {
    name: query
    for module in (plans, quality, reports, network)
    for name, query in vars(module).items()
    if name in DEFINITIONS and query.__module__ == module.__name__
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), DEFINITIONS[name], data_dir)


@pytest.mark.parametrize(
    "name",
    ["flight_version_history", "route_delay_percentiles", "route_delay_outliers"],
)
def test_splitting_hot_keys_does_not_change_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("skyledger.operators.sequences.HOT_KEY_ROWS", 4)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), DEFINITIONS[name], awkward_dir
    )
