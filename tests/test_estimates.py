"""Tests that sketches and samples stay within their documented error bounds."""

import math

import numpy as np
import pytest

from skyledger.estimates import queries
from skyledger.estimates.samples import (
    bootstrap_route_intervals,
    stratified_flight_sample,
)
from skyledger.estimates.sketches import (
    approx_distinct_services,
    approx_frequent_late_routes,
    build_service_sketches,
)
from skyledger.plans.cleaning import read_clean_flights
from tests.builders import make_flight, make_flights_df, collect_sorted_rows
from tests.comparison import group_by_key
from tests.shuffles import count_shuffles


def group_by_year_and_overall(flights: list, column: str) -> dict:
    by_year = group_by_key(flights, lambda f: (getattr(f, column), f.fl_date.year))
    return by_year | group_by_key(flights, lambda f: (getattr(f, column), None))


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    flights = spark.range(300_000).selectExpr(
        "date_add(DATE '2022-01-01', int(id % 365)) AS fl_date",
        "string(NULL) AS airline_code",
        "int(id % 7) AS fl_number",
        "'AAA' AS origin",
        "CASE WHEN id < 1500 THEN 'frequent' WHEN id < 2690 THEN 'not quite' ELSE string(id div 3) END AS dest",
        "20D AS arr_delay",
    )
    (frequent_route,) = approx_frequent_late_routes(flights).collect()
    assert frequent_route == (
        None,
        "AAA",
        "frequent",
        pytest.approx(1500, abs=300),
        300_000,
    )
    estimate = (
        approx_distinct_services(build_service_sketches(flights))
        .first()
        .approx_services
    )
    assert estimate == pytest.approx(
        flights.select("fl_number", "dest").distinct().count(), rel=0.05
    )


@pytest.mark.parametrize("draw", [stratified_flight_sample, bootstrap_route_intervals])
def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward_dir, draw):
    flights = read_clean_flights(spark, awkward_dir)
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(draw(df, seed=seed).drop("avg_arr_delay"))
        for df, seed in [(flights, 1), (flights.repartition(5), 1), (flights, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_stratified_sample_shuffles_only_flights_at_cutoff(spark):
    flights = make_flights_df(
        spark, [make_flight(fl_number=number) for number in range(25)]
    ).distinct()
    sample = stratified_flight_sample(flights)
    assert count_shuffles(sample, "distance") == 1 and sample.count() == 3
