"""Tests for the models on held-out flights and degenerate training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.models import TRAINING_CUTOFF, punctuality, queries
from skyledger.models.causes import delay_cause_imputation
from skyledger.models.route_types import route_delay_clusters
from skyledger.models.scorecard import Scorecard
from skyledger.plans.cleaning import read_clean_flights
from skyledger.plans.gold import route_stats
from skyledger.schema import CAUSE_COLUMNS, CAUSES, FLIGHT_KEY
from skyledger.sources.scratch import materialize
from tests.builders import make_flight, make_flights_df, collect_sorted_rows

# Name -> (model, prediction columns, outcome columns that must not leak from held-out flights).
MODELS = {
    "late": (
        punctuality.late_arrival_model,
        ["late_probability"],
        ["arr_delay", "dep_delay"],
    ),
    "cancelled": (
        punctuality.cancellation_risk_model,
        ["cancel_probability"],
        ["cancelled", "arr_delay"],
    ),
    "arrival": (
        punctuality.arrival_delay_model,
        ["predicted_low", "predicted_delay", "predicted_high"],
        ["arr_delay"],
    ),
    "cause": (delay_cause_imputation, ["predicted_cause"], CAUSE_COLUMNS),
}


@pytest.fixture(scope="module")
def flights(spark, large_dir):
    return materialize(read_clean_flights(spark, large_dir))


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_late_arrival_model_meets_auc_and_calibration_targets(flights):
    scored = punctuality.late_arrival_model(flights).toPandas()
    assert (
        len(scored)
        == flights.where(
            (F.col("fl_date") >= TRAINING_CUTOFF) & F.isnotnull("arr_delay")
        ).count()
    )
    assert roc_auc(scored.is_late, scored.late_probability) >= 0.60
    assert scored.late_probability.mean() == pytest.approx(
        scored.is_late.mean(), abs=0.06
    )


def test_cancellation_model_meets_auc_and_calibration_targets(flights):
    scored = punctuality.cancellation_risk_model(flights).toPandas()
    assert roc_auc(scored.is_cancelled, scored.cancel_probability) >= 0.57
    assert 0.5 <= scored.cancel_probability.mean() / scored.is_cancelled.mean() <= 2


def test_arrival_delay_model_beats_departure_delay_baseline_with_calibrated_intervals(
    flights,
):
    scored = punctuality.arrival_delay_model(flights).toPandas()
    assert (scored.predicted_delay - scored.arr_delay).abs().mean() < (
        scored.dep_delay - scored.arr_delay
    ).abs().mean()
    assert scored.predicted_delay.between(
        scored.predicted_low, scored.predicted_high
    ).all()
    assert (
        0.72
        <= scored.arr_delay.between(scored.predicted_low, scored.predicted_high).mean()
        <= 0.88
    )


def test_cause_imputation_beats_majority_class_baseline(flights):
    labelled = (
        delay_cause_imputation(flights).dropna(subset="recorded_cause").toPandas()
    )
    baseline_accuracy = labelled.recorded_cause.value_counts(normalize=True).max()
    assert (
        labelled.predicted_cause == labelled.recorded_cause
    ).mean() >= baseline_accuracy + 0.05


def test_forecast_beats_overall_late_rate_baseline(flights):
    forecast = punctuality.airline_late_rate_forecast(flights).toPandas()
    assert (
        set(forecast.groupby("airline_code").size()) == {12}
        and forecast.forecast_late_pct.between(0, 100).all()
    )
    overall_late_pct = (
        flights.where(F.col("fl_date") < TRAINING_CUTOFF)
        .agg(F.expr("100 * avg(int(arr_delay >= 15))"))
        .first()[0]
    )
    model_error, baseline_error = (
        ((forecast.actual_late_pct - prediction).abs() * forecast.actual_flights).sum()
        for prediction in (forecast.forecast_late_pct, overall_late_pct)
    )
    assert model_error < baseline_error


def test_forecast_does_not_use_future_data(spark, awkward_dir):
    flights = read_clean_flights(spark, awkward_dir)
    with_future, without_future = (
        collect_sorted_rows(
            punctuality.airline_late_rate_forecast(df),
            "airline_code",
            "flight_month",
            "forecast_late_pct",
        )
        for df in (
            flights,
            flights.where(F.col("fl_date") < TRAINING_CUTOFF).repartition(3),
        )
    )
    assert with_future == without_future


@pytest.mark.parametrize("name", MODELS)
def test_predictions_are_independent_of_held_out_outcomes_and_partitioning(
    spark, awkward_dir, name
):
    model, prediction_columns, outcome_columns = MODELS[name]
    flights = read_clean_flights(spark, awkward_dir)
    is_held_out = F.col("fl_date") >= TRAINING_CUTOFF
    perturbed_flights = flights.withColumns(
        {
            column: F.when(is_held_out, 1 - F.col(column)).otherwise(F.col(column))
            for column in outcome_columns
        }
    )
    original = collect_sorted_rows(model(flights), *FLIGHT_KEY, *prediction_columns)
    assert original == collect_sorted_rows(
        model(perturbed_flights.repartition(5)), *FLIGHT_KEY, *prediction_columns
    )
    assert original and all(None not in row[len(FLIGHT_KEY) :] for row in original)


@pytest.mark.parametrize("history", [0, 1], ids=["no history", "one flight"])
@pytest.mark.parametrize("name", MODELS)
def test_every_flight_gets_a_prediction(spark, name, history):
    model, prediction_columns, _ = MODELS[name]
    null_features = dict.fromkeys(
        ["airline_code", "fl_number", "crs_dep_time", "distance"]
    )
    held_out_flight = make_flight(
        fl_date=date(2023, 5, 1), origin="NEW", arr_delay=20.0, **null_features
    )
    training_flights = [make_flight(arr_delay=30.0, delay_due_carrier=30.0)] * history
    (row,) = collect_sorted_rows(
        model(make_flights_df(spark, [held_out_flight, *training_flights])),
        *prediction_columns,
    )
    assert all(value in CAUSES or np.isfinite(value) for value in row)


def test_anomalous_month_informs_airline_risk_but_not_seasonality(spark):
    def make_april_flights(year: int, code: str, num_cancelled: int) -> list[dict]:
        base_flight = make_flight(fl_date=date(year, 4, 1), airline_code=code)
        return [
            base_flight
            | {"fl_number": number, "cancelled": float(number < num_cancelled)}
            for number in range(5000)
        ]

    training_flights = [
        *make_april_flights(2019, "EX", 50),
        *make_april_flights(2019, "WY", 50),
        *make_april_flights(2020, "EX", 4000),
        *make_april_flights(2020, "WY", 1000),
    ]
    held_out_flights = [make_april_flights(2023, code, 0)[0] for code in ("EX", "WY")]
    scored = punctuality.cancellation_risk_model(
        make_flights_df(spark, training_flights + held_out_flights)
    )
    risks = dict(collect_sorted_rows(scored, "airline_code", "cancel_probability"))
    assert risks["WY"] < risks["EX"] < 0.08


def test_arrival_delay_model_is_robust_to_outliers_without_clipping(spark):
    training_flights = [make_flight(fl_number=n, arr_delay=90.0) for n in range(20)] + [
        make_flight(arr_delay=1e9)
    ]
    scored = punctuality.arrival_delay_model(
        make_flights_df(
            spark,
            [*training_flights, make_flight(fl_date=TRAINING_CUTOFF, dep_delay=5.0)],
        )
    )
    assert collect_sorted_rows(scored, "predicted_delay") == [(95.0,)]


def test_scorecard_save_and_load_preserves_predictions(spark, awkward_dir, tmp_path):
    flights = read_clean_flights(spark, awkward_dir)
    model = punctuality.train_late_arrival_model(flights)
    model.save(spark, str(tmp_path / "model"))
    loaded = Scorecard.load(spark, str(tmp_path / "model"))
    assert collect_sorted_rows(
        loaded.predict(flights, "chance")
    ) == collect_sorted_rows(model.predict(flights, "chance"))


@pytest.mark.parametrize("patterns", [0, 1, 3, 7])
def test_routes_with_identical_stats_share_a_cluster_and_no_cluster_is_empty(
    spark, patterns
):
    flights = [
        make_flight(dest=f"{exponent} {copy_index}", arr_delay=10.0**exponent)
        for exponent in range(patterns)
        for copy_index in range(3)
    ]
    result = route_delay_clusters(
        route_stats(make_flights_df(spark, flights), min_flights=1)
    ).collect()
    assert {row.cluster_id for row in result} == set(range(min(patterns, 6)))
    assert len({(row.dest.split()[0], row.cluster_id) for row in result}) == patterns
