"""Predict late arrivals, arrival delays and cancellations for held-out flights."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import percent
from skyledger.functions.clock import flight_month
from skyledger.functions.outcomes import arrived_late, was_cancelled
from skyledger.models import TRAINING_CUTOFF
from skyledger.models.scorecard import Scorecard
from skyledger.operators import quantiles
from skyledger.schema import FLIGHT_KEY, ROUTE_KEY
from skyledger.sources.scratch import materialize, create_scratch_folder


def train_late_arrival_model(flights: DataFrame) -> Scorecard:
    """Fit a late-arrival probability model on the schedule features of flights with a known arrival delay."""
    stages = [["airline", "month", "weekday", "hour"], ROUTE_KEY, ["service"]]
    labelled_flights = flights.where(F.isnotnull("arr_delay"))
    return Scorecard.fit_chances(
        labelled_flights, arrived_late(), stages, prior_flights=[180, 180, 180]
    )


def late_arrival_model(
    flights: DataFrame, cutoff: date = TRAINING_CUTOFF, model_path: str | None = None
) -> DataFrame:
    """Train on the flights before `cutoff`, save the model, and score the later ones with the saved copy."""
    spark = flights.sparkSession
    model_path = model_path or create_scratch_folder(spark, "late-arrival-model")
    train_df, test_df = _split_train_test(
        flights.where(F.isnotnull("arr_delay")), cutoff, "crs_dep_time", "arr_delay"
    )
    train_late_arrival_model(train_df).save(spark, model_path)
    scored = Scorecard.load(spark, model_path).predict(test_df, "late_probability")
    return scored.select(
        *FLIGHT_KEY, arrived_late().alias("is_late"), "late_probability"
    )


def cancellation_risk_model(
    flights: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    crisis_factor: float = 3,
    crisis_cancellations: int = 10,
) -> DataFrame:
    """Predict the cancellation probability of each flight on or after `cutoff`, training on all earlier flights.

    Cancellations are rare and clustered, so factor levels are heavily smoothed. To avoid learning an air travel
    shutdown as normal seasonality, the first stage fits a crisis indicator. It flags months with at least
    `crisis_cancellations` cancellations and over `crisis_factor` times the rate of the same month in other
    years. Test flights are scored with the indicator set to false.
    """
    train_df, test_df = _split_train_test(
        flights.where(F.col("cancelled").isin(0, 1)), cutoff, "cancelled"
    )
    crisis_months = materialize(
        _find_outlier_months(train_df, crisis_factor, crisis_cancellations)
    )
    flagged = (
        train_df.select("*", flight_month())
        .join(crisis_months, "flight_month", "left")
        .fillna(False, "crisis")
    )
    stages = [["crisis"], ["airline", "month"], ROUTE_KEY]
    model = Scorecard.fit_chances(
        flagged, was_cancelled(), stages, prior_flights=[10, 1500, 1500]
    )
    scored = model.predict(
        test_df.withColumn("crisis", F.lit(False)), "cancel_probability"
    )
    return scored.select(
        *FLIGHT_KEY, was_cancelled().alias("is_cancelled"), "cancel_probability"
    )


def arrival_delay_model(
    flights: DataFrame, cutoff: date = TRAINING_CUTOFF, coverage: float = 0.8
) -> DataFrame:
    """Predict the arrival delay, as of gate departure, of each flight on or after `cutoff`.

    The model fits the median minutes gained or lost en route. Quantiles of the training residuals
    centre the prediction and give a prediction interval with the requested `coverage`.
    """
    labelled_flights = flights.dropna(subset=["dep_delay", "arr_delay"])
    train_df, test_df = _split_train_test(
        labelled_flights,
        cutoff,
        "dep_delay",
        "arr_delay",
        "crs_elapsed_time",
        "distance",
    )
    en_route_delay = F.col("arr_delay") - F.col("dep_delay")
    model = Scorecard.fit_medians(
        train_df, en_route_delay, [["airline", "slack"], ROUTE_KEY], prior_flights=50
    )

    quantile_levels = {
        "predicted_delay": 0.5,
        "predicted_low": (1 - coverage) / 2,
        "predicted_high": (1 + coverage) / 2,
    }
    rounded_residual = F.rint((en_route_delay - F.col("expected_loss")) * 10) / 10
    offsets = quantiles.compute_global_quantiles(
        model.predict(train_df, "expected_loss"),
        rounded_residual,
        list(quantile_levels.values()),
    )
    expected_delay = F.col("dep_delay") + F.col("expected_loss")
    return model.predict(test_df, "expected_loss").select(
        *FLIGHT_KEY,
        "dep_delay",
        "arr_delay",
        *[
            (expected_delay + (offset or 0)).alias(name)
            for name, offset in zip(quantile_levels, offsets)
        ],
    )


def airline_late_rate_forecast(
    flights: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    prior_flights: int = 200,
    half_life_months: float = 24,
) -> DataFrame:
    """Forecast each airline's late-arrival rate for the twelve months from `cutoff`, alongside the actuals.

    The forecast odds are the airline's odds times the ratio of the calendar month's odds to the overall
    odds. Both are smoothed toward the overall rate with a pseudo-count of `prior_flights`. Airlines change
    over time, so their flights' weights decay exponentially; seasonality weights all years equally.
    """
    first_month = F.lit(cutoff.replace(day=1))
    flight_count = F.col("flights")
    late_count = F.col("late")
    monthly_counts = materialize(
        flights.dropna(subset=["airline_code", "arr_delay"])
        .groupBy("airline_code", flight_month())
        .agg(F.count("*").alias("flights"), F.count_if(arrived_late()).alias("late"))
    )
    history = monthly_counts.where(F.col("flight_month") < first_month)
    overall_rate = (
        history.agg((F.sum(late_count) + 1) / (F.sum(flight_count) + 2)).first()[0]
        or 0.5
    )

    def smoothed_odds(weight: Column) -> Column:
        rate = (F.sum(late_count * weight) + prior_flights * overall_rate) / (
            F.sum(flight_count * weight) + prior_flights
        )
        return rate / (1 - rate)

    decay = F.pow(
        0.5, F.months_between(first_month, "flight_month") / half_life_months
    ).cast("decimal(7, 6)")
    airline_odds = history.groupBy("airline_code").agg(
        smoothed_odds(decay).alias("airline_odds")
    )
    seasonal_factors = history.groupBy(F.month("flight_month").alias("season")).agg(
        (smoothed_odds(F.lit(1)) * (1 - overall_rate) / overall_rate).alias(
            "season_factor"
        )
    )
    forecast_odds = F.col("airline_odds") * F.coalesce("season_factor", F.lit(1))
    forecast_months = F.sequence(
        first_month, F.add_months(first_month, 11), F.expr("INTERVAL 1 MONTH")
    )
    return (
        airline_odds.withColumn("flight_month", F.explode(forecast_months))
        .join(seasonal_factors, F.month("flight_month") == F.col("season"), "left")
        .join(monthly_counts, ["airline_code", "flight_month"], "left")
        .select(
            "airline_code",
            "flight_month",
            percent(forecast_odds, 1 + forecast_odds).alias("forecast_late_pct"),
            F.coalesce(flight_count, F.lit(0)).alias("actual_flights"),
            percent(late_count, flight_count).alias("actual_late_pct"),
        )
    )


def _split_train_test(
    flights: DataFrame, cutoff: date, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Select the flight key and `columns` in one pass, then split into train (before `cutoff`) and test sets."""
    projected = materialize(flights.select(*FLIGHT_KEY, *columns))
    return projected.where(F.col("fl_date") < cutoff), projected.where(
        F.col("fl_date") >= cutoff
    )


def _find_outlier_months(
    flights: DataFrame, factor: float, min_cancelled: int
) -> DataFrame:
    """Return months whose cancellation rate exceeds `factor` times that of the same month in other years."""
    flight_count = F.col("flights")
    cancelled_count = F.col("cancelled_flights")
    month_window = Window.partitionBy(F.month("flight_month"))
    baseline_rate = F.try_divide(
        F.sum(cancelled_count).over(month_window) - cancelled_count + 1,
        F.sum(flight_count).over(month_window) - flight_count,
    )
    return (
        flights.groupBy(flight_month())
        .agg(
            F.count("*").alias("flights"),
            F.count_if(was_cancelled()).alias("cancelled_flights"),
        )
        .withColumn("usual_rate", baseline_rate)
        .where(
            (cancelled_count >= min_cancelled)
            & (cancelled_count / flight_count > factor * F.col("usual_rate"))
        )
        .select("flight_month", F.lit(True).alias("crisis"))
    )
