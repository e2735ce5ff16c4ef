"""Impute the primary delay cause of late flights that have none recorded."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import minute_of_day
from skyledger.functions.outcomes import (
    arrived_late,
    primary_delay_cause,
    was_disrupted,
)
from skyledger.models import TRAINING_CUTOFF
from skyledger.operators.joins import null_safe_join
from skyledger.schema import CAUSES, FLIGHT_KEY
from skyledger.sources.scratch import materialize


def delay_cause_imputation(
    flights: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the primary delay cause of every late flight outside the training set.

    A decision tree is trained on late flights before `cutoff` that have a recorded cause. Later flights
    with a cause are also scored, so accuracy can be measured against `recorded_cause`. Features are
    coarsely binned, and the training set has one weighted row per combination of bins and label.
    """
    features = _build_binned_features()
    late_flights = materialize(
        _enrich_late_flights(flights).select(
            *FLIGHT_KEY,
            "arr_delay",
            "recorded_cause",
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    is_training_row = (F.col("fl_date") < cutoff) & F.isnotnull("recorded_cause")
    causes = F.lit(list(CAUSES))
    label = F.array_position(causes, F.col("recorded_cause")) - 1
    train_df = materialize(
        late_flights.where(is_training_row)
        .groupBy(*features, label.alias("label"))
        .count()
    )

    inference_df = late_flights.where(~is_training_row)
    if train_df.isEmpty():
        predictions = inference_df.withColumn("prediction", F.lit(0))
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        tree = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=7,
            minWeightFractionPerNode=0.004,
            maxBins=512,
            seed=0,
        )
        predictions = tree.fit(assembler.transform(train_df)).transform(
            assembler.transform(inference_df)
        )
    predicted_cause = causes[F.col("prediction").cast("int")].alias("predicted_cause")
    return predictions.select(
        *FLIGHT_KEY, "arr_delay", "recorded_cause", predicted_cause
    )


def _build_binned_features() -> dict[str, Column]:
    """Build binned features for a late flight without using any cause column. Missing values are encoded as -1."""

    def bucketize(ratio: Column, max_bin: int) -> Column:
        return F.when(ratio.isNull(), -1).otherwise(
            F.least(F.greatest(F.floor(ratio * max_bin), F.lit(0)), F.lit(max_bin))
        )

    delay = F.col("arr_delay")
    # Aircraft turnaround between two legs takes about 30 minutes.
    propagated_delay = F.col("inbound_arrival") + 30 - minute_of_day("crs_dep_time")
    return {
        "at_gate": bucketize(F.col("dep_delay") / delay, 10),
        "inherited": bucketize(propagated_delay / delay, 10),
        "severity": bucketize(F.log2(delay / 15) / 4, 4),
        "bad_day": bucketize(F.col("day_hit_flights") / (F.col("day_flights") + 3), 6),
    }


def _enrich_late_flights(flights: DataFrame) -> DataFrame:
    """Return late flights with their origin's daily flight and disruption counts and their inbound arrival time."""
    projected = materialize(
        flights.select(
            *FLIGHT_KEY,
            "crs_dep_time",
            "dep_delay",
            "arr_delay",
            was_disrupted().alias("hit"),
            (minute_of_day("crs_arr_time") + F.col("arr_delay")).alias("arrival"),
            primary_delay_cause().alias("recorded_cause"),
        )
    )
    daily_airport_stats = projected.groupBy("origin", "fl_date").agg(
        F.count("*").alias("day_flights"), F.count_if("hit").alias("day_hit_flights")
    )
    service_day_key = ["fl_date", "airline_code", "fl_number"]
    inbound = (
        projected.dropna(subset=service_day_key)
        .groupBy(*service_day_key, F.col("dest").alias("origin"))
        .agg(
            F.min("arrival").alias("inbound_arrival"),
            F.min("crs_dep_time").alias("inbound_departure"),
        )
    )
    late_flights = null_safe_join(
        projected.where(arrived_late()), inbound, [*service_day_key, "origin"], "left"
    )
    is_prior_leg = F.col("inbound_departure") < F.col("crs_dep_time")
    return null_safe_join(
        late_flights, daily_airport_stats, ["origin", "fl_date"]
    ).withColumn("inbound_arrival", F.when(is_prior_leg, F.col("inbound_arrival")))
