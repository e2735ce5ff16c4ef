"""Additive models over flight features known before departure.

A scorecard assigns points to the flight's level of each factor, such as its airline or departure hour.
It is fitted in a few stages of one aggregation each, whereas gradient descent would need dozens of
passes. All sums use integer arithmetic, so the model does not depend on the partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import quantiles
from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize

# SQL expressions for the supported factors. `slack` is the scheduled time, in five-minute bins,
# in excess of the flight time at a cruising speed of eight miles per minute. The `crisis` column must be
# added by the caller.
FACTORS = {
    "airline": "airline_code",
    "origin": "origin",
    "dest": "dest",
    "service": "to_json(struct(airline_code, fl_number, origin, dest))",
    "month": "month(fl_date)",
    "weekday": "weekday(fl_date)",
    "hour": "crs_dep_time div 100",
    "slack": "floor((crs_elapsed_time - distance / 8) / 5)",
    "crisis": "crisis",
}

_FIXED_POINT_SCALE = 2**16
_SUMMARY_SCHEMA = "logistic boolean, base double, factors array<string>"


@dataclass(frozen=True)
class Scorecard:
    """A `base` score and a lookup table of `level` and `points` per factor. Unseen levels score 0.

    The score is the prediction itself, or its log-odds if the scorecard is `logistic`.
    """

    logistic: bool
    base: float
    points: Mapping[str, DataFrame]

    @classmethod
    def fit_chances(
        cls,
        flights: DataFrame,
        outcome: Column,
        stages: Sequence[Sequence[str]],
        prior_flights: Sequence[int],
    ) -> "Scorecard":
        """Fit a logistic scorecard for the probability of a boolean `outcome`.

        Each stage fits the residuals of the previous stages, so correlated factors, such as an
        airline and its hub, belong in different stages. Each level is smoothed with its stage's
        `prior_flights` pseudo-observations at the expected rate, which shrinks rare levels toward 0.
        """
        levels = [_factor_level(name) for stage in stages for name in stage]
        aggregations = [
            F.count("*").alias("flights"),
            F.sum(outcome.cast("long")).alias("observed"),
        ]
        grouped = materialize(flights.groupBy(*levels).agg(*aggregations))
        count, observed = (
            total or 0
            for total in grouped.agg(F.sum("flights"), F.sum("observed")).first()
        )

        model = cls(True, math.log((observed + 1) / (count - observed + 1)), {})
        for stage, prior in zip(stages, prior_flights, strict=True) if count else ():
            model = model._extended(
                stage, model._odds_corrections(grouped, stage, prior)
            )
        return model

    @classmethod
    def fit_medians(
        cls,
        flights: DataFrame,
        target: Column,
        stages: Sequence[Sequence[str]],
        prior_flights: int,
    ) -> "Scorecard":
        """Fit the median of `target` in stages, like `fit_chances`. Uses every flight and is robust to outliers."""
        levels = [_factor_level(name) for stage in stages for name in stage]
        grouped = materialize(
            flights.groupBy(*levels, target.alias("amount")).agg(
                F.count("*").alias("flights")
            )
        )
        model = cls(
            False,
            quantiles.compute_global_quantiles(flights, target, [0.5])[0] or 0.0,
            {},
        )
        for stage in stages:
            stacked = model._with_prediction(grouped).select(
                _unpivot_factors(stage), "flights", "amount", "_prediction"
            )
            residuals = quantiles.build_histogram(
                stacked, ["factor", "level"], F.expr("amount - _prediction"), "flights"
            )
            shrinkage_factor = F.max("total") / (F.max("total") + prior_flights)
            points = (quantiles.quantile(0.5) * shrinkage_factor).alias("points")
            model = model._extended(
                stage, residuals.groupBy("factor", "level").agg(points)
            )
        return model

    def predict(self, flights: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, which is never null, as the column `output_col`."""
        scored = self._with_prediction(
            flights.select("*", *map(_factor_level, self.points))
        )
        return scored.select(*flights.columns, F.col("_prediction").alias(output_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a directory that does not exist yet. The summary is written last as a commit marker."""
        if self.points:
            tables = [
                table.withColumn("factor", F.lit(name))
                for name, table in self.points.items()
            ]
            reduce(DataFrame.unionByName, tables).write.parquet(
                f"{path}/points", partitionBy="factor"
            )
        spark.range(1, numPartitions=1).select(
            F.lit(self.logistic).alias("logistic"),
            F.lit(self.base).alias("base"),
            F.lit(list(self.points)).cast("array<string>").alias("factors"),
        ).write.json(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a model written by `save`."""
        summary = spark.read.schema(_SUMMARY_SCHEMA).json(f"{path}/summary").first()
        reader = spark.read.schema("level string, points double")
        points = {
            name: reader.parquet(f"{path}/points/factor={name}")
            for name in summary.factors
        }
        return cls(summary.logistic, summary.base, points)

    def _extended(self, factors: Sequence[str], stage_points: DataFrame) -> "Scorecard":
        stage_points = materialize(stage_points)
        points = {
            name: stage_points.where(F.col("factor") == name).drop("factor")
            for name in factors
        }
        return replace(self, points={**self.points, **points})

    def _with_prediction(self, df: DataFrame) -> DataFrame:
        score = F.lit(self.base)
        for name, table in self.points.items():
            df = null_safe_join(
                df, table.toDF(f"_{name}", f"_{name}_points"), [f"_{name}"], "left"
            )
            score += F.coalesce(f"_{name}_points", F.lit(0))
        return df.withColumn(
            "_prediction", 1 / (1 + F.exp(-score)) if self.logistic else score
        )

    def _odds_corrections(
        self, grouped: DataFrame, factors: Sequence[str], prior_flights: int
    ) -> DataFrame:
        """Return the log-odds adjustment from the expected to the smoothed observed rate, per factor and level."""
        scaled_expected_count = F.expr(
            f"cast(rint(flights * _prediction * {_FIXED_POINT_SCALE}) AS bigint) AS expected"
        )
        expected_rate = F.sum("expected") / _FIXED_POINT_SCALE / F.sum("flights")
        observed_rate = (F.sum("observed") + prior_flights * expected_rate) / (
            F.sum("flights") + prior_flights
        )
        return (
            self._with_prediction(grouped)
            .select(
                _unpivot_factors(factors), "flights", "observed", scaled_expected_count
            )
            .groupBy("factor", "level")
            .agg((_log_odds(observed_rate) - _log_odds(expected_rate)).alias("points"))
        )


def _log_odds(probability: Column) -> Column:
    return F.log(F.try_divide(probability, 1 - probability))


def _unpivot_factors(factors: Sequence[str]) -> Column:
    """Return a generator expression that unpivots `factors` into (`factor`, `level`) rows."""
    levels = ", ".join(f"'{name}', _{name}" for name in factors)
    return F.expr(f"stack({len(factors)}, {levels}) AS (factor, level)")


def _factor_level(factor: str) -> Column:
    return F.expr(f"cast({FACTORS[factor]} AS string) AS _{factor}")
