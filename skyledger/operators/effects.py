"""Additive effects of categorical factors, estimated by ridge regression."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize, release

# MLlib keeps a hash and a few numbers per level in memory on a single machine.
MAX_LEVELS = 1_000_000
# Maximum number of features supported by MLlib's normal equation solver.
NORMAL_SOLVER_LEVELS = 4096
MAX_FITS = 6


def additive_effects(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    penalty: float,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Model `target` as its overall mean plus one effect for the row's level of each string factor.

    The effects minimise the squared errors plus `penalty` times the squared effects. The result has
    one row per `factor` and `level`, with `rows`, their unadjusted `mean`, `overall_mean` and `effect`.

    Rows with the same levels are aggregated into one weighted row, which leaves the solution unchanged.
    The penalty is applied as one pseudo-observation per level, with only that level set. This is exact,
    whereas MLlib's built-in regularisation is rescaled by the target's standard deviation.

    The solver uses the normal equations for up to `NORMAL_SOLVER_LEVELS` levels and L-BFGS above that. In both
    cases the solution is iteratively refined against the remaining gradient until no effect would change by
    more than `tolerance` times the largest absolute level mean. Raises an error if the fit does not converge
    or there are more than `MAX_LEVELS` levels.
    """
    cells = materialize(
        df.groupBy(*factors).agg(
            F.count("*").alias("rows"), F.sum(target).alias("total")
        )
    )
    overall_mean = cells.agg(F.try_divide(F.sum("total"), F.sum("rows"))).first()[0]
    levels = materialize(
        cells.unpivot(["rows", "total"], list(factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.sum("rows").alias("rows"), (F.sum("total") / F.sum("rows")).alias("mean")
        )
        .withColumns(
            {"overall_mean": F.lit(overall_mean).cast("double"), "effect": F.lit(0.0)}
        )
        .withColumn("pull", F.col("rows") * (F.col("mean") - F.col("overall_mean")))
    )
    level_count, max_abs_mean = levels.agg(F.count("*"), F.max(F.abs("mean"))).first()
    if not level_count:
        return levels.drop("pull")
    if level_count > MAX_LEVELS:
        raise ValueError(
            f"{level_count} levels are too many to fit; clean the factors first"
        )

    def with_factor_columns(levels_df: DataFrame) -> DataFrame:
        return levels_df.withColumns(
            {name: F.when(F.col("factor") == name, F.col("level")) for name in factors}
        )

    encoder = _build_one_hot_encoder(factors).fit(with_factor_columns(levels))
    solver = "normal" if level_count <= NORMAL_SOLVER_LEVELS else "l-bfgs"
    regression = LinearRegression(
        solver=solver, weightCol="weight", fitIntercept=False, tol=1e-15, maxIter=2000
    )
    for _ in range(MAX_FITS):
        observations = cells.select(
            *factors, F.lit(0.0).alias("label"), F.col("rows").alias("weight")
        )
        pseudo_observations = with_factor_columns(levels).select(
            *factors, F.col("pull") / penalty, F.lit(float(penalty))
        )
        model = regression.fit(
            encoder.transform(observations.union(pseudo_observations))
        )
        updated_levels = model.transform(
            encoder.transform(with_factor_columns(levels))
        ).withColumn("effect", F.expr("effect + prediction"))
        updated_levels = materialize(updated_levels.select(levels.columns))
        previous_levels = levels
        levels = materialize(
            _with_negative_gradient(
                updated_levels, cells, factors, overall_mean, penalty
            )
        )
        release(updated_levels, previous_levels)
        if levels.where(
            F.abs("pull") / (F.col("rows") + penalty) > tolerance * max(max_abs_mean, 1)
        ).isEmpty():
            return levels.drop("pull")
    raise ArithmeticError(f"the effects did not converge in {MAX_FITS} fits")


def _with_negative_gradient(
    levels: DataFrame,
    cells: DataFrame,
    factors: Sequence[str],
    overall_mean: float,
    penalty: float,
) -> DataFrame:
    """Set `pull` to each level's negative gradient: its residual sum minus `penalty * effect`, or 0 at the optimum."""
    residuals = cells.withColumn("error", F.col("total") - F.col("rows") * overall_mean)
    for name in factors:
        effects = levels.where(F.col("factor") == name).select(
            F.col("level").alias(name), "effect"
        )
        residuals = (
            residuals.join(effects, name)
            .withColumn("error", F.expr("error - rows * effect"))
            .drop("effect")
        )
    residual_sums = (
        residuals.unpivot("error", list(factors), "factor", "level")
        .groupBy("factor", "level")
        .sum("error")
    )
    negative_gradient = F.col("sum(error)") - penalty * F.col("effect")
    return (
        levels.join(residual_sums, ["factor", "level"])
        .withColumn("pull", negative_gradient)
        .select(levels.columns)
    )


def _build_one_hot_encoder(factors: Sequence[str]) -> Pipeline:
    """Build a pipeline with one feature per level. Null gets the last index, which is dropped, so it encodes as all zeros."""
    label_cols, index_cols, vector_cols = (
        [f"_{kind}_{name}" for name in factors] for kind in ("label", "index", "vector")
    )
    # MLlib collects the labels to the driver, so replace arbitrarily long strings with fixed-length hashes.
    hashed_labels_sql = ", ".join(
        f"md5({name}) AS {label}" for name, label in zip(factors, label_cols)
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {hashed_labels_sql} FROM __THIS__"),
            StringIndexer(
                inputCols=label_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            VectorAssembler(inputCols=vector_cols, outputCol="features"),
        ]
    )
