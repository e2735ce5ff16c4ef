"""Exact quantiles from histograms.

Spark's `percentile` holds all values of a group in one task's memory. This module instead counts
each distinct value, computes cumulative counts in sort order, and looks up quantiles by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import floor_divide
from skyledger.operators.joins import null_safe_join
from skyledger.operators.sequences import Sequences


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: str | None = None
) -> DataFrame:
    """Build a histogram with one row per key and distinct `value`, which must not be null.

    `copies` is the row count, or the sum of `weight` if given. `start` is the zero-based position of
    the value's first occurrence in the key's sorted values, and `total` is the sum of `copies` per key.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts = Sequences.of(
        df.groupBy(*keys, value.alias("value")).agg(frequency.alias("copies")),
        keys,
        ["value"],
    )
    totals = counts.rows.groupBy(*keys).agg(F.sum("copies").alias("total"))
    return null_safe_join(
        counts.with_total_before("start", F.col("copies")).rows, totals, keys
    )


def quantile(fraction: float) -> Column:
    """Return a histogram aggregate for the quantile, linearly interpolated between adjacent values."""
    position = (F.col("total") - 1) * fraction
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_global_quantiles(
    df: DataFrame, value: Column, fractions: Sequence[float]
) -> list[float | None]:
    """Compute quantiles of `value` over all rows. Each quantile is None if `df` is empty."""
    histogram = build_histogram(df.withColumn("_all", F.lit(True)), ["_all"], value)
    return list(histogram.agg(*map(quantile, fractions)).first())


def mean() -> Column:
    """Return a histogram aggregate for the mean of all values."""
    return F.sum(F.col("value") * F.col("copies")) / F.sum("copies")


def trimmed_mean(one_in: int) -> Column:
    """Return a histogram aggregate for the mean after trimming `total // one_in` values from each tail."""
    trim_count = floor_divide(F.col("total"), one_in)
    end = F.least(F.col("start") + F.col("copies"), F.col("total") - trim_count)
    retained_count = F.greatest(end - F.greatest("start", trim_count), F.lit(0))
    return F.try_divide(F.sum(F.col("value") * retained_count), F.sum(retained_count))


def top_fraction_threshold(one_in: int) -> Column:
    """Return a histogram aggregate for the minimum of the top `ceil(total / one_in)` values."""
    top_count = floor_divide(F.col("total") + (one_in - 1), one_in)
    return _value_at(F.col("total") - top_count)


def _value_at(position: Column) -> Column:
    return F.max(F.when(F.col("start") <= position, F.col("value")))
