"""Top-k selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, metric: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the `k` rows with the highest `metric`, with a 1-based `place` as the first column.

    Each task keeps only its local top `k`, which avoids a global sort.
    """
    sort_order = [F.desc(metric), *tiebreakers]
    return (
        df.orderBy(*sort_order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def rank_by(metric: str, descending: bool, within: Sequence[str] = ()) -> Column:
    """Return the 1-based rank by `metric`, or null if it is null. Ties share a rank and leave gaps.

    Each window partition is processed by a single task, so use this on aggregates, not fact tables.
    """
    sort_order = F.desc_nulls_last(metric) if descending else F.asc_nulls_last(metric)
    return F.when(
        F.col(metric).isNotNull(),
        F.rank().over(Window.partitionBy(*within).orderBy(sort_order)),
    )
