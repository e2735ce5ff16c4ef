"""Bounded time-range windows and as-of joins that avoid a range join.

Rows are bucketed into time blocks, and rows near a boundary are replicated to the adjacent block.
A window partitioned by key and block then covers the full range of each of the block's own rows,
and a hot key is spread across as many tasks as it has blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import floor_divide
from skyledger.operators.joins import null_safe_join

# Block size as a multiple of the window span, so only about one row in 16 is replicated.
_WINDOW_SPANS_PER_BLOCK = 16


def with_range_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    back: int,
    ahead: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look at most `back` before and `ahead` after each row's integer `time_col`.

    The `columns` callback builds the expressions from a partitioned but unordered window spec.
    """
    block_size = max(back + ahead, 1) * _WINDOW_SPANS_PER_BLOCK
    row_time = F.col(time_col)
    block_ids = F.sequence(
        floor_divide(row_time - ahead, block_size),
        floor_divide(row_time + back, block_size),
    )
    return (
        df.withColumn("_block", F.explode(block_ids))
        .withColumns(dict(columns(Window.partitionBy(*keys, "_block"))))
        .where(F.col("_block") == floor_divide(row_time, block_size))
        .drop("_block")
    )


def join_asof_forward(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: int,
    columns: Sequence[str],
) -> DataFrame:
    """As-of join each `left` row to the first `right` row with the same key that is strictly later by at most `within`.

    The match is added as `next`, a struct of `time_col` and `columns`, or null if there is none. Ties are
    broken by `columns` in ascending order. Both sides are deduplicated by key and time before matching.
    """
    candidates = right.select(
        *keys, time_col, F.struct(time_col, *columns).alias("_offer")
    )
    probes = left.select(*keys, time_col, F.lit(True).alias("_asked"))
    timeline = (
        candidates.unionByName(probes, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.min("_offer").alias("_offer"), F.max("_asked").alias("_asked"))
    )

    def find_next_candidate(window: WindowSpec) -> dict[str, Column]:
        lookahead_window = window.orderBy(F.desc(time_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {"next": F.last("_offer", ignorenulls=True).over(lookahead_window)}

    matches = (
        with_range_window(
            timeline, keys, time_col, back=0, ahead=within, columns=find_next_candidate
        )
        .where(F.col("_asked") & (F.col("next")[time_col] - F.col(time_col) <= within))
        .select(*keys, time_col, "next")
    )
    return null_safe_join(left, matches, [*keys, time_col], "left")
