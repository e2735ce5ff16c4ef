"""Count range join matches without materializing the join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_lesser_in_range(df: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """Count, per key, the (probe, point) `pairs` where the point is in range and has a strictly smaller value.

    `df` has the columns `is_probe`, `position` (an integer), `value` and `weight` (the number of
    identical rows represented). A probe's range is `[position, position + span)`.

    Each range is decomposed into dyadic blocks: aligned intervals with power-of-two lengths. Probes
    are replicated to those blocks, and points to their containing block at each level. Within a
    block, a running sum ordered by value counts the matches. This processes O(n log span) rows for
    n input rows, regardless of the number of pairs.
    """
    probes_first_window = Window.partitionBy(*keys, "level", "block").orderBy(
        "value", F.desc("is_probe")
    )
    smaller_point_count = F.sum(
        F.when(~F.col("is_probe"), F.col("weight")).otherwise(0)
    ).over(
        probes_first_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("level", F.explode(F.lit(list(range(span.bit_length())))))
        .withColumn("block", F.explode(_dyadic_blocks(span)))
        .where(F.col("block").isNotNull())
        .withColumn(
            "pairs",
            F.when(F.col("is_probe"), F.col("weight") * smaller_point_count).otherwise(
                0
            ),
        )
        .groupBy(*keys)
        .agg(F.sum("pairs").alias("pairs"))
    )


def _dyadic_blocks(span: int) -> Column:
    """Return the IDs of the blocks of length 2 ** `level` assigned to a row. The array may contain nulls.

    A probe is assigned the first and last block within its range, unless a larger block covers them.
    """
    point_block = F.expr("shiftright(position, level)")
    start_block = F.expr("shiftright(position + shiftleft(1L, level) - 1, level)")
    end_block = F.expr(f"shiftright(position + {span}, level)")
    boundary_blocks = F.array(
        F.when(start_block % 2 != 0, start_block),
        F.when(end_block % 2 != 0, end_block - 1),
    )
    return F.when(~F.col("is_probe"), F.array(point_block)).when(
        start_block < end_block, boundary_blocks
    )
