"""Salted joins for skewed data, where a single join key may account for a third of the rows.

Adaptive query execution splits skewed partitions only in some plans and sessions, so the operators do not rely on it.
They already compute per-key row counts, which determine the keys to salt and the number of salt buckets for each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 100_000
MAX_HOT_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """An inner, left or semi join on `keys`, in which a hot key's `rows` are dealt into parts of `ROWS_PER_PART`.

    `counts`, by default `lookup` itself, has one row per key with its `count` of rows. That column is left out of
    the result, and a wrong or missing count costs only speed. The `MAX_HOT_KEYS` hottest keys are broadcast; any
    other is joined in one piece, and holds less than one in `MAX_HOT_KEYS` of the rows.

    A row's part follows from its values and its input partition. So exact copies are spread too, and a retried task
    deals its rows as before, in whatever order it meets them.
    """
    if how not in ("inner", "left", "semi"):
        raise ValueError("a salted join must be inner, left or semi")
    hot_keys = F.broadcast(_find_hot_keys(lookup if counts is None else counts, keys))
    num_salts = F.col("_parts")
    row_salt = F.when(num_salts.isNull(), 0).otherwise(
        F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0))))
    salted_rows = (
        rows.join(hot_keys, list(keys), "left")
        .withColumn("_part", row_salt)
        .drop("_parts")
    )
    replicated_lookup = (
        lookup.join(hot_keys, list(keys), "left")
        .withColumn("_part", all_salts)
        .drop("_parts", "count")
    )
    return salted_rows.join(replicated_lookup, [*keys, "_part"], how).drop("_part")


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        counts.where(F.col("count") > ROWS_PER_PART)
        .select(*keys, F.ceil(F.col("count") / ROWS_PER_PART).alias("_parts"))
        .orderBy(F.desc("_parts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
