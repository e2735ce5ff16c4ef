"""Null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, returning each key column once.

    No join hints are used: Spark broadcasts a side if its runtime size allows, and otherwise splits
    skewed partitions. This also works when joining a DataFrame to its own aggregate, where a plain join
    would reuse the aggregate's partitioning and leave a hot key in a single task.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
