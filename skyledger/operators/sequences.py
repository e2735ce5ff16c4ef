"""Skew-aware window functions over ordered rows, for keys that may be too large for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize

HOT_KEY_ROWS = 100_000
SLICE_ROWS = 4_000_000

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key, with window operations that handle data skew.

    A standard window shuffles all rows of a key to one task. Here, keys with more than `HOT_KEY_ROWS`
    rows are range-partitioned into slices. Each window function runs within a slice and gets any
    state it needs from other slices through a summary with one row per slice.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_hot_keys: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_key_rows: int | None = None,
    ) -> "Sequences":
        """Detect hot keys in `df` and range-partition them into slices. `order` must be unique within a key.

        Set `hot_key_rows` to 0 to slice every key, which helps when there are fewer keys than tasks.
        """
        df = materialize(df)
        threshold = HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows
        hot_keys = (
            df.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .where(F.col("_rows") > threshold)
        )
        hot_row_count = hot_keys.agg(F.sum("_rows")).first()[0]
        if not hot_row_count:
            return cls(df, tuple(keys), tuple(order), has_hot_keys=False)

        num_slices = max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(hot_row_count / SLICE_ROWS),
        )
        hot_df = null_safe_join(df, hot_keys, keys, "semi").repartitionByRange(
            num_slices, *keys, *order
        )
        hot_df = materialize(hot_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
        cold_df = null_safe_join(df, hot_keys, keys, "anti")
        return cls(
            hot_df.unionByName(cold_df, allowMissingColumns=True),
            tuple(keys),
            tuple(order),
            has_hot_keys=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice column."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "Sequences":
        """Filter rows by `condition`. Subsequent window operations use only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_total_before(self, output_col: str, weight: Column) -> "Sequences":
        """Add `output_col` as the exclusive prefix sum of `weight` per key (0 for the first row)."""
        df = self.sliced
        prefix_sum = _exclusive_prefix_sum(weight, self._within_slice)
        if self.has_hot_keys:
            df = self._with_carry(
                F.sum(weight),
                _exclusive_prefix_sum(F.col("_summary"), self._across_slices),
            )
            prefix_sum += F.coalesce("_carry", F.lit(0))
        return self._continue_with(df.withColumn(output_col, prefix_sum))

    def with_previous(self, output_col: str, columns: Sequence[str]) -> "Sequences":
        """Add `output_col` as a struct of `columns` from the previous row (null for a key's first row)."""
        return self._with_neighbour(output_col, columns, rows_back=1)

    def with_next(self, output_col: str, columns: Sequence[str]) -> "Sequences":
        """Add `output_col` as a struct of `columns` from the next row (null for a key's last row)."""
        return self._with_neighbour(output_col, columns, rows_back=-1)

    def _with_neighbour(
        self, output_col: str, columns: Sequence[str], rows_back: int
    ) -> "Sequences":
        df = self.sliced
        value = F.struct(*columns)
        neighbour = F.lag(value, rows_back).over(self._within_slice)
        if self.has_hot_keys:
            boundary_value = (F.max_by if rows_back > 0 else F.min_by)(
                value, F.struct(*self.order)
            )
            df = self._with_carry(
                boundary_value, F.lag("_summary", rows_back).over(self._across_slices)
            )
            neighbour = F.coalesce(neighbour, "_carry")
        return self._continue_with(df.withColumn(output_col, neighbour))

    def _with_carry(self, summary_expr: Column, carry_expr: Column) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        carry_df = (
            self.sliced.where(F.col(_SLICE_COLUMN).isNotNull())
            .groupBy(*slice_keys)
            .agg(summary_expr.alias("_summary"))
            .select(*slice_keys, carry_expr.alias("_carry"))
        )
        return null_safe_join(self.sliced, materialize(carry_df), slice_keys, "left")

    def _continue_with(self, df: DataFrame) -> "Sequences":
        return replace(self, sliced=df.drop("_carry"))

    @property
    def _within_slice(self) -> WindowSpec:
        partition_cols = [*self.keys, _SLICE_COLUMN] if self.has_hot_keys else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)


def _exclusive_prefix_sum(weight: Column, window: WindowSpec) -> Column:
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )
