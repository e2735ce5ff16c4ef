"""Idempotent incremental updates to warehouse tables.

The `stage_` functions write files without publishing them. A job publishes its staged writes together,
so either all of its tables change or none do.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.operators.joins import null_safe_join
from skyledger.sources.table_switch import sql_literal
from skyledger.sources.warehouse import Staged, Warehouse

BATCH_ID = "batch_id"


def append_batch(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> None:
    """Append `df` to `table` as partition `batch_id`. Replaying a batch overwrites its partition."""
    warehouse.publish(as_batch_partition(warehouse.stage(table, df), batch_id))


def as_batch_partition(staged: Staged, batch_id: int) -> Staged:
    """Convert a staged write into an update of partition `batch_id`, which is registered even if empty."""
    schema = StructType([*staged.schema, StructField(BATCH_ID, LongType())])
    partitions = {f"{BATCH_ID}={batch_id}": staged.location}
    return replace(
        staged, schema=schema, partition_by=(BATCH_ID,), partitions=partitions
    ).as_update()


def get_published_batch_ids(warehouse: Warehouse, table: str) -> set[int]:
    """Return the batch IDs visible in `table`, excluding batches that were staged but never published."""
    return {
        int(name.removeprefix(f"{BATCH_ID}=")) for name in warehouse.partitions(table)
    }


def upsert(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    affected: DataFrame | None = None,
    partition_by: str | None = None,
) -> None:
    """Stage an upsert and publish it immediately. See `stage_upsert`."""
    warehouse.publish(stage_upsert(warehouse, table, df, keys, affected, partition_by))


def stage_upsert(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    affected: DataFrame | None = None,
    partition_by: str | None = None,
) -> Staged:
    """Stage a write that replaces all existing rows for the `affected` keys (default: the keys in `df`) with `df`.

    New keys are inserted, existing keys are updated, and affected keys missing from `df` are deleted.
    With `partition_by`, only partitions containing an affected key are read and rewritten. The
    partition column must be functionally dependent on the keys.
    """
    affected = df if affected is None else affected
    partition_values = (
        _collect_partition_values(affected, partition_by) if partition_by else []
    )
    if warehouse.exists(table):
        existing_df = warehouse.read(table)
        if partition_by:
            existing_df = _filter_partitions(
                existing_df, partition_by, partition_values
            )
        df = null_safe_join(
            existing_df, affected.select(*keys), keys, "anti"
        ).unionByName(df)
    if not partition_by:
        return warehouse.stage(table, rebalance_for_write(df))
    staged = warehouse.stage(table, rebalance_for_write(df, partition_by), partition_by)
    return staged.as_update(
        dropping=[f"{partition_by}={value}" for value in partition_values]
    )


def stage_delete(
    warehouse: Warehouse, table: str, affected: DataFrame, keys: Sequence[str]
) -> Staged:
    """Stage a delete of the `affected` keys from `table`. `affected` must include the partition column, if any."""
    [partition_by] = warehouse.partition_columns(table) or [None]
    return stage_upsert(
        warehouse, table, warehouse.read(table).limit(0), keys, affected, partition_by
    )


def stage_truncate(warehouse: Warehouse, *tables: str) -> list[Staged]:
    """Stage writes that truncate `tables`, skipping any that do not exist."""
    return [
        warehouse.stage(
            table, warehouse.read(table).limit(0), warehouse.partition_columns(table)
        )
        for table in filter(warehouse.exists, tables)
    ]


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance `df` before writing, coalescing small partitions and splitting skewed ones across tasks."""
    return df.hint("rebalance", *partition_by)


def prune_partitions(
    table_df: DataFrame, column: str, batch_df: DataFrame
) -> DataFrame:
    """Filter `table_df` to the partitions present in `batch_df`, avoiding file listing for all others."""
    return _filter_partitions(
        table_df, column, _collect_partition_values(batch_df, column)
    )


def union_stored_partitions(
    warehouse: Warehouse, table: str, column: str, df: DataFrame
) -> DataFrame:
    """Union `df` with any existing rows in the matching partitions of `table`."""
    return (
        df.unionByName(prune_partitions(warehouse.read(table), column, df))
        if warehouse.exists(table)
        else df
    )


def _collect_partition_values(df: DataFrame, column: str) -> list[str]:
    return [
        value
        for (value,) in df.select(F.col(column).cast("string")).distinct().collect()
    ]


def _filter_partitions(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Filter to partition `values` with one SQL predicate, since thousands of Column objects take seconds to build."""
    data_type = df.schema[column].dataType.simpleString()
    in_list = ", ".join(
        f"CAST({sql_literal(value)} AS {data_type})" for value in values
    )
    return df.where(f"{column} IN ({in_list})" if values else "false")
