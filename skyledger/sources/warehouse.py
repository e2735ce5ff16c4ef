"""Catalog tables with staged writes, so that partial output is never visible.

Overwriting a Parquet table deletes its files before the new ones exist, so a failed job loses the
table. Instead, every write goes to a new folder, and the table or partition is pointed at it only
after the write succeeds. The previous folder is retained so that in-flight reads can finish.
Each table supports a single writer at a time.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.folders import NewFolder, qualified_path
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.table_switch import (
    TableLayout,
    column_definitions,
    get_current_layout,
    sql_literal,
    resolve_table_name,
    switch_tables,
    recover_interrupted_swap,
)
from skyledger.sources.versions import VersionTracker, list_superseded_versions

VERSION_RETENTION_HOURS = 6

_KEPT = "kept"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*\.[A-Za-z_]\w*", re.ASCII)


class LoadRefused(Exception):
    """A load completed, but its output failed validation and cannot be published. Not retryable."""


@dataclass(frozen=True)
class Staged:
    """A completed write that has not yet been published to its table.

    `partitions` maps names such as `flight_month=2022-03-01` to their locations. Publishing overwrites
    the whole table unless `as_update` has set `dropping`. `aside` holds the side output of the same
    write, which is never part of the table.
    """

    table: str
    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    dropping: frozenset[str] | None = None
    metrics: Mapping[str, Any] = field(default_factory=dict)
    aside: "Staged | None" = None

    @property
    def row_count(self) -> int:
        """The number of rows written."""
        return self.metrics["row_count"]

    def showing(self, columns: Sequence[str]) -> "Staged":
        """Return a copy whose schema exposes only `columns`, without rewriting the files."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def as_update(self, dropping: Collection[str] = ()) -> "Staged":
        """Return a copy that overwrites only its own partitions and drops any others listed in `dropping`."""
        return replace(self, dropping=frozenset(dropping))


class Warehouse:
    """External Parquet tables under `root`, named `<schema>.<table>` in the session's catalog.

    `schema_prefix` isolates environments that share a catalog: with `test_`, the table
    `gold.airline_route_stats` is registered as `test_gold.airline_route_stats`.

    Versions both written and superseded by this instance are deleted after `keep_replaced_hours`.
    Versions from other runs are never deleted; use `superseded_folders` to list them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "",
        keep_replaced_hours: float = VERSION_RETENTION_HOURS,
    ) -> None:
        self.spark = spark
        self.schema_prefix = schema_prefix
        self.root = qualified_path(spark, root)
        self._versions = VersionTracker(spark, keep_replaced_hours * 3600)
        self._min_rows: dict[str, int] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, keep_replaced_hours: float = VERSION_RETENTION_HOURS
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, with a unique schema prefix."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"run_{uuid.uuid4().hex[:12]}_",
            keep_replaced_hours,
        )

    def catalog_name(self, table: str) -> str:
        """Return the validated catalog name of `table`, including the schema prefix."""
        name = self.schema_prefix + table
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"expected a table name like silver.flights, got {name!r}")
        return name

    def exists(self, table: str) -> bool:
        """Return whether `table` has been published."""
        return self.spark.catalog.tableExists(self._standing_name(table))

    def read(self, table: str) -> DataFrame:
        """Read the published version of `table`."""
        return self.spark.table(self._standing_name(table))

    def read_staged(self, staged: Staged) -> DataFrame:
        """Read a staged write, whether or not it has been published."""
        return self.spark.read.schema(staged.schema).parquet(staged.location)

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data as `table`. The files are never copied or modified."""
        self.publish(
            Staged(
                table,
                qualified_path(self.spark, path),
                self.spark.read.parquet(path).schema,
            )
        )

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | Sequence[str] = ()
    ) -> int:
        """Overwrite `table` with `rows` and return the row count."""
        staged = self.stage(table, rows, partition_by)
        self.publish(staged)
        return staged.row_count

    def stage(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | Sequence[str] = (),
        rows_per_file: int | None = None,
        metrics: Sequence[Column] = (),
        aside: str | None = None,
    ) -> Staged:
        """Write `rows` to a new version folder, which is deleted if the write fails.

        The row count and the named aggregates in `metrics` are observed during the write, without a
        second scan. `partition_by` must name non-null date or integer columns. `aside` names a column
        excluded from the table: rows where it is non-null are routed to the side output, `Staged.aside`.
        """
        folder = self._versions.new_folder(self._table_folder(table))
        is_main_output = F.isnull(aside) if aside else F.lit(True)
        partition_cols = (
            (partition_by,) if isinstance(partition_by, str) else tuple(partition_by)
        )
        metrics = [F.count_if(is_main_output).alias("row_count"), *metrics]
        if partition_cols:
            specs = F.collect_set(F.when(is_main_output, F.struct(*partition_cols)))
            metrics.append(
                F.transform(
                    specs, lambda spec: _partition_name(spec, partition_cols)
                ).alias("partitions")
            )

        if aside:
            observed = _write(
                rows.withColumn(_KEPT, is_main_output),
                folder,
                [_KEPT, *partition_cols],
                metrics,
                rows_per_file,
            )
            side_output = Staged(
                table, folder.subfolder(f"{_KEPT}=false"), rows.select(aside).schema
            )
            staged = Staged(
                table,
                folder.subfolder(f"{_KEPT}=true"),
                rows.drop(aside).schema,
                aside=side_output,
            )
        else:
            observed = _write(rows, folder, partition_cols, metrics, rows_per_file)
            staged = Staged(table, folder.path, rows.schema)
        partitions = {
            name: f"{staged.location}/{name}" for name in observed.get("partitions", ())
        }
        return replace(
            staged, partition_by=partition_cols, partitions=partitions, metrics=observed
        )

    @contextmanager
    def expecting(self, table: str, min_rows: int) -> Iterator[None]:
        """Require at least `min_rows` rows per write to `table` in this context, or `publish` raises `LoadRefused`."""
        self._min_rows[table] = min_rows
        try:
            yield
        finally:
            del self._min_rows[table]

    def publish(self, *writes: Staged) -> None:
        """Publish staged writes in order, creating missing schemas and tables. Roll back all writes if one fails."""
        for staged in writes:
            if (
                min_rows := self._min_rows.get(staged.table)
            ) and staged.row_count < min_rows:
                raise LoadRefused(
                    f"{staged.table} is unchanged: expected at least {min_rows} rows, "
                    f"but {staged.location} holds {staged.row_count}"
                )
        changes = {
            self.catalog_name(staged.table): self._change_for(staged)
            for staged in writes
        }
        for name, (old, _) in changes.items():
            if old is None:
                schema = name.partition(".")[0]
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {sql_literal(f'{self.root}/{schema}')}"
                )
            else:
                recover_interrupted_swap(self.spark, name)
        switch_tables(self.spark, changes)
        for staged, (old, new) in zip(writes, changes.values(), strict=True):
            self._versions.switched(
                {staged.location, *(old.folders if old else ())}, new.folders
            )

    def superseded_folders(self, table: str) -> list[str]:
        """List the superseded version folders of `table`, oldest first, for a retention job to delete."""
        return list_superseded_versions(
            self.spark, self._table_folder(table), self._layout(table).folders
        )

    def partition_columns(self, table: str) -> tuple[str, ...]:
        """Return the partition columns of `table`."""
        col_names = [
            row.col_name
            for row in self.spark.sql(
                f"DESCRIBE {self._standing_name(table)}"
            ).collect()
        ]
        return (
            tuple(col_names[col_names.index("# col_name") + 1 :])
            if "# col_name" in col_names
            else ()
        )

    def partitions(self, table: str) -> list[str]:
        """Return the partition names of a partitioned table, or an empty list if it has not been published."""
        if not self.exists(table):
            return []
        return [
            name
            for (name,) in self.spark.sql(
                f"SHOW PARTITIONS {self._standing_name(table)}"
            ).collect()
        ]

    def _standing_name(self, table: str) -> str:
        return resolve_table_name(self.spark, self.catalog_name(table))

    def _layout(self, table: str) -> TableLayout | None:
        return get_current_layout(self.spark, self._standing_name(table))

    def _change_for(self, staged: Staged) -> tuple[TableLayout | None, TableLayout]:
        """Return the table's layout before and after publishing `staged`."""
        old = self._layout(staged.table)
        if old is None or staged.dropping is None:
            columns = column_definitions(staged.schema, staged.partition_by)
            return old, TableLayout(
                columns, staged.location, staged.partition_by, staged.partitions
            )
        if old.partition_by != staged.partition_by:
            columns = ", ".join(staged.partition_by)
            raise ValueError(
                f"{staged.table} is not stored by {columns}; another kind of job keeps it"
            )
        retained_partitions = {
            name: folder
            for name, folder in old.partitions.items()
            if name not in staged.dropping
        }
        return old, replace(
            old, partitions={**retained_partitions, **staged.partitions}
        )

    def _table_folder(self, table: str) -> str:
        return f"{self.root}/{self.catalog_name(table).replace('.', '/')}"


def _write(
    rows: DataFrame,
    folder: NewFolder,
    partition_cols: Sequence[str],
    metrics: Sequence[Column],
    rows_per_file: int | None,
) -> dict[str, Any]:
    """Write `rows` partitioned by `partition_cols` and return the observed `metrics`. Delete `folder` on failure."""
    observation = Observation()
    writer = rows.observe(observation, *metrics).write.partitionBy(*partition_cols)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    try:
        writer.parquet(folder.path)
    except Exception:
        folder.discard()
        raise
    return observation.get


def _partition_name(spec: Column, partition_cols: Sequence[str]) -> Column:
    return F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{column}="), spec[column].cast("string"))
            for column in partition_cols
        ),
    )
