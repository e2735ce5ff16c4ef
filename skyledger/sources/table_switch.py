"""Point catalog tables at new data files, rolling back all changes on failure."""

import json
import logging
import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """Catalog metadata for a Parquet table.

    `columns` is the column DDL. `partitions` maps names such as `flight_month=2022-03-01` to locations.
    """

    columns: str
    location: str
    partition_by: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        """The table location and all partition locations."""
        return {self.location, *self.partitions.values()}


def column_definitions(schema: StructType, partition_by: tuple[str, ...]) -> str:
    """Return the column DDL, with partition columns last to match the catalog's ordering."""
    names = [
        *(name for name in schema.names if name not in partition_by),
        *partition_by,
    ]
    return ", ".join(
        f"`{name}` {schema[name].dataType.simpleString()}" for name in names
    )


def get_current_layout(spark: SparkSession, name: str) -> TableLayout | None:
    """Return the layout of table `name`, or None if it does not exist.

    Uses the JVM external catalog because SQL only returns partition locations one at a time.
    """
    catalog = spark._jsparkSession.sharedState().externalCatalog()
    name_parts = name.lower().split(".")
    if not (catalog.databaseExists(name_parts[0]) and catalog.tableExists(*name_parts)):
        return None
    table = catalog.getTable(*name_parts)
    partition_by = tuple(table.partitionColumnNames().mkString(" ").split())
    partitions = {}
    if partition_by:
        partition_iter = catalog.listPartitions(
            *name_parts, spark._jvm.scala.Option.empty()
        ).iterator()
        while partition_iter.hasNext():
            partition = partition_iter.next()
            spec = partition.spec()
            key = "/".join(f"{column}={spec.apply(column)}" for column in partition_by)
            partitions[key] = unquote(partition.location().toString())
    columns = column_definitions(
        StructType.fromJson(json.loads(table.schema().json())), partition_by
    )
    return TableLayout(
        columns, unquote(table.location().toString()), partition_by, partitions
    )


def resolve_table_name(spark: SparkSession, name: str) -> str:
    """Return `name`, or its backup table's name if a swap is in progress or was interrupted.

    A swap's staging and backup tables coexist only between its two renames, when the backup holds the live data.
    """
    schema, table = name.lower().split(".")
    if spark.catalog.tableExists(name) or not spark.catalog.databaseExists(schema):
        return name
    candidates = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {schema} LIKE '{table}_*'").collect()
    }
    for swap_id in {candidate.rpartition("_")[2] for candidate in candidates}:
        staging_table, backup_table = _swap_names(table, swap_id)
        if {staging_table, backup_table} <= candidates:
            return f"{schema}.{backup_table}"
    return name


def recover_interrupted_swap(spark: SparkSession, name: str) -> None:
    """Restore a table's name after an interrupted swap. Only the table's single writer may call this."""
    if (backup_table := resolve_table_name(spark, name)) != name:
        logger.warning(
            "the last write to %s died part-way; going on from the table as it was before",
            name,
        )
        spark.sql(f"ALTER TABLE {backup_table} RENAME TO {name}")


def switch_tables(
    spark: SparkSession, changes: Mapping[str, tuple[TableLayout | None, TableLayout]]
) -> None:
    """Apply each table's layout change in order, rolling back completed steps on failure.

    Changing the location or only adding partitions takes one statement. Any other change creates a staging
    table and swaps it in, so readers never see a mix of old and new partitions. The swap is not atomic: between
    its two renames, only `resolve_table_name` finds the table. Dropping an external table keeps its files.
    """
    backup_tables = []
    with ExitStack() as rollback:

        def execute(statement: str, rollback_statement: str) -> None:
            spark.sql(statement)
            rollback.callback(spark.sql, rollback_statement)

        def create_table(name: str, layout: TableLayout) -> None:
            partitioning = (
                f"PARTITIONED BY ({', '.join(layout.partition_by)})"
                if layout.partition_by
                else ""
            )
            definition = f"({layout.columns}) USING parquet {partitioning} LOCATION {sql_literal(layout.location)}"
            execute(f"CREATE TABLE {name} {definition}", f"DROP TABLE {name}")
            add_partitions(name, layout.partitions)

        def add_partitions(name: str, partitions: Mapping[str, str]) -> None:
            """Add partitions, registering the rollback first because Spark adds them in batches and may fail midway."""
            if partitions:
                rollback.callback(
                    spark.sql,
                    f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition_clause, partitions))}",
                )
                clauses = " ".join(
                    f"{_partition_clause(key)} LOCATION {sql_literal(path)}"
                    for key, path in partitions.items()
                )
                spark.sql(f"ALTER TABLE {name} ADD {clauses}")

        def rename_table(old: str, new: str) -> None:
            execute(
                f"ALTER TABLE {old} RENAME TO {new}",
                f"ALTER TABLE {new} RENAME TO {old}",
            )

        for name, (old, new) in changes.items():
            if old is None:
                create_table(name, new)
            elif not new.partition_by and replace(old, location=new.location) == new:
                execute(
                    *(
                        f"ALTER TABLE {name} SET LOCATION {sql_literal(layout.location)}"
                        for layout in (new, old)
                    )
                )
            elif replace(old, partitions={**new.partitions, **old.partitions}) == new:
                add_partitions(
                    name,
                    {
                        key: path
                        for key, path in new.partitions.items()
                        if key not in old.partitions
                    },
                )
            elif spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not an external table, and redefining it would delete its data"
                )
            else:
                staging_table, backup_table = _swap_names(name, uuid.uuid4().hex)
                create_table(staging_table, new)
                rename_table(name, backup_table)
                rename_table(staging_table, name)
                backup_tables.append(backup_table)
        rollback.pop_all()

    for backup_table in backup_tables:
        try:
            spark.sql(f"DROP TABLE {backup_table}")
        except Exception:
            logger.warning(
                "the switch is complete, but %s could not be dropped",
                backup_table,
                exc_info=True,
            )


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _swap_names(name: str, swap_id: str) -> tuple[str, str]:
    return f"{name}_new_{swap_id}", f"{name}_old_{swap_id}"


def _partition_clause(partition: str) -> str:
    spec = (segment.split("=", 1) for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {sql_literal(value)}' for column, value in spec)})"
