"""Fault injection helpers for testing write failures."""

import itertools

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.warehouse import Warehouse

INJECTED_FAULT_MESSAGE = "failure made up for the test"


def failing(rows: DataFrame) -> DataFrame:
    """Union `rows` with a DataFrame whose task raises when executed."""
    failing_df = rows.sparkSession.range(1).where(
        F.assert_true(F.col("id") < 0, INJECTED_FAULT_MESSAGE).isNull()
    )
    return rows.unionByName(failing_df.select(), allowMissingColumns=True)


def fail_writes(
    monkeypatch: pytest.MonkeyPatch,
    warehouse: Warehouse,
    table: str,
    num_failures: int = 1,
) -> None:
    """Make the next `num_failures` writes to `table` fail mid-write."""
    original_stage = warehouse.stage
    faults = [failing] * num_failures

    def faulty_stage(name: str, rows: DataFrame, *args, **kwargs):
        return original_stage(
            name,
            faults.pop()(rows) if name == table and faults else rows,
            *args,
            **kwargs
        )

    monkeypatch.setattr(warehouse, "stage", faulty_stage)


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Wrap `rows` so that each task's first attempt fails after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(INJECTED_FAULT_MESSAGE)

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def fail_statement(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession, fail_after: int
) -> None:
    """Fail one CREATE TABLE or ALTER TABLE statement after `fail_after` such statements have run."""
    original_sql = spark.sql
    ddl_counter = itertools.count()

    def faulty_sql(statement: str):
        if (
            statement.startswith(("CREATE TABLE", "ALTER TABLE"))
            and next(ddl_counter) == fail_after
        ):
            raise RuntimeError(INJECTED_FAULT_MESSAGE)
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", faulty_sql)
