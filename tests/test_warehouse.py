"""Tests for replacing and updating warehouse tables without data loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from skyledger.sources.updates import append_batch, upsert
from tests.builders import collect_sorted_rows
from tests.faults import INJECTED_FAULT_MESSAGE, failing, fail_first_task_attempt

TABLE = "silver.numbers"


def test_failed_write_preserves_table_and_leaves_no_orphan_files(
    spark, warehouse, tmp_path
):
    assert warehouse.replace(TABLE, spark.range(3)) == 3
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        warehouse.replace(TABLE, failing(spark.range(7)).coalesce(1))
    assert warehouse.read(TABLE).count() == 3
    assert len(list(tmp_path.glob("warehouse/*/numbers/version-*"))) == 1


def test_task_retry_does_not_duplicate_rows_or_inflate_row_count(spark, warehouse):
    assert (
        warehouse.replace(
            TABLE, fail_first_task_attempt(spark.range(50_000, numPartitions=2))
        )
        == 50_000
    )
    assert warehouse.read(TABLE).count() == 50_000


def test_existing_reader_keeps_its_snapshot_after_replace(spark, warehouse):
    warehouse.replace(TABLE, spark.range(3))
    snapshot_df = warehouse.read(TABLE)
    warehouse.replace(TABLE, spark.range(7))
    assert (snapshot_df.count(), warehouse.read(TABLE).count()) == (3, 7)


def test_schema_and_partitioning_can_change_between_versions(spark, warehouse):
    warehouse.replace(TABLE, spark.range(2))
    warehouse.replace(
        TABLE, spark.range(2).selectExpr("'x' AS text", "id"), partition_by="id"
    )
    assert (
        warehouse.partition_columns(TABLE),
        collect_sorted_rows(warehouse.read(TABLE)),
    ) == (("id",), [("x", 0), ("x", 1)])
    warehouse.replace(TABLE, spark.range(1).selectExpr("'y' AS text", "id"))
    assert (
        warehouse.partition_columns(TABLE),
        collect_sorted_rows(warehouse.read(TABLE)),
    ) == ((), [("y", 0)])


def test_failed_swap_rolls_back_to_previous_table(spark, warehouse, monkeypatch):
    warehouse.replace(TABLE, spark.range(2))
    original_sql = spark.sql

    def fail_final_rename(statement: str):
        if "_new_" in statement and "RENAME" in statement:
            raise RuntimeError(INJECTED_FAULT_MESSAGE)
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_final_rename)
    with pytest.raises(RuntimeError, match=INJECTED_FAULT_MESSAGE):
        warehouse.replace(TABLE, spark.range(1).selectExpr("'x' AS text"))
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(0,), (1,)]


def test_writer_crash_between_renames_preserves_earlier_batches(
    spark, warehouse, monkeypatch
):
    for batch_id in (0, 1):
        append_batch(warehouse, TABLE, spark.range(1), batch_id)
    original_sql, failed_statements = spark.sql, []

    def crash_at_final_rename(statement: str):
        if failed_statements or ("_new_" in statement and "RENAME" in statement):
            failed_statements.append(statement)
            raise RuntimeError(INJECTED_FAULT_MESSAGE)
        return original_sql(statement)

    for _ in range(2):
        failed_statements.clear()
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match=INJECTED_FAULT_MESSAGE
        ):
            patch.setattr(spark, "sql", crash_at_final_rename)
            append_batch(warehouse, TABLE, spark.range(5, 6), 1)
        assert warehouse.exists(TABLE) and not spark.catalog.tableExists(
            warehouse.catalog_name(TABLE)
        )
        assert collect_sorted_rows(warehouse.read(TABLE), "batch_id", "id") == [
            (0, 0),
            (1, 0),
        ]

    append_batch(warehouse, TABLE, spark.range(5, 6), 1)
    assert collect_sorted_rows(
        spark.table(warehouse.catalog_name(TABLE)), "batch_id", "id"
    ) == [(0, 0), (1, 5)]
    spark.sql(f"DROP TABLE {warehouse.catalog_name(TABLE)}")
    assert not warehouse.exists(TABLE)


@pytest.mark.parametrize(
    ("ids", "kept", "apart"),
    [((0, 3), [0], [1, 2]), ((1, 2), [], [1]), ((0, 0), [], [])],
)
def test_side_output_rows_are_excluded_from_table(spark, warehouse, ids, kept, apart):
    staged = warehouse.stage(
        TABLE,
        spark.range(*ids).selectExpr("id", "nullif(id, 0) AS other"),
        aside="other",
    )
    warehouse.publish(staged)
    assert (staged.row_count, collect_sorted_rows(warehouse.read(TABLE))) == (
        len(kept),
        list(zip(kept)),
    )
    assert collect_sorted_rows(warehouse.read_staged(staged.aside)) == list(zip(apart))


def test_replace_preserves_attached_source_files(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "someone else's data")
    spark.range(5).write.parquet(source_path)
    warehouse.attach(TABLE, source_path)
    assert warehouse.read(TABLE).count() == 5
    warehouse.replace(TABLE, spark.range(1).selectExpr("'x' AS text"))
    assert spark.read.parquet(source_path).count() == 5


def test_replace_does_not_drop_managed_table(spark, warehouse):
    warehouse.replace("silver.other", spark.range(1))
    spark.range(5).write.saveAsTable(warehouse.catalog_name(TABLE))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace(TABLE, spark.range(1).selectExpr("'x' AS text"))
    assert warehouse.read(TABLE).count() == 5


def test_replace_rejects_invalid_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("silver.../elsewhere", spark.range(1))


def test_upsert_inserts_updates_and_deletes_only_in_affected_partitions(
    spark, warehouse
):
    def make_df(values_sql: str):
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(key, value, part)")

    warehouse.replace(
        TABLE,
        make_df("('a', 1, 1), (NULL, 1, 2), ('c', 1, 2), ('d', 1, 3)"),
        partition_by="part",
    )
    unaffected_files = [
        path for path in warehouse.read(TABLE).inputFiles() if "part=1" in path
    ]
    updates_df = make_df("(NULL, 2, 2), ('e', 2, 4)")
    upsert(
        warehouse,
        TABLE,
        updates_df,
        ["key"],
        affected=updates_df.union(make_df("('d', 0, 3)")),
        partition_by="part",
    )
    assert collect_sorted_rows(warehouse.read(TABLE)) == [
        (None, 2, 2),
        ("a", 1, 1),
        ("c", 1, 2),
        ("e", 2, 4),
    ]
    assert unaffected_files and set(unaffected_files) <= set(
        warehouse.read(TABLE).inputFiles()
    )


def test_replayed_batch_overwrites_its_own_rows(spark, warehouse):
    for batch_id, row_count in [(0, 2), (1, 5), (1, 1), (2, 0)]:
        append_batch(warehouse, TABLE, spark.range(row_count), batch_id)
    assert collect_sorted_rows(warehouse.read(TABLE), "batch_id", "id") == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_append_batch_rejects_table_not_partitioned_by_batch_id(spark, warehouse):
    warehouse.replace(TABLE, spark.range(2))
    with pytest.raises(ValueError, match="not stored by batch_id"):
        append_batch(warehouse, TABLE, spark.range(5), 0)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_df = materialize(spark.range(2))
        with pytest.raises(ZeroDivisionError), scratch_scope():
            inner_df = materialize(spark.range(3))
            print(inner_df.count() / 0)
        assert outer_df.count() == 2 and not get_data_dir(inner_df).exists()
    assert unscoped_df.count() == 1 and not get_data_dir(outer_df).exists()


def test_release_accepts_only_materialized_dataframes(spark, tmp_path):
    materialized_df = materialize(spark.range(1))
    [scratch_dir] = {
        Path(path.removeprefix("file://")).parent
        for path in materialized_df.inputFiles()
    }
    release(materialized_df)
    assert not scratch_dir.exists()
    spark.range(1).write.parquet(str(tmp_path / "given"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(tmp_path / "given")))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(sparkContext=spark_context, conf=conf)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert create_scratch_folder(configured_session, "step").startswith(
        "hdfs:///shared/skyledger-app/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_cluster_session({}), "step")
