"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import NewFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[NewFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, NewFolder] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch directories created in this scope on exit. Those created outside a scope are kept.

    DataFrames are lazy, so any result that depends on these directories must be written before the scope exits.
    """
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new scratch directory accessible to all executors."""
    return _create_folder(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back.

    This truncates the lineage, and the result survives executor loss. Spark also sees its actual size,
    so later joins broadcast it only if it is small enough.
    """
    return materialize_job(df.sparkSession, lambda: df)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job`, then delete the intermediate results that the job created."""
    folder = _create_folder(spark, "step")
    with scratch_scope():
        df = job()
        with _shuffle_cleanup(spark):
            df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_in_memory(df: DataFrame) -> DataFrame:
    """Collect `df` to the driver and rebuild it from memory. Use only for results that stay small at any scale."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).discard()


def _create_folder(spark: SparkSession, prefix: str) -> NewFolder:
    folder = NewFolder(spark, _scratch_root(spark), prefix)
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the session already configures it.

    Materializing a result makes its shuffle files obsolete, but Spark would keep them until garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch root under the checkpoint directory.

    Local sessions fall back to a temporary directory if no checkpoint directory is set. On a cluster,
    that directory would exist on only one node, so `spark.checkpoint.dir` is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/skyledger-{sc.applicationId}"
