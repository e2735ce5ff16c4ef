"""Shared streaming utilities: file sources, deduplication and query startup."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from skyledger.schema import CHANGE_SCHEMA, RAW_SCHEMA
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.updates import upsert
from skyledger.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# State is never evicted, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def watch_csv_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the path and size of each CSV file arriving in `folder`. Files must be added by atomic rename."""
    files_df = (
        _stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder)
    )
    return files_df.select("_metadata.file_path", "length")


def watch_records(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream bronze records from Parquet files arriving in `folder`."""
    return _stream_reader(spark, files_per_batch).schema(RAW_SCHEMA).parquet(folder)


def watch_changes(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream change records from Parquet files arriving in `folder`."""
    return _stream_reader(spark, files_per_batch).schema(CHANGE_SCHEMA).parquet(folder)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on `keys` (default: all columns) across its entire history.

    Unlike the batch version, streaming `dropDuplicates` shuffles every row, so all copies of a heavily
    duplicated row would go to one task. To reduce this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys or stream_df.columns)
    )


def make_upsert_writer(
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    partition_by: str | None = None,
) -> BatchWriter:
    """Return a batch writer that upserts the updated groups of a streaming aggregation into `table`."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert(warehouse, table, materialize(batch_df), keys, partition_by=partition_by)

    return write_batch


def start(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    writer: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Start or resume the streaming query that maintains `table`.

    `every` is the trigger interval, such as "1 minute". If it is None, the query processes all
    available input and stops. Scratch data is deleted after each micro-batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            writer(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        return (
            stream_df.writeStream.queryName(warehouse.catalog_name(table))
            .option(
                "checkpointLocation",
                f"{warehouse.root}/checkpoints/{warehouse.catalog_name(table)}",
            )
            .outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query started in this context keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
