"""Streaming jobs for the bronze, silver and gold layers. Each produces the same rows as its batch job.

These jobs keep no state other than source offsets. The tables themselves record what has been processed, so
each micro-batch reads only the affected dates and route groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans import appends, tables
from skyledger.plans.bronze import accepted_records, stage_records
from skyledger.plans.gold import MIN_FLIGHTS
from skyledger.schema import RAW_COLUMNS
from skyledger.sources.deliveries import DeliveredFile
from skyledger.sources.updates import as_batch_partition
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runtime import start


def stream_bronze(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each CSV file from `watch_csv_files` into bronze exactly once, tagged with its `file_name`.

    Rejected files and malformed records are recorded as in the batch load and do not stop the stream.
    """
    return start(
        warehouse,
        tables.BRONZE,
        files,
        lambda batch_df, batch_id: _write_bronze_batch(warehouse, batch_df, batch_id),
        every,
    )


def stream_silver(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid flights that are not already in silver, and quarantine rejected records."""
    return start(
        warehouse,
        tables.SILVER,
        records,
        lambda batch_df, batch_id: _append_batch(warehouse, batch_df, batch_id),
        every,
    )


def stream_gold(
    warehouse: Warehouse,
    records: DataFrame,
    every: str | None = None,
    min_flights: int = MIN_FLIGHTS,
) -> StreamingQuery:
    """Load silver as in `stream_silver`, then update gold for the groups with new flights after each batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_batch(warehouse, batch_df, batch_id)
        appends.follow_silver(warehouse, min_flights)

    return start(warehouse, tables.SILVER, records, write_batch, every)


def stream_all_layers(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    min_flights: int = MIN_FLIGHTS,
) -> StreamingQuery:
    """Load bronze as in `stream_bronze`, then update silver and gold with `process_pending_batches` after each batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_bronze_batch(warehouse, batch_df, batch_id)
        process_pending_batches(warehouse, min_flights)

    return start(warehouse, tables.BRONZE, files, write_batch, every)


def process_pending_batches(
    warehouse: Warehouse, min_flights: int = MIN_FLIGHTS
) -> None:
    """Propagate each published batch of a streamed bronze table to silver and gold exactly once."""
    appends.follow_bronze(warehouse)
    appends.follow_silver(warehouse, min_flights)
    appends.merge_crowded_months(warehouse)


def _write_bronze_batch(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> None:
    records, staged_files = accepted_records(
        warehouse, [DeliveredFile(*row) for row in batch_df.collect()]
    )
    staged_bronze, staged_malformed = stage_records(
        warehouse, records, ["file_name", *RAW_COLUMNS]
    )
    warehouse.publish(
        *(
            as_batch_partition(staged, batch_id)
            for staged in (staged_files, staged_malformed, staged_bronze)
        )
    )


def _append_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
    appends.append_records(warehouse, batch_df, batch_id)
    appends.merge_crowded_months(warehouse)
