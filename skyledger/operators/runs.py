"""Gaps-and-islands aggregation over runs of consecutive days or months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize_runs(
    df: DataFrame, keys: Sequence[str], period: Column, *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` for each key and maximal run of consecutive `period` numbers.

    `df` must have at most one row per key and period, so the number of periods bounds each window partition.
    """
    run_id = period - F.row_number().over(Window.partitionBy(*keys).orderBy(period))
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )
