"""Labels, folds and bounded samples for models trained on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.sources.scratch import materialize, release


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def resolve_majority_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id` by majority vote. Ties, nulls and other values are dropped."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("share"))
        .where(F.col("share") != 0.5)
        .select("doc_id", (F.col("share") > 0.5).cast("int").alias("label"))
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return up to `max_rows` rows with the lowest hash of `keys`, regardless of row order or partitioning.

    A plain top-k would send `max_rows` rows from every partition to a single task. To avoid that, count the rows
    first and prefilter to a hash range expected to contain a few times `max_rows`.
    """
    row_count = df.count()
    key_hash = F.xxhash64(*keys)
    if row_count <= max_rows:
        return df
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= (3 * max_rows + 100) / row_count)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a sample of full labelled texts (`text`, `label`), capped at `max_rows` rows and `max_bytes` in total.

    Texts larger than one eighth of `max_bytes` are excluded.
    """
    sampled_labels = bounded_sample(resolve_majority_labels(labels), max_rows, "doc_id")
    texts = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "text",
            "label",
            F.octet_length("text").alias("bytes"),
        )
        .where(F.col("bytes") <= max_bytes // 8)
        .dropDuplicates(["draw"])
    )
    sizes = texts.select("draw", "bytes").orderBy("draw").limit(max_rows).toArrow()
    sampled_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    is_sampled = (
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    sample = texts.where(is_sampled).toArrow().sort_by("draw").select(["text", "label"])
    release(texts)
    return sample
