"""Remove boilerplate lines duplicated across documents, such as menus, footers and licence notices.

Everything runs in the JVM. Only line hashes and positions are aggregated; each text is shuffled once, to join
it with the positions to drop. Very frequent lines are salted across tasks to avoid skew.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import WHITE_SPACE, wrap_with_row_key, row_key, text_or_empty
from skyledger.llm.expressions import indices, let
from skyledger.llm.salting import salted_join
from skyledger.sources.scratch import materialize, release

_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents, returning `row`, `n_lines`, `n_dropped` and `kept_text` per input row.

    Texts are split on line feeds. Each line is normalised to a key by trimming ASCII whitespace and lowercasing
    A-Z. A line is dropped if its key has at least `min_chars` characters and occurs in at least `min_documents`
    documents. With `keep_first`, occurrences in the document with the lowest `doc_id` are kept. Keys are
    compared by a 128-bit hash.

    A null or empty text counts as one empty line and gives an empty `kept_text`. Rows with the same `doc_id`
    count as one document, so duplicate rows do not inflate document frequency. All null ids count as a single
    document that sorts last. Texts are never truncated, and empty input gives an empty result. All input
    columns, regardless of name, are preserved in the `row` struct.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    frequent_lines = materialize(
        lines.groupBy(*_HASH_COLUMNS)
        .agg(
            F.count_distinct(F.struct("row_key.doc_id")).alias("documents"),
            F.min("row_key.doc_id").alias("first"),
            F.count("*").alias("count"),
        )
        .where(F.col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_positions = materialize(
        salted_join(lines, frequent_lines, _HASH_COLUMNS)
        .where(
            ~(F.lit(keep_first) & F.col("row_key.doc_id").eqNullSafe(F.col("first")))
        )
        .groupBy("row_key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    release(lines, frequent_lines)

    text = text_or_empty("row.text")
    return (
        wrap_with_row_key(docs)
        .join(dropped_positions, "row_key", "left")
        .select(
            "row",
            F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
            F.when(F.col("dropped").isNull(), text)
            .otherwise(let(F.split(text, "\n"), _reassemble_text))
            .alias("kept_text"),
        )
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the `row_key`, `position` and hash of each normalised line with at least `min_chars` characters."""
    return (
        docs.select(row_key(), "text")
        .select(
            "row_key", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .where(F.octet_length("line") >= min_chars)
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.length("line") >= min_chars)
        .withColumn("key", _ascii_lower(F.col("line")))
        .select(
            "row_key",
            "position",
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS)
        )
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster but also changes non-ASCII letters, so it only handles ASCII lines."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        translated
    )


def _reassemble_text(lines: Column) -> Column:
    kept_positions = F.array_except(indices(F.size(lines)), "dropped")
    return F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
