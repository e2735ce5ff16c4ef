"""Corpus table schemas, readers and join keys.

Every operator reads an integer `doc_id`, `text`, and any other column named in its docstring. Additional
columns are ignored, so their names cannot collide with an operator's internal columns.

A `doc_id` may be null or duplicated, so results are joined back on `row_key`, which also includes a hash of
the text. Rows share a result only if they have the same `doc_id` and text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.dataset import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a dataset directory. `embeddings` and `benchmark` use their stored Parquet schema."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[table])
        if table in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, table))


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null join key from `doc_id` and a hash of `text`."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add `row_key` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, joining each struct's `fields` with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
