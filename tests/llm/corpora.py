"""Test corpus builders. All words, insults and credentials in these tests are synthetic."""

import itertools
import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.definitions import load_sql_definitions
from skyledger.sources.dataset import table_path

_SYLLABLES = "ka lo mi ren tu sa vel o ni dar é ü pe gu sho ban".split()
_RARE_WORDS = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=3)]
_COMMON_WORDS = "the of and to in a is it".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *"row row_key copy tie_break line position dropped kept_text n_dropped score strength label draw size".split(),
    *"offset block start length unit cluster node fingerprint spans words n_tokens item_id removed a.b".split(),
)


def generate_text(num_words: int, seed: Hashable) -> str:
    """Generate text that is about one-third stop words. Texts with different seeds share only short n-grams."""
    rng = random.Random(repr(seed))
    return " ".join(
        rng.choice(_COMMON_WORDS if rng.random() < 1 / 3 else _RARE_WORDS)
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int]) -> str:
    """Replace the word at each of `positions` with a new word."""
    position_set = set(positions)
    return " ".join(
        f"{word}x{pos}" if pos in position_set else word
        for pos, word in enumerate(text.split(" "))
    )


# Nulls, empty and very long texts, duplicate rows, and one doc_id with two different texts.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, generate_text(60, "no id")),
    (None, generate_text(60, "no id either"), None, None),
    (9004, generate_text(60, "repeated")),
    (9004, generate_text(60, "repeated")),
    (9005, generate_text(60, "one text")),
    (9005, generate_text(60, "another text")),
    (9006, generate_text(120_000, "very long")),
    (9007, "x" * 30_000),
    (-9008, "İstanbul ẞ 😀 \x00 “quoted”\N{NO-BREAK SPACE}日本語、テキスト\r\nΣΑΣ"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text, lang, source) rows; lang and source are optional."""
    records = [
        dict(zip(_SCHEMA.names, (*row, *(None, None, "en", "web")[len(row) :])))
        for row in rows
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(3)
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(
        "*",
        *(F.lit("other").alias(name) for name in COLLIDING_COLUMN_NAMES if clashing),
    )


def make_labels_df(spark: SparkSession, labels: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in labels], schema)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a dataset table as row tuples."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql_definition(name: str, data_dir: str, table: str) -> Counter:
    """Run the named SQL definition against a dataset table in DuckDB."""
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return collect_multiset(connection.sql(load_sql_definitions()[name]).fetchall())


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes: Sequence, has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    roots = {node: node for node in nodes}
    for left, right in itertools.combinations(roots, 2):
        if roots[left] != roots[right] and has_edge(left, right):
            new_root, old_root = sorted([roots[left], roots[right]])
            roots.update(
                {node: new_root for node, root in roots.items() if root == old_root}
            )
    return roots


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
