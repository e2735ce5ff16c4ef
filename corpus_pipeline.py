"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the previous stage's output and the dataset directory containing the labels and the benchmark.
All stages except the last preserve their input columns, regardless of name. Texts are never truncated, and an
empty input produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_table
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.line_dedup import dedup_lines
from skyledger.llm.mixing import mix_sources
from skyledger.llm.queries import quality_ranking, stepped_weights
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.sources.scratch import materialize_job, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score, using a ranker and threshold derived from the labeled documents.

    Scores depend only on the text, with null treated as empty, so identical texts are kept or dropped together.
    The threshold is inclusive.
    """
    return quality_ranking(spark, sf_dir).keep(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it.

    All rows are kept, even if their text becomes empty. `n_chars` is recomputed for modified rows, and null
    texts remain null.
    """
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return dedup_lines(docs).select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of SimHash near-duplicates.

    Null and empty texts form a single group, as do copies of the same row. Null IDs sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and assign the blocks to shards according to source weights.

    Null is treated as a separate source, duplicate rows are each counted, and texts with no words are excluded.
    """
    return mix_sources(docs, stepped_weights).blocks()


PIPELINE_STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `PIPELINE_STAGES` on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet. Only the final output is retained in the scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in PIPELINE_STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
