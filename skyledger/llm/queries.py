"""Queries that run each corpus operator with its production settings on a full dataset directory.

The results are reports with one row per document, in which texts and spans appear as digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import format_spans, read_table
from skyledger.llm.decontamination import detect_contamination
from skyledger.llm.line_dedup import dedup_lines
from skyledger.llm.mixing import Source, mix_sources
from skyledger.llm.pivot_search import PivotIndex
from skyledger.llm.quality import Ranker, Ranking, build_preference_pairs
from skyledger.llm.secret_scan import (
    RANDOM_TOKEN_RULE,
    RandomnessModel,
    generate_synthetic_samples,
    scan_secrets,
)
from skyledger.llm.simhash import simhash_groups
from skyledger.llm.substring_dedup import dedup_passages
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, flag_toxic
from skyledger.llm.training import in_fold

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUALITY_SCORE_AT_CUT = 0.7

# (held-out fold, number of folds) for each classifier.
TOXICITY_FOLD = (0, 5)
QUALITY_FOLD = (2, 4)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th `vec_id` by inner product, with vectors quantized to 1/256."""
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < 2.0**50, F.floor(x.cast("double") * 256)),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex.build(vectors).search(queries, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a global threshold and `flagged` a per-language one."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    flagged = flag_toxic(docs, fit_toxicity(docs, labels), labels)
    return flagged.select(
        *_prediction_columns(TOXICITY_FOLD, DEFAULT_THRESHOLD),
        "lang",
        "threshold",
        "flagged",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares a passage with another, and what keep-first deduplication removes."""
    return dedup_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        "shares_passage",
        F.size("removed").cast("long").alias("n_removed"),
        (F.coalesce(F.length("row.text"), F.lit(0)) - F.length("kept_text"))
        .cast("long")
        .alias("removed_chars"),
        format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER_FILE)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the matched items and the overlap with the best-matched passage."""
    contamination = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
        "overlap",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document. Counts and the digest cover known rules; `spans` also includes model detections."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, RandomnessModel.fit(generate_synthetic_samples(docs)))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_TOKEN_RULE.kind)
    return scanned.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(known_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mixture weighted by `stepped_weights`."""
    usage = mix_sources(
        read_table(spark, data_dir, "documents"), stepped_weights
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum `doc_id` in its connected component (Hamming radius 3)."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped from each document and a digest of the remaining text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, scaled so that documents above the cutoff score at least 0.7."""
    scores = quality_ranking(spark, data_dir).scores(QUALITY_SCORE_AT_CUT)
    return scores.select(
        *_prediction_columns(QUALITY_FOLD, QUALITY_SCORE_AT_CUT), "strength"
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> Ranking:
    """Rank the dataset's documents, using its quality labels to fit the ranker and choose the cutoff."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    return Ranking.of(
        docs, Ranker.fit(docs, build_preference_pairs(labels)), labels=labels
    )


def stepped_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return {source: 1 + index % 3 for index, source in enumerate(sources)}


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~in_fold(*held_out))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _prediction_columns(held_out: tuple[int, int], threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        in_fold(*held_out).alias("held_out"),
        F.col("score"),
        predicted,
    ]
