"""Deduplicate passages across documents using paragraph-level MinHash LSH.

1. Paragraphs with identical words are deduplicated, so exact copies share one signature.
2. Signatures are split into bands, tuned so that a pair at the threshold almost certainly shares one.
3. Paragraphs that share a band are verified by the exact Jaccard similarity of their shingles.
4. Verified edges form connected components, and each component is kept only in its first document.

A passage embedded in a longer paragraph does not make the two paragraphs similar enough to match. To catch it, every
sliding window of `passage_words` words is also treated as a paragraph, with a single one-row band: its anchor.
Windows are grouped into segments and compared individually only where different segments collide, such as at passage
boundaries. Few paragraphs and segments collide, so their text is re-read instead of storing the text of every unit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import wrap_with_row_key, row_key, text_or_empty
from skyledger.llm.jaccard_links import build_verified_edges
from skyledger.llm.passage_units import (
    UNIT_COLUMNS,
    MatchConfig,
    build_shingle_sets,
    extract_text_units,
    extract_window_units,
    with_excerpts,
)
from skyledger.llm.salting import salted_join
from skyledger.operators.components import label_components
from skyledger.sources.scratch import materialize, materialize_job, release


def dedup_passages(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Remove duplicate passages. Return each input `row` as a struct, with `shares_passage`, `removed` and `kept_text`.

    A duplicate paragraph or passage is kept in the document with the minimum `doc_id` and removed from all others,
    from its first word to its last. The `removed` spans have a `start` and an exclusive `end` in code points.
    Duplicates within a single document are kept.

    Null text is treated as empty. Rows that share a `doc_id` count as one document, so they are not deduplicated
    against each other. All null ids count as one document, which sorts last. Text is never truncated, and empty
    input gives an empty result. Other columns are preserved in `row`, regardless of their names.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").select(row_key(), "text")
    removals = materialize_job(
        docs.sparkSession, lambda: _merge_spans(_find_duplicate_spans(texts, matching))
    )
    removed_spans = F.coalesce("removed", F.array())
    return (
        wrap_with_row_key(docs)
        .join(removals, "row_key", "left")
        .select(
            "row",
            F.col("removed").isNotNull().alias("shares_passage"),
            removed_spans.alias("removed"),
            _remove_spans(text_or_empty("row.text"), removed_spans).alias("kept_text"),
        )
    )


def _find_duplicate_spans(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return `row_key`, `start` and `end` for spans shared across documents. `goes` marks the occurrences to remove."""
    spark = texts.sparkSession
    units = materialize(extract_text_units(texts, matching))
    paragraphs = units.where(F.col("anchor").isNull())
    segments = materialize_job(
        spark,
        lambda: _find_colliding_segments(units.where(F.col("anchor").isNotNull())),
    )
    distinct_paragraphs = materialize(paragraphs.dropDuplicates(["unit"]))
    bucket_members = materialize_job(
        spark, lambda: _find_candidate_buckets(distinct_paragraphs)
    )

    candidate_paragraphs = distinct_paragraphs.join(
        bucket_members.select(F.col("node").alias("unit")), "unit", "semi"
    )
    candidate_segments = segments.where(
        F.col("disputed")
        & (F.col("first").isNull() | (F.col("first") == _doc_id_or_sentinel()))
    )
    columns = [*UNIT_COLUMNS, F.col("anchor").isNull().alias("is_paragraph")]
    excerpts = materialize(
        with_excerpts(
            candidate_paragraphs.select(columns).union(
                candidate_segments.select(columns)
            ),
            texts,
        )
    )
    release(distinct_paragraphs)

    windows = materialize(
        extract_window_units(
            excerpts.where(~F.col("is_paragraph")), matching.passage_words
        )
    )
    components = materialize_job(
        spark,
        lambda: _cluster_paragraphs(
            excerpts.where("is_paragraph"), bucket_members, matching
        ),
    )
    release(excerpts, bucket_members)

    clustered = salted_join(
        paragraphs.select(UNIT_COLUMNS),
        components,
        ["unit"],
        "left",
        _find_duplicate_keys(paragraphs, "unit"),
    )
    canonical_units = (
        clustered.withColumn("unit", F.coalesce("component", "unit"))
        .select(UNIT_COLUMNS)
        .union(windows)
    )
    shared_units = salted_join(
        canonical_units, _find_cross_document_keys(canonical_units, "unit"), ["unit"]
    )
    return shared_units.unionByName(
        segments.where(F.col("first").isNotNull()).select(shared_units.columns)
    ).select(
        "row_key",
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        (_doc_id_or_sentinel() != F.col("first")).alias("goes"),
    )


def _doc_id_or_sentinel() -> Column:
    return F.coalesce("row_key.doc_id", F.lit((1 << 63) - 1))


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in multiple rows, with their row `count`."""
    return materialize(df.groupBy(key).count().where(F.col("count") > 1))


def _find_cross_document_keys(units: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` found in multiple documents, with their minimum `doc_id` (`first`) and row `count`."""
    return materialize(
        units.groupBy(key)
        .agg(
            F.min(_doc_id_or_sentinel()).alias("first"),
            F.max(_doc_id_or_sentinel()).alias("last"),
            F.count("*").alias("count"),
        )
        .where(F.col("first") < F.col("last"))
        .drop("last")
    )


def _find_colliding_segments(segments: DataFrame) -> DataFrame:
    """Return the segments whose anchor occurs in multiple documents.

    If the entire segment is shared, `first` is its minimum `doc_id`. `disputed` marks anchors whose segments differ.
    """
    shared_anchors = _find_cross_document_keys(segments, "anchor")
    colliding_segments = materialize(
        salted_join(segments.drop("bands"), shared_anchors, ["anchor"], "semi")
    )
    has_multiple_units = (F.min("unit") < F.max("unit")).alias("disputed")
    anchor_stats = materialize(
        colliding_segments.groupBy("anchor").agg(
            has_multiple_units, F.count("*").alias("count")
        )
    )
    flagged_segments = salted_join(colliding_segments, anchor_stats, ["anchor"])
    return salted_join(
        flagged_segments,
        _find_cross_document_keys(colliding_segments, "unit"),
        ["unit"],
        "left",
    )


def _find_candidate_buckets(paragraphs: DataFrame) -> DataFrame:
    """Return a (`node`, `bucket`) row for each LSH bucket that a distinct paragraph shares with another."""
    bucket_members = paragraphs.select(
        F.col("unit").alias("node"), F.explode("bands").alias("bucket")
    )
    return salted_join(
        bucket_members,
        _find_duplicate_keys(bucket_members, "bucket"),
        ["bucket"],
        "semi",
    )


def _cluster_paragraphs(
    excerpts: DataFrame, bucket_members: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Map each paragraph's `unit` to the minimum unit in its `component` of verified edges, omitting self-mappings."""
    shingle_sets = materialize(build_shingle_sets(excerpts, matching.shingle_words))
    components = label_components(
        shingle_sets.select("node"),
        build_verified_edges(bucket_members, shingle_sets, matching.threshold),
    )
    return components.where(F.col("node") != F.col("component")).withColumnRenamed(
        "node", "unit"
    )


def _merge_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Return the sorted spans to remove for each `row_key` with duplicates, merging overlapping or adjacent spans."""
    row_window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max(F.when(F.col("goes"), F.col("end"))).over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("goes") & (
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    return (
        duplicate_spans.groupBy("row_key", "start", "end")
        .agg(F.max("goes").alias("goes"))
        .withColumn("span", F.count_if(starts_new_span).over(row_window))
        .groupBy("row_key", "span", "goes")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "merged"
            )
        )
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("goes"), F.col("merged")))).alias(
                "removed"
            )
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        "",
    )
