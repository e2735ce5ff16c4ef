"""End-to-end tests for the five-stage corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.corpus import read_table
from skyledger.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_labels_df,
    generate_text,
)

FOOTER = generate_text(6, "footer")
ITEM = generate_text(30, "item")
ORIGINAL = generate_text(300, "original")
CLEAN = [
    (
        n,
        f"{generate_text(20 + 7 * n, n)}\n{generate_text(30, -n)}",
        "en",
        f"source {n % 3}",
    )
    for n in range(1, 61)
]
# Deliberately corrupted, low-quality documents.
NOISY_ROWS = [
    (n, generate_text(20 + n, n).replace(" ", "### ")) for n in range(100, 115)
]
INJECTED_ROWS = [
    (200, f"{generate_text(80, 200)}\n{FOOTER}"),
    (201, f"{generate_text(80, 201)}\n{FOOTER}"),
    (300, ORIGINAL),
    (301, ORIGINAL.replace(" ", "\n", 1)),
    (400, f"{generate_text(80, 400)} {ITEM}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    make_documents_df(
        spark, CLEAN + NOISY_ROWS + INJECTED_ROWS, clashing=False
    ).write.parquet(f"{path}/documents.parquet")
    labels = make_labels_df(
        spark, [(row[0], int(row in CLEAN)) for row in CLEAN + NOISY_ROWS[:10]]
    )
    labels.withColumnRenamed("label", "quality").write.parquet(f"{path}/labels.parquet")
    spark.range(1).toDF("item_id").withColumn("text", F.lit(ITEM)).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_each_stage_removes_only_expected_content(spark, folder):
    docs, removed_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in collect_multiset(docs.select("doc_id"))
                - collect_multiset(output_df.select("doc_id"))
            )
        )
        docs = output_df
    assert removed_ids == [[row[0] for row in NOISY_ROWS], [], [301], [400]]
    footer_docs = docs.where("doc_id IN (200, 201)").select("text", "n_chars")
    assert collect_multiset(footer_docs) == collect_multiset(
        (text, len(text)) for text in (INJECTED_ROWS[0][1], generate_text(80, 201))
    )


def test_pipeline_mixes_remaining_documents(spark, folder):
    blocks = corpus_pipeline.run(spark, folder).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        *range(1, 61),
        200,
        201,
        300,
    }
    expected_word_count = sum(len(row[1].split()) for row in CLEAN) + 86 + 80 + 300
    assert sum(block.n_words for block in blocks) == pytest.approx(
        expected_word_count, abs=2
    )


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]]
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, folder, stage):
    docs = make_documents_df(spark, CLEAN[:5] + EDGE_CASE_ROWS)
    output_df = stage(spark, docs, folder)
    rows = collect_multiset(output_df)
    assert output_df.dtypes == docs.dtypes and collect_multiset(
        make_documents_df(spark, CLEAN[:5])
    ) <= rows <= collect_multiset(docs)


def test_all_stages_handle_empty_input(spark, folder):
    docs = make_documents_df(spark, [])
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = stage(spark, docs, folder)
    assert docs.isEmpty()
