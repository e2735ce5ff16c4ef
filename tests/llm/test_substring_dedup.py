"""Tests for passage deduplication using all-pairs references and injected duplicates."""

import random

import pytest

from skyledger.llm import queries
from skyledger.llm.corpus import row_key
from skyledger.llm.jaccard_links import build_verified_edges
from skyledger.llm.passage_units import MatchConfig, extract_text_units
from skyledger.llm.substring_dedup import dedup_passages
from tests.comparison import group_by_key
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connected_components,
    collect_multiset,
    make_documents_df,
    generate_text,
    replace_words,
    read_table_rows,
)

PARAGRAPH = generate_text(204, "paragraph")
PASSAGES = [generate_text(50, ("passage", i)) for i in range(30)]


def make_doc_with_paragraph(doc_id: int, paragraph: str) -> tuple:
    return (
        doc_id,
        f"İ😀 {generate_text(10, doc_id)}\n{paragraph}\n{generate_text(40, -doc_id)}",
    )


def make_doc_with_inline_passage(doc_id: int, passage: str) -> tuple:
    return (
        doc_id,
        f"{generate_text(100 + doc_id % 7, doc_id)} opens{doc_id} {passage} closes{doc_id} {generate_text(100, -doc_id)}",
    )


ROWS = [
    make_doc_with_paragraph(1, PARAGRAPH),
    make_doc_with_paragraph(2, PARAGRAPH.upper().replace(" ", ", ")),
    make_doc_with_paragraph(3, replace_words(PARAGRAPH, [20, 60, 100])),
    make_doc_with_paragraph(4, replace_words(PARAGRAPH, [20, 60, 100, 130, 160, 190])),
    make_doc_with_paragraph(5, replace_words(PARAGRAPH, range(7, 204, 25))),
    (None, PARAGRAPH),
    (6, "\n".join([generate_text(80, "twice in one text")] * 2)),
    *(
        make_doc_with_paragraph(doc_id, generate_text(31, "too short"))
        for doc_id in (7, 8)
    ),
    *(
        make_doc_with_inline_passage(doc_id, generate_text(49, "nearly long enough"))
        for doc_id in (10, 11)
    ),
    *(
        make_doc_with_inline_passage(base_id + i, passage)
        for base_id in (100, 200)
        for i, passage in enumerate(PASSAGES)
    ),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def results(spark) -> list:
    return (
        dedup_passages(make_documents_df(spark, ROWS))
        .selectExpr("row.doc_id", "row.text", "* EXCEPT (row)")
        .collect()
    )


@pytest.fixture(scope="module")
def by_id(results) -> dict:
    return {row.doc_id: row for row in results}


def test_lsh_banding_meets_target_recall():
    assert MatchConfig().banding == (14, 5)
    for threshold in (0.5, 0.7, 0.9, 1):
        num_bands, rows_per_band = MatchConfig(threshold=threshold).banding
        assert (
            1 - (1 - threshold**rows_per_band) ** num_bands >= 0.995
            and num_bands * rows_per_band <= 72
        )


def test_transitively_similar_paragraphs_are_kept_only_in_first_document(by_id):
    assert by_id[1].shares_passage and not by_id[1].removed
    for doc_id in (2, 3, 4):
        assert by_id[doc_id].kept_text == make_doc_with_paragraph(doc_id, "")[
            1
        ].replace("\n\n", "\n")


def test_ignores_dissimilar_short_and_intra_document_repeats(by_id):
    assert not any(by_id[doc_id].shares_passage for doc_id in (5, 6, 7, 8))


def test_detects_all_inline_fifty_word_passages(by_id):
    for i, passage in enumerate(PASSAGES):
        original = by_id[100 + i]
        duplicate = by_id[200 + i]
        assert original.shares_passage and not original.removed
        [(start, end)] = duplicate.removed
        assert duplicate.text[start:end] == passage + " "


def test_ignores_passage_one_word_below_minimum_length(by_id):
    assert not by_id[10].shares_passage and not by_id[11].shares_passage


@pytest.mark.parametrize("anchor_words", [2, 5])
def test_removes_exactly_the_words_in_windows_seen_in_earlier_documents(
    spark, anchor_words
):
    rng, window_size = random.Random(anchor_words), 9
    word_pool = generate_text(150, "pool").split() + ["ha"] * 25 + ["tic", "tac"] * 12
    starts = [
        [rng.randrange(len(word_pool)) for _ in range(rng.randrange(5))]
        for _ in range(70)
    ]
    texts = [
        [
            word
            for start in doc_starts
            for word in word_pool[start : start + rng.randrange(3, 22)]
        ]
        for doc_starts in starts
    ]
    texts += texts[:10]
    windows = [
        [
            tuple(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        for text in texts
    ]

    def compute_expected(doc_id: int) -> tuple:
        earlier_windows = set().union(*windows[:doc_id])
        other_windows = set().union(*windows[:doc_id], *windows[doc_id + 1 :])
        removed_positions = {
            start + offset
            for start, window in enumerate(windows[doc_id])
            if window in earlier_windows
            for offset in range(window_size)
        }
        return not other_windows.isdisjoint(windows[doc_id]), [
            word
            for position, word in enumerate(texts[doc_id])
            if position not in removed_positions
        ]

    config = MatchConfig(
        min_words=1000, passage_words=window_size, anchor_words=anchor_words
    )
    actual = (
        dedup_passages(
            make_documents_df(spark, enumerate(map(" ".join, texts))), config
        )
        .orderBy("row.doc_id")
        .collect()
    )
    assert [(row.shares_passage, row.kept_text.split()) for row in actual] == list(
        map(compute_expected, range(len(texts)))
    )


def test_periodic_text_produces_single_span(spark):
    docs = make_documents_df(
        spark, [(1, "ha " * 50_000), (2, "ha " * 60), (3, "tic tac " * 50_000)]
    ).select(row_key(), "text")
    spans = (
        extract_text_units(docs, MatchConfig())
        .where("anchor IS NOT NULL")
        .select("row_key.doc_id", "start", "length")
    )
    assert collect_multiset(spans) == collect_multiset(
        [(1, 0, 150_000), (2, 0, 180), (3, 0, 400_000)]
    )


def test_kept_text_and_removed_spans_reconstruct_original(results):
    for row in results:
        text = row.kept_text
        for start, end in row.removed:
            text = text[:start] + row.text[start:end] + text[start:]
        assert text == (row.text or "")


def test_edge_case_rows_are_preserved_and_null_id_sorts_last(results):
    actual = collect_multiset(
        (row.doc_id, row.kept_text)
        for row in results
        if row.doc_id is None or abs(row.doc_id) > 9000
    )
    assert actual == collect_multiset(
        [(None, ""), *((row[0], row[1] or "") for row in EDGE_CASE_ROWS)]
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_passages(make_documents_df(spark, [])).isEmpty()


def test_bucket_leaders_and_tiling_preserve_connected_components(spark):
    rng = random.Random(4)
    shingle_sets = {
        node: set(rng.sample(range(13), rng.randrange(7, 11))) for node in range(90)
    }
    buckets = {node: {node % 2, 2 + node % 5} for node in shingle_sets}
    members = spark.createDataFrame(
        [(bucket, node) for node in shingle_sets for bucket in buckets[node]],
        "bucket long, node long",
    )
    shingles = spark.createDataFrame(
        [(node, list(shingle_sets[node])) for node in shingle_sets],
        "node long, shingles array<long>",
    )
    edges = set(
        map(tuple, build_verified_edges(members, shingles, 0.8, tile_size=8).collect())
    )

    def is_match(left: int, right: int) -> bool:
        is_similar = 5 * len(shingle_sets[left] & shingle_sets[right]) >= 4 * len(
            shingle_sets[left] | shingle_sets[right]
        )
        return is_similar and bool(buckets[left] & buckets[right])

    expected = connected_components(list(shingle_sets), is_match)
    assert (
        connected_components(list(shingle_sets), lambda *pair: pair in edges)
        == expected
        and 5 < len(set(expected.values())) < 80
    )


def test_query_detects_all_fifty_word_duplicates(spark, sample_dir):
    words_by_doc = {
        doc_id: text.split()
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    words_by_doc = {
        doc_id: [word for word in words if any(map(str.isalnum, word))]
        for doc_id, words in words_by_doc.items()
    }
    window_hashes = [
        (hash(tuple(words[start : start + 50])), doc_id)
        for doc_id, words in words_by_doc.items()
        for start in range(len(words) - 49)
    ]
    doc_id_groups = [
        sorted({doc_id for _, doc_id in group})
        for group in group_by_key(window_hashes, lambda pair: pair[0]).values()
    ]
    expected_ids = {doc_id for group in doc_id_groups for doc_id in group[1:]}
    actual_ids = {
        row.doc_id
        for row in queries.repeated_passages(spark, sample_dir)
        .where("n_removed > 0")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= actual_ids
        and len(actual_ids) <= 1.2 * len(expected_ids)
    )
