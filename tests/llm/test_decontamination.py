"""Tests for detecting injected benchmark items, and for the distributed SVD against a dense reference."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import linear_algebra, queries
from skyledger.llm.decontamination import (
    ContaminationThresholds,
    Screen,
    Targets,
    detect_contamination,
    drop_contaminated,
    find_matches,
    weighted_lcs_score,
)
from skyledger.llm.latent_space import LatentSpace, Passages
from skyledger.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    replace_words,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    generate_text(15 + item_id % 50, ("item", item_id)) for item_id in range(300)
]
QUESTION = generate_text(40, "question")
ANSWER = "Forty-two parsecs"


def benchmark(spark):
    rows = [(n, text, None) for n, text in enumerate(BENCHMARK_ITEMS)] + [
        (500, QUESTION, ANSWER)
    ]
    rows += [
        rows[0],
        (501, None, None),
        (502, "", ""),
        (503, "the of", None),
        (None, generate_text(30, "nameless"), None),
    ]
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


def make_contaminated_doc(doc_id: int, passage: str) -> tuple:
    return (
        doc_id,
        f"{generate_text(doc_id % 97, doc_id)} {passage} {generate_text(doc_id % 89, -doc_id)}",
    )


def paraphrase(text: str) -> str:
    """Simulate a paraphrase by replacing every fifth word, inserting filler words and title-casing."""
    return replace_words(text, range(2, 99, 5)).replace(" the ", " well the ").title()


LOOSE_PARAPHRASE = replace_words(QUESTION, range(1, 40, 2))
ROWS = [
    *(make_contaminated_doc(1000 + n, BENCHMARK_ITEMS[n]) for n in range(100)),
    *(
        make_contaminated_doc(2000 + n, paraphrase(BENCHMARK_ITEMS[n]))
        for n in range(100, 200)
    ),
    *(
        make_contaminated_doc(3000 + n, " ".join(reversed(BENCHMARK_ITEMS[n].split())))
        for n in range(220, 240)
    ),
    *((4000 + n, generate_text(500, ("clean", n))) for n in range(200)),
    make_contaminated_doc(5001, f"{LOOSE_PARAPHRASE}? It is {ANSWER.upper()}."),
    make_contaminated_doc(5002, f"{LOOSE_PARAPHRASE}? Nobody knows."),
    make_contaminated_doc(5003, ANSWER),
    make_contaminated_doc(5006, " ".join(QUESTION.split()[5:20])),
    make_contaminated_doc(5007, " ".join(QUESTION.split()[5:15])),
    (5004, generate_text(30, "nameless")),
    (
        5005,
        f"{generate_text(50_000, 'long')} {BENCHMARK_ITEMS[7]}\n{BENCHMARK_ITEMS[3]}",
    ),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def results(spark) -> list:
    return detect_contamination(
        make_documents_df(spark, ROWS), benchmark(spark)
    ).collect()


@pytest.fixture(scope="module")
def items_in(results) -> dict:
    return {row.doc_id: row.item_ids for row in results if row.contaminated}


def test_detects_all_verbatim_items(items_in):
    assert [items_in.get(1000 + n) for n in range(100)] == [[n] for n in range(100)]
    assert items_in[5005] == [3, 7] and items_in[5004] == []


def test_detects_paraphrases(items_in):
    assert sum(items_in.get(2000 + n) == [n] for n in range(100, 200)) >= 97


def test_does_not_flag_clean_text_or_reordered_words(items_in):
    assert not [doc_id for doc_id in items_in if 3000 <= doc_id < 5000]


def test_weak_match_requires_answer(items_in):
    assert [items_in.get(doc_id) for doc_id in (5001, 5002, 5003)] == [
        [500],
        None,
        None,
    ]


def test_flags_long_excerpts_but_not_short_ones(items_in):
    assert [items_in.get(doc_id) for doc_id in (5006, 5007)] == [[500], None]


def test_does_not_flag_edge_case_rows(results):
    edge_cases = [
        (n, contaminated, overlap)
        for n, contaminated, _, overlap in results
        if n is None or abs(n) > 9000
    ]
    assert collect_multiset(edge_cases) == collect_multiset(
        (row[0], False, 0) for row in EDGE_CASE_ROWS
    )


def test_splitting_benchmark_into_blocks_preserves_matches(spark):
    matches = find_matches(
        make_documents_df(spark, ROWS[:20]), benchmark(spark), block_bytes=30_000
    )
    expected = collect_multiset((1000 + n, n, 1) for n in range(20))
    assert (
        collect_multiset(matches.select("row_key.doc_id", "item_id", "overlap"))
        == expected
    )


def test_detects_item_at_every_offset_when_benchmark_is_smaller_than_rank(spark):
    docs = make_documents_df(
        spark,
        [make_contaminated_doc(n, BENCHMARK_ITEMS[20]) for n in range(32)]
        + [(99, generate_text(50_000, "clean"))],
    )
    assert collect_multiset(
        drop_contaminated(docs, benchmark(spark).where("item_id = 20")).select("doc_id")
    ) == collect_multiset([(99,)])


def test_prefilter_keeps_all_matches_and_rejects_most_clean_text(spark, monkeypatch):
    rows = [
        *ROWS[95:110],
        *ROWS[215:222],
        *(row for row in ROWS if row[0] in (5001, 5002, 5006, 5007)),
    ]
    items = benchmark(spark).where(
        "item_id BETWEEN 95 AND 110 OR item_id BETWEEN 230 AND 240 OR item_id >= 500"
    )
    targets = Targets.of(
        items.toArrow(),
        LatentSpace.fit(make_documents_df(spark, rows), items),
        ContaminationThresholds(min_cosine=-9),
    )
    batch = pa.record_batch(list(zip(*rows)), names=["row_key", "text"])
    prefiltered_matches = targets.matches(batch)
    original_passes = Screen.passes
    masks = []

    def accept_all(*args) -> np.ndarray:
        masks.append(original_passes(*args))
        return np.ones_like(masks[-1])

    monkeypatch.setattr(Screen, "passes", accept_all)
    assert (
        targets.matches(batch) == prefiltered_matches and len(prefiltered_matches) == 17
    )
    masks.clear()
    targets.matches(
        pa.record_batch({"row_key": [1], "text": [generate_text(3000, "clean")]})
    )
    assert np.concatenate(masks).mean() < 0.02


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = make_documents_df(spark, ROWS[:3])
    assert collect_multiset(
        drop_contaminated(docs, benchmark(spark).drop("answer").limit(0))
    ) == collect_multiset(docs)
    assert detect_contamination(
        make_documents_df(spark, []), benchmark(spark)
    ).isEmpty()


def test_latent_components_match_dense_svd(spark, monkeypatch):
    monkeypatch.setattr(linear_algebra, "FAN_IN", 2)
    corpora = [[generate_text(200, n) for n in range(40)], BENCHMARK_ITEMS[:4]]
    space = LatentSpace.fit(
        *(make_documents_df(spark, enumerate(texts)) for texts in corpora),
        rank=4,
        passes=2,
    )
    vocabulary, matrices = space.vocabulary, []
    for texts in corpora:
        words = Words.of(pa.array(texts))
        terms = Passages.of(words.hashes(), words.counts, 32).terms
        matrix = np.zeros((len(terms), len(vocabulary.column_idf)))
        matrix[np.arange(len(terms))[:, None], vocabulary.columns[terms]] = (
            vocabulary.idf[terms]
        )
        matrices.append(
            matrix[:, 1:]
            / np.linalg.norm(vocabulary.idf[terms], axis=1)[:, None]
            / len(terms) ** 0.5
        )
    _, singular_values, expected_components = np.linalg.svd(np.vstack(matrices))
    scale = np.maximum(singular_values[:4] * len(matrices[1]) ** 0.5, 1)
    components = space.loadings[1:] / vocabulary.column_idf[1:, None] * scale
    assert np.abs(np.diag(expected_components[:4] @ components)) == pytest.approx(
        np.ones(4), abs=0.01
    )


def test_weighted_lcs_matches_recursive_reference():
    rng = random.Random(5)
    for _ in range(50):
        left, right = (rng.choices(range(1, 5), k=rng.randrange(12)) for _ in range(2))

        @cache
        def lcs(i: int, j: int) -> int:
            if i == len(left) or j == len(right):
                return 0
            return max(
                lcs(i + 1, j),
                lcs(i, j + 1),
                lcs(i + 1, j + 1) + left[i] * (left[i] == right[j]),
            )

        assert weighted_lcs_score(np.equal.outer(left, right), np.array(left)) == lcs(
            0, 0
        )


def test_query_detects_benchmark_items_in_sample_dataset(spark, sample_dir):
    items = [
        text.lower() for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text.lower() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= len(verbatim_ids) + 2
    )
