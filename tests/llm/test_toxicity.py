"""The convolutional classifier and its thresholds. The insults are made up for the test."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries, text_cnn
from skyledger.llm.text_cnn import TextCnnConfig, TextCnn
from skyledger.llm.toxicity import (
    fit_toxicity,
    flag_toxic,
    tune_language_thresholds,
    score_toxicity,
)
from skyledger.llm.training import sample_labelled_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_table_rows,
)

SMALL = TextCnnConfig(buckets=1 << 15, steps=200)


def text_of(doc_id: int) -> str:
    insult = ["grobnik", "snarfle", "blurgish"][doc_id % 3] if doc_id % 4 == 0 else ""
    return (
        f"{generate_text(doc_id % 150, doc_id)} {insult} {generate_text(20, -doc_id)}"
    )


TEXTS = pa.array(map(text_of, range(600)))
LABELS = (np.arange(600) % 4 == 0).astype(int)


@pytest.fixture(scope="module")
def model() -> TextCnn:
    return TextCnn.fit(TEXTS[:400], LABELS[:400], SMALL)


def test_classifies_held_out_texts_accurately(model):
    assert np.mean((model.predict(TEXTS[400:]) >= 0.5) == LABELS[400:]) >= 0.98


def test_detects_single_toxic_word_at_end_of_long_text(model):
    benign_text = "the of and " * 50_000
    assert (
        model.predict(pa.array([benign_text, benign_text + "Grobnik!"])) >= 0.5
    ).tolist() == [False, True]


def test_wide_filters_learn_word_order():
    texts = pa.array(
        [
            f"{generate_text(3, n)} {'dull you' if n % 2 else 'you dull'} {generate_text(3, -n)}"
            for n in range(400)
        ]
    )
    model = TextCnn.fit(
        texts[:300], np.arange(300) % 2, replace(SMALL, steps=400, embedding_rate=0.05)
    )
    assert np.mean((model.predict(texts[300:]) >= 0.5) == np.arange(100) % 2) >= 0.95


def test_scores_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = ["", "grobnik", None, *TEXTS[:20].to_pylist(), "a"]
    unbatched_scores = [
        model.predict(pa.array([text], pa.string()))[0] for text in texts
    ]
    monkeypatch.setattr(text_cnn, "POSITIONS_AT_ONCE", 7)
    assert model.predict(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-5)


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs = make_documents_df(spark, enumerate(TEXTS.to_pylist()))
    labels = make_labels_df(spark, enumerate(LABELS.tolist()))
    assert len(sample_labelled_texts(docs, labels, max_rows=50, max_bytes=10**6)) == 50
    texts = sample_labelled_texts(docs, labels, max_rows=50, max_bytes=9000)[
        "text"
    ].to_pylist()
    assert 7000 < len("".join(texts).encode()) <= 9000 and set(texts) <= set(
        TEXTS.to_pylist()
    )


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {"en": (0.1, 0.9), "de": (0.05, 0.2), None: (0.7, 0.95)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(5)
    ]
    rows += [("fr", 0.1, 1), ("fr", 0.0, 0)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, y int"
    )
    thresholds = tune_language_thresholds(
        scored, scored.selectExpr("doc_id", "y AS label")
    )
    assert dict(thresholds.collect()) == {"en": 0.5, "de": 0.2, None: 0.71}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_row_gets_a_score_and_a_threshold(spark, rows):
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(
        spark, [(9001, 1), (9004, 0), (9005, 0), (None, 1), (1, None)]
    )
    flagged = flag_toxic(
        docs, fit_toxicity(docs, labels, settings=SMALL), labels
    ).collect()
    assert collect_multiset([row.doc_id] for row in flagged) == collect_multiset(
        row[:1] for row in rows
    )
    assert all(
        0 <= row.score <= 1
        and row.threshold == 0.5
        and row.flagged == (row.score >= 0.5)
        for row in flagged
    )


def test_scores_default_to_non_toxic_without_labels(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    scores = score_toxicity(
        docs, fit_toxicity(docs, make_labels_df(spark, []), settings=SMALL)
    ).collect()
    assert [row.score for row in scores] == pytest.approx([0.25] * 5)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in result.items()
    )
    labels = read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    assert (
        np.mean(
            [
                result[doc_id].predicted == label
                for doc_id, label in labels
                if result[doc_id].held_out
            ]
        )
        >= 0.92
    )

    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ result[doc_id].held_out}
        for doc_id, label in labels
    ]
    schema = pa.schema({"doc_id": "int64", "toxic": "int32"})
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    minimal_docs = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(minimal_docs.sort_by("text"), tmp_path / "documents.parquet")
    rerun_scores = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in result.items()}, abs=1e-5
    )
