"""Tests for token counts against the tokenizer libraries run on unsplit texts."""

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries, token_counts
from skyledger.llm.token_counts import TokenCounter, count_tokens, load_counter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    read_table_rows,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x7f\x85\xa0   　▁́",
    *"a B é Σ İ ' 's 'll 12 . !! 日本 😀 the <|endoftext|> <|startoftext|> <s> <| |>".split(),
]


@cache
def whole_text_count(name: str) -> Callable[[str], int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def counter_for(name: str) -> TokenCounter:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return load_counter(path.suffix, path.read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_splitting_does_not_change_token_counts(name, texts):
    assert counter_for(name).separators
    assert counter_for(name).count(pa.array(texts, pa.string())).tolist() == list(
        map(whole_text_count(name), texts)
    )


def test_text_is_not_split_when_tokens_span_spaces():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    )
    counter = load_counter(".json", tokenizer.to_str().encode())
    assert counter.count(pa.array(["e e e "])).tolist() == [3]


def test_batches_respect_byte_limit_for_long_texts(monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 500)
    batch_sizes = []

    def count_words_spy(chunks: list[str]) -> list[int]:
        batch_sizes.append(len("".join(chunks).encode()))
        return [len(chunk.split()) for chunk in chunks]

    assert TokenCounter(count_words_spy, b" ").count(
        pa.array([generate_text(5000, 1), "", "a b"])
    ).tolist() == [5000, 0, 2]
    assert 450 < min(batch_sizes[:-1]) and max(batch_sizes) <= 500


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_all_bytes_and_tokens_for_every_row(spark, rows):
    reference_count = whole_text_count(TOKENIZER_FILES[0])
    expected = [
        (row[0], len((row[1] or "").encode()), reference_count(row[1] or ""))
        for row in rows
    ]
    assert collect_multiset(
        count_tokens(make_documents_df(spark, rows), TOKENIZER_FILES[0])
    ) == collect_multiset(expected)


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(ValueError, match="none of"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")


def test_query_flags_texts_over_token_limit(spark, sample_dir):
    reference_count = whole_text_count(TOKENIZER_FILES[0])
    rows = [
        (doc_id, len(text.encode()), reference_count(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_multiset(
        queries.token_counts(spark, sample_dir)
    ) == collect_multiset((*row, row[2] > 2048) for row in rows)
