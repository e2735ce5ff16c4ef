"""Tests for batched word tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.arrays import slice_by_budget, build_spanning_forest
from skyledger.llm.words import Words, hash_ranges


def tokenize_texts(texts: list[str | None]) -> list[list[str]]:
    words = Words.of(pa.array(texts, pa.string()))
    tokens = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


def test_case_and_punctuation_are_ignored():
    texts = ["It's “ÉTÉ”—No.\N{NO-BREAK SPACE}5", None, "", "日本、語"]
    assert tokenize_texts(texts) == [
        ["it", "s", "été", "no", "5"],
        [],
        [],
        ["日本", "語"],
    ]
    assert tokenize_texts([]) == []


@given(st.lists(st.text("ab é", max_size=60), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in text.split()]
    hashes = Words.of(pa.array(texts, pa.string())).hashes().tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_range_hash_depends_on_word_order_but_not_offset():
    hashes = Words.of(pa.array(["a b c x a b c b a c"])).hashes()
    original, shifted, reordered = hash_ranges(
        hashes, np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert original == shifted != reordered


def test_spans_use_code_point_offsets_and_include_adjacent_punctuation():
    texts = ["skipped", "İİ 😀 (one two!)  three"]
    text_indices, starts, lengths = Words.of(pa.array(texts)).character_spans(
        np.array([3, 5]), np.array([5, 6])
    )
    spans = [
        texts[text_index][start : start + length]
        for text_index, start, length in zip(text_indices, starts, lengths)
    ]
    assert spans == ["(one two!)  ", "three"]


def test_slices_fit_budget_unless_single_item_exceeds_it():
    assert list(slice_by_budget(np.array([4, 6, 1, 30, 0, 10]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_spanning_forest_roots_each_component_at_min_node():
    edges = build_spanning_forest(np.array([9, 7, 5, 3, 3]), np.array([7, 5, 9, 3, -4]))
    assert edges.to_pydict() == {"src": [-4, 5, 5], "dst": [3, 7, 9]}
