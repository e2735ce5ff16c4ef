"""Tests for source mixing: target sizes, block scheduling and round-tripping text through blocks."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import mixing, queries
from skyledger.llm.mixing import (
    BlockSchedule,
    compute_capped_targets,
    mix_sources,
    permute,
)
from tests.comparison import group_by_key
from tests.faults import fail_first_task_attempt
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    split_words,
    read_table_rows,
)


def numbered_text(doc_id: int) -> str:
    """Generate text in which each word encodes its document ID and position."""
    return " " + "".join(
        f"{doc_id}:{pos}" + " \n\t"[pos % 3] for pos in range(doc_id * 7 % 90)
    )


ROWS = [
    (n, numbered_text(n), "en", "big" if n % 8 else "small" if n % 16 else None)
    for n in range(120)
]
WEIGHTS = {"big": 2, "small": 5, None: 0.3}


def test_redistributes_shortfall_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 200}
    weights = {"a": 3, "b": 2, "c": 1, "d": 1}
    assert compute_capped_targets(sizes, weights, 1, 3) == {
        "a": 30,
        "b": 300,
        "c": 870,
        "d": 0,
        "e": 0,
    }
    assert compute_capped_targets({"a": 5, "b": 5}, {"a": 1, "b": 2}, 1, 3) == {
        "a": Fraction(10, 3),
        "b": Fraction(20, 3),
    }


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1]


def test_shards_have_multinomial_variance_and_exact_totals():
    schedule = BlockSchedule(
        np.array([100_005, 40_000, 0]), np.array([50_000, 110_003, 0]), 10, 100, seed=0
    )
    shard_ranges = [(0, 64), (64, 128), (128, schedule.shards)]
    slots = pa.Table.from_batches(
        [shard for bounds in shard_ranges for shard in schedule.plan_shards(*bounds)]
    ).to_pandas()
    assert slots.groupby("source_number").length.sum().tolist() == [50_000, 110_003]
    assert not slots.duplicated(["source_number", "epoch", "block"]).any()
    assert slots.groupby("shard").size().between(99, 100).all()
    first_source_counts = (slots.source_number == 0).groupby(slots.shard).sum()
    assert first_source_counts.std() == pytest.approx(
        (100 * 5 / 16 * 11 / 16) ** 0.5, rel=0.25
    )


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(
        make_documents_df(spark, ROWS), WEIGHTS, block_words=32, shard_blocks=2
    )


def test_block_contents_match_usage_counts(mixture):
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in split_words(block.text))
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert {row.doc_id: row.taken for row in usage} == {
        doc_id: words_per_doc[doc_id] for doc_id in range(120)
    }
    assert max(word_counts.values()) == 3 and len(
        {(block.shard, block.slot) for block in blocks}
    ) == len(blocks)
    for block in blocks:
        word_doc_ids = [int(word.split(":")[0]) for word in split_words(block.text)]
        assert (len(word_doc_ids), list(dict.fromkeys(word_doc_ids))) == (
            block.n_words,
            block.doc_ids,
        )
        assert {ROWS[doc_id][3] for doc_id in word_doc_ids} == {block.source}
    for source, rows in group_by_key(usage, lambda row: row.source).items():
        assert sum(row.taken for row in rows) == round(rows[0].target)
        assert (
            sum(block.n_words < 32 for block in blocks if block.source == source) <= 3
        )


def test_mixture_is_deterministic_for_a_given_seed(spark, mixture, tmp_path):
    options = {"weights": WEIGHTS, "block_words": 32, "shard_blocks": 2}
    reordered_and_retried = fail_first_task_attempt(
        make_documents_df(spark, ROWS[::-1], clashing=False).coalesce(2)
    )
    mix_sources(reordered_and_retried, **options).write(str(tmp_path / "mixture"))
    columns = ["shard", "slot", "text"]
    written_df = spark.read.parquet(str(tmp_path / "mixture"))
    assert collect_multiset(written_df.select(columns)) == collect_multiset(
        mixture.blocks().select(columns)
    )
    assert collect_multiset(
        mix_sources(make_documents_df(spark, ROWS), seed=1, **options).usage()
    ) != collect_multiset(mixture.usage())


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_size_proportional_weights_sample_each_row_once(spark, rows):
    sizes = [
        (row[0], len(split_words(row[1])), row[3] if len(row) > 3 else "web")
        for row in rows
    ]
    weights = {
        source: sum(row[1] for row in group)
        for source, group in group_by_key(sizes, lambda row: row[2]).items()
    }
    mixture = mix_sources(make_documents_df(spark, rows), weights)
    assert collect_multiset(
        mixture.usage().select("doc_id", "taken", "source")
    ) == collect_multiset(sizes)
    word_counts = Counter(
        word for block in mixture.blocks().collect() for word in split_words(block.text)
    )
    assert word_counts == Counter(word for row in rows for word in split_words(row[1]))


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(make_documents_df(spark, ROWS), WEIGHTS)


def test_query_meets_all_source_targets(spark, sample_dir):
    result = queries.source_mixture(spark, sample_dir).collect()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in result} == sizes and all(
        row.taken <= 3 * row.size for row in result
    )
    target_weight_ratios = set()
    for source_index, (_, rows) in enumerate(
        sorted(group_by_key(result, lambda row: row.source).items())
    ):
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 0.5
        if rows[0].target < 3 * rows[0].source_size:
            target_weight_ratios.add(round(rows[0].target / (1 + source_index % 3), 6))
    assert len(target_weight_ratios) == 1 and sum(
        row.taken for row in result
    ) == pytest.approx(sum(sizes.values()), abs=10)
