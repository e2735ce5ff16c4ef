"""Tests for SimHash grouping against an all-pairs reference."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm import queries, simhash
from skyledger.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connected_components,
    collect_multiset,
    make_documents_df,
    split_words,
    generate_text,
    replace_words,
    read_table_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_groups(rows: list[tuple], radius: int = 3) -> list[tuple]:
    """Append the expected component ID to each (doc_id, fingerprint) row."""
    components = connected_components(
        sorted({fingerprint for _, fingerprint in rows}),
        lambda a, b: (a ^ b).bit_count() <= radius,
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in rows
    ]


def collect_simhash_groups(docs, **kwargs) -> list[tuple]:
    rows = simhash_groups(docs, **kwargs).collect()
    return [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]


@pytest.mark.parametrize(
    ("radius", "slice_size"), [(0, 20), (3, 20), (3, 1000), (5, 20)]
)
def test_slicing_and_tiling_preserve_connected_components(
    spark, monkeypatch, radius, slice_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    monkeypatch.setattr(simhash, "LINKS_AT_ONCE", 20)
    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", slice_size)
    docs = make_documents_df(
        spark,
        [
            (doc_id, str(value - 2**64 * (value >> 63)))
            for doc_id, value in enumerate(fingerprints)
        ],
    )
    expected = reference_groups(list(enumerate(fingerprints)), radius)
    assert collect_multiset(
        collect_simhash_groups(docs, radius=radius, tile_size=2)
    ) == collect_multiset(expected)


def test_prunes_tile_pairs_with_distant_popcounts(spark):
    rows = [(0, 0), (0b111, 0), (0b1111, 0), (0b11 << 16, 0), (0, 1)]
    tiles = simhash._build_tiles(
        spark.createDataFrame(rows, "node long, slice int"), 10
    )
    pairs = (
        simhash._find_candidate_tile_pairs(tiles, 3)
        .where("left != right")
        .select("left.counts", "right.counts")
    )
    assert collect_multiset(pairs) == collect_multiset([(0, 3), (3, 4), (0, 2 * 64)])


def test_edge_cases_and_ties_match_reference(spark):
    text = generate_text(600, "original")
    rows = [
        (5, text),
        (3, text.upper()),
        (4, replace_words(text, [9])),
        (None, text),
        (6, "One"),
        (7, "a b c d"),
        *EDGE_CASE_ROWS,
    ]
    expected = reference_groups(
        [(row[0], reference_fingerprint(row[1])) for row in rows]
    )
    assert collect_multiset(
        collect_simhash_groups(make_documents_df(spark, rows))
    ) == collect_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(300, "copied")
    null_id_text = generate_text(300, "without an id")
    rows = [
        (2, text),
        (1, text, "en"),
        (1, text, "de"),
        (None, text),
        (None, null_id_text),
        (None, null_id_text),
        (8, None),
        (7, ""),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "extra", F.create_map(F.lit(1), F.lit(2))
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated.select("doc_id", "text")) == collect_multiset(
        [(1, text), (None, null_id_text), (7, "")]
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_simhash_groups(make_documents_df(spark, [])) == []


def test_query_matches_all_pairs_reference(spark, sample_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert collect_multiset(
        queries.simhash_components(spark, sample_dir)
    ) == collect_multiset(expected)
