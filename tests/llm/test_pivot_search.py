"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.pivot_search import (
    METRICS,
    Block,
    PivotIndex,
    compute_pivot_distances,
)
from tests.llm.corpora import collect_multiset, run_sql_definition


def brute_force_search(
    rows: list[tuple], query_rows: list[tuple], k: int, metric: str
) -> list[tuple]:
    def score(query: list, vector: list) -> int:
        query, vector = (
            np.pad(np.array(values, int), (0, 8 - len(values)))
            for values in (query, vector)
        )
        return int(
            query @ vector
            if metric == "inner_product"
            else -((query - vector) ** 2).sum()
        )

    results = []
    for query_id, query in query_rows:
        top_k = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


@pytest.mark.parametrize("metric", METRICS)
def test_multi_block_search_matches_brute_force_with_ties_and_duplicates(spark, metric):
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 4)).tolist()
    rows = [
        *enumerate(vectors),
        *[(300, [9, 9, 9, 9])] * 3,
        (301, []),
        (302, [5, 5]),
        (302, [1, 1, 1, 1, 7]),
    ]
    query_rows = [*rows[:300:10], *rows[-3:], (999, [1, 0, 0, 0, 0, 4])]
    invalid_rows = [(None, [50] * 4), (400, None), (401, [50, None])]
    index = PivotIndex.build(
        spark.createDataFrame(rows + invalid_rows, "vec_id long, vector array<int>"),
        block_rows=70,
    )
    queries_df = spark.createDataFrame(
        query_rows * 2 + invalid_rows, "query_id long, vector array<int>"
    )
    assert collect_multiset(
        index.search(queries_df, 7, metric, block_rows=8)
    ) == collect_multiset(brute_force_search(rows, query_rows, 7, metric))


@pytest.mark.parametrize("metric", METRICS)
def test_pivot_bounds_prune_most_low_dimensional_vectors(metric):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 3))
    query = rng.normal(size=3)
    block = Block.of(
        np.arange(4000), vectors, compute_pivot_distances(vectors, vectors[:32])
    )
    ids, _, num_scored = block.best(
        query, compute_pivot_distances(query[None], vectors[:32])[0], 5, metric
    )
    scores = (
        vectors @ query
        if metric == "inner_product"
        else -((vectors - query) ** 2).sum(axis=1)
    )
    assert ids.tolist() == np.argsort(-scores)[:5].tolist() and num_scored < 400


def test_returns_all_valid_rows_when_fewer_than_k_and_ignores_extra_columns(spark):
    rows = [(1, [0.5], 7), (2, [-1.5], 7), (3, [math.nan], 7), (4, [math.inf], 7)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<double>, block int"
    )
    queries_df = vectors_df.withColumn("query_id", vectors_df.vec_id).where(
        "vec_id != 2"
    )
    result = PivotIndex.build(vectors_df).search(queries_df, 5, skip_own_id=False)
    assert collect_multiset(result) == collect_multiset(
        [(1, 1, 1, 0.25), (1, 2, 2, -0.75)]
    )
    assert PivotIndex.build(vectors_df.limit(0)).search(queries_df, 5).isEmpty()


def test_query_matches_sql_definition(spark, sample_dir):
    expected = run_sql_definition("nearest_embeddings", sample_dir, "embeddings")
    assert collect_multiset(queries.nearest_embeddings(spark, sample_dir)) == expected


def test_query_rounds_down_and_skips_invalid_vectors(spark, tmp_path):
    vectors = [
        [1.0, -0.001],
        [0.5, 1.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [3e38, 1.0],
    ]
    table = pa.table(
        {
            "vec_id": [0, 1, 50, 100, 150, 2, 3],
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert collect_multiset(
        queries.nearest_embeddings(spark, str(tmp_path))
    ) == collect_multiset([(0, 1, 1, 256 * 128 - 256)])
