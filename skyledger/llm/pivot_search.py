"""Exact nearest-neighbour search using precomputed distances to pivots.

By the triangle inequality, a query and a vector are at least |d(query, pivot) - d(vector, pivot)| apart, and
the maximum over all pivots gives an upper bound on the vector's score. Vectors are scored in descending order
of this bound until all remaining bounds are below the k-th best score (Micó, Oncina and Vidal, 1994).

The index and the queries are both partitioned into blocks of bounded size. Neither is collected or broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.llm.arrays import matrix_to_list_array, list_array_to_matrix
from skyledger.llm.training import bounded_sample
from skyledger.sources.scratch import materialize, release

METRICS = ("inner_product", "euclidean")
INITIAL_BATCH_SIZE = 32

_ROUNDING_TOLERANCE = 1e-9
_MAX_SQUARED_NORM = {"long": 2.0**60, "double": 1e300}


@dataclass(frozen=True)
class PivotIndex:
    """A vector index: the `pivots` and a materialized `table` with each vector's `block` and pivot `distances`."""

    pivots: np.ndarray
    table: DataFrame
    blocks: int
    number_type: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_pivots: int = 32,
        block_rows: int = 4096,
        max_sample_rows: int = 2048,
    ) -> "PivotIndex":
        """Index every valid row of `vec_id` and `vector`. Integer vectors are scored in exact integer arithmetic.

        Pivots are selected by farthest-point sampling from at most `max_sample_rows` vectors and affect only speed.

        Rows are dropped if the id, the vector or a component is null, or if a component is non-finite or
        large enough to overflow a score. Shorter vectors are zero-padded. Duplicate rows are kept as
        separate candidates. Other columns are ignored.
        """
        number_type = (
            "long"
            if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
            else "double"
        )
        valid_vectors = materialize(
            _filter_valid_vectors(vectors, "vec_id", number_type)
        )
        num_rows, dim = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample = bounded_sample(
            valid_vectors, max_sample_rows, "vec_id", "vector"
        ).toArrow()
        pivots = _select_farthest_pivots(
            list_array_to_matrix(sample["vector"], dim or 0).astype(float), num_pivots
        )
        num_blocks = max(1, math.ceil(num_rows / block_rows))
        table = materialize(
            _with_distances(_assign_blocks(valid_vectors, "block", num_blocks), pivots)
        )
        release(valid_vectors)
        return cls(pivots, table, num_blocks, number_type)

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: str = "inner_product",
        skip_own_id: bool = True,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return up to `k` top matches for each `query_id` and `vector`, with their `rank`, `vec_id` and `score`.

        The score is the inner product, or the negative squared distance for `euclidean`; ties are broken by lowest
        `vec_id`. With `skip_own_id`, rows with the same id as the query are excluded. Invalid queries (see
        `build`) and queries against an empty index return no rows. Identical queries are deduplicated, while
        queries with the same id but different vectors are ranked separately.

        The index is shuffled once per query block, so query blocks hold up to `block_rows` rows and are made
        smaller only when the index alone has too few blocks to use all cores.
        """
        if metric not in METRICS or k < 1:
            raise ValueError(
                f"k must be positive and the metric one of: {', '.join(METRICS)}"
            )
        if self.number_type == "long" and not isinstance(
            queries.schema["vector"].dataType.elementType, IntegralType
        ):
            raise ValueError("an index of integer vectors takes only integer queries")
        distinct_queries = materialize(
            _filter_valid_vectors(queries, "query_id", self.number_type).distinct()
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_query_blocks = max(
            math.ceil(parallelism / self.blocks),
            math.ceil(distinct_queries.count() / block_rows),
        )
        prepared_queries = _with_distances(
            distinct_queries.withColumn(
                "variant", F.xxhash64("query_id", "vector")
            ).withColumn(
                "query_block", F.pmod("variant", F.lit(num_query_blocks)).cast("int")
            ),
            self.pivots,
        )

        def search_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _search_block(query_block, index_block, k, metric, skip_own_id)

        num_partitions = min(2 * self.blocks * num_query_blocks, 16 * parallelism)
        top_k_per_block = (
            _replicate_across_blocks(
                prepared_queries, "block", self.blocks, num_partitions
            )
            .cogroup(
                _replicate_across_blocks(
                    self.table, "query_block", num_query_blocks, num_partitions
                )
            )
            .applyInArrow(
                search_block,
                f"query_id long, variant long, vec_id long, score {self.number_type}",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
        )
        return top_k_per_block.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


@dataclass(frozen=True)
class Block:
    """An index block held in memory by a task. `distances` has one row per pivot, and `norms` are squared."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> "Block":
        """Build a block from `vectors`, given one row of pivot `distances` per vector."""
        return cls(
            ids,
            vectors,
            np.einsum("ij,ij->i", vectors, vectors),
            np.ascontiguousarray(distances.T),
        )

    def best(
        self,
        query: np.ndarray,
        query_distances: np.ndarray,
        k: int,
        metric: str,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top `k` vectors, and the number of vectors scored."""
        squared_norm = query @ query
        lower_bounds = np.abs(self.distances - query_distances[:, None]).max(
            axis=0, initial=0
        )
        min_squared_dist = (
            np.maximum(
                lower_bounds
                - _ROUNDING_TOLERANCE * (lower_bounds + query_distances.max()),
                0,
            )
            ** 2
        )
        score_bounds = (
            -min_squared_dist
            if metric == "euclidean"
            else (squared_norm + self.norms - min_squared_dist) / 2
        )
        score_bounds += _ROUNDING_TOLERANCE * (squared_norm + self.norms)
        order = np.argsort(-score_bounds)
        if excluded_id is not None:
            order = order[self.ids[order] != excluded_id]

        ids = self.ids[:0]
        scores = self.norms[:0]
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or score_bounds[order[num_scored]] >= scores[-1]
        ):
            batch_indices = order[num_scored : 2 * num_scored + INITIAL_BATCH_SIZE]
            num_scored += len(batch_indices)
            batch_scores = _compute_scores(self.vectors[batch_indices], query, metric)
            if len(ids) == k:
                batch_indices = batch_indices[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.concatenate([ids, self.ids[batch_indices]])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores, num_scored


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the distance from each vector to each pivot. Vectors must have at least as many dimensions as pivots."""
    pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


def _compute_scores(vectors: np.ndarray, query: np.ndarray, metric: str) -> np.ndarray:
    if metric == "euclidean":
        return -np.einsum("ij,ij->i", vectors - query, vectors - query)
    return np.einsum("ij,j->i", vectors, query)


def _search_block(
    queries: pa.Table, index_rows: pa.Table, k: int, metric: str, skip_own_id: bool
) -> pa.Table:
    """Return the top `k` matches in one index block for each query in one query block."""
    dim, num_pivots = (
        max(_max_list_length(queries[name]), _max_list_length(index_rows[name]))
        for name in ("vector", "distances")
    )
    block = Block.of(
        index_rows["vec_id"].to_numpy(),
        list_array_to_matrix(index_rows["vector"], dim),
        list_array_to_matrix(index_rows["distances"], num_pivots),
    )
    vectors = list_array_to_matrix(queries["vector"], dim)
    distances = list_array_to_matrix(queries["distances"], num_pivots)
    query_indices = []
    ids = [block.ids[:0]]
    scores = [block.norms[:0]]
    for row, query_id in enumerate(queries["query_id"].to_pylist()):
        excluded_id = query_id if skip_own_id else None
        top_ids, top_scores, _ = block.best(
            vectors[row], distances[row], k, metric, excluded_id
        )
        query_indices += [row] * len(top_ids)
        ids.append(top_ids)
        scores.append(top_scores)
    matches = queries.select(["query_id", "variant"]).take(
        pa.array(query_indices, pa.int64())
    )
    return matches.append_column("vec_id", [np.concatenate(ids)]).append_column(
        "score", [np.concatenate(scores)]
    )


def _max_list_length(lists: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def _filter_valid_vectors(df: DataFrame, id_col: str, number_type: str) -> DataFrame:
    """Drop invalid rows. The norm check also rejects null components (null norm) and NaN (largest in Spark)."""
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return df.select(
        F.col(id_col).cast("long"), F.col("vector").cast(f"array<{number_type}>")
    ).where(F.col(id_col).isNotNull() & (squared_norm < _MAX_SQUARED_NORM[number_type]))


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to `num_pivots` pivots by farthest-point sampling, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.stack(pivots)


def _assign_blocks(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
    """Assign blocks by hashing row position rather than content, so duplicate rows do not cause skew."""
    return df.withColumn(
        block_col,
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_blocks)).cast(
            "int"
        ),
    )


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def distances_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            compute_pivot_distances(
                list_array_to_matrix(
                    vectors, max(pivots.shape[1], _max_list_length(vectors))
                ),
                pivots,
            )
        )

    return df.withColumn("distances", distances_udf("vector"))


def _replicate_across_blocks(
    df: DataFrame, block_col: str, num_blocks: int, num_partitions: int
) -> GroupedData:
    """Replicate rows for each block on the other side of the cogroup, and group by `block` and `query_block`."""
    replicated = df.withColumn(
        block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return replicated.repartition(num_partitions, "block", "query_block").groupBy(
        "block", "query_block"
    )
