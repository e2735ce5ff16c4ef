"""Distributed array sums, sparse matrix products, and a randomised SVD that needs only these operations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.llm.arrays import matrix_to_list_array, counts_to_offsets

CHUNK_VALUES = 4096
FAN_IN = 1024
GATHER_BATCH_SIZE = 2048


def sum_over_partitions(
    rows: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partial_sum` to each partition and sum the resulting arrays of the given `shape`.

    Arrays are shuffled in chunks and summed by a two-level tree aggregation, first over groups of `FAN_IN`
    partitions, so no task receives all of them. Only the final sum is collected to the driver.
    """
    size = int(np.prod(shape))
    num_chunks = -(-size // CHUNK_VALUES)

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.zeros((num_chunks, CHUNK_VALUES))
        values.ravel()[:size] = partial_sum(batches).ravel()
        nonzero_chunks = np.flatnonzero(values.any(axis=1))
        group = np.full(len(nonzero_chunks), TaskContext.get().partitionId() // FAN_IN)
        yield pa.record_batch(
            {
                "group": group,
                "chunk": nonzero_chunks,
                "values": matrix_to_list_array(values[nonzero_chunks]),
            }
        )

    def sum_chunks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = (
            pc.list_flatten(table["values"])
            .to_numpy()
            .reshape(-1, CHUNK_VALUES)
            .sum(axis=0, keepdims=True)
        )
        return pa.table(
            {"chunk": [key[0].as_py()], "values": matrix_to_list_array(total)}
        )

    sums = rows.mapInArrow(
        emit_partial_sums, "group long, chunk long, values array<double>"
    )
    for keys in (["chunk", "group"], ["chunk"]):
        sums = sums.groupBy(*keys).applyInArrow(
            sum_chunks, "chunk long, values array<double>"
        )
    collected = sums.toArrow()
    total = np.zeros((num_chunks, CHUNK_VALUES))
    total[collected["chunk"].to_numpy()] = (
        pc.list_flatten(collected["values"]).to_numpy().reshape(-1, CHUNK_VALUES)
    )
    return total.ravel()[:size].reshape(shape)


def gather_segment_sums(
    table: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Gather the rows of `table` at `indices` and sum them over consecutive segments of sizes `counts`.

    Equivalent to multiplying a sparse matrix of ones by `table`. Equal-sized segments are processed in batches.
    """
    sums = np.zeros((len(counts), table.shape[1]), table.dtype)
    offsets = counts_to_offsets(counts)
    order = np.argsort(counts, kind="stable")
    sizes, first_indices = np.unique(counts[order], return_index=True)
    for size, segments in zip(sizes, np.split(order, first_indices[1:])):
        for start in range(0, size, GATHER_BATCH_SIZE):
            positions = np.arange(start, min(start + GATHER_BATCH_SIZE, size))
            for batch_start in range(
                0, len(segments), GATHER_BATCH_SIZE // len(positions)
            ):
                batch = segments[
                    batch_start : batch_start + GATHER_BATCH_SIZE // len(positions)
                ]
                sums[batch] += table.take(
                    indices[positions[:, None] + offsets[batch]], axis=0
                ).sum(axis=0)
    return sums


def randomised_svd(
    multiply_gram: Callable[[np.ndarray], np.ndarray],
    test_matrix: np.ndarray,
    rank: int,
    passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` leading singular values of a matrix A, and its right singular vectors as columns.

    `multiply_gram(Q)` computes `A.T @ A @ Q` in one pass over A. All but the last pass refine the random
    `test_matrix` by subspace iteration; the last gives the Nystrom factorisation (Halko, Martinsson and Tropp, 2011).
    """
    sketch = test_matrix
    for _ in range(passes):
        basis = np.linalg.qr(sketch)[0]
        sketch = multiply_gram(basis)
    eigvals, eigvecs = np.linalg.eigh((basis.T @ sketch + sketch.T @ basis) / 2)
    above_tol = eigvals > 1e-6 * eigvals.max(initial=0)
    right_vectors, singular_values, _ = np.linalg.svd(
        sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])),
        full_matrices=False,
    )
    return singular_values[:rank], right_vectors[:, :rank]
