"""Small NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
ROW_BYTES = 256


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut consecutive items into runs whose `sizes` fit `budget`. A larger item makes a run of its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + budget, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about `budget` bytes of `text`, so that working arrays stay small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for rows in slice_by_budget(sizes + ROW_BYTES, budget):
            yield batch[rows]


def concat_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line feed, and the offsets that delimit them."""
    ended = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    offsets = np.frombuffer(ended.buffers()[1], np.int32, len(ended) + 1).astype(
        np.int64
    )
    return np.frombuffer(ended.buffers()[2], np.uint8, offsets[-1]), offsets


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of `counts` items begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive groups of `counts` items: its group, and its place in that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def doubling_steps(width: int) -> Iterator[int]:
    """The shifts by which combining an array with itself, again and again, comes to cover `width` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers: the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of `matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros to `width`."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """At most one link per node, from `src` to `dst`, that connect what all pairs of `left` and `right` connect."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    linked = nodes[root] != nodes
    return pa.record_batch({"src": nodes[root][linked], "dst": nodes[linked]})
