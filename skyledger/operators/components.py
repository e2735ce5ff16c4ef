"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize

CHUNK_EDGES = 1_000_000


def label_components(
    nodes: DataFrame, edges: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Add `component` to `nodes`: the smallest `node` reachable over the undirected `edges` (`src`, `dst`).

    Each iteration range-partitions the edges, and each task merges the connected nodes within a chunk
    of about `chunk_edges` edges. A node that appears in several chunks connects their local components,
    and only those edges carry over to the next iteration. Long chains need no more iterations than star
    graphs, especially if adjacent nodes sort close together, and no task holds more than one chunk at a time.
    """
    mappings = []
    while True:
        local_roots = materialize(_contract_chunks(edges, chunk_edges))
        min_roots = local_roots.groupBy("node").agg(F.min("root").alias("component"))
        mappings.append(min_roots)
        edges = (
            local_roots.join(min_roots, "node")
            .where(F.col("root") != F.col("component"))
            .selectExpr("component AS src", "root AS dst")
            .distinct()
        )
        if edges.isEmpty():
            break

    # Later iterations have fewer nodes, so compose the mappings in reverse and join the full node set only once.
    return reduce(
        _propagate_components,
        reversed([nodes.withColumn("component", F.col("node")), *mappings]),
    )


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Relabel the `earlier` nodes using the component mapping from a `later` iteration."""
    return (
        null_safe_join(
            earlier, later.toDF("component", "merged_into"), ["component"], "left"
        )
        .withColumn("component", F.coalesce("merged_into", "component"))
        .drop("merged_into")
    )


def _contract_chunks(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Map each `node` in each chunk to its `root`, the smallest node connected to it within that chunk."""

    def find_local_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        node_ids = pc.unique(
            pa.chunked_array(chunk["src"].chunks + chunk["dst"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(chunk[endpoint], node_ids).to_numpy()
            for endpoint in ("src", "dst")
        )
        root = np.arange(len(node_ids))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch({"node": node_ids, "root": node_ids.take(root)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                yield find_local_roots(chunk)
                chunk = []
        if chunk:
            yield find_local_roots(chunk)

    node_type = edges.schema["src"].dataType.simpleString()
    return (
        edges.select("src", "dst")
        .repartitionByRange("src", "dst")
        .sortWithinPartitions("src", "dst")
        .mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
    )
