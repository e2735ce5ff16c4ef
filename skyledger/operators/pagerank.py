"""Weighted PageRank over multiple independent graphs."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize, release

MAX_EDGES_PER_TASK = 2_000_000
CHECKPOINT_INTERVAL = 3


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in each `graph`. Scores sum to 1 per graph.

    `edges` must have non-null `graph`, `src`, `dst` and `weight` columns and is scanned several times.
    A zero-weight edge only adds its nodes to the graph. A dangling node (no outgoing weight)
    distributes its score uniformly across all nodes.

    Edges are counted per graph first. Graphs with at most `task_edges` edges run in a single task,
    avoiding a shuffle per iteration; larger graphs use joins. Both run the same power iteration and
    stop once the measured change bounds the L1 distance to the fixed point by `tolerance`.
    """
    large_graphs = (
        edges.groupBy("graph")
        .count()
        .where(F.col("count") > task_edges)
        .select("graph")
    )
    if large_graphs.isEmpty():
        return _iterate_in_tasks(edges, damping, tolerance)
    small_scores = _iterate_in_tasks(
        edges.join(large_graphs, "graph", "anti"), damping, tolerance
    )
    large_scores = _iterate_with_joins(
        edges.join(large_graphs, "graph", "semi"), damping, tolerance
    )
    return small_scores.unionByName(large_scores)


def _max_iterations(damping: float, tolerance: float) -> int:
    """Return the iteration limit, given an initial L1 error of at most 2 and a contraction factor of `damping`."""
    return math.ceil(math.log(tolerance / 2, damping))


def _has_converged(delta: float, contraction_factor: float, tolerance: float) -> bool:
    """Check convergence by bounding the remaining error with a geometric series of ratio `contraction_factor`."""
    return delta * contraction_factor / (1 - contraction_factor) <= tolerance


def _iterate_in_tasks(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    def run_power_iteration(graph: pa.Table) -> pa.Table:
        nodes = pc.unique(pa.chunked_array(graph["src"].chunks + graph["dst"].chunks))
        src, dst = (
            pc.index_in(graph[endpoint], nodes).to_numpy()
            for endpoint in ("src", "dst")
        )
        num_nodes = len(nodes)
        weights = graph["weight"].to_numpy()
        out_weights = np.bincount(src, weights, num_nodes)
        transition_probs = weights / np.where(out_weights > 0, out_weights, 1)[src]
        scores = np.full(num_nodes, 1 / num_nodes)
        for _ in range(_max_iterations(damping, tolerance)):
            inflow = damping * np.bincount(
                dst, scores[src] * transition_probs, num_nodes
            )
            previous_scores = scores
            scores = inflow + (1 - inflow.sum()) / num_nodes
            if _has_converged(
                np.abs(scores - previous_scores).sum(), damping, tolerance
            ):
                break
        return pa.table(
            {
                "graph": pa.repeat(graph["graph"][0], num_nodes),
                "node": nodes,
                "score": scores,
            }
        )

    types = dict(edges.dtypes)
    return edges.groupBy("graph").applyInArrow(
        run_power_iteration,
        f"graph {types['graph']}, node {types['src']}, score double",
    )


def _iterate_with_joins(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    node_keys = ["graph", "node"]
    links = edges.where(F.col("weight") > 0).withColumnRenamed("src", "node")
    out_weights = links.groupBy(*node_keys).agg(F.sum("weight").alias("outgoing"))
    links = materialize(
        links.join(out_weights, node_keys).selectExpr(
            *node_keys, "dst", "weight / outgoing AS share"
        )
    )
    nodes = edges.select(
        "graph", F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    zero_inflows = materialize(nodes.withColumn("inflow", F.lit(0.0)))

    def compute_scores(inflows: DataFrame) -> DataFrame:
        base_scores = inflows.groupBy("graph").agg(
            ((1 - F.sum("inflow")) / F.count("*")).alias("even_share")
        )
        return inflows.join(base_scores, "graph").selectExpr(
            *node_keys, "inflow + even_share AS score"
        )

    def run_iteration(scores: DataFrame) -> DataFrame:
        contributions = links.join(scores, node_keys).select(
            "graph",
            F.col("dst").alias("node"),
            (damping * F.col("score") * F.col("share")).alias("inflow"),
        )
        return compute_scores(
            contributions.unionByName(zero_inflows)
            .groupBy(*node_keys)
            .agg(F.sum("inflow").alias("inflow"))
        )

    scores = materialize(compute_scores(zero_inflows))
    for _ in range(0, _max_iterations(damping, tolerance), CHECKPOINT_INTERVAL):
        previous_scores = scores
        for _ in range(CHECKPOINT_INTERVAL):
            scores = run_iteration(scores)
        scores = materialize(scores)
        score_pairs = scores.join(
            previous_scores.withColumnRenamed("score", "before"), node_keys
        )
        graph_deltas = score_pairs.groupBy("graph").agg(
            F.expr("sum(abs(score - before)) AS change")
        )
        max_delta = graph_deltas.agg(F.max("change")).first()[0]
        release(previous_scores)
        if _has_converged(max_delta, damping**CHECKPOINT_INTERVAL, tolerance):
            break
    release(links, zero_inflows)
    return scores
