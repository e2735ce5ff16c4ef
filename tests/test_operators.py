"""Test the generic operators against brute-force implementations, using random rows with many ties."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import quantiles
from skyledger.operators.chains import trace_by_region, trace_to_roots
from skyledger.operators.components import label_components
from skyledger.operators.effects import NORMAL_SOLVER_LEVELS, additive_effects
from skyledger.operators.pagerank import pagerank
from skyledger.operators.pair_counts import count_lesser_in_range
from skyledger.operators.sequences import Sequences
from skyledger.operators.shortest_paths import find_shortest_paths
from skyledger.operators.time_ranges import join_asof_forward
from skyledger.sources.folders import NewFolder
from tests import brute_force
from tests.builders import collect_sorted_rows
from tests.comparison import group_by_key


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def copies(monkeypatch) -> Counter:
    """Count scratch folders: total created (`made`), remaining (`left`) and peak concurrent (`most`)."""
    counts = Counter()

    class TrackedFolder(NewFolder):
        def __init__(self, *args: object) -> None:
            super().__init__(*args)
            counts.update(["made", "left"])
            counts["most"] = max(counts["most"], counts["left"])

        def discard(self) -> None:
            super().discard()
            counts["left"] -= 1

    monkeypatch.setattr("skyledger.sources.scratch.NewFolder", TrackedFolder)
    return counts


def skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot"] * 12 + [None] * 6 + [f"rare {rng.randrange(9)}"])


@pytest.mark.parametrize("hot_key_rows", [10, 10_000], ids=["sliced", "whole"])
def test_sequences_match_standard_window_functions(
    spark, rng, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("skyledger.operators.sequences.HOT_KEY_ROWS", hot_key_rows)
    rows = [
        (skewed_key(rng), step, rng.choice([None, 1, 2]), rng.randrange(-3, 9))
        for step in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, step int, value int, weight int")
    sequences = Sequences.of(df, ["key"], ["step"])
    assert sequences.has_hot_keys == (hot_key_rows == 10)
    result = (
        sequences.where(~F.col("step").between(100, 300))
        .with_total_before("total", F.col("weight"))
        .with_previous("before", ["value"])
        .with_next("after", ["value"])
    )

    expected = {}
    for group in group_by_key(
        [row for row in rows if not 100 <= row[1] <= 300], lambda row: row[0]
    ).values():
        values = [None, *[(row[2],) for row in group], None]
        for index, row in enumerate(group):
            expected[row[1]] = (
                sum(prev_row[3] for prev_row in group[:index]),
                values[index],
                values[index + 2],
            )
    assert {
        row.step: (row.total, row.before, row.after) for row in result.rows.collect()
    } == expected


def test_quantiles_are_exact(spark, rng):
    values = [rng.choice([rng.random(), float(rng.randrange(5))]) for _ in range(237)]
    probabilities = [0, 0.1, 0.5, 0.99, 1]
    result = quantiles.compute_global_quantiles(
        spark.createDataFrame(values, "double"), F.col("value"), probabilities
    )
    assert result == pytest.approx(np.quantile(values, probabilities))


@pytest.mark.parametrize("span", [1, 7, 8, 136])
def test_pair_counts_match_brute_force(spark, rng, span):
    rows = [
        (
            skewed_key(rng),
            rng.random() < 0.5,
            rng.randrange(-2 * span, 2 * span),
            rng.randrange(6),
            rng.randrange(1, 4),
        )
        for _ in range(400)
    ]
    expected = Counter()
    for key, _, start, threshold, probe_weight in (row for row in rows if row[1]):
        in_range = [
            row
            for row in rows
            if row[0] == key and not row[1] and start <= row[2] < start + span
        ]
        expected[key] += probe_weight * sum(
            weight for *_, value, weight in in_range if value < threshold
        )
    df = spark.createDataFrame(
        rows, "key string, is_probe boolean, position long, value long, weight long"
    )
    assert Counter(dict(count_lesser_in_range(df, ["key"], span).collect())) == expected


def test_forward_asof_join_matches_across_block_boundaries(spark, rng):
    left_rows = [(skewed_key(rng), rng.randrange(-200, 200)) for _ in range(300)]
    right_rows = [
        (skewed_key(rng), rng.randrange(-200, 200), rng.randrange(3))
        for _ in range(300)
    ]
    result = join_asof_forward(
        spark.createDataFrame(left_rows, "key string, time long"),
        spark.createDataFrame(right_rows, "key string, time long, name long"),
        ["key"],
        "time",
        within=3,
        columns=["name"],
    )
    expected = [
        (
            key,
            time,
            min(
                (
                    row[1:]
                    for row in right_rows
                    if row[0] == key and 0 < row[1] - time <= 3
                ),
                default=None,
            ),
        )
        for key, time in left_rows
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_components_are_merged_across_chunks(spark, rng):
    nodes = rng.sample(range(300), 300)
    chain = zip(nodes[:150], nodes[1:150])
    star = [(nodes[150], leaf) for leaf in nodes[150:250]]
    edges = [*chain, *star, (nodes[260], nodes[261])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        labels = label_components(
            spark.range(300).toDF("node"),
            spark.createDataFrame(edges, "src long, dst long"),
            chunk_edges=40,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert dict(
        collect_sorted_rows(labels, "node", "component")
    ) == brute_force.connected_components(range(300), edges)


def test_single_task_and_distributed_pagerank_match_brute_force(spark, rng, copies):
    graphs = {
        graph: {
            (f"n{rng.randrange(size)}", f"n{rng.randrange(size)}"): float(
                rng.randrange(3)
            )
            for _ in range(2 * size)
        }
        for graph, size in enumerate([1, 4, 20])
    }
    edges = [
        (graph, *edge, weight)
        for graph, weights in graphs.items()
        for edge, weight in weights.items()
    ]
    edges_df = spark.createDataFrame(
        edges, "graph int, src string, dst string, weight double"
    )
    scores = pagerank(edges_df, task_edges=10)
    expected = {
        (graph, node): score
        for graph, weights in graphs.items()
        for node, score in brute_force.pagerank(weights, damping=0.85).items()
    }
    assert {
        (row.graph, row.node): row.score for row in scores.collect()
    } == pytest.approx(expected, abs=1e-12)
    assert copies["most"] <= 4 and copies["made"] < 30


def test_effects_converge_above_normal_solver_limit(spark, rng):
    num_levels = NORMAL_SOLVER_LEVELS + 100
    rows = [
        (f"a{i % num_levels}", f"b{rng.randrange(6)}", rng.gauss(i % 7, 30))
        for i in range(3 * num_levels)
    ]
    result = additive_effects(
        spark.createDataFrame(rows, "a string, b string, y double"),
        ["a", "b"],
        "y",
        penalty=100,
    )
    effects = dict(collect_sorted_rows(result, "level", "effect"))
    mean = np.mean([y for *_, y in rows])
    residuals = Counter()
    for a, b, y in rows:
        residuals.update(dict.fromkeys([a, b], y - mean - effects[a] - effects[b]))
    assert effects == pytest.approx(
        {level: residual / 100 for level, residual in residuals.items()}, abs=1e-8
    )


def test_shortest_paths_handle_long_paths_and_break_ties_by_fewest_legs(spark, copies):
    costs = {
        **{(node, node + 1): 1 for node in range(9)},
        (0, 2): 3,
        (0, 9): 99,
        (9, 4): 2,
    }
    edges = spark.createDataFrame(
        [(*edge, cost) for edge, cost in costs.items()], "src int, dst int, cost long"
    )
    paths = {
        (row.src, row.dst): (row.cost, row.legs)
        for row in find_shortest_paths(edges, change_cost=1).collect()
    }
    assert paths[0, 9] == (17, 8) and copies["most"] == 2
    assert paths == brute_force.shortest_paths(costs, change_cost=1)


def test_chains_are_traced_to_their_roots(spark):
    links = [*((node, node - 1) for node in range(1, 12)), (21, 20), (22, 20)]
    roots = trace_to_roots(spark.createDataFrame(links, "node int, parent int"))
    assert collect_sorted_rows(roots) == [
        *((node, 0, node) for node in range(1, 12)),
        (21, 20, 1),
        (22, 20, 1),
    ]


def test_chains_are_traced_within_and_across_regions(spark, monkeypatch):
    monkeypatch.setattr("skyledger.operators.chains.REGION_LINKS", 4)
    nodes = [node for node in range(30) if node % 12]
    links = [(node, node - 1, node // 5, node % 5 == 0) for node in nodes]
    roots = trace_by_region(
        spark.createDataFrame(
            links, "node int, parent int, region int, outside boolean"
        )
    )
    assert collect_sorted_rows(roots) == [
        (node, node - node % 12, node % 12) for node in nodes
    ]
