"""Single-machine reference implementations of the graph algorithms."""

from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pagerank(weights: Mapping[tuple, float], damping: float) -> dict:
    """Compute each node's PageRank score by solving the linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    transition = np.array(
        [[weights.get((src, dst), 0.0) for dst in nodes] for src in nodes], dtype=float
    )
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def shortest_paths(edge_costs: Mapping[tuple, int], change_cost: int) -> dict:
    """Return the (cost, leg count) of the shortest path for each connected pair, using Floyd-Warshall."""
    shortest = {edge: (cost, 1) for edge, cost in edge_costs.items()}
    for via in {node for edge in edge_costs for node in edge}:
        inbound = [(src, path) for (src, dst), path in shortest.items() if dst == via]
        outbound = [(dst, path) for (src, dst), path in shortest.items() if src == via]
        for src, in_path in inbound:
            for dst, out_path in outbound:
                path = (
                    in_path[0] + change_cost + out_path[0],
                    in_path[1] + out_path[1],
                )
                if src != dst:
                    shortest[src, dst] = min(path, shortest.get((src, dst), path))
    return shortest
