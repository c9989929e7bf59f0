"""Brute-force reference implementations of algorithms that plain SQL cannot express."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node: dict = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def page_rank(
    nodes: Iterable, weights: Mapping[tuple, int], damping: float = 0.85
) -> dict:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(node_index, scores))


def min_kmeans_cost(
    points: np.ndarray, num_clusters: int, restarts: int = 200
) -> float:
    """Return the lowest within-cluster sum of squares across random k-means restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(25):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def roc_auc(
    positive_scores: Iterable[float], negative_scores: Iterable[float]
) -> float:
    """Compute ROC AUC as the fraction of correctly ranked pairs, counting ties as half."""
    return float(
        (
            np.sign(
                np.subtract.outer(list(positive_scores), list(negative_scores))
            ).mean()
            + 1
        )
        / 2
    )
