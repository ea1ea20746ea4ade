"""Reference PageRank implementation that solves the linear system directly."""

from collections.abc import Iterable, Mapping

import numpy as np


def exact_page_rank(
    nodes: Iterable, edges: Mapping[tuple, int], damping: float = 0.85
) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edges.items():
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * transition_matrix.T,
        np.full(len(node_index), (1 - damping) / len(node_index)),
    )
    return dict(zip(node_index, scores))
