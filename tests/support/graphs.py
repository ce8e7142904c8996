"""Brute-force reference implementations of graph algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return each node with the minimum node id and size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def adjacency_matrix(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Return a matrix of directed edge counts for each pair of nodes."""
    index = {node: i for i, node in enumerate(nodes)}
    counts = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        counts[index[src], index[dst]] += 1
    return counts
