"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.skew import lookup
from cleansheet.runtime import stage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph by iterative contraction.

    Each iteration range-partitions the edges, which co-locates most nodes' neighbours and splits up the
    edges of high-degree nodes. Each task contracts its local components into single nodes. Nodes seen by
    several tasks produce edges between their roots, which form the next, much smaller, graph.
    Roots are chosen at random, so the iteration count grows with the logarithm of a component's size,
    not with its diameter.

    Args:
        edges: Two non-null bigint columns. Edge direction and duplicates are ignored.

    Returns:
        Every ``node`` in ``edges``, its component's minimum node as ``group_id``, and the ``group_size``.
    """
    edges = stage(edges.toDF("a", "b").distinct())
    levels = []
    for seed in count():
        contracted = stage(
            edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .repartitionByRange("a", "b")
            .mapInArrow(partial(_contract_edges, seed), "node bigint, root bigint")
            .selectExpr("node", "root", "min(root) OVER (PARTITION BY node) AS label")
        )
        levels.append(contracted.select("node", "label").distinct())
        edges = contracted.filter("root != label").selectExpr("root AS a", "label AS b")
        if edges.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        relabelled = lookup(level, labels.toDF("label", "merged_label"), "label")
        labels = stage(
            relabelled.selectExpr("node", "coalesce(merged_label, label) AS label")
        )
    components = labels.groupBy("label").agg(
        *aliased_columns(group_id="min(node)", group_size="count(*)")
    )
    return lookup(labels, components, "label").drop("label")


def _contract_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer edges into bounded chunks and yield each node's component root within each chunk."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _find_roots(pa.Table.from_batches(buffer), seed)
            buffer = []
    if buffer:
        yield _find_roots(pa.Table.from_batches(buffer), seed)


def _find_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    _, first_indices, node_indices = np.unique(
        _permute_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_indices], np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a][roots_differ]
        b = root[b][roots_differ]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _permute_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded bijective hash to ``ids``, giving the same pseudorandom order in every task."""
    hashed = ids.view(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**63, size=2, dtype=np.uint64
    ):
        hashed = (hashed ^ (hashed >> np.uint64(32))) * (multiplier | np.uint64(1))
    return hashed
