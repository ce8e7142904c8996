"""Iterative solvers for sparse linear systems on graphs, with guaranteed error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from cleansheet.functions.sql import aliased_columns
from cleansheet.operators.skew import hot_keys, lookup, salted_join
from cleansheet.runtime import IterationCheckpointer, stage

_CHECKPOINT_INTERVAL = 6
_MAX_ITERATIONS = 2_000

# Absolute tolerance, for solutions so close to 0 that the relative error cannot be bounded.
_NEGLIGIBLE_ERROR = 1e-11


class ConvergenceError(RuntimeError):
    """Raised instead of returning an inaccurate result when a solver fails to reach its tolerance."""


class _SparseMatrix:
    """A staged sparse matrix of ``row``, ``col`` and ``weight`` entries. Every diagonal entry must be present."""

    def __init__(self, entries: DataFrame):
        self._entries = entries
        self._hot_columns = hot_keys(entries, ["col"])

    def apply(self, vector: DataFrame, **aggregates: str) -> DataFrame:
        """Join the entries to ``vector`` on ``col = node`` and compute ``aggregates`` per ``row``, aliased as ``node``."""
        by_column = vector.withColumnRenamed("node", "col")
        terms = salted_join(
            self._entries,
            by_column,
            ["col"],
            self._hot_columns,
            "inner",
            may_broadcast=False,
        )
        return terms.groupBy(*aliased_columns(node="row")).agg(
            *aliased_columns(**aggregates)
        )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank, normalized to a mean of 1. Dangling nodes distribute their score over all nodes.

    The scores are proportional to the solution of ``x = base + damping * P x`` for any positive base,
    and each node's relative error in that solution is at most the largest change in an iteration divided
    by the base. Iteration stops when that bound guarantees ``tolerance``.

    Args:
        nodes: The distinct values of ``node``.
        edges: Edges between those nodes, with ``source``, ``destination`` and a positive ``weight``.
        damping: The fraction of a score that is propagated along the edges.
        tolerance: The maximum relative error of any ``score``.
    """
    out_weights = edges.groupBy("source").agg(*aliased_columns(outgoing="sum(weight)"))
    transitions = lookup(edges, out_weights, "source").selectExpr(
        "destination AS row",
        "source AS col",
        f"{damping}D * weight / outgoing AS weight",
    )
    matrix = _SparseMatrix(
        stage(
            transitions.unionByName(
                nodes.selectExpr("node AS row", "node AS col", "0D AS weight")
            )
        )
    )

    scores = nodes.selectExpr("node", "1D AS score")
    base = 1 - damping
    checkpointer = IterationCheckpointer()
    for _ in range(_MAX_ITERATIONS // _CHECKPOINT_INTERVAL):
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = matrix.apply(
                scores,
                score=f"{base!r}D + sum(weight * score)",
                former=_diagonal_value("score"),
            )
        scores, metrics = _checkpoint(
            checkpointer,
            scores,
            mean="coalesce(avg(score), 1)",
            drift="avg(score - former)",
            change="max(abs(score - former))",
        )
        if (metrics["change"] or 0) <= base * tolerance / 2:
            return scores.selectExpr("node", f"score / {metrics['mean']!r}D AS score")
        # Adjust the base to keep the total score constant, which removes the slowest-decaying error component.
        base = max(base - metrics["drift"], base / 2)
    raise ConvergenceError(
        f"PageRank is not within {tolerance} after {_MAX_ITERATIONS} steps"
    )


def solve_symmetric(nodes: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Solve a sparse, symmetric, strictly diagonally dominant system with a positive diagonal.

    Uses the Chronopoulos-Gear conjugate gradient method: each iteration is one join and one aggregation,
    regardless of graph size. The absolute error is bounded by the maximum residual divided by the minimum
    diagonal dominance margin. Iteration stops when that bound guarantees ``tolerance``.

    Args:
        nodes: One row per ``node``, with its ``diagonal`` entry and its right-hand side ``target``.
        edges: One row per symmetric pair of off-diagonal entries, with ``a``, ``b`` and ``weight``.
        tolerance: The maximum relative error of any solution value.

    Returns:
        Each ``node`` with its ``solution``.
    """
    entries = nodes.selectExpr(
        "node AS row",
        "node AS col",
        "double(diagonal) AS weight",
        "double(target) AS target",
    )
    off_diagonal = edges.selectExpr(
        "stack(2, a, b, b, a) AS (row, col)", "double(weight) AS weight", "0D AS target"
    )
    entries = stage(entries.unionByName(off_diagonal))
    margins = entries.groupBy("row").agg(
        *aliased_columns(margin="sum(if(row = col, weight, -abs(weight)))")
    )
    min_margin = margins.selectExpr("coalesce(min(margin), 1)").first()[0]
    if min_margin <= 0:
        raise ValueError("Every diagonal entry must outweigh the rest of its row.")

    matrix = _SparseMatrix(entries)
    checkpointer = IterationCheckpointer()
    state = entries.filter("row = col").selectExpr(
        "row AS node",
        "weight AS diagonal",
        "0D AS solution",
        "target AS residual",
        "0D AS direction",
        "0D AS image",
    )
    prev_norm_sq = alpha = None
    for _ in range(_MAX_ITERATIONS):
        passthrough_aggs = {
            column: _diagonal_value(column)
            for column in state.columns
            if column != "node"
        }
        state, metrics = _checkpoint(
            checkpointer,
            matrix.apply(
                state, product="sum(weight * residual / diagonal)", **passthrough_aggs
            ),
            size="sum(residual * residual / diagonal)",
            curvature="sum(product * residual / diagonal)",
            error=f"coalesce(max(abs(residual)), 0) / {min_margin!r}D",
            smallest="coalesce(min(abs(solution)), 0)",
        )
        if metrics["error"] <= max(
            tolerance * (metrics["smallest"] - metrics["error"]), _NEGLIGIBLE_ERROR
        ):
            return state.select("node", "solution")
        beta = metrics["size"] / prev_norm_sq if prev_norm_sq else 0.0
        alpha = metrics["size"] / (
            metrics["curvature"] - (beta * metrics["size"] / alpha if alpha else 0.0)
        )
        prev_norm_sq = metrics["size"]
        direction = f"(residual / diagonal + {beta!r}D * direction)"
        direction_product = f"(product + {beta!r}D * image)"
        state = state.selectExpr(
            "node",
            "diagonal",
            f"solution + {alpha!r}D * {direction} AS solution",
            f"residual - {alpha!r}D * {direction_product} AS residual",
            f"{direction} AS direction",
            f"{direction_product} AS image",
        )
    raise ConvergenceError(
        f"The solution is not within {tolerance} after {_MAX_ITERATIONS} steps"
    )


def _diagonal_value(column: str) -> str:
    """Build a :meth:`_SparseMatrix.apply` aggregate that reads a node's own value from the diagonal, avoiding a join."""
    return f"max(if(row = col, {column}, NULL))"


def _checkpoint(
    checkpointer: IterationCheckpointer, df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` to shared storage to truncate its lineage, computing ``aggregates`` in the same pass."""
    observation = Observation()
    return (
        checkpointer.stage(df.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )
