"""Weighted PageRank, iterated to a guaranteed error bound.

Uniform contributions (teleportation and dangling nodes) only scale the result, so every node gets a
constant 1 per step and the scores are normalised at the end. Plain iteration can take over a
hundred steps, each requiring a join on the edges. Anderson acceleration (Walker and Ni, 2011)
starts each iteration of a few steps from the optimal linear combination of recent results, and
converges in about ten iterations.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmill.operators.skew import lookup
from deedmill.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

DAMPING = 0.85
TOLERANCE = 1e-10

_STEPS_PER_PASS = 3
_HISTORY_SIZE = 6


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank from edges with the columns ``node``, ``target`` and ``weight``.

    Returns ``node``, its total ``incoming`` and ``outgoing`` weight, and ``score``. Dangling nodes
    distribute their score uniformly across all nodes. The scores sum to 1 and their L1 error is
    bounded by ``tolerance``.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("node", "0 AS incoming", "weight AS outgoing").union(
        edges.selectExpr("target", "weight", "0")
    )
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("incoming", "outgoing"))
        )
    )
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))

    transition_weight = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = materialize(
        edges.join(nodes, "node").select("node", "target", transition_weight)
    )
    contraction = damping**_STEPS_PER_PASS
    inner_products_sql = ", ".join(
        f"sum(changes[0] * get(changes, {lag}))" for lag in range(_HISTORY_SIZE)
    )
    state = nodes.selectExpr("*", "array(1d) AS results", "array(0d) AS changes")
    mixing_weights = [1.0]
    gram = np.zeros((_HISTORY_SIZE, _HISTORY_SIZE))
    checkpoints = IterationCheckpoints(edges.sparkSession)
    for iteration in count(1):
        with checkpoints.next():
            state, metrics = materialize_with_metrics(
                _run_iteration(state, mixing_weights, transitions),
                total=F.expr("sum(results[0])"),
                change=F.expr("sum(abs(changes[0]))"),
                products=F.expr(f"array({inner_products_sql})"),
            )
        # Each iteration is a contraction mapping; normalising at most doubles the remaining error.
        error_bound = (
            2 * metrics["change"] / metrics["total"] * contraction / (1 - contraction)
        )
        if abs(error_bound) <= tolerance:
            score = F.col("results")[0] / metrics["total"]
            return state.select(*nodes.columns, score.alias("score"))
        gram = np.roll(gram, 1, axis=(0, 1))
        gram[0] = gram[:, 0] = [product or 0.0 for product in metrics["products"]]
        # To ensure termination, fall back to plain iteration whenever acceleration lags behind
        # the convergence rate that plain iteration guarantees.
        is_converging = metrics["change"] <= 10 * node_count * contraction**iteration
        mixing_weights = (
            _solve_mixing_weights(gram[:iteration, :iteration])
            if is_converging
            else [1.0]
        )


def _run_iteration(
    state: DataFrame, mixing_weights: list[float], transitions: DataFrame
) -> DataFrame:
    """Propagate a weighted sum of recent ``results`` and record the new result and residual."""
    start_sql = " + ".join(
        f"results[{lag}] * ({weight!r}d)" for lag, weight in enumerate(mixing_weights)
    )
    initial_state = state.selectExpr("*", f"{start_sql} AS start")
    score_sql = "1 + coalesce(inflow, 0)"
    inflows = _sum_inflows(transitions.join(initial_state, "node"), "start")
    for _ in range(_STEPS_PER_PASS - 1):
        inflows = _sum_inflows(
            lookup(transitions, inflows, ["node"], "left"), score_sql
        )
    return initial_state.join(inflows, "node", "left").selectExpr(
        *("node", "incoming", "outgoing"),
        f"slice(array_prepend(results, {score_sql}), 1, {_HISTORY_SIZE}) AS results",
        f"slice(array_prepend(changes, {score_sql} - start), 1, {_HISTORY_SIZE}) AS changes",
    )


def _sum_inflows(scored_transitions: DataFrame, score_sql: str) -> DataFrame:
    by_target = scored_transitions.groupBy(F.col("target").alias("node"))
    return by_target.agg(F.sum(F.expr(score_sql) * F.col("share")).alias("inflow"))


def _solve_mixing_weights(gram: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimise the combined residual, given the Gram matrix."""
    scale = 1 / np.sqrt(gram.diagonal())
    regularised_gram = gram * np.outer(scale, scale) + 1e-12 * np.eye(len(gram))
    weights = scale * np.linalg.solve(regularised_gram, scale)
    return (weights / weights.sum()).tolist()
