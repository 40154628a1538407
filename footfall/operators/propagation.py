"""Solve ``x = seed + M x`` for a distributed sparse matrix.

PageRank and purchase probabilities both have this form. ``M`` is a table of edges (``source``,
``target``, ``weight``) and a vector is a table of (``node``, ``value``), so a matrix-vector product
is a join and an aggregation. Fixed-point iteration converges, but slowly when walks are long. Two
exact techniques accelerate it, and only a few inner products are collected to the driver:

- Reduced rank extrapolation finds the linear combination of the last few iterates that minimizes
  the residual, which removes slowly decaying error caused by graph cycles.
- If that stalls, chain contraction bypasses nodes with an in-degree of one or two. Each pass
  shortens long chains by a constant fraction, whether they are one-way or bidirectional.
"""

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    every,
    expr,
    lit,
    xxhash64,
    zeroifnull,
)

from footfall.operators.frames import skew_join, union_by_name
from footfall.sources.scratch import Scratch, checkpoint, checkpoint_and_measure

# Matrix-vector products per Spark plan, and the number of such plans per extrapolation.
STRIDE = 6
EXTRAPOLATION_DEPTH = 3

# An extrapolation cycle has stalled if more than this fraction of the residual remains.
_STALL_THRESHOLD = 0.1

# Chain contraction stops once a pass retains at least this fraction of the source nodes.
_LOW_GAIN_THRESHOLD = 0.9


def propagate(edges: DataFrame, seeds: DataFrame, tolerance: float) -> DataFrame:
    """Solve the system so that no equation's residual exceeds ``tolerance``.

    Edges must be unique, and the weights must make every walk decay to zero. Nodes that are
    unreachable from the seeds are omitted.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, graph_stats = _save_with_graph_stats(
            edges.select("source", "target", "weight"), scratch
        )
        residual, norm = _checkpoint_with_norm(seeds.select("node", "value"))
        partial_solutions, updates = [], []
        while norm > tolerance:
            update, residual = _extrapolate(edges, residual, tolerance)
            updates.append(update)
            prev_norm = norm
            residual, norm = _checkpoint_with_norm(residual)
            if norm > max(prev_norm * _STALL_THRESHOLD, tolerance):
                partial_solutions, updates = [
                    checkpoint(
                        _sum_vectors(
                            [*partial_solutions, _reconstruct_solution(edges, updates)]
                        )
                    )
                ], []
                edges, residual = _contract_chains(
                    edges, residual, 2 * graph_stats["edges"], scratch
                )
                residual, norm = _checkpoint_with_norm(residual)
        if updates:
            partial_solutions.append(_reconstruct_solution(edges, updates))
        return checkpoint(_sum_vectors([*partial_solutions, residual]))


def _extrapolate(
    edges: DataFrame, residual: DataFrame, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Run one cycle on ``z = residual + M^STRIDE z`` and return the update and new residual."""
    iterates = [residual]
    for _ in range(EXTRAPOLATION_DEPTH):
        vector = iterates[-1]
        for _ in range(STRIDE):
            vector = _sum_vectors([_compute_messages(edges, vector)])
        vector, norm = _checkpoint_with_norm(vector)
        iterates.append(vector)
        if norm <= tolerance:
            break

    names = [f"power{n}" for n in range(len(iterates))]
    pairs = list(combinations_with_replacement(names, 2))
    pivoted, inner_products = checkpoint_and_measure(
        union_by_name(
            vector.withColumnRenamed("value", name)
            for name, vector in zip(names, iterates)
        )
        .groupBy("node")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in names)),
        **{a + b: F.sum(col(a) * col(b)) for a, b in pairs},
    )
    mixing_weights = _solve_mixing_weights(
        np.array(
            [[inner_products[min(a, b) + max(a, b)] for a in names] for b in names]
        )
    )

    def combine_iterates(weights: np.ndarray) -> DataFrame:
        value = sum(col(name) * float(weight) for name, weight in zip(names, weights))
        return pivoted.select("node", value.alias("value"))

    return combine_iterates(1 - np.cumsum(mixing_weights)[:-1]), combine_iterates(
        mixing_weights
    )


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined iterates.

    ``gram`` is the Gram matrix of the iterates. Unless the combination clearly improves on the last
    iterate, select that one alone. This is plain fixed-point iteration, which always converges.
    """
    last_only = np.eye(len(gram))[-1]
    directions = np.eye(len(gram))[:-1] - last_only
    normal_matrix = directions @ gram @ directions.T
    scale = np.sqrt(np.maximum(np.diag(normal_matrix), np.finfo(float).tiny))
    scaled_system = (
        normal_matrix / scale / scale[:, None],
        -(directions @ gram @ last_only) / scale,
    )
    weights = (
        last_only
        + (np.linalg.lstsq(*scaled_system, rcond=1e-12)[0] / scale) @ directions
    )
    return weights if weights @ gram @ weights < gram[-1, -1] / 4 else last_only


def _reconstruct_solution(edges: DataFrame, updates: list[DataFrame]) -> DataFrame:
    """Convert updates to ``z`` into their contribution to the solution, ``z + M z + ...``."""
    solution = total = checkpoint(_sum_vectors(updates))
    for _ in range(STRIDE - 1):
        solution = _sum_vectors([total, _compute_messages(edges, solution)])
    return solution


def _contract_chains(
    edges: DataFrame, seeds: DataFrame, max_edges: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Reduce to an equivalent system with fewer source nodes, until a pass removes too few.

    Bypassing a node with an in-degree of two may add edges, so it is only done below ``max_edges``.
    """
    source_count = float("inf")
    for iteration in count():
        edges, seeds = _eliminate_self_loops(edges, seeds)
        (edges, graph_stats), seeds = _save_with_graph_stats(
            edges, scratch
        ), checkpoint(seeds)
        if graph_stats["senders"] >= _LOW_GAIN_THRESHOLD * source_count:
            return edges, seeds
        source_count = graph_stats["senders"]
        max_in_degree = 2 if graph_stats["edges"] < max_edges else 1
        edges, seeds = _bypass_low_degree_nodes(
            edges, seeds, max_in_degree, iteration, scratch
        )


def _eliminate_self_loops(
    edges: DataFrame, seeds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove each self-loop by dividing its node's seed and incoming weights by ``1 - weight``."""
    self_loops = edges.filter("source = target").selectExpr(
        "target", "1 - weight AS rest"
    )
    other_edges = edges.filter("source <> target").join(self_loops, "target", "left")
    seeds = seeds.join(self_loops.withColumnRenamed("target", "node"), "node", "left")
    return (
        other_edges.selectExpr(
            "source", "target", "weight / coalesce(rest, 1) AS weight"
        ),
        seeds.selectExpr("node", "value / coalesce(rest, 1) AS value"),
    )


def _bypass_low_degree_nodes(
    edges: DataFrame,
    seeds: DataFrame,
    max_in_degree: int,
    iteration: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Bypass low in-degree nodes by substituting their equations into those of their successors.

    Nodes with one predecessor are always bypassed. A node with up to ``max_in_degree`` is bypassed
    only if its hash is lower than all of theirs, so two such neighbours are never both selected.
    """
    has_lower_hash = xxhash64("target", lit(iteration)) < xxhash64(
        "source", lit(iteration)
    )
    bypassed_nodes = (
        edges.groupBy("target")
        .agg(F.count("*").alias("sources"), every(has_lower_hash).alias("is_lowest"))
        .filter(f"sources = 1 OR (sources <= {max_in_degree} AND is_lowest)")
    )
    incoming_edges = skew_join(edges, bypassed_nodes, ["target"], "left_semi").select(
        "target", "source", "weight"
    )
    joined = skew_join(
        edges, incoming_edges.toDF("source", "before", "factor"), ["source"], "left"
    )
    joined = scratch.save(joined)
    contracted_edges = joined.groupBy(
        coalesce("before", "source").alias("source"), "target"
    ).agg(F.sum(col("weight") * coalesce("factor", lit(1.0))).alias("weight"))
    replaced_edges = joined.dropna(subset=["factor"]).select(edges.columns).distinct()
    return contracted_edges, _sum_vectors(
        [seeds, _compute_messages(replaced_edges, seeds)]
    )


def _save_with_graph_stats(
    edges: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict]:
    source_count = approx_count_distinct("source", 0.02)
    return scratch.save_and_measure(edges, edges=F.count("*"), senders=source_count)


def _compute_messages(edges: DataFrame, vector: DataFrame) -> DataFrame:
    """Return the weighted source value that each edge contributes to its target."""
    joined = edges.join(vector, expr("source = node"))
    return joined.selectExpr("target AS node", "weight * value AS value")


def _sum_vectors(vectors: list[DataFrame]) -> DataFrame:
    return union_by_name(vectors).groupBy("node").agg(expr("sum(value) AS value"))


def _checkpoint_with_norm(vector: DataFrame) -> tuple[DataFrame, float]:
    checkpointed, metrics = checkpoint_and_measure(vector, size=F.max(F.abs("value")))
    return checkpointed, metrics["size"] or 0.0
