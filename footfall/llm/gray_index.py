"""Link 64-bit fingerprints within a Hamming distance, using a hierarchical Gray-order index.

When sorted by Gray rank, adjacent fingerprints share many bits. Each index node covers a contiguous
range and stores a ``mask`` of the shared bits and the ``pattern`` of their values (Tang, Yu, Aref,
Malluhi and Ouzzani, 2015). Node pairs whose shared bits already exceed the distance are pruned. The
upper levels are traversed with Spark joins, and the remaining leaf pairs are searched within tasks.

The index is built for k + 1 bit rotations, where k is the maximum distance. With the bits split into
k + 1 blocks, any two fingerprints within distance k have a rotation in which their first j blocks
differ in fewer than j bits, for every j. The search can therefore prune from the first differing bit
without missing an edge. Leaves are split by row count, so a dense cluster of similar fingerprints is
spread across many leaves.
"""

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from footfall.llm.ordering import with_global_rank
from footfall.llm.tasks import map_partitions
from footfall.sources.scratch import Scratch

BITS = 64
UPPER_FANOUT = 16
LEAF_FANOUT = 4


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, scratch: Scratch, leaf_size: int = 1024
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that span each component of the similarity graph.

    The graph links fingerprints within Hamming distance ``max_distance``. The ``fingerprint``
    values in ``fingerprints`` must be unique. Each leaf pair emits only a spanning forest of its
    edges, so the output stays small even when the graph is dense.
    """
    if not 0 <= max_distance < BITS or leaf_size < 1:
        raise ValueError(
            f"the distance must be from 0 to {BITS - 1}, and leaves must have room"
        )
    n_fingerprints = fingerprints.count()
    leaves = scratch.save(
        _build_leaves(fingerprints, n_fingerprints, max_distance, leaf_size, scratch)
    )
    pairs = _find_candidate_leaf_pairs(
        leaves, -(-n_fingerprints // leaf_size), max_distance
    )
    for side in ("left", "right"):
        codes = leaves.select("rotation", "node", "codes").toDF(
            "rotation", side, f"{side}s"
        )
        pairs = pairs.join(codes, ["rotation", side])
    search = partial(_search_leaves, limits=_get_distance_limits(max_distance))
    schema = "rotation int, node array<long>, neighbour array<long>"
    edges = map_partitions(
        pairs.repartition("rotation", "left", "right"), search, schema
    )
    edges = edges.select("rotation", inline(arrays_zip("node", "neighbour")))
    inverse_rotation = BITS - col("rotation")
    return edges.select(
        *(
            _rotate_left(col(endpoint), inverse_rotation).alias(endpoint)
            for endpoint in ("node", "neighbour")
        )
    )


def _get_distance_limits(max_distance: int) -> list[tuple[int, int]]:
    """Return (shift, limit) pairs: at most ``limit`` bits may differ after shifting by ``shift``."""
    block_bits = BITS // (max_distance + 1)
    prefix_limits = [
        (BITS - (limit + 1) * block_bits, limit) for limit in range(max_distance)
    ]
    return [*prefix_limits, (0, max_distance)]


def _rotate_left(code: Column, bits: Column) -> Column:
    wrapped = call_function("shiftrightunsigned", code, BITS - bits)
    return call_function("shiftleft", code, bits).bitwiseOR(wrapped)


def _build_leaves(
    fingerprints: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    leaf_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Build numbered leaves of up to ``leaf_size`` Gray-ordered ``codes`` for each ``rotation``."""
    rotations = [i * (BITS // (max_distance + 1)) for i in range(max_distance + 1)]
    code = _rotate_left(col("fingerprint"), col("rotation"))
    codes = fingerprints.select(
        "fingerprint", explode(lit(rotations)).alias("rotation")
    )
    codes = codes.select("rotation", code.alias("code"), code.alias("rank"))
    # The Gray rank is the prefix XOR of the code's bits, starting from the most significant bit.
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    ranked = with_global_rank(codes, "place", "rotation", "rank", scratch=scratch)
    leaf_id = expr(f"(place % {max(n_fingerprints, 1)}) div {leaf_size}").alias("node")
    sorted_codes = sort_array(collect_list(struct("rank", "code")))["code"].alias(
        "codes"
    )
    entries = ranked.withColumns({"pattern": col("code"), "mask": lit(-1).cast("long")})
    return entries.groupBy("rotation", leaf_id).agg(
        *_aggregate_shared_bits(), sorted_codes
    )


def _aggregate_shared_bits() -> tuple[Column, Column]:
    """Return aggregate expressions for a node's ``pattern`` and ``mask`` over its children."""
    varying_bits = bit_and("pattern").bitwiseXOR(bit_or("pattern"))
    mask = bit_and("mask").bitwiseAND(bitwise_not(varying_bits))
    return bit_and("pattern").alias("pattern"), mask.alias("mask")


def _find_candidate_leaf_pairs(
    leaves: DataFrame, n_leaves: int, max_distance: int
) -> DataFrame:
    """Traverse the index top-down to find (``left``, ``right``) leaf pairs that may have an edge."""
    parent_id = expr(f"node div {UPPER_FANOUT}")
    levels = [leaves]
    while UPPER_FANOUT ** (len(levels) - 1) < n_leaves:
        levels.append(
            levels[-1]
            .groupBy("rotation", parent_id.alias("node"))
            .agg(*_aggregate_shared_bits())
        )
    diff_bits = expr("(a.pattern ^ b.pattern) & a.mask & b.mask")
    distance_checks = (
        bit_count(shiftrightunsigned(diff_bits, shift)) <= limit
        for shift, limit in _get_distance_limits(max_distance)
    )
    is_candidate = reduce(and_, distance_checks, col("a.node") <= col("b.node"))

    pairs = (
        levels.pop()
        .select("rotation", "node", "node")
        .toDF("rotation", "left", "right")
    )
    for level in reversed(levels):
        children = level.select(
            "rotation", parent_id, struct("node", "pattern", "mask")
        )
        pairs = (
            pairs.join(children.toDF("rotation", "left", "a"), ["rotation", "left"])
            .join(children.toDF("rotation", "right", "b"), ["rotation", "right"])
            .filter(is_candidate)
            .select(
                "rotation", col("a.node").alias("left"), col("b.node").alias("right")
            )
        )
    return pairs


def _search_leaves(
    pairs: Iterator[dict], limits: list[tuple[int, int]]
) -> Iterator[dict]:
    for pair in pairs:
        left_codes, right_codes = (
            np.array(pair[side], np.int64) for side in ("lefts", "rights")
        )
        left_idx, right_idx = _find_near_code_pairs(
            left_codes.view(np.uint64), right_codes.view(np.uint64), limits
        )
        codes, node_ids = np.unique(
            np.concatenate([left_codes, right_codes]), return_inverse=True
        )
        roots = codes[
            _find_component_roots(
                len(codes), node_ids[left_idx], node_ids[len(left_codes) + right_idx]
            )
        ]
        is_non_root = codes != roots
        yield {
            "rotation": pair["rotation"],
            "node": codes[is_non_root],
            "neighbour": roots[is_non_root],
        }


def _find_near_code_pairs(
    left_codes: np.ndarray, right_codes: np.ndarray, limits: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Search two leaves top-down and return the indices of the code pairs within ``limits``."""
    levels = [[(codes, ~np.zeros_like(codes)) for codes in (left_codes, right_codes)]]
    while any(len(patterns) > 1 for patterns, _ in levels[-1]):
        levels.append([_build_parent_nodes(*nodes) for nodes in levels[-1]])
    left_offsets, right_offsets = np.divmod(
        np.arange(LEAF_FANOUT**2, dtype=np.int32), LEAF_FANOUT
    )
    left_idx = right_idx = np.zeros(1, np.int32)
    for (left_patterns, left_masks), (right_patterns, right_masks) in reversed(levels):
        left_idx = np.add.outer(left_idx * LEAF_FANOUT, left_offsets).ravel()
        right_idx = np.add.outer(right_idx * LEAF_FANOUT, right_offsets).ravel()
        in_bounds = (left_idx < len(left_patterns)) & (right_idx < len(right_patterns))
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        diff_bits = left_patterns[left_idx] ^ right_patterns[right_idx]
        diff_bits &= left_masks[left_idx] & right_masks[right_idx]
        within_limits = reduce(
            and_,
            (np.bitwise_count(diff_bits >> shift) <= limit for shift, limit in limits),
        )
        left_idx = left_idx[within_limits]
        right_idx = right_idx[within_limits]
    return left_idx, right_idx


def _build_parent_nodes(
    patterns: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.arange(0, len(patterns), LEAF_FANOUT)
    parent_patterns = np.bitwise_and.reduceat(patterns, starts)
    varying_bits = parent_patterns ^ np.bitwise_or.reduceat(patterns, starts)
    return parent_patterns, np.bitwise_and.reduceat(masks, starts) & ~varying_bits


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given (src, dst) edges."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
