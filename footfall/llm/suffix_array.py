"""Build a generalized suffix array and longest common prefix (LCP) array with DataFrame functions.

The input sequences have one row per symbol:

- ``position``: a unique index that increases by one within a sequence;
- ``symbol``: a non-negative number, and ``previous``, the preceding symbol or null;
- ``offset``: the zero-based index of the symbol within its sequence;
- ``remaining``: the length of the suffix that starts at the symbol.

Equal suffixes of different sequences are ordered by position.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from footfall.llm.ordering import with_global_rank, with_exclusive_prefix_sum
from footfall.operators.frames import skew_join, prepare_shuffle_reuse, union_by_name
from footfall.sources.scratch import Scratch

# Number of symbols per suffix compared by the initial sort, before prefix doubling starts.
INITIAL_PREFIX_LENGTH = 8

_SUFFIX_COLUMNS = ("position", "previous", "offset", "remaining")

# Added to a position to give each suffix a unique end sentinel that sorts before all ranks.
_SENTINEL_BASE = -(2**62)


def build_suffix_array(
    symbols: DataFrame, n_symbols: int, scratch: Scratch
) -> DataFrame:
    """Return the suffix ``rank`` and ``lcp`` for each ``position`` of the ``n_symbols`` symbols.

    ``lcp`` is the length of the longest common prefix with the previous suffix in rank order.
    """
    return _with_lcp(
        _sort_by_prefix_doubling(symbols, n_symbols, scratch), symbols, scratch
    )


def sqrt_block_index(column: str, size: int) -> Column:
    """Bucket ``size`` consecutive values into blocks of about sqrt(size) and return the index."""
    return shiftright(column, isqrt(size).bit_length())


def _sort_by_prefix_doubling(
    symbols: DataFrame, n_symbols: int, scratch: Scratch
) -> DataFrame:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993), skipping resolved suffixes.

    A rank is the number of suffixes known to be smaller, so splitting a tied group changes no other
    rank and each round sorts only the remaining ties. Suffixes that share their first ``depth``
    symbols are ordered by the rank ``depth`` positions ahead, which doubles the depth.
    """
    ranked = _sort_by_initial_prefix(symbols, scratch)
    resolved = []
    depth = INITIAL_PREFIX_LENGTH
    while True:
        ranked, metrics = scratch.save_and_measure(ranked, tied=count_if("tied"))
        suffixes = union_by_name([*resolved, ranked])
        if not metrics["tied"]:
            return suffixes
        long_sequences = suffixes.filter(col("offset") + col("remaining") >= depth)
        lookahead_rank = lead("rank", depth).over(_sequence_window())
        keyed = long_sequences.withColumn(
            "key", coalesce(lookahead_rank, col("position") + _SENTINEL_BASE)
        )
        resolved.append(ranked.filter(~col("tied")))
        ranked = _split_ties(
            prepare_shuffle_reuse(keyed.filter("tied")), depth, n_symbols
        )
        depth *= 2


def _sequence_window() -> WindowSpec:
    return Window.partitionBy(col("position") - col("offset")).orderBy("position")


def _sort_by_initial_prefix(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank suffixes by their first ``INITIAL_PREFIX_LENGTH`` symbols, resolving all shorter ones.

    The sort key includes the position to spread frequent prefixes across tasks and avoid skew.
    """
    prefix = collect_list("symbol").over(
        _sequence_window().rowsBetween(0, INITIAL_PREFIX_LENGTH - 1)
    )
    prefixes = symbols.select(*_SUFFIX_COLUMNS, prefix.alias("head"))
    ranked = with_global_rank(prefixes, "rank", "head", "position", scratch=scratch)
    ties = (
        ranked.filter(col("remaining") >= INITIAL_PREFIX_LENGTH)
        .groupBy("head")
        .agg(F.min("rank").alias("lowest"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    return skew_join(ranked, ties, ["head"], "left").select(
        *_SUFFIX_COLUMNS,
        coalesce("lowest", "rank").alias("rank"),
        lit(0).alias("matched"),
        isnotnull("lowest").alias("tied"),
    )


def _split_ties(keyed: DataFrame, depth: int, n_symbols: int) -> DataFrame:
    """Break rank ties by ``key``, aggregating equal (rank, key) pairs into counts before sorting.

    ``matched`` is the prefix length a group was known to share with the previous one at the split.
    """
    groups = keyed.groupBy("rank", "key").count()
    groups = with_exclusive_prefix_sum(
        groups, "count", "before", "rank", sqrt_block_index("key", n_symbols), "key"
    )
    return skew_join(keyed, groups, ["rank", "key"]).select(
        *_SUFFIX_COLUMNS,
        (col("rank") + col("before")).alias("rank"),
        when(col("before") > 0, depth).otherwise(col("matched")).alias("matched"),
        (col("count") > 1).alias("tied"),
    )


def _with_lcp(suffixes: DataFrame, symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute exact LCP lengths, which are at least ``matched`` and less than twice that.

    Adjacent suffixes separated by the initial sort have an LCP below ``INITIAL_PREFIX_LENGTH``.

    Adjacent suffixes with the same preceding symbol derive their LCP from the previous position.
    Only the remaining (irreducible) pairs are compared, which takes O(n log n) steps
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.select(
        (col("rank") + 1).alias("rank"), struct(*_SUFFIX_COLUMNS).alias("other")
    )
    is_reducible = coalesce(col("previous") == col("other.previous"), lit(False))
    split_depth = greatest(2 * col("matched"), lit(INITIAL_PREFIX_LENGTH))
    max_lcp = least(split_depth - 1, "remaining", zeroifnull("other.remaining"))
    pairs = scratch.save(
        suffixes.join(predecessors, "rank", "left").select(
            "position",
            "offset",
            "rank",
            "matched",
            col("other.position").alias("other"),
            when(~is_reducible, max_lcp).alias("longest"),
        )
    )
    comparisons = pairs.filter(col("longest") > col("matched")).select(
        "position",
        "other",
        explode(sequence("matched", col("longest") - 1)).alias("step"),
    )
    for side in ("position", "other"):
        symbol_lookup = symbols.select(
            col("position").alias("at"), col("symbol").alias(f"at_{side}")
        )
        comparisons = comparisons.withColumn("at", col(side) + col("step")).join(
            symbol_lookup, "at"
        )
    mismatches = comparisons.filter(col("at_position") != col("at_other"))
    first_mismatches = mismatches.groupBy("position").agg(
        F.min("step").alias("mismatch")
    )

    match_end = F.max(col("position") + coalesce("mismatch", "longest")).over(
        _sequence_window()
    )
    return pairs.join(first_mismatches, "position", "left").select(
        "position", "rank", (match_end - col("position")).cast("int").alias("lcp")
    )
