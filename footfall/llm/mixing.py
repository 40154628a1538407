"""Mix sources according to target weights, producing shards of shuffled word blocks.

Each source's documents are concatenated in hash order and split into blocks. The source's target
determines how many blocks it contributes, over as many passes (*epochs*) as needed. A tree of
multivariate hypergeometric draws then divides these quotas exactly among the shards, with the same
distribution as a global shuffle of the blocks but without sorting them. Each draw is seeded by its
position in the tree, so results are deterministic across task retries and reruns.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    btrim,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    nanvl,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.functions.arrays import bind_once
from footfall.llm.documents import annotate, document_key, text_or_empty
from footfall.llm.ordering import with_global_rank, with_exclusive_prefix_sum
from footfall.llm.tasks import map_partitions
from footfall.llm.words import WHITESPACE, WORD, count_words
from footfall.sources.scratch import Scratch

# Maximum number of sources in one sampling tree, which bounds the size of a node.
SOURCES_PER_TREE = 4096

_LAYOUT_BUCKETS = 4096
_QUOTA_COLUMNS = ("source_no", "source_size", "source_words", "first_draw", "draws")
_NODE_SCHEMA = "tree long, low long, high long, " + ", ".join(
    f"{name} array<long>" for name in _QUOTA_COLUMNS
)
_DRAW_COLUMNS = ("source_no", "epoch", "block", "block_words")
_SHARD_SCHEMA = "shard long, " + ", ".join(
    f"{name} array<long>" for name in _DRAW_COLUMNS
)
_READING_ORDER = ("shard", "place", "block_offset")
_PIECE_COLUMNS = ("source", *_READING_ORDER, "epoch", "first_word", "n_words")


class MixPlan(NamedTuple):
    """Sampling plan for a data mix.

    ``documents`` has each ``document`` with its ``source``, its ``size`` in words, and its source's
    ``source_size`` and ``target``.

    ``pieces`` has the sampled document spans: ``n_words`` words of a ``document`` starting at
    ``first_word``, in a given ``epoch`` of its ``source``. Each span starts ``block_offset`` words
    into the block at position ``place`` in ``shard``. All indexes and offsets are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words ``taken`` from each, including repeats."""
        sampled_counts = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts, "document", "left").fillna(
            0, "taken"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return ``pieces`` with ``doc_id`` and ``text``, in reading order within each shard."""

        def extract_pieces(annotation: Column) -> dict[str, Column]:
            words_with_whitespace = regexp_extract_all(
                text_or_empty(), lit(f"{WORD}[{WHITESPACE}]*"), 0
            )
            return {
                "pieces": bind_once(
                    words_with_whitespace,
                    lambda words: _with_texts(annotation["pieces"], words),
                )
            }

        piece_list = collect_list(struct(*_PIECE_COLUMNS)).alias("pieces")
        pieces_by_doc = self.pieces.groupBy("document").agg(piece_list)
        docs = docs.select("doc_id", "text", "source")
        pieces = annotate(
            docs, pieces_by_doc, extract_pieces, document_key("source"), once=True
        )
        # Use an outer generator so Spark does not infer a filter that would split every text twice.
        pieces = pieces.select("doc_id", inline_outer("pieces"))
        return pieces.repartition("shard").sortWithinPartitions(*_READING_ORDER)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated to sources by ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Each source is capped at ``max_epochs``
    times its size, and any excess is redistributed to the others by weight. Each source meets its
    target to the nearest word, and no word is repeated unless all words of its source are used. A
    shard contains about ``shard_blocks`` blocks.

    Null is treated as a source of its own. A source without a positive weight contributes nothing,
    and one listed twice uses the larger weight. Null or empty text has size 0 and is in no block;
    long text spans multiple blocks. Rows with the same id, text and source count as one document.
    Other columns are ignored, and empty input produces an empty mix.
    """
    if min(block_words, shard_blocks) < 1 or min(share, max_epochs, seed) < 0:
        raise ValueError(
            "sizes must be positive, and share, epochs and seed must not be negative"
        )
    scratch = Scratch(docs.sparkSession)
    size = count_words(text_or_empty()).alias("size")
    doc_sizes = scratch.save(
        docs.select(document_key("source"), "source", size).distinct()
    )
    sources = _with_targets(
        _join_source_weights(doc_sizes, weights, scratch), share, max_epochs
    )
    same_source = col("source").eqNullSafe(col("name"))
    documents = doc_sizes.join(sources.withColumnRenamed("source", "name"), same_source)

    blocks = _sample_blocks(sources, block_words, shard_blocks, seed)
    pieces = _join_documents_to_blocks(
        _assign_word_offsets(documents, seed), blocks, block_words
    )
    return MixPlan(
        documents.select("document", "source", "size", "source_size", "target"), pieces
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    order = asc_nulls_last("source")
    ranked_sources = with_global_rank(
        sources, "number", order, scratch=Scratch(docs.sparkSession)
    )
    weight = lit(list(pattern))[col("number") % len(pattern)]
    return ranked_sources.select("source", weight.alias("weight"))


def sample_hypergeometric(
    counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw ``size`` items without replacement and return the count for each category.

    A binomial draw selects roughly the right number, and further draws add or remove the
    difference. All items are treated symmetrically, so the distribution is exact, and the counts
    may far exceed the limit of NumPy's own sampler.
    """
    sampled = np.zeros_like(counts)
    while deficit := size - int(sampled.sum()):
        pool = counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def permute_index(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` elementwise through the permutation of ``range(size)`` selected by ``key``.

    Uses a Feistel network with cycle walking: it is reapplied until the value is in range. Indexes
    at or above ``size`` are unchanged.
    """
    values = index.copy()
    half_bits = (np.frexp(size)[1].astype(np.int64) + 1) // 2
    pending = np.flatnonzero(index < size)
    while pending.size:
        bits, round_key = half_bits[pending], key[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(4):
            round_key = _hash_values(round_key + 1)
            left, right = right, left ^ (_hash_values(right ^ round_key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= size[pending]]
    return values


def _hash_values(values: np.ndarray) -> np.ndarray:
    return hash_array(values).view(np.int64)


def _join_source_weights(
    doc_sizes: DataFrame, weights: DataFrame, scratch: Scratch
) -> DataFrame:
    sizes = doc_sizes.select("source", "size")
    sources = (
        sizes.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.max(nanvl("weight", lit(0.0))), lit(0.0)).alias("weight"),
        )
        .dropna(subset="source_size")
    )
    return scratch.save(
        with_global_rank(sources, "source_no", "source", scratch=scratch)
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    limit = max_epochs * col("source_size")
    target = lit(0.0)
    prev_n_capped = -1
    while True:
        is_capped = target >= limit
        remaining_words, uncapped_weight, n_capped = sources.agg(
            share * F.sum("source_size") - F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return sources.withColumn("target", least(target, limit))
        target = remaining_words * col("weight") / uncapped_weight
        prev_n_capped = n_capped


def _assign_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Return non-empty documents, each with its ``start`` word offset within its source."""
    non_empty_docs = documents.where(col("size") > 0).select(
        "document", "source", "source_no", "size"
    )
    sort_hash = xxhash64("document", lit(seed))
    bucket = pmod(sort_hash, lit(_LAYOUT_BUCKETS))
    order = struct(sort_hash, "document")
    return with_exclusive_prefix_sum(
        non_empty_docs, "size", "start", "source_no", bucket, order
    )


def _sample_blocks(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per block draw, with its ``shard`` and its position (``place``) in it."""

    def count_blocks(words: str) -> Column:
        return expr(f"({words} + {block_words - 1}) div {block_words}")

    full_epochs = expr("source_words div source_size")
    draws = full_epochs * count_blocks("source_size") + count_blocks(
        "source_words % source_size"
    )
    quotas = (
        sources.withColumn("source_words", F.round("target").cast("long"))
        .where(col("source_words") > 0)
        .withColumns({"first_draw": lit(0).cast("long"), "draws": draws})
    )
    n_shards = max(1, -(-(quotas.agg(F.sum("draws")).first()[0] or 0) // shard_blocks))
    roots = (
        quotas.groupBy(expr(f"source_no div {SOURCES_PER_TREE}").alias("tree"))
        .agg(sort_array(collect_list(struct(*_QUOTA_COLUMNS))).alias("quotas"))
        .withColumns({"low": lit(0), "high": lit(n_shards)})
        .select("tree", "low", "high", *(f"quotas.{name}" for name in _QUOTA_COLUMNS))
    )
    # Expand the upper half of the tree first, then process its subtrees in parallel.
    width = isqrt(n_shards)
    subtrees = map_partitions(
        roots, partial(_split_nodes, width=width, seed=seed), _NODE_SCHEMA
    )
    subtrees = subtrees.repartition(n_shards // width, "tree", "low")
    leaves = map_partitions(
        subtrees,
        partial(_fill_shards, block_words=block_words, seed=seed),
        _SHARD_SCHEMA,
    )
    sort_hash = xxhash64(*_DRAW_COLUMNS, lit(seed))
    position = (
        row_number().over(
            Window.partitionBy("shard").orderBy(sort_hash, *_DRAW_COLUMNS)
        )
        - 1
    )
    return leaves.select("shard", inline(arrays_zip(*_DRAW_COLUMNS))).withColumn(
        "place", position
    )


def _split_nodes(nodes: Iterable[dict], width: int, seed: int) -> Iterator[dict]:
    """Bisect each node's shard range and quotas until it spans at most ``width`` shards.

    A source's draws are numbered and the left child gets the lower numbers, so the children are
    disjoint.
    """
    for node in nodes:
        low = node["low"]
        high = node["high"]
        draws = np.asarray(node["draws"])
        if not draws.any():
            continue
        if high - low <= width:
            yield node
            continue
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, node["tree"], low, high])
        left_draws = sample_hypergeometric(
            draws, int(draws.sum()) * (middle - low) // (high - low), rng
        )
        children = (
            node | {"high": middle, "draws": left_draws},
            node
            | {
                "low": middle,
                "draws": draws - left_draws,
                "first_draw": left_draws + node["first_draw"],
            },
        )
        yield from _split_nodes(children, width, seed)


def _fill_shards(nodes: Iterator[dict], block_words: int, seed: int) -> Iterator[dict]:
    """Resolve each shard's draws to source blocks.

    Each epoch visits a source's full blocks in its own permuted order, followed by the trailing
    partial block. Only the source's final draw is truncated, to meet the target.
    """
    for leaf in _split_nodes(nodes, 1, seed):
        counts = np.asarray(leaf["draws"])
        source_no, source_size, target_words, first_draw, _ = (
            np.repeat(leaf[name], counts) for name in _QUOTA_COLUMNS
        )
        draw = (
            first_draw
            + np.arange(counts.sum())
            - np.repeat(counts.cumsum() - counts, counts)
        )
        epoch, draw_in_epoch = np.divmod(draw, -(-source_size // block_words))
        key = _hash_values(_hash_values(_hash_values(source_no) + seed) + epoch)
        remaining_words = (
            np.minimum(source_size, target_words - epoch * source_size)
            - draw_in_epoch * block_words
        )
        yield {
            "shard": leaf["low"],
            "source_no": source_no,
            "epoch": epoch,
            "block": permute_index(draw_in_epoch, source_size // block_words, key),
            "block_words": np.minimum(remaining_words, block_words),
        }


def _join_documents_to_blocks(
    documents: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    block_ids = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = col("block") * block_words
    overlap_start = greatest("start", block_start)
    overlap_end = least(col("start") + col("size"), block_start + col("block_words"))
    overlap_columns = {
        "block_offset": overlap_start - block_start,
        "first_word": overlap_start - col("start"),
        "n_words": overlap_end - overlap_start,
    }
    joined = documents.withColumn("block", explode(block_ids)).join(
        blocks, ["source_no", "block"]
    )
    return (
        joined.withColumns(overlap_columns)
        .where(col("n_words") > 0)
        .select("document", *_PIECE_COLUMNS)
    )


def _with_texts(pieces: Column, words: Column) -> Column:
    def with_text(piece: Column) -> Column:
        piece_words = F.slice(
            words, piece["first_word"].cast("int") + 1, piece["n_words"].cast("int")
        )
        return piece.withField(
            "text", btrim(concat_ws("", piece_words), lit(WHITESPACE))
        )

    return transform(pieces, with_text)
