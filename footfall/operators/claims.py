"""Resolve key conflicts between atomic (all-or-nothing) batches.

A batch wins unless an earlier winner holds one of its keys, so each result may depend on the
previous one. Consecutive batches are therefore grouped into blocks, and a single expression
processes each block sequentially. Sets of batches within a block are stored as bitmasks, whose
size is independent of both the number of keys per batch and the number of batches per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    exists,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zip_with,
)

from footfall.functions.arrays import bind_once
from footfall.functions.numbers import integer_divide
from footfall.operators.frames import skew_join, prepare_shuffle_reuse, union_by_name
from footfall.sources.scratch import Scratch

_WORD_BITS = 64


def resolve_claims(
    claims: DataFrame, key: list[str], scratch: Scratch, mask_words: int = 16
) -> DataFrame:
    """Return the claims of the winning batches, giving priority to the lowest ``batch_id``.

    ``claims`` must be unique on (``batch_id``, key). Claims with a null ``batch_id`` never win.

    A block holds ``64 * mask_words`` batches. Each iteration resolves the first pending block,
    plus any batches in later blocks that do not depend on an earlier block. A chain of
    conflicting batches therefore takes one iteration per block it spans.
    """
    batches = claims.select("batch_id").distinct().repartitionByRange("batch_id")
    batch_seq = monotonically_increasing_id().alias("turn")
    batch_order = scratch.save(
        batches.sortWithinPartitions("batch_id").select("batch_id", batch_seq)
    )
    pending = claims.join(batch_order, "batch_id")
    accepted = [claims.limit(0)]
    while True:
        pending, metrics = scratch.save_and_measure(pending, claims=count("*"))
        if not metrics["claims"]:
            return union_by_name(accepted).select(claims.columns)
        winners = _find_guaranteed_winners(pending, key, mask_words)
        accepted.append(scratch.save(pending.join(winners, "turn", "left_semi")))
        resolved = (
            pending.join(accepted[-1], key, "left_semi").select("turn").distinct()
        )
        pending = skew_join(pending, resolved, ["turn"], "left_anti")


def _find_guaranteed_winners(
    claims: DataFrame, key: list[str], mask_words: int
) -> DataFrame:
    """Return the ``turn`` of each batch that wins regardless of how earlier blocks resolve."""

    def union_masks(masks: Column) -> Column:
        return array(*(bit_or(masks[i]) for i in range(mask_words)))

    batch_seq = col("turn")
    bit = expr(f"shiftleft(1L, int(turn % {_WORD_BITS}))")
    word_index = integer_divide(batch_seq, _WORD_BITS) % mask_words
    batch_mask = array(
        *(when(word_index == i, bit).otherwise(0) for i in range(mask_words))
    )

    claims = claims.withColumn(
        "block", integer_divide(batch_seq, _WORD_BITS * mask_words)
    )
    key_masks = prepare_shuffle_reuse(
        claims.groupBy(*key, "block").agg(union_masks(batch_mask).alias("claimants"))
    )
    first_blocks = key_masks.groupBy(*key).agg(F.min("block").alias("first_block"))
    batch = struct(batch_seq, batch_mask.alias("own"), "rivals", "waits")
    return (
        claims.join(skew_join(key_masks, first_blocks, key), [*key, "block"])
        .groupBy("block", "turn")
        .agg(
            union_masks(col("claimants")).alias("rivals"),
            bool_or(col("first_block") < col("block")).alias("waits"),
        )
        .groupBy("block")
        .agg(sort_array(collect_list(batch)).alias("batches"))
        .select(inline_outer(_find_block_winners(col("batches"), mask_words)))
        .select("turn")
    )


def _find_block_winners(batches: Column, mask_words: int) -> Column:
    """Process a block's batches in order and return the guaranteed winners.

    A batch that conflicts with a winner loses. Otherwise it stays unresolved if it depends on an
    earlier block (``waits``) or conflicts with an unresolved batch.
    """

    def masks_overlap(left: Column, right: Column) -> Column:
        return exists(
            zip_with(left, right, lambda a, b: a.bitwiseAND(b)), lambda w: w != 0
        )

    def resolve_batch(acc: Column, batch: Column) -> Column:
        def add_to_mask(field_name: str) -> Column:
            updated_mask = zip_with(
                acc[field_name], batch["own"], lambda a, b: a.bitwiseOR(b)
            )
            return acc.withField(field_name, updated_mask)

        return (
            when(masks_overlap(acc["won"], batch["rivals"]), acc)
            .when(
                batch["waits"] | masks_overlap(acc["in_doubt"], batch["rivals"]),
                add_to_mask("in_doubt"),
            )
            .otherwise(add_to_mask("won"))
        )

    empty_mask = array_repeat(lit(0).cast("long"), mask_words)
    final_state = aggregate(
        batches,
        struct(empty_mask.alias("won"), empty_mask.alias("in_doubt")),
        resolve_batch,
    )
    return bind_once(
        final_state["won"],
        lambda won: F.filter(batches, lambda batch: masks_overlap(won, batch["own"])),
    )
