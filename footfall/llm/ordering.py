"""Row numbering and prefix sums that avoid moving a whole table or group into one partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    zeroifnull,
)

from footfall.operators.frames import prepare_shuffle_reuse
from footfall.sources.scratch import Scratch

# monotonically_increasing_id() stores the partition id above this many bits of row number.
_ROW_BITS = 33


def with_unique_id(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a unique id that is consecutive within each partition.

    Sorting keeps the ids deterministic across task retries. Save the result before reusing it.
    """
    return df.sortWithinPartitions(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )


def with_global_rank(
    df: DataFrame, output_col: str, *order_by: Column | str, scratch: Scratch
) -> DataFrame:
    """Add a consecutive, zero-based global rank. ``order_by`` must have no ties."""
    partitioned = scratch.save(
        with_unique_id(df.repartitionByRange(*order_by), output_col, *order_by)
    )
    partitioned = partitioned.withColumn("range", shiftright(output_col, _ROW_BITS))
    n_preceding_rows = F.sum("count").over(Window.orderBy("range")) - col("count")
    offset = (n_preceding_rows - shiftleft("range", _ROW_BITS)).alias("shift")
    # Safe to broadcast: one row per partition, regardless of input size.
    offsets = broadcast(partitioned.groupBy("range").count().select("range", offset))
    ranked = partitioned.join(offsets, "range").withColumn(
        output_col, col(output_col) + col("shift")
    )
    return ranked.drop("range", "shift")


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_col: str,
    block: Column,
    order_by: Column | str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group, for groups of any size.

    Rows are ordered by ``block``, then by ``order_by``. One window sums within each block and
    another over the block totals, so a window partition holds one block, or one row per block.
    """
    df = prepare_shuffle_reuse(
        df.withColumn("block", block).repartition(group_col, "block"),
        group_col,
        "block",
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(group_col, "block")
        .orderBy(order_by)
        .rowsBetween(*preceding_frame)
    )
    group_window = (
        Window.partitionBy(group_col).orderBy("block").rowsBetween(*preceding_frame)
    )
    block_totals = df.groupBy(group_col, "block").agg(F.sum(value_col).alias("total"))
    block_offsets = block_totals.select(
        group_col, "block", F.sum("total").over(group_window).alias("carried")
    )
    partial_sums = df.withColumn(output_col, F.sum(value_col).over(block_window)).join(
        block_offsets, [group_col, "block"]
    )
    prefix_sum = zeroifnull(output_col) + zeroifnull("carried")
    return partial_sums.withColumn(output_col, prefix_sum).drop("block", "carried")
