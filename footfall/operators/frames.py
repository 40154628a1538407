"""General-purpose DataFrame helpers that keep work evenly distributed under data skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    inline,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

# Number of hash buckets for row numbering, so that each task handles only a small share of rows.
INDEX_BUCKETS = 4096

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_WORDS = 2**19


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: list[tuple], layout: StructType | str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    layout = StructType.fromDDL(layout) if isinstance(layout, str) else layout
    structs = array(*(struct(*map(lit, row)) for row in rows)).cast(ArrayType(layout))
    return spark.range(0, 1, 1, 1).select(inline(structs)).limit(len(rows))


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent Spark from inlining expensive expressions.

    Spark inlines a column's expression into every filter that uses it, which would parse the same
    JSON several times. A single-row generator acts as an optimization barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def prepare_shuffle_reuse(rows: DataFrame, *keys: str) -> DataFrame:
    """Prepare a just-shuffled DataFrame so that several branches of a plan can reuse the shuffle.

    Spark reuses a shuffle only if all branches read the same rows and columns from it. Passing
    the columns through a generator blocks per-branch predicate pushdown and column pruning. It
    also discards the known output partitioning, unless the partition ``keys`` are given.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    return rows.select(*keys, inline(array(struct(*non_key_cols))))


def skew_join(
    rows: DataFrame, summary: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed join keys to a summary that has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A summary just grouped by the join key would keep its partitioning, leaving all rows
    of a hot key in one task. Its columns are passed through a generator to force a new shuffle.
    """
    return rows.join(prepare_shuffle_reuse(summary), on, how)


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``lookup`` with a Bloom filter, without shuffling ``rows``.

    The filter is broadcast and has a bounded size, so its false positive rate rises once it holds
    millions of keys. Follow this with an exact join to remove false positives.
    """
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(BLOOM_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    bit1, bit2, bit3 = (call_function("shiftleft", one, pos) for pos in bit_positions)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    lookup_keys = lookup.select(
        *(col(name).cast(rows.schema[name].dataType) for name in key)
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    candidates = rows.join(broadcast(bloom_filter), might_contain, "left_semi")
    # An optimization barrier on the key stops Spark from repeating the exact join per union branch.
    return with_columns_no_inline(
        candidates, **{name: col(name) for name in key}
    ).select(rows.columns)


def with_group_total(
    rows: DataFrame, by: list[str], value: str, name: str
) -> DataFrame:
    """Add the group sum of ``value`` to aggregated rows, for groups too large for a window."""
    rows = prepare_shuffle_reuse(rows)
    return skew_join(rows, rows.groupBy(*by).agg(F.sum(value).alias(name)), by)


def with_rank(
    rows: DataFrame, *order_by: Column | str, within: Iterable[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ``place``, within small, pre-aggregated groups."""
    window = Window.partitionBy(*within).orderBy(*order_by)
    return rows.withColumn("place", row_number().over(window))


def top(rows: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows with their ``place``. Each task emits only its local top N."""
    return with_rank(rows.orderBy(*order_by).limit(count), *order_by)


def unique_row_id(*key: str) -> Column:
    """Generate a unique, non-negative row id without a global sort. Ids may have gaps."""
    bucket = _bucket(key)
    position = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long") - 1
    )
    return position * INDEX_BUCKETS + bucket


def with_index(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add a contiguous 0-based index, deterministic across clusters. ``key`` must be unique."""
    rows = rows.withColumn("_bucket", _bucket([key]))
    bucket_sizes = rows.groupBy("_bucket").count()
    offset = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    # Safe to broadcast: at most INDEX_BUCKETS rows, regardless of input size.
    bucket_offsets = broadcast(bucket_sizes.select("_bucket", offset.alias("_start")))
    position = row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    indexed = rows.join(bucket_offsets, "_bucket").withColumn(
        name, col("_start") + position
    )
    return indexed.drop("_bucket", "_start")


def _bucket(key: Iterable[str]) -> Column:
    return pmod(xxhash64(*key), lit(INDEX_BUCKETS))
