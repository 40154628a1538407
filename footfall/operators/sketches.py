"""Estimates from mergeable sketches, whose size does not grow with the number of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    when,
)

from footfall.functions.text import strip_query_and_fragment
from footfall.functions.times import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_week,
)
from footfall.operators.events import select_events_of_type, is_type, join_session_owner

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_LOG_REGISTERS = 14

# Keeps a quantile's rank error below 0.1% of the group size.
_KLL_SIZE = 4096

# This many counters keep the frequency error below 0.03% of all events.
_MAX_TRACKED_ITEMS = 10_000


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return each day's exact event count and HyperLogLog sketches of its users and sessions."""

    def build_hll_sketch(id_col: str):
        # The sketch ignores empty strings, so add a prefix to make sure empty IDs are counted.
        return hll_sketch_agg(concat(lit(":"), id_col), _HLL_LOG_REGISTERS)

    return events.groupBy(truncate_to_day().alias("day")).agg(
        count("*").alias("event_count"),
        build_hll_sketch("user_id").alias("users"),
        build_hll_sketch("session_id").alias("sessions"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per day, week, month and overall from daily sketches."""
    period_starts = {
        "day": col("day"),
        "week": truncate_to_week("day"),
        "month": truncate_to_month("day"),
        "all": None,
    }
    periods = create_map(
        *(lit(part) for pair in period_starts.items() for part in pair)
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("session_estimate"),
        )
        .drop("start")
    )


def estimate_duration_percentiles(
    events: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    percentiles: tuple[int, ...] = (50, 95, 99),
) -> DataFrame:
    """Estimate view duration percentiles per platform and week.

    The KLL sketch stores durations as bigints, so every estimate is an observed value.
    """
    views = select_events_of_type(
        events, "page_view", duration_ms=col("properties.duration_ms")
    )
    durations = views.select(
        "session_id", truncate_to_week().alias("week_start"), "duration_ms"
    )
    weekly_sketches = (
        join_session_owner(durations, sessions, users)
        .groupBy("platform", "week_start")
        .agg(
            count("*").alias("view_count"),
            kll_sketch_agg_bigint("duration_ms", _KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{percentile}_ms": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        )
        for percentile in percentiles
    }
    return weekly_sketches.withColumns(estimates).drop("sketch")


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the users, sessions and pages with at least ``min_share`` of their dimension's events.

    Items above half that threshold may also be returned. A single pass builds a frequent-items
    sketch for each dimension, so the long tail of rare items is never shuffled.
    """
    if not 20 / _MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(f"the sketch cannot resolve a share of {min_share}")
    dimensions = {
        "user": col("user_id"),
        "session": col("session_id"),
        "page": when(is_type("page_view"), strip_query_and_fragment("properties.url")),
    }
    top_k = lit(int(2 / min_share))
    dimension_aggs = [
        struct(
            lit(name).alias("dimension"),
            call_function(
                "approx_top_k", col(name), top_k, lit(_MAX_TRACKED_ITEMS)
            ).alias("top"),
            count(name).alias("counted"),
        )
        for name in dimensions
    ]
    return (
        events.withColumns(dimensions)
        .agg(array(*dimension_aggs).alias("dimensions"))
        .select(inline("dimensions"))
        .select("dimension", inline("top").alias("item", "estimate"), "counted")
        .filter(
            col("item").isNotNull()
            & (col("estimate") >= col("counted") * min_share * 0.75)
        )
    )
