"""Page engagement metrics: views, clicks and time on page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, floor, log2, when, zeroifnull

from footfall.functions.numbers import percentage, integer_divide
from footfall.functions.text import strip_query_and_fragment
from footfall.operators.events import select_events_of_type, get_page_views
from footfall.operators.frames import (
    skew_join,
    prepare_shuffle_reuse,
    union_by_name,
    with_rank,
)

# Resolution of the log-scale histogram used for medians. A bigint spans 63 doublings, so a group
# has at most 63 times this many buckets.
_BUCKETS_PER_DOUBLING = 64


def compute_engagement(events: DataFrame) -> DataFrame:
    """Compute views, distinct viewers, clicks and exact mean and median view duration per page."""
    views = get_page_views(events.withColumn("value", col("properties.duration_ms")))
    # Count views by viewer and by duration in a single pass.
    grouping_sets = [["page", "user_id"], ["page", "value"]]
    view_counts = prepare_shuffle_reuse(
        views.groupingSets(grouping_sets, "page", "user_id", "value").count()
    )
    durations = view_counts.dropna(subset=["value"])
    # Sum as decimals, since a few very large durations would overflow a bigint.
    total_duration = F.sum(
        col("value").cast("decimal(19,0)") * col("count").cast("decimal(18,0)")
    )
    timed_view_count = F.sum(when(col("value").isNotNull(), col("count")))
    view_stats = view_counts.groupBy("page").agg(
        F.sum(when(col("user_id").isNotNull(), col("count"))).alias("view_count"),
        F.count("user_id").alias("viewers"),
        (total_duration.cast("double") / timed_view_count).alias("mean_ms"),
    )
    clicks = select_events_of_type(
        events, "click", page=strip_query_and_fragment("properties.page_url")
    )
    click_stats = clicks.groupBy("page").agg(F.count("*").alias("click_count"))
    medians = compute_exact_median(durations, "page").withColumnRenamed(
        "median", "median_ms"
    )

    counts = {
        name: zeroifnull(F.sum(name))
        for name in ("view_count", "viewers", "click_count")
    }
    return (
        union_by_name([view_stats, click_stats, medians])
        .groupBy("page")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            percentage(counts["click_count"], counts["view_count"]).alias(
                "clicks_per_100_views"
            ),
            F.max("mean_ms").alias("mean_ms"),
            F.max("median_ms").alias("median_ms"),
        )
    )


def compute_exact_median(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's ``median`` of a non-negative integer ``value``, weighted by ``count``.

    Spark's built-in median holds all distinct values of a group in one task's memory. This uses a
    coarse histogram to find the one or two buckets containing the median, and sorts only those.
    """
    value = col("value")
    counts = counts.withColumn("band", floor(log2(value + 1.0) * _BUCKETS_PER_DOUBLING))

    group_window = Window.partitionBy(group_col)
    group_size = col("size")
    count_below = col("below")
    contains_median = (count_below <= integer_divide(group_size, 2)) & (
        count_below + col("count") >= integer_divide(group_size + 1, 2)
    )
    median_buckets = (
        counts.groupBy(group_col, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("band")) - col("count")
        )
        .filter(contains_median)
        .drop("count")
    )
    bucket_window = Window.partitionBy(group_col, "band").orderBy(value)
    return (
        skew_join(counts, median_buckets, [group_col, "band"])
        .withColumn(
            "below", count_below + F.sum("count").over(bucket_window) - col("count")
        )
        .filter(contains_median)
        .groupBy(group_col)
        .agg(avg(value.cast("decimal(19,0)")).cast("double").alias("median"))
    )


def get_top_elements(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most clicked elements of each page, with their share of the page's clicks."""
    clicks = select_events_of_type(
        events,
        "click",
        page=strip_query_and_fragment("properties.page_url"),
        element_id=col("properties.element_id"),
    )
    element_counts = prepare_shuffle_reuse(
        clicks.groupBy("page", "element_id").agg(F.count("*").alias("click_count"))
    )
    page_totals = element_counts.groupBy("page").agg(
        F.sum("click_count").alias("page_clicks")
    )
    # Spark pushes the rank limit below the shuffle, so a hot page does not cause skew.
    ranked = with_rank(
        element_counts, desc("click_count"), "element_id", within=["page"]
    )
    return (
        ranked.filter(col("place") <= limit)
        .join(page_totals, "page")
        .withColumn("pct", percentage("click_count", "page_clicks"))
        .select("page", "place", "element_id", "click_count", "pct")
    )
