"""An incrementally updated summary table of event counts by hour and type."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from footfall.functions.times import EPOCH, as_utc, truncate_to_month
from footfall.operators.events import filter_time_range
from footfall.operators.frames import union_by_name, with_rank
from footfall.operators.traffic import count_by_hour
from footfall.sources.scratch import Scratch
from footfall.sources.summary import KEY_COLUMNS, SUMMARY_SCHEMA
from footfall.sources.table import TransactionId, Table


def get_hourly_table(spark: SparkSession, path: str) -> Table:
    """Return the summary table, partitioned by month so a merge rewrites only affected months."""
    return Table(spark, path, SUMMARY_SCHEMA, "month", KEY_COLUMNS)


def merge_event_counts(summary: Table, events: DataFrame, load_id: str) -> None:
    """Add the counts of a load's new events to the summary table.

    The merge is idempotent because ``load_id`` is committed atomically with the counts.
    """
    txn_id = TransactionId(load_id)
    if summary.has(txn_id):
        return
    with Scratch(summary.spark) as scratch:
        new_counts = scratch.save(
            count_by_hour(events).withColumn("month", truncate_to_month("hour"))
        )
        existing = summary.read().select(
            *KEY_COLUMNS, "month", col("total").alias("earlier")
        )
        merged = new_counts.join(existing, [*KEY_COLUMNS, "month"], "left")
        total = col("total") + zeroifnull("earlier")
        summary.upsert(merged.withColumn("total", total), KEY_COLUMNS, txn_id)


def type_counts(
    summary: Table, events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the exact ``total`` and rank (``place``) of each event type in ``[start, end)``.

    Full hours come from the summary, which must be up to date. Only the partial hour at either end
    is counted from the events, so even a 90-day range aggregates at most two hours of events.
    """
    hour = timedelta(hours=1)
    start, end = as_utc(start), as_utc(end)
    aligned_start = min(start + (EPOCH - start) % hour, end)
    aligned_end = max(end - (end - EPOCH) % hour, aligned_start)
    hourly_counts = summary.read().withColumnsRenamed(
        {"hour": "occurred_at", "month": "event_month"}
    )
    boundary_counts = (
        count_by_hour(filter_time_range(events, *span))
        for span in ((start, aligned_start), (aligned_end, end))
    )
    combined = union_by_name(
        [filter_time_range(hourly_counts, aligned_start, aligned_end), *boundary_counts]
    )
    totals = combined.groupBy("event_type").agg(F.sum("total").alias("total"))
    return with_rank(totals, desc("total"), "event_type")
