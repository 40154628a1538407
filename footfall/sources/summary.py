"""Keep event counts by hour and type in sync with an event table, regardless of how it changed.

Each summary commit records the event directories that its counts cover. Diffing that list against
the event table's current directories identifies the pending work, even after an interrupted job.
"""

from pyspark.sql import functions as F

from footfall.functions.times import truncate_to_month
from footfall.operators.traffic import count_by_hour
from footfall.sources.table import Table

SUMMARY_SCHEMA = "hour timestamp, event_type string, total long, month date"
KEY_COLUMNS = ["hour", "event_type"]


def refresh_summary(summary: Table, events: Table) -> None:
    """Incrementally add counts for new directories, recomputing only months with removed ones."""
    processed = summary.note("folders") or {}
    current = events.folders()
    changed_months = [
        month
        for month in {*processed, *current}
        if processed.get(month) != current.get(month)
    ]
    if not changed_months:
        return
    append_only_months = [
        month
        for month in changed_months
        if set(processed.get(month, ())) <= set(current.get(month, ()))
    ]
    counted_folders = {
        name for month in append_only_months for name in processed.get(month, ())
    }
    pending_folders = [
        name
        for month in changed_months
        for name in current.get(month, ())
        if name not in counted_folders
    ]
    counts_df = count_by_hour(events.read_folders(pending_folders)).unionByName(
        summary.read(append_only_months).drop("month")
    )
    totals_df = counts_df.groupBy(*KEY_COLUMNS).agg(F.sum("total").alias("total"))
    summary.replace(
        totals_df.withColumn("month", truncate_to_month("hour")),
        changed_months,
        notes={"folders": current},
    )
