"""Traffic volume by event type and time period.

Every report starts with a count that Spark partially aggregates map-side. Windows then run only
over those counts, whose number depends on the time range rather than the number of events.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    inline,
    lit,
    make_ym_interval,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from footfall.functions.numbers import percentage, integer_divide
from footfall.functions.times import (
    time_bucket_index,
    truncate_to_day,
    truncate_to_hour,
    truncate_to_month,
)
from footfall.operators.events import filter_time_range, is_type
from footfall.operators.frames import union_by_name, top, with_rank
from footfall.schema import EVENT_TYPES, EVENT_WEIGHTS


def count_by_type(
    events: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return each event type's ``total`` in a time range and its descending rank as ``place``."""
    totals = (
        filter_time_range(events, start, end)
        .groupBy("event_type")
        .agg(count("*").alias("total"))
    )
    # Coalesce so that one task merges the partial counts and ranks them, which saves a shuffle.
    return with_rank(totals.coalesce(1), desc("total"), "event_type")


def compute_type_share(events: DataFrame) -> DataFrame:
    """Extend :func:`count_by_type` with each type's percentage of all events."""
    grand_total = F.sum("total").over(Window.partitionBy())
    return count_by_type(events).select(
        "event_type", "total", percentage("total", grand_total).alias("pct"), "place"
    )


def count_by_hour(events: DataFrame) -> DataFrame:
    """Count events per hour and type, omitting empty groups. Also supports streaming DataFrames."""
    return events.groupBy(truncate_to_hour().alias("hour"), "event_type").agg(
        count("*").alias("total")
    )


def count_recent_hours(
    events: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return hourly counts since ``now - lookback``, with each type's hourly rank as ``place``.

    The first hour is partial. Events timestamped after ``now`` due to clock skew are included.
    """
    counts = count_by_hour(filter_time_range(events, start=now - lookback))
    ranked = with_rank(counts, desc("total"), "event_type", within=["hour"])
    return ranked.orderBy("hour", "place")


def pivot_hourly_counts(events: DataFrame) -> DataFrame:
    """Return one row per non-empty hour, with an axis ``label`` and a count column per type."""
    event_types = sorted(EVENT_TYPES)
    return (
        events.groupBy(truncate_to_hour().alias("hour"))
        .agg(*(count_if(is_type(name)).alias(name) for name in event_types))
        .select("hour", date_format("hour", "MM/dd HH:mm").alias("label"), *event_types)
        .orderBy("hour")
    )


def count_by_month(events: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Count events per month. Months in the given range are ``declared`` and kept even if empty."""
    months = sequence(
        lit(first_month), lit(last_month), make_ym_interval(months=lit(1))
    )
    month_spine = events.sparkSession.range(1).select(
        explode(months).alias("event_month"), lit(0).alias("weight")
    )
    # Counting by the store's partition column only reads file footers and avoids a data scan.
    month = (
        col("event_month") if "event_month" in events.columns else truncate_to_month()
    )
    event_months = events.select(month.alias("event_month"), lit(1).alias("weight"))
    return (
        union_by_name([event_months, month_spine])
        .groupBy(
            "event_month",
            col("event_month").between(first_month, last_month).alias("declared"),
        )
        .agg(F.sum("weight").alias("row_count"))
    )


def detect_type_drift(events: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Compare each event type's daily share with its expected share.

    ``drifted`` is true if they differ by at least ``tolerance`` percentage points.
    """
    type_stats = [
        struct(
            lit(name).alias("event_type"),
            count_if(is_type(name)).alias("total"),
            percentage(count_if(is_type(name)), count("*")).alias("pct"),
            lit(weight).alias("expected_pct"),
        )
        for name, weight in EVENT_WEIGHTS.items()
    ]
    deviation = F.round(F.abs(col("pct") - col("expected_pct")), 1)
    return (
        events.filter(is_type(*EVENT_TYPES))
        .groupBy(truncate_to_day().alias("day"))
        .agg(array(*type_stats).alias("mix"))
        .select("day", inline("mix"))
        .withColumn("drifted", deviation >= tolerance)
    )


def compute_peak_load(events: DataFrame) -> DataFrame:
    """Return each day's busiest and quietest hour, and its peak count per clock minute and second.

    An empty hour counts as 0, and ties go to the earliest hour.
    """
    minute = time_bucket_index(timedelta(minutes=1)).alias("minute")
    second_counts = events.groupBy(
        minute, time_bucket_index(timedelta(seconds=1))
    ).count()
    minute_counts = second_counts.groupBy("minute").agg(
        F.sum("count").alias("total"), F.max("count").alias("peak_second")
    )
    minute_start = timestamp_seconds(col("minute") * 60)
    hour = integer_divide(pmod("minute", lit(24 * 60)), 60)
    hourly_totals = (
        F.sum(when(hour == n, col("total")).otherwise(0)) for n in range(24)
    )
    daily_stats = minute_counts.groupBy(truncate_to_day(minute_start).alias("day")).agg(
        F.sum("total").alias("total"),
        array(*hourly_totals).alias("hours"),
        F.max("total").alias("peak_minute_total"),
        F.max("peak_second").alias("peak_second_total"),
    )
    hourly_max = array_max("hours")
    hourly_min = array_min("hours")
    return daily_stats.select(
        "day",
        "total",
        (array_position("hours", hourly_max) - 1).cast("int").alias("peak_hour"),
        hourly_max.alias("peak_hour_total"),
        (array_position("hours", hourly_min) - 1).cast("int").alias("low_hour"),
        hourly_min.alias("low_hour_total"),
        "peak_minute_total",
        "peak_second_total",
    )


def compute_table_stats(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with a table's ``row_count`` and its ``oldest`` and ``newest`` timestamps."""
    return df.agg(
        count("*").alias("row_count"),
        F.min(time_col).alias("oldest"),
        F.max(time_col).alias("newest"),
    )


def get_latest_records(
    df: DataFrame, time_col: str, key_col: str, limit: int = 100
) -> DataFrame:
    """Return the latest ``limit`` rows with their rank as ``place``. Ties go to the smaller key.

    The cutoff is computed from the time column alone, so full rows are only read at or after it.
    """
    cutoff = (
        df.select(time_col)
        .orderBy(desc(time_col))
        .limit(limit)
        .agg(F.min(time_col))
        .scalar()
    )
    return top(df.filter(col(time_col) >= cutoff), limit, desc(time_col), key_col)
