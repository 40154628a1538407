"""Error analytics: rates by user and segment, hotspots and post-error outcomes.

Events are attributed to the session owner, regardless of their own ``user_id``. They are
aggregated per session before any join, so a hot session enters the join as a single row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    format_string,
    get,
    grouping_id,
    lit,
    substring,
    unix_micros,
    when,
    zeroifnull,
)

from footfall.functions.numbers import percentage
from footfall.functions.text import message_signature, strip_query_and_fragment
from footfall.functions.times import truncate_to_hour, to_micros, micros_between
from footfall.operators.events import (
    select_events_of_type,
    is_type,
    get_page_views,
    join_session_owner,
)
from footfall.operators.frames import skew_join, top
from footfall.operators.sequences import Running, look_ahead, event_order_struct

# Threshold, in percent, at which an error rate is considered high.
HIGH_ERROR_RATE = 10.0

ALL_SEGMENTS = "*"


def error_count_aggs() -> list[Column]:
    """Return the ``total_events`` and ``error_count`` aggregate expressions for events."""
    return [
        F.count("*").alias("total_events"),
        count_if(is_type("error")).alias("error_count"),
    ]


def error_rollup_aggs() -> list[Column]:
    """Return expressions that sum pre-aggregated counts and derive ``error_rate_pct``."""
    total = F.sum("total_events")
    errors = F.sum("error_count")
    rate = percentage(errors, total)
    return [
        total.alias("total_events"),
        errors.alias("error_count"),
        rate.alias("error_rate_pct"),
    ]


def compute_error_rates(
    events: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    by: tuple[str, ...] = ("user_id", "country", "platform"),
    min_events: int = 1,
) -> DataFrame:
    """Compute event count, error count and error rate per user, or by any user/session columns."""
    session_counts = events.groupBy("session_id").agg(*error_count_aggs())
    rates = (
        join_session_owner(session_counts, sessions, users)
        .groupBy(*by)
        .agg(*error_rollup_aggs())
    )
    return rates.filter(col("total_events") >= min_events)


def get_top_error_users(rates: DataFrame, count: int = 10) -> DataFrame:
    """Return the top users by rounded error rate, breaking ties by highest event count."""
    return top(rates, count, desc("error_rate_pct"), desc("total_events"), "user_id")


def with_chart_labels(rates: DataFrame) -> DataFrame:
    """Add the two-line axis label ``user_short``, and ``is_high`` for rates to highlight."""
    label = format_string("%s…\n(%s)", substring("user_id", 1, 8), "platform")
    is_high = col("error_rate_pct") >= HIGH_ERROR_RATE
    return rates.withColumns({"user_short": label, "is_high": is_high})


def compute_segment_error_rates(user_rates: DataFrame) -> DataFrame:
    """Roll up per-user rates by platform, country, both and overall, labelled by ``grain``."""
    grain = get(lit(["both", "platform", "country", "all"]), grouping_id().cast("int"))
    segments = user_rates.cube("platform", "country").agg(
        *error_rollup_aggs(),
        F.count("*").alias("user_count"),
        count_if(col("error_count") > 0).alias("affected_users"),
        grain.alias("grain"),
    )
    return segments.select("grain", *segments.columns[:-1]).fillna(
        ALL_SEGMENTS, ["platform", "country"]
    )


def detect_error_spikes(
    events: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    lookback: timedelta = timedelta(weeks=1),
    spike_factor: int = 3,
    min_errors: int = 3,
) -> DataFrame:
    """Compare each platform's hourly error rate with its baseline over the preceding ``lookback``.

    ``alert`` is set when an hour has at least ``min_errors`` errors and its rate is both high and
    at least ``spike_factor`` times the baseline rate.
    """
    session_counts = events.groupBy("session_id", truncate_to_hour().alias("hour")).agg(
        *error_count_aggs()
    )
    enriched = join_session_owner(session_counts, sessions, users)
    hourly_rates = enriched.groupBy("platform", "hour").agg(*error_rollup_aggs())
    baseline_window = (
        Window.partitionBy("platform")
        .orderBy(unix_micros("hour"))
        .rangeBetween(-to_micros(lookback), -1)
    )
    with_baseline = hourly_rates.withColumns(
        {
            "baseline_events": zeroifnull(F.sum("total_events").over(baseline_window)),
            "baseline_errors": zeroifnull(F.sum("error_count").over(baseline_window)),
        }
    )
    # Compare rates by cross-multiplying. Use decimals because the products can overflow a bigint.
    errors, total = (
        col(name).cast("decimal(19,0)") for name in ("error_count", "total_events")
    )
    return with_baseline.withColumn(
        "alert",
        (errors >= min_errors)
        & (col("error_rate_pct") >= HIGH_ERROR_RATE)
        & (col("baseline_events") > 0)
        & (
            errors * col("baseline_events")
            >= total * col("baseline_errors") * spike_factor
        ),
    )


def find_error_hotspots(events: DataFrame) -> DataFrame:
    """Count errors by page and error code, including the rate per 100 page views."""
    errors = select_events_of_type(
        events,
        "error",
        page=strip_query_and_fragment("properties.page_url"),
        error_code=col("properties.error_code"),
    )
    error_counts = errors.groupBy("page", "error_code").agg(
        F.count("*").alias("errors"),
        count_distinct("user_id").alias("affected_users"),
        F.max("occurred_at").alias("last_at"),
    )
    view_counts = (
        get_page_views(events).groupBy("page").agg(F.count("*").alias("page_views"))
    )
    return (
        skew_join(error_counts, view_counts, ["page"], "left")
        .fillna(0, ["page_views"])
        .withColumn("errors_per_100_views", percentage("errors", "page_views"))
    )


def group_errors_by_signature(events: DataFrame) -> DataFrame:
    """Group errors by code and signature (the message with numbers and ids masked)."""
    errors = select_events_of_type(
        events,
        "error",
        error_code=col("properties.error_code"),
        signature=message_signature("properties.message"),
    )
    return errors.groupBy("error_code", "signature").agg(
        F.count("*").alias("errors"),
        count_distinct("session_id").alias("session_count"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )


def summarize_error_outcomes(
    events: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count outcomes per error code, based on the session's next event within ``timeout``.

    Each error counts as ``failed_again`` (another error), ``carried_on`` (a non-error event) or
    ``gave_up`` (no event). Separately, ``bought`` counts errors followed by any purchase within
    the timeout.
    """
    session_events = events.select(
        "session_id",
        "occurred_at",
        "event_id",
        "event_type",
        when(is_type("error"), col("properties.error_code")).alias("error_code"),
    )
    with_next_event = look_ahead(
        session_events,
        following=Running(
            F.min, event_order_struct(is_type("error").alias("is_error"))
        ),
        purchase_at=Running(
            F.min, when(is_type("purchase"), col("occurred_at")), "ignored"
        ),
    )

    def is_within_timeout(timestamp_col: str) -> Column:
        return micros_between("occurred_at", timestamp_col) <= to_micros(timeout)

    next_is_error = when(
        is_within_timeout("following.occurred_at"), col("following.is_error")
    )
    return (
        with_next_event.dropna(subset=["error_code"])
        .groupBy("error_code")
        .agg(
            F.count("*").alias("errors"),
            count_if(next_is_error).alias("failed_again"),
            count_if(~next_is_error).alias("carried_on"),
            count_if(next_is_error.isNull()).alias("gave_up"),
            count_if(is_within_timeout("purchase_at")).alias("bought"),
        )
    )


def find_error_runs(events: DataFrame, open_runs: DataFrame | None = None) -> DataFrame:
    """Find runs of consecutive errors within each session.

    ``is_open`` marks runs with no subsequent event yet. ``open_runs`` holds the open runs from
    earlier events, which the new events may extend or close.
    """
    session_events = events.select(
        "session_id",
        "occurred_at",
        "event_id",
        col("occurred_at").alias("last_at"),
        is_type("error").cast("long").alias("errors"),
    )
    if open_runs is not None:
        renames = {"first_at": "occurred_at", "first_event_id": "event_id"}
        session_events = session_events.unionByName(
            open_runs.withColumnsRenamed(renames).select(session_events.columns)
        )
    # Errors belong to the same run if they share the same next non-error event.
    with_run_end = look_ahead(
        session_events,
        ended_by=Running(F.min, when(col("errors") == 0, event_order_struct())),
    )
    return (
        with_run_end.filter(col("errors") > 0)
        .groupBy("session_id", "ended_by")
        .agg(
            F.min(event_order_struct()).event_id.alias("first_event_id"),
            F.min("occurred_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("errors").alias("errors"),
        )
        .withColumn("is_open", col("ended_by").isNull())
        .drop("ended_by")
    )
