"""Operators for filtering, parsing and enriching events."""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, count_if, lit, md5, posexplode

from footfall.functions.jsontext import with_parsed_json_fast_path
from footfall.functions.properties import (
    PLAIN_PROPERTIES,
    properties_contain,
    properties_to_json,
    parse_properties,
)
from footfall.functions.text import strip_query_and_fragment
from footfall.functions.times import first_of_month, instant
from footfall.operators.frames import with_columns_no_inline
from footfall.schema import ENVELOPE, PROPERTIES


def is_type(*event_types: str) -> Column:
    """Return a predicate that matches events of any of the given types."""
    return col("event_type").isin(*event_types)


def unpack(events: DataFrame) -> DataFrame:
    """Parse ``properties`` from a JSON string into the typed struct."""
    parsed = with_parsed_json_fast_path(
        events, "properties", PROPERTIES, PLAIN_PROPERTIES
    )
    typed = parsed.withColumn("properties", _typed_properties())
    return typed.drop("_plain", "json_text", "document")


def serialize_properties(events: DataFrame) -> DataFrame:
    """Select the envelope columns and serialize ``properties`` to a JSON string."""
    return events.select(*ENVELOPE.names, properties_to_json().alias("properties"))


def filter_time_range(
    events: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter events to the time range ``[start, end)``. Both bounds are optional.

    Spark cannot infer that ``event_month`` is derived from ``occurred_at``. When that column is
    present, the bounds are also applied to it to enable partition pruning.
    """
    has_event_month = "event_month" in events.columns
    if start is not None:
        events = events.filter(col("occurred_at") >= instant(start))
        if has_event_month:
            events = events.filter(col("event_month") >= first_of_month(start))
    if end is not None:
        events = events.filter(col("occurred_at") < instant(end))
        if has_event_month:
            last_month = first_of_month(end - timedelta.resolution)
            events = events.filter(col("event_month") <= last_month)
    return events


def select_events_of_type(
    events: DataFrame, event_type: str, **columns: Column
) -> DataFrame:
    """Select events of one type, add ``columns`` and drop rows where any of them is null.

    ``properties`` is dropped because keeping the struct would make Spark compute all its fields.
    """
    selected = with_columns_no_inline(events.filter(is_type(event_type)), **columns)
    return selected.drop("properties").dropna(subset=list(columns))


def get_page_views(events: DataFrame) -> DataFrame:
    """Return page views that have a URL, adding ``page`` (the URL without query or fragment)."""
    return select_events_of_type(
        events, "page_view", page=strip_query_and_fragment("properties.url")
    )


def join_session_owner(
    df: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Join each row to its session and to the user who owns that session.

    Rows with no matching session or user are dropped, and ``user_id`` is replaced by the owner's.
    Both tables grow with traffic, so Spark decides from their size whether to broadcast them.
    Callers that only need counts aggregate by session first to reduce skew from hot sessions.
    """
    return df.drop("user_id").join(sessions.join(users, "user_id"), "session_id")


def enrich(events: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Add session and owner columns. ``is_guest`` flags events from a user other than the owner."""
    enriched = join_session_owner(
        events.withColumnRenamed("user_id", "_actor"), sessions, users
    )
    return enriched.withColumn("is_guest", col("_actor") != col("user_id")).drop(
        "_actor"
    )


def count_property_matches(events: DataFrame, filters: list[str]) -> DataFrame:
    """Count the ``matches`` for each JSON property filter by event type, in a single pass.

    ``filter_no`` is the 1-based index of the filter.
    """
    counts = array(
        *(count_if(properties_contain(json_filter)) for json_filter in filters)
    )
    return (
        events.groupBy("event_type")
        .agg(counts.alias("counts"))
        .select("event_type", posexplode("counts").alias("position", "matches"))
        .select((col("position") + 1).alias("filter_no"), "event_type", "matches")
    )


def sample_sessions(events: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Return all events for a deterministic sample of sessions, without a shuffle.

    A session is sampled if the MD5 hash of the seed and its id, read as a fraction, is below
    ``rate``. A lower rate therefore yields a subset, later events are sampled consistently with
    their session, and other systems can reproduce the sample.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1: {rate}")
    if rate == 1:
        return events
    digest = md5(concat(lit(f"{seed}/"), "session_id"))
    return events.filter(digest < f"{int(rate * 16**12):012x}")


@cache
def _typed_properties() -> Column:
    return parse_properties(col("_plain"), col("json_text"), col("document"))
