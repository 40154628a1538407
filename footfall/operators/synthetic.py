"""Synthetic users, sessions and events for load tests, generated on the cluster at any scale.

Every value is derived from a hash of the seed and a row number, so the output is reproducible.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    format_string,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall import schema
from footfall.functions.ids import (
    derive_uuid,
    deterministic_randint,
    deterministic_choice,
)
from footfall.functions.times import instant, to_micros
from footfall.operators.events import is_type
from footfall.operators.frames import with_columns_no_inline, with_index
from footfall.operators.validation import FIELDS

# Values to sample synthetic rows from. Repeating a value increases its weight.
SECTIONS = ("recipes", "recipes", "kitchens", "seasons", "classes", "journal")
ELEMENT_TYPES = ("tile", "tile", "tab", "toggle", "stepper", "share")
ERROR_CODES = ("timeout", "timeout", "quota", "stale", "denied")
COUNTRIES = ("KR", "KR", "KR", "US", "JP")
USER_AGENTS = (
    "Loadtest/1.0 (Bench 1; web)",
    "Loadtest/2.0 (Bench 2; web)",
    "Loadtest-App/3.1 (Bench 7; mobile)",
    "loadtest-sdk/0.4 (Bench 9; api)",
)
ERROR_MESSAGES = (
    "the upstream service did not answer",
    "the request could not be read",
    "the basket is no longer valid",
    "the page could not be rendered",
)


def generate_accounts(
    spark: SparkSession,
    user_count: int,
    now: datetime,
    sessions_per_user: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Generate one row per session with its user, numbered by ``user_no`` and ``session_no``."""
    if sessions_per_user < 1:
        raise ValueError("every user needs at least one session")
    user_key = (seed, col("user_no"))
    session_key = (*user_key, col("session_no"))
    user_sessions = spark.range(user_count).select(
        col("id").alias("user_no"),
        explode(sequence(lit(0), lit(sessions_per_user - 1))).alias("session_no"),
    )
    return user_sessions.withColumns(
        {
            "user_id": derive_uuid("user", *user_key),
            "session_id": derive_uuid("session", *session_key),
            "country": deterministic_choice(COUNTRIES, "country", *user_key),
            "platform": deterministic_choice(schema.PLATFORMS, "platform", *user_key),
            "created_at": _subtract_interval(
                now,
                deterministic_randint(0, 365, "created", *user_key),
                timedelta(days=1),
            ),
            "started_at": _subtract_interval(
                now,
                deterministic_randint(0, 60, "started", *session_key),
                timedelta(minutes=1),
            ),
            "user_agent": deterministic_choice(USER_AGENTS, "agent", *session_key),
        }
    )


def generate_events(
    sessions: DataFrame,
    event_count: int,
    now: datetime,
    span: timedelta = timedelta(days=90),
    seed: int = 0,
) -> DataFrame:
    """Generate valid events, numbered by ``event_no``, uniformly across sessions and ``span``."""
    session_count = sessions.count()
    if event_count and not session_count:
        raise ValueError("events need at least one session")
    event_key = (seed, col("event_no"))
    type_draw = deterministic_randint(
        1, sum(schema.EVENT_WEIGHTS.values()), "type", *event_key
    )
    cumulative_weights = zip(
        schema.EVENT_TYPES, accumulate(schema.EVENT_WEIGHTS.values())
    )
    second = timedelta(seconds=1)
    # Page and product cardinality grows with the square root of traffic. Popularity is long-tailed.
    cardinality = isqrt(event_count) + 1

    def sample_identifier(
        pattern: str, names: Sequence[str], max_rank: int, salt: str
    ) -> Column:
        rank = floor(
            F.pow(
                lit(max_rank + 1),
                deterministic_randint(0, 999, salt, "rank", *event_key) / 1000,
            )
        )
        return format_string(
            pattern, deterministic_choice(names, salt, *event_key), rank
        )

    has_referrer = deterministic_randint(1, 9, "referred", *event_key) > 2
    fields = {
        "url": sample_identifier("/%s/%d", SECTIONS, cardinality, "url"),
        "referrer": when(
            has_referrer, sample_identifier("/%s/%d", SECTIONS, cardinality, "referrer")
        ),
        "duration_ms": deterministic_randint(300, 30_000, "duration", *event_key),
        "element_id": sample_identifier("%s-%d", ELEMENT_TYPES, 12, "element"),
        "page_url": sample_identifier("/%s/%d", SECTIONS, cardinality, "page"),
        "product_id": sample_identifier(
            "%s-%d", ("book", "pan", "spice"), cardinality, "product"
        ),
        "amount": deterministic_randint(10, 5_000, "amount", *event_key) * 100.0,
        "currency": lit(schema.DEFAULT_CURRENCY),
        "method": deterministic_choice(schema.SIGNUP_METHODS, "method", *event_key),
        "error_code": sample_identifier("%s-%d", ERROR_CODES, 4, "code"),
        "message": deterministic_choice(ERROR_MESSAGES, "message", *event_key),
    }
    properties = (
        when(is_type(*FIELDS[name].event_types), fields[name]).alias(name)
        for name in schema.PROPERTIES.names
    )

    indexed_sessions = with_index(
        sessions.select("session_id", "user_id"), "session_id", "session_index"
    )
    session_events = (
        sessions.sparkSession.range(event_count)
        .withColumnRenamed("id", "event_no")
        .withColumn(
            "session_index",
            deterministic_randint(0, max(session_count - 1, 0), "session", *event_key),
        )
        .join(indexed_sessions, "session_index")
    )
    event_type = coalesce(
        *(
            when(type_draw <= upper_bound, name)
            for name, upper_bound in cumulative_weights
        )
    )
    return with_columns_no_inline(session_events, event_type=event_type).select(
        "event_no",
        derive_uuid("event", *event_key).alias("event_id"),
        "session_id",
        "user_id",
        "event_type",
        _subtract_interval(
            now, deterministic_randint(0, span // second, "time", *event_key), second
        ).alias("occurred_at"),
        struct(*properties).alias("properties"),
    )


def _subtract_interval(now: datetime, count: Column, unit: timedelta) -> Column:
    return timestamp_micros(unix_micros(instant(now)) - count * to_micros(unit))
