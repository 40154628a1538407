"""Decide which incoming rows to load into a table. The jobs in ``footfall.plans`` do the writing.

Rows with the same key are reduced with map-side aggregation instead of being shuffled to one task,
so a producer that sends unbounded duplicates does not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    unix_micros,
    when,
    xxhash64,
)

from footfall.functions.ids import derive_uuid
from footfall.functions.properties import fingerprint
from footfall.operators.constraints import with_exists_flag
from footfall.operators.frames import skew_join, prepare_shuffle_reuse, union_by_name
from footfall.schema import EVENT_KEY

# Ingestion outcomes for a raw record.
STORED = "stored"
REPEAT = "repeat"
INVALID = "invalid"
ORPHAN = "orphan"
CONFLICT = "conflict"
REJECTED_OUTCOMES = (INVALID, ORPHAN, CONFLICT)

# Columns that uniquely identify one delivery of a record.
ORIGIN_COLUMNS = ["source", "feed_seq", "received_at"]


def deduplicate_by_key(rows: DataFrame, key: list[str], *order: str) -> DataFrame:
    """Keep the first row per key, with all its columns. Spark prunes the rest before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def exclude_existing_keys(
    rows: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``stored``."""
    return (
        with_exists_flag(rows, stored, key, "_stored")
        .filter("NOT _stored")
        .drop("_stored")
    )


def with_conflicts(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``is_stored`` to validated, typed events, and reject new keys with conflicting content.

    A backfill has no ordering to determine which version is correct, so none is loaded.
    """
    is_valid = col("reason").isNull()
    incoming_keys = (
        checked.filter(is_valid)
        .withColumn("fingerprint", fingerprint())
        .groupBy(*EVENT_KEY)
        .agg((F.min("fingerprint") != F.max("fingerprint")).alias("_disputed"))
    )
    key_flags = with_exists_flag(
        prepare_shuffle_reuse(incoming_keys), stored, EVENT_KEY, "is_stored"
    )
    # Most keys are new and conflict-free. Filtering them out keeps this side of the join small.
    flagged = skew_join(
        checked, key_flags.filter("is_stored OR _disputed"), EVENT_KEY, "left"
    )
    is_conflict = is_valid & col("_disputed") & ~col("is_stored")
    reason = when(is_conflict, f"event_id:{CONFLICT}").otherwise(col("reason"))
    return (
        flagged.withColumn("reason", reason)
        .fillna(False, ["is_stored"])
        .drop("_disputed")
    )


def with_fingerprint_and_id(validated: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` to validated records, and generate an ``event_id`` where it is missing.

    The id is derived from the record's origin (``source``, ``feed_seq``) and arrival time, so
    identical records get different ids, while a reloaded record gets the same one.
    """
    new_id = derive_uuid(col("source"), col("feed_seq"), unix_micros("received_at"))
    return validated.withColumns(
        {"event_id": coalesce("event_id", new_id), "fingerprint": fingerprint()}
    )


def find_exceptions(
    records: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    stored: DataFrame,
    order: str,
) -> DataFrame:
    """Return the valid records that are not plain inserts, keyed by their unique ``order`` column.

    ``exception`` is the first of these that applies:

    - ``orphan``: the record's session or user is unknown
    - ``conflict``: a stored event or an earlier record has the same key but different content
    - ``stored``: an earlier attempt already wrote this exact record
    - ``repeat``: the key already exists with the same content

    Only ids and hashes are shuffled, not text columns or properties.
    """
    foreign_keys = ["session_id", "user_id"]
    origin_hash = xxhash64(*ORIGIN_COLUMNS).alias("origin")
    valid_records = records.filter(col("reasons").isNull())
    matched_keys = (
        valid_records.select(*foreign_keys)
        .distinct()
        .join(sessions.select("session_id"), "session_id")
        .join(users.select("user_id"), "user_id")
        .withColumn("known", lit(True))
    )
    projected = valid_records.select(
        order, *foreign_keys, *EVENT_KEY, "fingerprint", origin_hash
    )
    checked = prepare_shuffle_reuse(
        skew_join(projected, matched_keys, foreign_keys, "left").drop(*foreign_keys)
    )
    orphans = checked.filter(col("known").isNull()).withColumn("exception", lit(ORPHAN))

    candidates = checked.filter("known")
    first_per_key = prepare_shuffle_reuse(
        candidates.groupBy(*EVENT_KEY).agg(
            count("*").alias("claims"),
            F.min(order).alias("first"),
            min_by("fingerprint", order).alias("first_content"),
        )
    )
    existing = stored.select(*EVENT_KEY, "fingerprint", origin_hash).join(
        first_per_key, EVENT_KEY, "left_semi"
    )
    existing = existing.withColumnsRenamed(
        {"fingerprint": "old_content", "origin": "old_origin"}
    )
    key_exists = col("old_content").isNotNull()
    duplicate_keys = first_per_key.join(existing, EVENT_KEY, "left").filter(
        key_exists | (col("claims") > 1)
    )
    exception = (
        when(coalesce("old_content", "first_content") != col("fingerprint"), CONFLICT)
        .when(col("old_origin") == col("origin"), STORED)
        .otherwise(REPEAT)
    )
    duplicates = skew_join(candidates, duplicate_keys, EVENT_KEY).filter(
        key_exists | (col(order) != col("first"))
    )
    return union_by_name(
        [orphans, duplicates.withColumn("exception", exception)]
    ).select(order, "exception")


def with_outcome(records: DataFrame, exceptions: DataFrame, order: str) -> DataFrame:
    """Add each record's ``outcome``, and ``is_new`` for accepted records not yet written.

    A record written by an earlier attempt keeps the outcome ``stored``, so retries are idempotent.
    """
    is_valid = col("reasons").isNull()
    outcome = when(is_valid, coalesce("exception", lit(STORED))).otherwise(INVALID)
    return (
        records.join(exceptions, order, "left")
        .withColumns(
            {"outcome": outcome, "is_new": is_valid & col("exception").isNull()}
        )
        .drop("exception")
    )
