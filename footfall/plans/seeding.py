"""Idempotent jobs that seed a store with data for load tests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from footfall.functions.times import truncate_to_day
from footfall.operators.admission import exclude_existing_keys
from footfall.operators.synthetic import generate_accounts, generate_events
from footfall.schema import EVENT_KEY
from footfall.sources.scratch import Scratch
from footfall.sources.store import IMPORT_SOURCE, Store, add_storage_columns
from footfall.sources.table import TransactionId

_ROWS_PER_SMALL_FILE = 250_000


def seed_accounts(
    store: Store,
    num_users: int,
    now: datetime,
    sessions_per_user: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Insert synthetic users and their sessions, and return one row per session."""
    accounts = generate_accounts(store.spark, num_users, now, sessions_per_user, seed)
    with store.lease:
        unique_users = accounts.filter(col("session_no") == 0)
        store.users.append(
            exclude_existing_keys(unique_users, store.users.read(), ["user_id"])
        )
        store.sessions.append(
            exclude_existing_keys(accounts, store.sessions.read(), ["session_id"])
        )
    return accounts


def seed_events(
    store: Store,
    num_events: int,
    now: datetime,
    span: timedelta = timedelta(days=90),
    seed: int = 0,
) -> int:
    """Insert synthetic events for the existing sessions and return the number written.

    Each seed is applied only once per store, since reusing it would generate duplicate event ids.
    Each event's sequence number is stored as its ``feed_seq``.
    """
    source = f"synthetic-{seed}"
    with store.lease:
        events = generate_events(store.sessions.read(), num_events, now, span, seed)
        with_origin = events.withColumns(
            {"source": lit(source), "feed_seq": col("event_no")}
        )
        return store.append_events(with_origin, TransactionId(source))


def import_in_small_files(store: Store, events: DataFrame) -> int:
    """Write events as many small files, simulating frequent loads, to test compaction.

    Uses a single write, with one task per day, or several for days with many rows.
    """
    files_per_day = events.groupBy(truncate_to_day().alias("_day")).agg(
        ceil(count("*") / _ROWS_PER_SMALL_FILE).alias("_files")
    )
    first_file_id = F.sum("_files").over(Window.orderBy("_day")) - col("_files")
    with store.lease, Scratch(store.spark) as scratch:
        layout, metrics = scratch.save_and_measure(
            files_per_day.withColumn("_first", first_file_id), files=F.sum("_files")
        )
        file_id = col("_first") + pmod(xxhash64(*EVENT_KEY), "_files")
        with_layout = events.join(layout, truncate_to_day() == col("_day"))
        repartitioned = with_layout.repartitionById(
            metrics["files"] or 1, file_id.cast("int")
        )
        return store.events.append(
            add_storage_columns(repartitioned),
            TransactionId(IMPORT_SOURCE),
            arrange=False,
        )
