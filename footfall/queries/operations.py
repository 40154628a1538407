"""Typical operational scenarios that run several jobs on one store, concurrently or in sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from footfall.functions.times import truncate_to_hour
from footfall.operators.frames import union_by_name
from footfall.plans import backfill, ingest, maintenance
from footfall.queries import shared_sql as sql
from footfall.queries.setting import NOW, create_working_store
from footfall.queries.tables import RETENTION_CUTOFF
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch
from footfall.sources.store import IMPORT_SOURCE, Store
from footfall.streaming.loader import Loader
from footfall.streaming.replay import Replay, assign_batches_by_range


def nightly_beside_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load concurrently with the streaming loader and count events by hour.

    The nightly load starts with the second streaming batch and finishes before the last one is
    delivered. Orphan records that arrived before their session or user are then retried.
    """
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users", "sessions", "events")
    feed = _build_feed_replay(data, 3)
    feed.deliver()
    query = Loader(feed.stream(), store).start()
    try:
        query.processAllAvailable()
        feed.deliver()
        nightly_store = Store(spark, store.root.path)
        backfill.run_nightly(
            nightly_store, data.new_users, data.new_sessions, data.backfill, NOW
        )
        feed.deliver()
        query.processAllAvailable()
    finally:
        query.stop()
    with Scratch(spark) as scratch:
        ingest.replay(store, ingest.only_orphans, scratch)
    return (
        store.events.read()
        .groupBy(truncate_to_hour().alias("hour"))
        .agg(count_if(col("source") == IMPORT_SOURCE), count("*"))
        .toDF("hour", "rows_before", "rows_after")
    )


HOURLY_GROWTH_SQL = f"""
WITH {sql.EVENTS_CTE}, {sql.RECORDS_CTE}, {sql.LOADED_DIMENSIONS_CTE},
{sql.build_backfill_keys_cte("loaded_users", "loaded_sessions")},
keys AS (
    SELECT event_id, occurred_at, true AS is_old FROM logged
    UNION ALL SELECT event_id, occurred_at, false FROM backfill_keys WHERE contents = 1
    UNION ALL SELECT coalesce(event_id, feed_seq::VARCHAR), occurred_at, false
    FROM records SEMI JOIN loaded_sessions USING (session_id) SEMI JOIN loaded_users USING (user_id)
    WHERE reasons IS NULL
)
SELECT date_trunc('hour', occurred_at) AS hour, count(*) FILTER (was_stored) AS rows_before,
    count(*) AS rows_after
FROM (SELECT occurred_at, bool_or(is_old) AS was_stored FROM keys GROUP BY event_id, occurred_at)
GROUP BY hour
"""


def summary_through_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the hourly summary initially and after backfill, stream, replay and retention."""
    data = Dataset(spark, data_dir)
    scratch = Scratch(spark)
    store = create_working_store(
        data, "users", "sessions", "events", "dead_letters"
    ).keep_summary()
    feed = _build_feed_replay(data, 2)
    jobs = {
        "start": lambda: None,
        "backfill": lambda: backfill.merge_events(
            store, data.backfill, NOW, "backfill"
        ),
        "stream": lambda: feed.play(Loader(feed.stream(), store)),
        "replay": lambda: ingest.replay(
            store, lambda dead_letters: dead_letters, scratch
        ),
        "retention": lambda: maintenance.expire_months(store, RETENTION_CUTOFF),
    }
    snapshots = []
    for stage, job in jobs.items():
        job()
        counts = store.summary.read().drop("month")
        snapshots.append(scratch.save(counts.select(lit(stage).alias("stage"), "*")))
    return union_by_name(snapshots)


SUMMARY_BY_STAGE_SQL = f"""
WITH {sql.EVENTS_CTE},
feed AS (
    SELECT 'stream ' || feed_seq AS feed_seq, raw_json,
        timezone('UTC', received_at) AS received_at, false AS repair
    FROM raw_events
    UNION ALL
    SELECT 'replay ' || id, raw_json, timezone('UTC', received_at), false FROM broken_events
),
{sql.VALIDATION_CTE}, {sql.build_backfill_keys_cte("app_users", "app_sessions")},
offers AS (
    SELECT event_id, occurred_at, event_type, 0 AS step, 0 AS place FROM logged
    UNION ALL SELECT event_id, occurred_at, event_type, 1, 0 FROM backfill_keys WHERE contents = 1
    UNION ALL
    SELECT coalesce(event_id, feed_seq), occurred_at, event_type,
        CASE WHEN feed_seq LIKE 'stream%' THEN 2 ELSE 3 END, feed_seq[8:]::BIGINT
    FROM records SEMI JOIN app_sessions USING (session_id) SEMI JOIN app_users USING (user_id)
    WHERE reasons IS NULL
),
winners AS (
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY event_id, occurred_at ORDER BY step, place) = 1
),
stages(stage, last_step) AS (
    VALUES ('start', 0), ('backfill', 1), ('stream', 2), ('replay', 3), ('retention', 4)
)
SELECT stage, date_trunc('hour', occurred_at) AS hour, event_type, count(*) AS total
FROM winners JOIN stages ON step <= last_step
WHERE stage <> 'retention' OR occurred_at >= TIMESTAMP '2026-03-01'
GROUP BY stage, hour, event_type
"""


def _build_feed_replay(data: Dataset, num_batches: int) -> Replay:
    batch_index = assign_batches_by_range(data.feed, col("feed_seq"), num_batches)
    return Replay(data.feed, batch_index, Scratch(data.spark) / "replay")
