"""Streaming queries, each run by replaying a dataset table in several batches.

Jobs are stopped and resumed from their checkpoints between batches.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, unix_micros, zeroifnull

from footfall.functions.times import truncate_to_day
from footfall.operators.events import unpack
from footfall.operators.frames import union_by_name
from footfall.plans.drills import stopping_after
from footfall.queries import shared_sql as sql
from footfall.queries.setting import create_working_store
from footfall.schema import ENVELOPE, EVENT_KEY
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch
from footfall.streaming import detectors, monitors
from footfall.streaming.loader import Loader
from footfall.streaming.replay import (
    Replay,
    assign_batches_by_hash,
    assign_batches_by_range,
)

NUM_REPLAY_BATCHES = 3


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into a copy of the store and return the inserted events."""
    dataset = Dataset(spark, data_dir)
    store = create_working_store(dataset, "users", "sessions", "events")
    replay = _build_ordered_replay(dataset.feed, col("feed_seq"))
    replay.play(Loader(replay.stream(), store, "feed"))
    return store.events_from("feed").select(*ENVELOPE.names, "event_month")


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between the two writes of the loader's second micro-batch, then restart.

    Returns input record counts and the resulting table counts per arrival day, for reconciliation.
    """
    dataset = Dataset(spark, data_dir)
    store = create_working_store(dataset, "users", "sessions")
    replay = _build_ordered_replay(dataset.feed, col("feed_seq"))
    loader = Loader(replay.stream(), store)
    replay.deliver()
    loader.drain()
    with stopping_after(store, required=replay.deliver()) as failing_store:
        Loader(replay.stream(), failing_store).drain()
    replay.deliver()
    loader.drain()

    day = truncate_to_day("received_at").alias("received_day")
    one = lit(1)
    count_dfs = [
        dataset.feed.select(day, one.alias("records")),
        store.events.read().select(day, one.alias("stored_events")),
        store.ledger.read().select("received_day", "repeats"),
        store.dead_letters.read().select(day, one.alias("dead_letters")),
    ]
    sum_exprs = (
        zeroifnull(F.sum(df.columns[1])).alias(df.columns[1]) for df in count_dfs
    )
    return union_by_name(count_dfs).groupBy("received_day").agg(*sum_exprs)


DAILY_OUTCOMES_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.build_routed_cte(on_stored_events=False)}
SELECT received_at::DATE AS received_day, count(*) AS records,
    count(*) FILTER (outcome = 'stored') AS stored_events,
    count(*) FILTER (outcome = 'repeat') AS repeats,
    count(*) FILTER (outcome IN ('invalid', 'orphan', 'conflict')) AS dead_letters
FROM routed GROUP BY received_day
"""


def stream_ingest_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed in two runs, with one day per micro-batch.

    The first run stops once stored events reach a third of the feed's row count, and the second
    loads the rest. Returns the loader's ledger with a running total per run.
    """
    dataset = Dataset(spark, data_dir)
    replay = Replay(
        dataset.feed,
        unix_date(truncate_to_day("received_at")),
        Scratch(spark) / "replay",
    )
    store = create_working_store(dataset, "users", "sessions")
    loader = Loader(replay.stream(), store, after_batch=replay.deliver)
    replay.deliver()
    loader.run(row_limit=ceil(dataset.feed.count() / 3), until_idle=True)
    loader.run(until_idle=True)
    running_total = F.sum("stored_events").over(
        Window.partitionBy("run_no").orderBy("received_day")
    )
    return store.ledger.read().select(
        "received_day",
        "run_no",
        "records",
        "stored_events",
        running_total.alias("run_total"),
    )


BOUNDED_RUNS_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.build_routed_cte(on_stored_events=False)},
firsts AS (
    SELECT feed_seq, true AS is_stored FROM known
    QUALIFY event_id IS NULL
        OR row_number() OVER (PARTITION BY event_id, occurred_at ORDER BY received_at) = 1
),
days AS (
    SELECT received_at::DATE AS received_day, count(*) AS records, count(is_stored) AS stored_events
    FROM feed LEFT JOIN firsts USING (feed_seq) GROUP BY received_day
),
runs AS (
    SELECT *, CASE WHEN sum(stored_events) OVER (ORDER BY received_day) - stored_events
        < ceil(sum(records) OVER () / 3) THEN 1 ELSE 2 END AS run_no
    FROM days
)
SELECT received_day, run_no, records, stored_events,
    (sum(stored_events) OVER (PARTITION BY run_no ORDER BY received_day))::BIGINT AS run_total
FROM runs
"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count events by hour and type from an out-of-order stream."""
    events = Dataset(spark, data_dir).packed_events
    replay = _build_unordered_replay(
        events.select("occurred_at", "event_type"), "occurred_at"
    )
    return replay.play(
        monitors.HourlyCounts(replay.stream(), _new_job_dir(spark))
    ).result()


def stream_error_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the final watchlist of users with an error rate of 10% or more."""
    dataset = Dataset(spark, data_dir)
    replay = _build_unordered_replay(
        dataset.packed_events.drop("user_id", "properties"), "event_id"
    )
    job = monitors.ErrorWatchlist(
        replay.stream(), dataset.sessions, dataset.users, _new_job_dir(spark)
    )
    return replay.play(job).result()


ERROR_WATCHLIST_SQL = f"""
WITH {sql.EVENTS_WITH_OWNER_CTE}
SELECT user_id, platform, count(*) AS total_events,
    count(*) FILTER (event_type = 'error') AS error_count,
    {sql.pct("error_count", "total_events")} AS error_rate_pct,
    max(occurred_at) FILTER (event_type = 'error') AS last_error_at
FROM owned GROUP BY user_id, platform HAVING error_rate_pct >= 10
"""


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the feed's reject rate and most common validation error per hour."""
    replay = _build_unordered_replay(Dataset(spark, data_dir).feed, "feed_seq")
    return replay.play(
        monitors.RejectRates(replay.stream(), _new_job_dir(spark))
    ).result()


HOURLY_REJECTS_SQL = f"""
WITH {sql.RECORDS_CTE},
arrivals AS (SELECT date_trunc('hour', received_at) AS hour, reasons FROM records),
faults AS (SELECT hour, unnest(string_split(reasons, '; ')) AS fault FROM arrivals)
SELECT hour, count(*) AS records, count(reasons) AS invalid,
    count(*) FILTER (reasons = '$:malformed') AS malformed,
    {sql.pct("invalid", "count(*)")} AS invalid_pct,
    (SELECT fault FROM faults f WHERE f.hour = a.hour
    GROUP BY fault ORDER BY count(*) DESC, fault LIMIT 1) AS top_fault
FROM arrivals a GROUP BY hour
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate backfill events by event key, keeping the first occurrence in batch order."""
    order_columns = ["batch_id", "session_id", "user_id", "event_type"]
    events = Dataset(spark, data_dir).backfill.select(*EVENT_KEY, *order_columns)
    replay = _build_ordered_replay(events, col("batch_id"))
    return replay.play(
        monitors.EventDeduplicator(replay.stream(), _new_job_dir(spark), order_columns)
    ).result()


DEDUP_EVENTS_SQL = """
SELECT event_id, timezone('UTC', b.occurred_at) AS occurred_at, batch_id, session_id, user_id,
    event_type
FROM backfill_events b WHERE event_id IS NOT NULL AND b.occurred_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, b.occurred_at
    ORDER BY batch_id, session_id NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST) = 1
"""


def stream_platform_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-hour sliding windows in which a platform's error rate reaches 10%."""
    dataset = Dataset(spark, data_dir)
    replay = _build_event_time_replay(
        dataset.packed_events.select("session_id", "occurred_at", "event_type")
    )
    dimensions = dataset.sessions, dataset.users
    job = detectors.PlatformAlerts(
        replay.stream(), *dimensions, _new_job_dir(spark), max_lead=None
    )
    return replay.play(job).result()


PLATFORM_ALERTS_SQL = f"""
WITH {sql.EVENTS_WITH_OWNER_CTE},
windows AS (
    SELECT platform, event_type, time_bucket(INTERVAL 15 MINUTE, occurred_at)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM owned
)
SELECT platform, window_start, count(*) AS total_events,
    count(*) FILTER (event_type = 'error') AS error_count,
    {sql.pct("error_count", "total_events")} AS error_rate_pct
FROM windows GROUP BY platform, window_start HAVING error_count >= 3 AND error_rate_pct >= 10
"""


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session's event stream into visits at inactivity gaps of over 30 minutes."""
    events = Dataset(spark, data_dir).packed_events
    replay = _build_event_time_replay(
        events.select("session_id", "occurred_at", "event_type")
    )
    job = detectors.Visits(replay.stream(), _new_job_dir(spark), max_lead=None)
    return replay.play(job).result()


VISITS_SQL = f"""
WITH {sql.EVENTS_CTE},
marked AS (
    SELECT *, occurred_at - lag(occurred_at) OVER (PARTITION BY session_id ORDER BY occurred_at)
        > INTERVAL 30 MINUTE AS after_pause
    FROM logged
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY session_id ORDER BY occurred_at) AS visit
    FROM marked
)
SELECT session_id, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
    count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
    count(*) FILTER (event_type = 'error') AS error_count
FROM numbered GROUP BY session_id, visit
"""


def stream_click_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clicks to the errors that follow within a minute for the same session and page."""
    replay = _build_event_time_replay(
        Dataset(spark, data_dir).packed_events.drop("user_id")
    )
    job = detectors.FailingClicks(
        unpack(replay.stream()), _new_job_dir(spark), max_lead=None
    )
    return replay.play(job).result()


FAILING_CLICKS_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE}, placed AS (SELECT *, {sql.page("page_url")} AS page FROM flat)
SELECT c.event_id AS click_id, c.occurred_at AS click_at, e.event_id AS error_id,
    e.occurred_at AS error_at, session_id, page, c.element_id, e.error_code
FROM placed c JOIN placed e USING (session_id, page)
WHERE c.event_type = 'click' AND e.event_type = 'error'
    AND e.occurred_at BETWEEN c.occurred_at AND c.occurred_at + INTERVAL 60 SECOND
"""


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more consecutive errors in each session's event stream."""
    replay = _build_event_time_replay(
        Dataset(spark, data_dir).packed_events.drop("user_id", "properties")
    )
    job = detectors.ErrorBursts(replay.stream(), _new_job_dir(spark), max_lead=None)
    return replay.play(job).result()


ERROR_BURSTS_SQL = f"""
WITH {sql.EVENTS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (event_type <> 'error')
        OVER (PARTITION BY session_id ORDER BY occurred_at, event_id) AS run
    FROM logged
)
SELECT session_id, first(event_id ORDER BY occurred_at, event_id) AS first_event_id,
    min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS errors
FROM numbered WHERE event_type = 'error' GROUP BY session_id, run HAVING errors >= 3
"""


def _new_job_dir(spark: SparkSession) -> str:
    return Scratch(spark) / "job"


def _build_unordered_replay(df: DataFrame, hash_key: str) -> Replay:
    return Replay(
        df,
        assign_batches_by_hash(hash_key, NUM_REPLAY_BATCHES),
        Scratch(df.sparkSession) / "replay",
    )


def _build_ordered_replay(df: DataFrame, order_key: Column) -> Replay:
    batch_index = assign_batches_by_range(df, order_key, NUM_REPLAY_BATCHES)
    return Replay(df, batch_index, Scratch(df.sparkSession) / "replay")


def _build_event_time_replay(events: DataFrame) -> Replay:
    return _build_ordered_replay(events, unix_micros("occurred_at"))
