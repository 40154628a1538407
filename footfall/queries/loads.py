"""Batch loads into a working copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when, zeroifnull

from footfall.functions.properties import property_names
from footfall.functions.times import truncate_to_month
from footfall.operators import admission, feed_quality
from footfall.plans import application, backfill, dimensions, ingest, rollup
from footfall.plans.drills import stopping_after
from footfall.plans.publish import combine_reports
from footfall.queries import shared_sql as sql
from footfall.queries.setting import DECLARED_TIMES, NOW, create_working_store
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch

LOAD_ID = "load-1"


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty store and return the union of its three reports."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data)
    return combine_reports(
        application.load_and_report(store, data, store.root / "reports", NOW)
    )


LOAD_AND_REPORT_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.LOADED_DIMENSIONS_CTE},
logged AS (
    SELECT r.event_type, r.occurred_at, s.user_id
    FROM records r SEMI JOIN loaded_users USING (user_id) JOIN loaded_sessions s USING (session_id)
    WHERE reasons IS NULL
    QUALIFY event_id IS NULL
        OR row_number() OVER (PARTITION BY event_id, occurred_at ORDER BY feed_seq) = 1
),
owned AS (SELECT *, NULL AS country, NULL AS platform FROM logged),
{sql.USER_RATES_CTE}, {sql.REPORTS_CTE}
SELECT * FROM reports
"""


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming users and return the user table with new rows flagged."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users")
    dimensions.load_users(store, data.new_users, NOW, LOAD_ID)
    return _flag_new_rows(store.users.read(), data.users, "user_id")


LOAD_USERS_SQL = f"""
SELECT user_id, timezone('UTC', created_at) AS created_at, country, platform, false AS is_new
FROM app_users
UNION ALL
SELECT user_id, coalesce(timezone('UTC', created_at), {sql.NOW}), coalesce(country, 'KR'), platform,
    true
FROM new_users ANTI JOIN app_users USING (user_id)
WHERE user_id IS NOT NULL AND platform IN {sql.PLATFORMS}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_id) = 1
"""


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming sessions and return the session table with new rows flagged."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users", "sessions")
    dimensions.load_sessions(store, data.new_sessions, NOW, LOAD_ID)
    return _flag_new_rows(store.sessions.read(), data.sessions, "session_id")


LOAD_SESSIONS_SQL = f"""
SELECT session_id, user_id, timezone('UTC', started_at) AS started_at, user_agent, false AS is_new
FROM app_sessions
UNION ALL
SELECT session_id, user_id, coalesce(timezone('UTC', started_at), {sql.NOW}), user_agent, true
FROM new_sessions SEMI JOIN app_users USING (user_id) ANTI JOIN app_sessions USING (session_id)
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY row_id) = 1
"""


def write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backfill batch by batch, each all or nothing, and return every batch's verdict."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users", "sessions", "events")
    return backfill.append_batches(store, data.backfill, NOW, LOAD_ID, DECLARED_TIMES)


def nightly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled bulk load and return a row count reconciliation for each table."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users", "sessions", "events")
    return backfill.run_nightly(
        store, data.new_users, data.new_sessions, data.backfill, NOW
    )


NIGHTLY_BACKFILL_SQL = f"""
WITH {sql.LOADED_DIMENSIONS_CTE}, {sql.build_backfill_keys_cte("loaded_users", "loaded_sessions")},
counts(target, offered, passed, rows_before, rows_after) AS (
    SELECT 'users', (SELECT count(*) FROM new_users), (SELECT count(*) FROM good_users),
        (SELECT count(*) FROM app_users), (SELECT count(*) FROM loaded_users)
    UNION ALL
    SELECT 'sessions', (SELECT count(*) FROM new_sessions), (SELECT count(*) FROM good_sessions),
        (SELECT count(*) FROM app_sessions), (SELECT count(*) FROM loaded_sessions)
    UNION ALL
    SELECT 'events', (SELECT count(*) FROM backfill_events),
        (SELECT count(*) FROM loadable) - coalesce(sum(copies) FILTER (contents > 1), 0)::BIGINT,
        (SELECT count(*) FROM web_events),
        (SELECT count(*) FROM web_events) + count(*) FILTER (contents = 1)
    FROM backfill_keys
)
SELECT target, offered, offered - passed AS rejected, rows_after - rows_before AS inserted,
    passed - inserted AS skipped, rows_before, rows_after
FROM counts
"""


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill after its first month, rerun it and return the inserted events."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users", "sessions", "events")
    # The interruption is optional: with no new events there is no commit and nothing to resume.
    with stopping_after(store, store.events, required=False) as failing_store:
        backfill.merge_events(
            failing_store, data.backfill, NOW, LOAD_ID, months_per_commit=1
        )
    backfill.merge_events(store, data.backfill, NOW, LOAD_ID)
    return store.events_from(LOAD_ID).select(
        "event_id",
        "occurred_at",
        "session_id",
        "user_id",
        "event_type",
        "event_month",
        array_size(property_names()).alias("property_count"),
    )


BACKFILL_RESUME_SQL = f"""
WITH {sql.build_backfill_keys_cte("app_users", "app_sessions")}
SELECT event_id, occurred_at, session_id, user_id, event_type,
    {sql.month("occurred_at")} AS event_month, property_count
FROM backfill_keys WHERE contents = 1
"""


def hourly_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backfill into a stored hourly summary and return it with per-row changes."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users", "sessions", "events")
    summary = rollup.get_hourly_table(spark, store.root / "hourly_summary")
    rollup.merge_event_counts(summary, store.events.read(), "history")
    previous_totals = Scratch(spark).save(
        summary.read().select(*rollup.KEY_COLUMNS, col("total").alias("before"))
    )

    backfill.merge_events(store, data.backfill, NOW, LOAD_ID)
    rollup.merge_event_counts(summary, store.events_from(LOAD_ID), LOAD_ID)

    added = col("total") - zeroifnull("before")
    change_kind = when(col("before").isNull(), "inserted").when(added > 0, "updated")
    return (
        summary.read()
        .join(previous_totals, rollup.KEY_COLUMNS, "left")
        .select(
            *rollup.KEY_COLUMNS,
            "total",
            added.alias("added"),
            change_kind.otherwise("unchanged").alias("change_kind"),
        )
    )


HOURLY_ROLLUP_MERGE_SQL = f"""
WITH {sql.EVENTS_CTE}, {sql.build_backfill_keys_cte("app_users", "app_sessions")},
counted AS (
    SELECT occurred_at, event_type, false AS is_new FROM logged
    UNION ALL SELECT occurred_at, event_type, true FROM backfill_keys WHERE contents = 1
)
SELECT date_trunc('hour', occurred_at) AS hour, event_type, count(*) AS total,
    count(*) FILTER (is_new) AS added,
    CASE added WHEN total THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM counted GROUP BY hour, event_type
"""


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed into the existing events table and return each record's outcome."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "users", "sessions", "events")
    outcomes = ingest.ingest(store, data.feed, Scratch(spark)).outcomes
    month = when(col("outcome") == admission.STORED, truncate_to_month())
    return outcomes.select("feed_seq", "outcome", "reasons", month.alias("event_month"))


INGEST_EVENTS_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE}, {sql.RECORDS_CTE}, {sql.build_routed_cte(on_stored_events=True)}
SELECT feed_seq, outcome, reasons,
    CASE WHEN outcome = 'stored' THEN {sql.month("occurred_at")} END AS event_month
FROM routed
"""


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append invalid feed records to the dead-letter table and return the inserted rows."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data, "dead_letters")
    ingest.reject_invalid(store, data.feed, source="feed")
    inserted = store.dead_letters.read().filter(col("source") == "feed")
    return inserted.select("feed_seq", "id", "raw_json", "error_message", "received_at")


def feed_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid feed records as dead letters and count them by field and error code."""
    data = Dataset(spark, data_dir)
    store = create_working_store(data)
    ingest.reject_invalid(store, data.feed)
    return feed_quality.count_validation_errors(store.dead_letters.read())


FEED_FAULT_COUNTS_SQL = f"""
WITH {sql.RECORDS_CTE},
faults AS (SELECT received_at, unnest(string_split(reasons, '; ')) AS fault FROM records)
SELECT split_part(fault, ':', 1) AS field, split_part(fault, ':', 2) AS code, count(*) AS letters,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM faults GROUP BY fault
"""


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize dead-letter event types, load the now-valid records and return the outcomes."""
    store = create_working_store(
        Dataset(spark, data_dir), "users", "sessions", "events", "dead_letters"
    )
    outcomes = ingest.replay(store, ingest.tidy_event_type, Scratch(spark))
    is_valid = col("reasons").isNull()
    return outcomes.replace(admission.STORED, "recovered", "outcome").select(
        "id",
        "outcome",
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("event_type", "occurred_at")
        ),
        "kept",
    )


REPLAY_DEAD_LETTERS_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
feed AS (
    SELECT id AS feed_seq, raw_json, timezone('UTC', received_at) AS received_at, true AS repair
    FROM broken_events
),
{sql.VALIDATION_CTE}, {sql.build_routed_cte(on_stored_events=True)}
SELECT feed_seq AS id, replace(outcome, 'stored', 'recovered') AS outcome,
    CASE WHEN reasons IS NULL THEN event_type END AS event_type,
    CASE WHEN reasons IS NULL THEN occurred_at END AS occurred_at,
    routed.outcome NOT IN ('stored', 'repeat') AS kept
FROM routed
"""


def _flag_new_rows(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    existing_keys = before.select(key, lit(False).alias("is_new"))
    return after.join(existing_keys, key, "left").fillna(True, ["is_new"])
