"""Constraint checks that run on incoming rows before anything is written to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, unix_micros

from footfall.operators import constraints
from footfall.operators.constraints import EVENT_RULES, SESSION_RULES, USER_RULES
from footfall.operators.frames import union_by_name
from footfall.queries import shared_sql as sql
from footfall.queries.setting import DECLARED_TIMES, NOW
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch


def check_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count defaulted, null and disallowed values, and timestamps outside the declared months.

    Invalid rows are written with their ``reason`` under ``out_dir``, or to scratch space if unset.
    """
    data = Dataset(spark, data_dir)
    out_dir = out_dir or Scratch(spark) / "violations"
    tables = {
        "new_users": (data.new_users, USER_RULES),
        "new_sessions": (data.new_sessions, SESSION_RULES),
        "backfill_events": (
            data.backfill,
            EVENT_RULES.limited_to("occurred_at", *DECLARED_TIMES),
        ),
    }
    counts = []
    for name, (incoming, rules) in tables.items():
        violations = constraints.validate_rows(incoming, rules, NOW).dropna(
            subset=["reason"]
        )
        violations.write.parquet(f"{out_dir}/{name}")
        findings = constraints.count_findings(incoming, rules)
        counts.append(findings.select(lit(name).alias("table_name"), "*"))
    return union_by_name(counts)


CHECK_COLUMNS_SQL = f"""
WITH findings(table_name, found) AS (
    SELECT 'new_users', unnest([
        CASE WHEN user_id IS NULL THEN 'user_id null' END,
        CASE WHEN created_at IS NULL THEN 'created_at defaulted' END,
        CASE WHEN country IS NULL THEN 'country defaulted' END,
        CASE WHEN platform IS NULL THEN 'platform null'
            WHEN platform NOT IN {sql.PLATFORMS} THEN 'platform not_allowed' END])
    FROM new_users
    UNION ALL
    SELECT 'new_sessions', unnest([
        CASE WHEN session_id IS NULL THEN 'session_id null' END,
        CASE WHEN user_id IS NULL THEN 'user_id null' END,
        CASE WHEN started_at IS NULL THEN 'started_at defaulted' END])
    FROM new_sessions
    UNION ALL
    SELECT 'backfill_events', unnest([
        CASE WHEN event_id IS NULL THEN 'event_id null' END,
        CASE WHEN session_id IS NULL THEN 'session_id null' END,
        CASE WHEN user_id IS NULL THEN 'user_id null' END,
        CASE WHEN properties IS NULL THEN 'properties defaulted' END,
        CASE WHEN event_type IS NULL THEN 'event_type null'
            WHEN event_type NOT IN {sql.FIVE_TYPES} THEN 'event_type not_allowed' END,
        CASE WHEN occurred_at IS NULL THEN 'occurred_at null'
            WHEN occurred_at < '2026-01-01 00:00:00+00' OR occurred_at >= '2026-06-01 00:00:00+00'
            THEN 'occurred_at out_of_range' END])
    FROM backfill_events
)
SELECT table_name, split_part(found, ' ', 1) AS column_name, split_part(found, ' ', 2) AS finding,
    finding <> 'defaulted' AS is_violation, count(*) AS row_count
FROM findings WHERE found IS NOT NULL GROUP BY table_name, found
"""


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming primary keys that are duplicated or already exist in the store."""
    data = Dataset(spark, data_dir)
    event_key = concat_ws("@", "event_id", unix_micros("occurred_at").cast("string"))
    checks = {
        "new_users": (data.new_users, data.users, USER_RULES, col("user_id")),
        "new_sessions": (
            data.new_sessions,
            data.sessions,
            SESSION_RULES,
            col("session_id"),
        ),
        "backfill_events": (data.backfill, data.packed_events, EVENT_RULES, event_key),
    }
    return union_by_name(
        constraints.find_duplicate_keys(incoming, existing, rules.key).select(
            lit(name).alias("table_name"),
            key_text.alias("key_text"),
            "incoming_rows",
            "already_stored",
        )
        for name, (incoming, existing, rules, key_text) in checks.items()
    )


CHECK_UNIQUE_KEYS_SQL = """
WITH keys(table_name, key_text, is_stored) AS (
    SELECT 'new_users', user_id, false FROM new_users
    UNION ALL SELECT 'new_users', user_id, true FROM app_users
    UNION ALL SELECT 'new_sessions', session_id, false FROM new_sessions
    UNION ALL SELECT 'new_sessions', session_id, true FROM app_sessions
    UNION ALL
    SELECT 'backfill_events', event_id || '@' || epoch_us(occurred_at), false FROM backfill_events
    UNION ALL
    SELECT 'backfill_events', event_id || '@' || epoch_us(occurred_at), true FROM web_events
)
SELECT table_name, key_text, count(*) FILTER (NOT is_stored) AS incoming_rows,
    bool_or(is_stored) AS already_stored
FROM keys WHERE key_text IS NOT NULL GROUP BY table_name, key_text HAVING count(*) > 1
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and sessions referenced by incoming rows but missing from the store."""
    data = Dataset(spark, data_dir)
    foreign_keys = {
        "session_user": (data.new_sessions, "user_id", data.users, data.new_users),
        "event_session": (
            data.backfill,
            "session_id",
            data.sessions,
            data.new_sessions,
        ),
        "event_user": (data.backfill, "user_id", data.users, data.new_users),
    }
    return union_by_name(
        constraints.find_missing_parent_keys(*args).select(lit(name).alias("link"), "*")
        for name, args in foreign_keys.items()
    )


CHECK_FOREIGN_KEYS_SQL = """
WITH orphans(link, missing_id) AS (
    SELECT 'session_user', user_id FROM new_sessions ANTI JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'event_session', session_id
    FROM backfill_events ANTI JOIN app_sessions USING (session_id)
    UNION ALL
    SELECT 'event_user', user_id FROM backfill_events ANTI JOIN app_users USING (user_id)
)
SELECT link, missing_id, count(*) AS orphan_rows,
    CASE link WHEN 'event_session' THEN EXISTS (FROM new_sessions WHERE session_id = missing_id)
        ELSE EXISTS (FROM new_users WHERE user_id = missing_id) END AS pending
FROM orphans WHERE missing_id IS NOT NULL GROUP BY link, missing_id
"""
