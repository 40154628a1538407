"""Approximate aggregations and sampling for event logs too large to query exactly."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import events, sketches
from footfall.queries import shared_sql as sql
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions by day, week, month and overall from daily sketches."""
    daily_sketches = Scratch(spark).save(
        sketches.build_daily_sketches(Dataset(spark, data_dir).packed_events)
    )
    return sketches.estimate_distinct_counts(daily_sketches)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of view duration by platform and week."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_duration_percentiles(
        data.events, data.sessions, data.users
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, sessions and pages that account for at least 1% of traffic."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).events)


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events from a deterministic 10% sample of sessions, for quick exploration."""
    sample = events.sample_sessions(
        Dataset(spark, data_dir).packed_events, rate=0.1, seed=0
    )
    return sample.select(
        "event_id", "occurred_at", "session_id", "user_id", "event_type", "properties"
    )


SAMPLE_SESSIONS_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT event_id, occurred_at, session_id, user_id, event_type, properties
FROM logged WHERE md5('0/' || session_id) < '199999999999'
"""
