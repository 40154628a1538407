"""Queries for error rates, error hotspots and post-error user behaviour."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import errors
from footfall.queries import shared_sql as sql
from footfall.sources.dataset import Dataset


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, error count and error rate for each user whose sessions have events."""
    data = Dataset(spark, data_dir)
    return errors.compute_error_rates(data.packed_events, data.sessions, data.users)


ERROR_RATES_SQL = (
    f"WITH {sql.EVENTS_WITH_OWNER_CTE}, {sql.USER_RATES_CTE} SELECT * FROM user_rates"
)


def top_error_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the highest error rate, for monitoring."""
    return errors.get_top_error_users(error_rates(spark, data_dir))


TOP_ERROR_USERS_SQL = f"""
SELECT *,
    (row_number() OVER (ORDER BY error_rate_pct DESC, total_events DESC, user_id))::INT AS place
FROM ({ERROR_RATES_SQL}) QUALIFY place <= 10
"""


def top_error_users_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by error rate with chart labels, flagging rates of 10% or more."""
    labelled = errors.with_chart_labels(error_rates(spark, data_dir).drop("country"))
    return errors.get_top_error_users(labelled)


TOP_ERROR_USERS_FLAGGED_SQL = f"""
SELECT user_id, platform, total_events, error_count, error_rate_pct,
    user_id[1:8] || '…' || chr(10) || '(' || platform || ')' AS user_short,
    error_rate_pct >= 10 AS is_high, place
FROM ({TOP_ERROR_USERS_SQL})
"""


def error_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by platform, by country, by both and overall."""
    return errors.compute_segment_error_rates(error_rates(spark, data_dir))


ERROR_RATES_BY_SEGMENT_SQL = f"""
WITH {sql.EVENTS_WITH_OWNER_CTE}
SELECT ['both', 'platform', 'country', 'all'][grouping(o.platform, o.country) + 1] AS grain,
    coalesce(o.platform, '*') AS platform, coalesce(o.country, '*') AS country,
    count(*) AS total_events, count(*) FILTER (event_type = 'error') AS error_count,
    {sql.pct("error_count", "total_events")} AS error_rate_pct,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (event_type = 'error') AS affected_users
FROM owned o GROUP BY CUBE (o.platform, o.country) HAVING total_events > 0
"""


def error_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly error rates per platform and flag spikes over its trailing 7-day baseline."""
    data = Dataset(spark, data_dir)
    return errors.detect_error_spikes(data.packed_events, data.sessions, data.users)


ERROR_SPIKE_ALERTS_SQL = f"""
WITH {sql.EVENTS_WITH_OWNER_CTE},
hours AS (
    SELECT platform, date_trunc('hour', occurred_at) AS hour, count(*) AS total_events,
        count(*) FILTER (event_type = 'error') AS error_count,
        {sql.pct("error_count", "total_events")} AS error_rate_pct
    FROM owned GROUP BY platform, hour
)
SELECT *, coalesce(sum(total_events) OVER before, 0)::BIGINT AS baseline_events,
    coalesce(sum(error_count) OVER before, 0)::BIGINT AS baseline_errors,
    error_count >= 3 AND error_rate_pct >= 10 AND baseline_events > 0
        AND error_count * baseline_events >= 3 * baseline_errors * total_events AS alert
FROM hours
WINDOW before AS (PARTITION BY platform ORDER BY hour
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by page and error code, normalized by page views."""
    return errors.find_error_hotspots(Dataset(spark, data_dir).events)


ERROR_HOTSPOTS_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
spots AS (
    SELECT {sql.page("page_url")} AS page, error_code, count(*) AS errors,
        count(DISTINCT user_id) AS affected_users, max(occurred_at) AS last_at
    FROM flat WHERE event_type = 'error' AND page_url IS NOT NULL AND error_code IS NOT NULL
    GROUP BY page, error_code
),
views AS (
    SELECT {sql.page("url")} AS page, count(*) AS n FROM flat WHERE event_type = 'page_view'
    GROUP BY page
)
SELECT spots.*, coalesce(n, 0) AS page_views, {sql.pct("errors", "n")} AS errors_per_100_views
FROM spots LEFT JOIN views USING (page)
"""


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages that differ only in numbers and IDs, so each issue appears once."""
    return errors.group_errors_by_signature(Dataset(spark, data_dir).events)


ERROR_SIGNATURES_SQL = rf"""
WITH {sql.FLAT_EVENTS_CTE}
SELECT error_code,
    translate(
        array_to_string([CASE WHEN regexp_matches(word, '[0-9]') THEN '#' ELSE word END
            FOR word IN regexp_extract_all(split_part(coalesce(message, ''), chr(10), 1), '[^ \t]+')
        ], ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS signature,
    count(*) AS errors, count(DISTINCT session_id) AS session_count,
    min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM flat WHERE event_type = 'error' AND error_code IS NOT NULL GROUP BY error_code, signature
"""


def error_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 30-minute outcomes by error code: another error, other activity, purchase or exit."""
    return errors.summarize_error_outcomes(Dataset(spark, data_dir).events)


ERROR_AFTERMATH_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
followed AS (
    SELECT *, occurred_at + INTERVAL 30 MINUTE AS deadline,
        CASE WHEN lead(occurred_at) OVER w <= deadline THEN lead(event_type) OVER w END AS next_type
    FROM flat WINDOW w AS (PARTITION BY session_id ORDER BY occurred_at, event_id)
)
SELECT error_code, count(*) AS errors, count(*) FILTER (next_type = 'error') AS failed_again,
    count(*) FILTER (next_type <> 'error') AS carried_on,
    count(*) FILTER (next_type IS NULL) AS gave_up,
    count(*) FILTER (EXISTS (
        FROM logged p WHERE p.event_type = 'purchase' AND p.session_id = e.session_id
            AND p.occurred_at > e.occurred_at AND p.occurred_at <= e.deadline)) AS bought
FROM followed e WHERE event_type = 'error' AND error_code IS NOT NULL GROUP BY error_code
"""
