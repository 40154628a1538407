"""Traffic aggregations by event type and time period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.functions.times import first_of_month
from footfall.operators import traffic
from footfall.operators.frames import union_by_name
from footfall.plans import rollup
from footfall.plans.publish import combine_reports, publish_reports
from footfall.queries import shared_sql as sql
from footfall.queries.setting import DECLARED_TIMES, NOW, create_working_store
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch

# The (start, end) bounds of each lookback window.
LOOKBACKS = {
    "24h": (NOW - timedelta(hours=24), NOW),
    "90d": (NOW - timedelta(days=90), NOW),
    "all": (None, None),
}


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's count and share of total traffic, highest count first."""
    return traffic.compute_type_share(Dataset(spark, data_dir).packed_events)


TYPE_SHARE_SQL = f"""
SELECT event_type, count(*) AS total, {sql.pct("count(*)", "sum(count(*)) OVER ()")} AS pct,
    (row_number() OVER (ORDER BY total DESC, event_type))::INT AS place
FROM web_events GROUP BY event_type
"""


def type_counts_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type for each lookback window, using monthly partition pruning."""
    events = create_working_store(Dataset(spark, data_dir), "events").events.read()
    return union_by_name(
        traffic.count_by_type(events, *bounds).select(lit(name).alias("lookback"), "*")
        for name, bounds in LOOKBACKS.items()
    )


TYPE_COUNTS_BY_LOOKBACK_SQL = f"""
WITH {sql.EVENTS_CTE}, lookbacks(lookback, days) AS (VALUES ('24h', 1), ('90d', 90), ('all', NULL))
SELECT lookback, event_type, count(*) AS total,
    (row_number() OVER (PARTITION BY lookback ORDER BY total DESC, event_type))::INT AS place
FROM logged JOIN lookbacks
    ON days IS NULL OR (occurred_at >= {sql.NOW} - to_days(days) AND occurred_at < {sql.NOW})
GROUP BY lookback, event_type
"""


def type_counts_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in the 24 hours before ``NOW``, highest count first."""
    return traffic.count_by_type(
        Dataset(spark, data_dir).packed_events, *LOOKBACKS["24h"]
    )


TYPE_COUNTS_24H_SQL = f"""
SELECT event_type, total, place FROM ({TYPE_COUNTS_BY_LOOKBACK_SQL}) WHERE lookback = '24h'
"""


def type_counts_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in the 90 days before ``NOW``, highest count first."""
    return traffic.count_by_type(
        Dataset(spark, data_dir).packed_events, *LOOKBACKS["90d"]
    )


TYPE_COUNTS_90D_SQL = f"""
SELECT event_type, total, place FROM ({TYPE_COUNTS_BY_LOOKBACK_SQL}) WHERE lookback = '90d'
"""


def type_counts_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day counts from the hourly rollup plus the events in the two partial hours."""
    store = create_working_store(Dataset(spark, data_dir), "events").keep_summary()
    return rollup.type_counts(store.summary, store.events.read(), *LOOKBACKS["90d"])


def type_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type over the full history, highest count first."""
    return traffic.count_by_type(Dataset(spark, data_dir).packed_events)


TYPE_COUNTS_ALL_SQL = f"""
SELECT event_type, total, place FROM ({TYPE_COUNTS_BY_LOOKBACK_SQL}) WHERE lookback = 'all'
"""


def hourly_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour and type over the last 24 hours, to identify peaks and troughs."""
    return traffic.count_recent_hours(Dataset(spark, data_dir).packed_events, NOW)


HOURLY_RECENT_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT date_trunc('hour', occurred_at) AS hour, event_type, count(*) AS total,
    (row_number() OVER (PARTITION BY hour ORDER BY total DESC, event_type))::INT AS place
FROM logged WHERE occurred_at >= {sql.NOW} - INTERVAL 24 HOUR GROUP BY hour, event_type
"""


def hourly_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour and type over the full history, in chronological order."""
    counts = traffic.count_by_hour(Dataset(spark, data_dir).packed_events)
    return counts.orderBy("hour", "event_type")


HOURLY_ALL_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT date_trunc('hour', occurred_at) AS hour, event_type, count(*) AS total
FROM logged GROUP BY hour, event_type
"""


def hourly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot event counts for the hourly chart, with one row per hour and one column per type."""
    return traffic.pivot_hourly_counts(Dataset(spark, data_dir).packed_events)


HOURLY_PIVOT_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT date_trunc('hour', occurred_at) AS hour, strftime(hour, '%m/%d %H:%M') AS label,
    count(*) FILTER (event_type = 'click') AS click,
    count(*) FILTER (event_type = 'error') AS error,
    count(*) FILTER (event_type = 'page_view') AS page_view,
    count(*) FILTER (event_type = 'purchase') AS purchase,
    count(*) FILTER (event_type = 'signup') AS signup
FROM logged GROUP BY hour
"""


def month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by month, reporting 0 for declared months with no events."""
    start, end = DECLARED_TIMES
    month_bounds = first_of_month(start), first_of_month(end - timedelta.resolution)
    return traffic.count_by_month(Dataset(spark, data_dir).packed_events, *month_bounds)


MONTH_COUNTS_SQL = f"""
WITH {sql.EVENTS_CTE},
counts AS (SELECT {sql.month("occurred_at")} AS event_month, count(*) AS n FROM logged GROUP BY 1),
declared AS (SELECT make_date(2026, m, 1) AS event_month, m FROM range(1, 6) months(m))
SELECT event_month, m IS NOT NULL AS declared, coalesce(n, 0) AS row_count
FROM counts FULL JOIN declared USING (event_month)
"""


def type_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's event type distribution with the expected weights to detect drift."""
    return traffic.detect_type_drift(Dataset(spark, data_dir).packed_events)


TYPE_MIX_DRIFT_SQL = f"""
WITH {sql.EVENTS_CTE},
weights(event_type, expected_pct) AS (
    VALUES ('page_view', 60), ('click', 25), ('purchase', 5), ('signup', 5), ('error', 5)
)
SELECT occurred_at::DATE AS day, w.event_type,
    count(*) FILTER (e.event_type = w.event_type) AS total,
    {sql.pct("total", "count(*)")} AS pct, expected_pct, abs(pct - expected_pct) > 4.95 AS drifted
FROM logged e JOIN weights w ON e.event_type IN {sql.FIVE_TYPES}
GROUP BY day, w.event_type, expected_pct
"""


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's hour, minute and second peaks and hourly low, for capacity planning."""
    return traffic.compute_peak_load(Dataset(spark, data_dir).packed_events)


PEAK_LOAD_SQL = f"""
WITH {sql.EVENTS_CTE},
spans AS (
    SELECT occurred_at::DATE AS day, hour(occurred_at) AS h,
        count(*) OVER (PARTITION BY date_trunc('minute', occurred_at)) AS in_minute,
        count(*) OVER (PARTITION BY date_trunc('second', occurred_at)) AS in_second
    FROM logged
),
hours AS (
    SELECT day, h::INT AS h, count(in_minute) AS n, max(in_minute) AS m, max(in_second) AS s
    FROM (SELECT day, unnest(range(24)) AS h FROM spans GROUP BY day) LEFT JOIN spans USING (day, h)
    GROUP BY day, h
)
SELECT day, sum(n)::BIGINT AS total, first(h ORDER BY n DESC, h) AS peak_hour,
    max(n) AS peak_hour_total, first(h ORDER BY n, h) AS low_hour, min(n) AS low_hour_total,
    max(m) AS peak_minute_total, max(s) AS peak_second_total
FROM hours GROUP BY day
"""


def chart_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three chart datasets and return the union of the written output."""
    dataset = Dataset(spark, data_dir)
    output_dir = Scratch(spark) / "reports"
    return combine_reports(
        publish_reports(
            dataset.packed_events, dataset.sessions, dataset.users, output_dir
        )
    )


CHART_REPORTS_SQL = f"WITH {sql.EVENTS_WITH_OWNER_CTE}, {sql.USER_RATES_CTE}, {sql.REPORTS_CTE} SELECT * FROM reports"
