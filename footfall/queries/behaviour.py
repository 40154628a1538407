"""Session, purchase, page and audience analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audience, journeys, pages
from footfall.queries import shared_sql as sql
from footfall.sources.dataset import Dataset


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session: event counts by type, time span, entry/exit pages and anomalies."""
    data = Dataset(spark, data_dir)
    return journeys.summarize_sessions(data.events, data.sessions)


SESSION_SUMMARY_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
steps AS (SELECT *, CASE WHEN event_type = 'page_view' THEN {sql.page("url")} END AS page FROM flat)
SELECT session_id, s.user_id, count(event_id) AS event_count,
    count(*) FILTER (event_type = 'page_view') AS view_count,
    count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    count(*) FILTER (event_type = 'error') AS error_count,
    count(*) FILTER (e.user_id <> s.user_id) AS guest_events,
    count(*) FILTER (occurred_at < timezone('UTC', started_at)) AS early_events,
    min(occurred_at) AS first_at, max(occurred_at) AS last_at,
    first(page ORDER BY occurred_at, event_id) FILTER (page IS NOT NULL) AS entry_page,
    last(page ORDER BY occurred_at, event_id) FILTER (page IS NOT NULL) AS exit_page
FROM app_sessions s LEFT JOIN steps e USING (session_id) GROUP BY session_id, s.user_id
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-session conversion from page view to click to purchase, by platform."""
    data = Dataset(spark, data_dir)
    return journeys.compute_purchase_funnel(
        data.packed_events, data.sessions, data.users
    )


PURCHASE_FUNNEL_SQL = f"""
WITH {sql.EVENTS_WITH_OWNER_CTE},
viewing AS (
    SELECT *, min(occurred_at) FILTER (event_type = 'page_view')
        OVER (PARTITION BY session_id) AS viewed_at
    FROM owned
),
clicking AS (
    SELECT *, min(occurred_at) FILTER (event_type = 'click' AND occurred_at > viewed_at)
        OVER (PARTITION BY session_id) AS clicked_at
    FROM viewing
)
SELECT platform, count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (viewed_at IS NOT NULL) AS viewed,
    count(DISTINCT session_id) FILTER (clicked_at IS NOT NULL) AS clicked,
    count(DISTINCT session_id)
        FILTER (event_type = 'purchase' AND occurred_at > clicked_at) AS purchased,
    {sql.pct("purchased", "viewed")} AS conversion_pct
FROM clicking GROUP BY platform
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its session's last click within a 30-minute lookback window."""
    return journeys.attribute_to_last_click(Dataset(spark, data_dir).events)


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE}
SELECT p.event_id, p.occurred_at, p.session_id, c.event_id AS click_event_id,
    c.occurred_at AS click_at, c.element_id, {sql.page("c.page_url")} AS page
FROM (FROM logged WHERE event_type = 'purchase') p
LEFT JOIN (FROM flat WHERE event_type = 'click') c ON c.session_id = p.session_id
    AND c.occurred_at BETWEEN p.occurred_at - INTERVAL 30 MINUTE AND p.occurred_at
QUALIFY row_number() OVER (
    PARTITION BY p.event_id, p.occurred_at ORDER BY c.occurred_at DESC, c.event_id DESC) = 1
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and shares, including entries and exits."""
    return journeys.compute_transition_shares(Dataset(spark, data_dir).events)


PAGE_TRANSITIONS_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
views AS (
    SELECT {sql.page("url")} AS page, lag(page, 1, '#start') OVER w AS before,
        lead(page) OVER w IS NULL AS is_last
    FROM flat WHERE event_type = 'page_view' AND url IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY occurred_at, event_id)
),
steps(from_page, to_page) AS (
    SELECT before, page FROM views UNION ALL SELECT page, '#end' FROM views WHERE is_last
)
SELECT from_page, to_page, count(*) AS moves,
    {sql.pct("count(*)", "sum(count(*)) OVER (PARTITION BY from_page)")} AS pct
FROM steps GROUP BY from_page, to_page
"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, unique viewers, clicks and view duration for each page."""
    return pages.compute_engagement(Dataset(spark, data_dir).events)


PAGE_ENGAGEMENT_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
views AS (
    SELECT {sql.page("url")} AS page, count(*) AS n, count(DISTINCT user_id) AS people,
        avg(duration_ms) AS mean_ms, median(duration_ms::DOUBLE) AS median_ms
    FROM flat WHERE event_type = 'page_view' AND url IS NOT NULL GROUP BY page
),
clicks AS (
    SELECT {sql.page("page_url")} AS page, count(*) AS n
    FROM flat WHERE event_type = 'click' AND page_url IS NOT NULL GROUP BY page
)
SELECT page, coalesce(views.n, 0) AS view_count, coalesce(people, 0) AS viewers,
    coalesce(clicks.n, 0) AS click_count,
    {sql.pct("click_count", "view_count")} AS clicks_per_100_views, mean_ms, median_ms
FROM views FULL JOIN clicks USING (page)
"""


def top_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked elements on each page."""
    return pages.get_top_elements(Dataset(spark, data_dir).events)


TOP_ELEMENTS_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
elements AS (
    SELECT {sql.page("page_url")} AS page, element_id, count(*) AS click_count FROM flat
    WHERE event_type = 'click' AND page_url IS NOT NULL AND element_id IS NOT NULL
    GROUP BY page, element_id
)
SELECT page,
    (row_number() OVER (PARTITION BY page ORDER BY click_count DESC, element_id))::INT AS place,
    element_id, click_count,
    {sql.pct("click_count", "sum(click_count) OVER (PARTITION BY page)")} AS pct
FROM elements QUALIFY place <= 3
"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, purchases and buyers by product and currency."""
    return audience.compute_product_revenue(Dataset(spark, data_dir).events)


PRODUCT_REVENUE_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
products AS (
    SELECT {sql.month("occurred_at")} AS event_month, coalesce(currency, 'KRW') AS currency,
        product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(amount) AS revenue
    FROM flat WHERE event_type = 'purchase' AND product_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, revenue / sum(revenue) OVER (PARTITION BY event_month, currency) AS revenue_share
FROM products
"""


def signup_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly signups and 7-day purchase conversion by signup method."""
    return audience.compute_signup_conversion(Dataset(spark, data_dir).events)


SIGNUP_CHANNELS_SQL = f"""
WITH {sql.FLAT_EVENTS_CTE},
signups AS (
    SELECT occurred_at, coalesce(method, 'email') AS method,
        (SELECT (epoch_us(min(p.occurred_at)) - epoch_us(s.occurred_at)) / 3.6e9 FROM logged p
        WHERE p.event_type = 'purchase' AND p.user_id = s.user_id AND p.occurred_at >= s.occurred_at
            AND p.occurred_at < s.occurred_at + INTERVAL 168 HOUR) AS wait
    FROM flat s WHERE event_type = 'signup'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY occurred_at, event_id) = 1
)
SELECT {sql.month("occurred_at")} AS signup_month, method, count(*) AS signups,
    count(wait) AS buyers, {sql.pct("buyers", "count(*)")} AS conversion_pct,
    avg(wait) AS mean_hours_to_buy
FROM signups GROUP BY signup_month, method
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active user counts."""
    return audience.count_active_users(Dataset(spark, data_dir).packed_events)


ACTIVE_USERS_SQL = f"""
WITH {sql.EVENTS_CTE},
activity AS (
    SELECT DISTINCT user_id, occurred_at::DATE AS seen,
        min(occurred_at::DATE) OVER (PARTITION BY user_id) AS first_seen
    FROM logged
),
calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM activity
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS active_1d,
    count(DISTINCT user_id) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(DISTINCT user_id) FILTER (first_seen = day) AS first_time_users
FROM calendar LEFT JOIN activity ON seen BETWEEN day - 29 AND day GROUP BY day
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention, with cohorts defined by account creation week."""
    data = Dataset(spark, data_dir)
    return audience.compute_retention_cohorts(data.packed_events, data.users)


RETENTION_COHORTS_SQL = f"""
WITH {sql.EVENTS_CTE},
cohorts AS (
    SELECT user_id, date_trunc('week', timezone('UTC', created_at))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM app_users
)
SELECT cohort_week, ((occurred_at::DATE - cohort_week) // 7)::INT AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users,
    {sql.pct("active_users", "cohort_users")} AS retention_pct
FROM cohorts JOIN logged USING (user_id) WHERE occurred_at >= cohort_week
GROUP BY cohort_week, week_offset, cohort_users
"""
