"""Graph queries over pages and accounts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import graphs
from footfall.queries import shared_sql as sql
from footfall.sources.dataset import Dataset


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over referrer links, weighted by traffic."""
    return graphs.compute_page_rank(Dataset(spark, data_dir).events)


def page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click depth from the home page over observed links, to find hard-to-reach pages."""
    return graphs.compute_page_depth(Dataset(spark, data_dir).events)


PAGE_DEPTH_SQL = f"""
WITH RECURSIVE {sql.FLAT_EVENTS_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT {sql.page("referrer")} AS source, {sql.page("url")} AS target
    FROM flat WHERE event_type = 'page_view' AND url IS NOT NULL
),
linked(page) AS (SELECT target FROM links UNION SELECT source FROM links WHERE source IS NOT NULL),
reached(page, depth, via) USING KEY (page) AS (
    SELECT page, 0, NULL::VARCHAR FROM linked WHERE page = '/'
    UNION ALL
    SELECT target, depth + 1, min(source) FROM reached JOIN links ON source = page
    WHERE target NOT IN (SELECT page FROM recurring.reached) GROUP BY target, depth
)
SELECT page, depth, via FROM linked LEFT JOIN reached USING (page)
"""


def purchase_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that navigation from each page ends in a purchase."""
    return graphs.compute_purchase_probability(Dataset(spark, data_dir).events)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts sharing sessions, which per-user reports conflate."""
    data = Dataset(spark, data_dir)
    return graphs.find_linked_accounts(data.packed_events, data.sessions)


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE guests AS (
    SELECT e.user_id AS guest, s.user_id AS host
    FROM web_events e JOIN app_sessions s USING (session_id) WHERE e.user_id <> s.user_id
),
links(user_id, other) AS (SELECT guest, host FROM guests UNION SELECT host, guest FROM guests),
chains(user_id, other) AS (
    FROM links
    UNION
    SELECT c.user_id, l.other FROM chains c JOIN links l ON l.user_id = c.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.user_id = c.user_id) AS direct_links
FROM chains c GROUP BY user_id
"""
