"""Raw feed validation queries and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, zeroifnull

from footfall.functions.jsontext import get_member
from footfall.functions.properties import properties_to_json, property_names
from footfall.operators import feed_quality, validation
from footfall.operators.events import is_type
from footfall.queries import shared_sql as sql
from footfall.schema import EVENT_TYPES
from footfall.sources.dataset import Dataset


def _validate_fields(
    feed: DataFrame, event_types: tuple[str, ...], *fields: str
) -> DataFrame:
    """Filter the feed to the given event types and validate only the given fields."""
    records = validation.parse(feed).filter(is_type(*event_types))
    return validation.check_fields(records, fields).select(
        "feed_seq", *fields, "reasons"
    )


def _build_validation_sql(event_types: str, *fields: str, extra: str = "") -> str:
    return f"""
WITH {sql.RECORDS_CTE}
SELECT feed_seq, {", ".join(fields)}, {extra}
    (SELECT string_agg(fault, '; ' ORDER BY fault) FROM checked c
    WHERE c.feed_seq = r.feed_seq AND field IN {list(fields)}) AS reasons
FROM records r WHERE event_type IN {event_types}
"""


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event type and all validation errors for each raw record."""
    return validation.validate(Dataset(spark, data_dir).feed).select(
        "feed_seq",
        "event_type",
        col("reasons").isNull().alias("valid"),
        zeroifnull(array_size(validation.split_reasons())).alias("fault_count"),
        "reasons",
    )


PARSE_EVENTS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT feed_seq, event_type, reasons IS NULL AS valid,
    coalesce(len(string_split(reasons, '; ')), 0)::INT AS fault_count, reasons
FROM records
"""


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize the IDs and timestamp common to all raw events."""
    feed = Dataset(spark, data_dir).feed
    return _validate_fields(
        feed, EVENT_TYPES, "event_id", "session_id", "user_id", "occurred_at"
    )


VALIDATE_ENVELOPE_SQL = _build_validation_sql(
    sql.FIVE_TYPES, "event_id", "session_id", "user_id", "occurred_at"
)


def validate_page_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast the fields of raw page view events."""
    return _validate_fields(
        Dataset(spark, data_dir).feed, ("page_view",), "url", "referrer", "duration_ms"
    )


VALIDATE_PAGE_VIEW_SQL = _build_validation_sql(
    "('page_view')", "url", "referrer", "duration_ms"
)


def validate_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fields of raw click events."""
    return _validate_fields(
        Dataset(spark, data_dir).feed, ("click",), "element_id", "page_url"
    )


VALIDATE_CLICK_SQL = _build_validation_sql("('click')", "element_id", "page_url")


def validate_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast the fields of raw purchase events, filling in the default currency."""
    feed = Dataset(spark, data_dir).feed
    return _validate_fields(feed, ("purchase",), "product_id", "amount", "currency")


VALIDATE_PURCHASE_SQL = _build_validation_sql(
    "('purchase')", "product_id", "amount", "currency"
)


def validate_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the method of raw signup events and flag omitted values as ``defaulted``."""
    signups = validation.parse(Dataset(spark, data_dir).feed).filter(is_type("signup"))
    defaulted = get_member(col("document"), "method").isNull().alias("defaulted")
    validated = validation.check_fields(signups, ["method"])
    return validated.select("feed_seq", "method", defaulted, "reasons")


VALIDATE_SIGNUP_SQL = _build_validation_sql(
    "('signup')",
    "method",
    extra="""feed_seq IN (SELECT feed_seq FROM checked WHERE field = 'method' AND left_out)
        AS defaulted,""",
)


def validate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fields of raw error events."""
    return _validate_fields(
        Dataset(spark, data_dir).feed, ("error",), "error_code", "page_url", "message"
    )


VALIDATE_ERROR_SQL = _build_validation_sql(
    "('error')", "error_code", "page_url", "message"
)


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid record's properties to JSON, applying defaults and omitting nulls."""
    valid_records = validation.validate(Dataset(spark, data_dir).feed).filter(
        col("reasons").isNull()
    )
    return valid_records.select(
        "feed_seq",
        "event_type",
        properties_to_json().alias("properties"),
        array_join(property_names(), ",").alias("property_keys"),
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types that clients send, to detect schema drift."""
    return feed_quality.detect_schema_drift(Dataset(spark, data_dir).feed)


FEED_SCHEMA_DRIFT_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT t.event_type, m.key AS field,
    CASE WHEN m.kind = 'VARCHAR' THEN 'string' WHEN m.kind IN {sql.NUMERIC_TYPES} THEN 'number'
        ELSE lower(m.kind) END AS json_type,
    count(*) AS records, bool_or(m.key = 'event_type' OR c.field IS NOT NULL) AS expected,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM tagged t JOIN members m USING (feed_seq)
LEFT JOIN checked c ON c.feed_seq = t.feed_seq AND c.field = m.key
WHERE t.event_type IS NOT NULL GROUP BY 1, 2, 3
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lateness of valid events and count those dated outside their arrival month."""
    return feed_quality.summarize_lateness(Dataset(spark, data_dir).feed)


FEED_LATENESS_SQL = f"""
WITH {sql.RECORDS_CTE},
delays AS (
    SELECT *, epoch_us(received_at) - epoch_us(occurred_at) AS delay FROM records
    WHERE reasons IS NULL
)
SELECT received_at::DATE AS received_day,
    CASE WHEN delay < 0 THEN 'early' WHEN delay < 60e6 THEN 'minute' WHEN delay < 3600e6 THEN 'hour'
        WHEN delay < 86400e6 THEN 'day' WHEN delay < 30 * 86400e6 THEN 'month'
        ELSE 'older' END AS band,
    count(*) AS records,
    count(*) FILTER ({sql.month("received_at")} <> {sql.month("occurred_at")}) AS other_month,
    max(delay) AS max_delay_us
FROM delays GROUP BY received_day, band
"""


def rejects_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid records by the client version that sent them."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.count_rejects_by_client(dataset.feed, dataset.sessions)


REJECTS_BY_CLIENT_SQL = f"""
WITH {sql.RECORDS_CTE},
sent AS (
    SELECT feed_seq, {sql.canonical_uuid("text")} AS session_id FROM members
    WHERE key = 'session_id' AND kind = 'VARCHAR'
),
traced AS (
    SELECT coalesce(nullif(split_part(user_agent, ' ', 1), ''), '?') AS client, reasons
    FROM records LEFT JOIN (sent JOIN app_sessions USING (session_id)) USING (feed_seq)
),
faults AS (SELECT client, unnest(string_split(reasons, '; ')) AS fault FROM traced)
SELECT client, count(*) AS records, count(reasons) AS invalid,
    {sql.pct("invalid", "count(*)")} AS invalid_pct,
    (SELECT fault FROM faults f WHERE f.client = t.client
    GROUP BY fault ORDER BY count(*) DESC, fault LIMIT 1) AS top_fault
FROM traced t GROUP BY client
"""


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored dead letters by the field and reason parsed from their error message."""
    return feed_quality.count_dead_letter_causes(Dataset(spark, data_dir).dead_letters)


DEAD_LETTER_CAUSES_SQL = rf"""
WITH lines AS (SELECT id, unnest(string_split(error_message, chr(10))) AS line FROM broken_events),
causes AS (
    SELECT DISTINCT id, unnest(regexp_extract(line, '^([a-z_]+): .*\[([a-z_]+)\]$', ['f', 't']))
    FROM lines
)
SELECT coalesce(f, '?') AS field, coalesce(t, '?') AS tag, count(*) AS letters,
    {sql.pct("count(*)", "(SELECT count(*) FROM broken_events)")} AS pct,
    timezone('UTC', min(received_at)) AS first_seen, timezone('UTC', max(received_at)) AS last_seen
FROM broken_events LEFT JOIN (FROM causes WHERE f <> '') USING (id) GROUP BY field, tag
"""


def match_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously rejected raw records by matching them to dead letters on JSON equality."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.match_dead_letters(dataset.feed, dataset.dead_letters)
