"""Common table expressions shared by the queries' reference SQL.

Timestamps are converted to naive UTC, so results do not depend on the connection's time zone.
"""

NOW = "TIMESTAMP '2026-04-22 12:30:00'"
FIVE_TYPES = "('page_view', 'click', 'purchase', 'signup', 'error')"
PLATFORMS = "('web', 'mobile', 'api')"
NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
PROPERTY_NAMES = """url, referrer, duration_ms, element_id, page_url, product_id, amount, currency,
    method, error_code, message"""


def pct(part: str, total: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal place."""
    return f"((2000 * ({part}) + ({total})) // (2 * nullif({total}, 0)))::DOUBLE / 10"


def page(url: str) -> str:
    """Return SQL that strips the query string and fragment from a URL."""
    return f"regexp_extract({url}, '^[^?#]*')"


def month(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def is_strict_json_object(expr: str) -> str:
    """Return a SQL predicate that checks whether a string is a single JSON object.

    Rejects trailing commas, NaN and Infinity, which DuckDB would otherwise accept.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""coalesce(json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'), false)"""


def canonical_uuid(expr: str) -> str:
    """Return SQL that converts a UUID, with or without hyphens, to its canonical form."""
    return rf"""CASE WHEN regexp_full_match({expr},
            '[[:xdigit:]]{{32}}|[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}')
        THEN try_cast({expr} AS UUID)::VARCHAR END"""


EVENTS_CTE = """logged AS (
    SELECT * REPLACE (timezone('UTC', occurred_at) AS occurred_at) FROM web_events
)"""

EVENTS_WITH_OWNER_CTE = f"""{EVENTS_CTE},
owned AS (
    SELECT e.* EXCLUDE (user_id), u.user_id, u.country, u.platform
    FROM logged e JOIN app_sessions s USING (session_id) JOIN app_users u ON u.user_id = s.user_id
)"""

USER_RATES_CTE = f"""user_rates AS (
    SELECT user_id, country, platform, count(*) AS total_events,
        count(*) FILTER (event_type = 'error') AS error_count,
        {pct("error_count", "total_events")} AS error_rate_pct
    FROM owned GROUP BY user_id, country, platform
)"""

_TEXT_PROPERTIES = "url referrer element_id page_url product_id currency method error_code message".split()

_STORED_TEXT_COLUMNS = ",\n        ".join(
    f"max(text) FILTER (key = '{name}' AND kind = 'VARCHAR') AS {name}"
    for name in _TEXT_PROPERTIES
)

# ``flat``: the stored events, flattened to one column per property.
FLAT_EVENTS_CTE = f"""{EVENTS_CTE},
stored_members AS (
    SELECT event_id, occurred_at, m.key, m.type AS kind, m.value ->> '$' AS text
    FROM logged, json_each(CASE WHEN {is_strict_json_object("properties")} THEN properties END) m
    QUALIFY row_number() OVER (PARTITION BY event_id, occurred_at, m.key ORDER BY m.id DESC) = 1
),
flat AS (
    SELECT event_id, occurred_at, session_id, user_id, event_type,
        {_STORED_TEXT_COLUMNS},
        max(try_cast(text AS BIGINT)) FILTER (key = 'duration_ms' AND kind IN {NUMERIC_TYPES}
            AND try_cast(text AS DOUBLE) >= 0 AND try_cast(text AS DOUBLE) % 1 = 0) AS duration_ms,
        max(try_cast(text AS DOUBLE)) FILTER (key = 'amount' AND kind IN {NUMERIC_TYPES}
            AND try_cast(text AS DOUBLE) > 0 AND isfinite(try_cast(text AS DOUBLE))) AS amount
    FROM logged LEFT JOIN stored_members USING (event_id, occurred_at)
    GROUP BY event_id, occurred_at, session_id, user_id, event_type
)"""

FEED_CTE = """feed AS (
    SELECT feed_seq, raw_json, timezone('UTC', received_at) AS received_at, false AS repair
    FROM raw_events
)"""

_FEED_TEXT_COLUMNS = ",\n        ".join(
    f"max(value) FILTER (field = '{name}') AS {name}"
    for name in ("event_id", "session_id", "user_id", *_TEXT_PROPERTIES)
)

# Derives JSON ``members``, ``checked`` fields and validated ``records`` from a ``feed`` CTE.
# Where ``repair`` is set, the event type is trimmed and lowercased first.
VALIDATION_CTE = rf"""members AS (
    SELECT feed_seq, m.key, m.type AS kind, m.value ->> '$' AS text
    FROM feed, json_each(CASE WHEN {is_strict_json_object("raw_json")} THEN raw_json END) m
    QUALIFY row_number() OVER (PARTITION BY feed_seq, m.key ORDER BY m.id DESC) = 1
),
tagged AS (
    SELECT f.*, CASE WHEN repair THEN lower(trim(m.text, ' ')) ELSE m.text END AS tag,
        CASE WHEN tag IN {FIVE_TYPES} THEN tag END AS event_type,
        CASE WHEN NOT {is_strict_json_object("raw_json")} THEN '$:malformed'
            WHEN m.kind IS NULL THEN 'event_type:missing'
            WHEN event_type IS NULL THEN 'event_type:not_allowed' END AS tag_fault
    FROM feed f LEFT JOIN members m ON m.feed_seq = f.feed_seq AND m.key = 'event_type'
),
rules(only_for, field, form, presence, fallback) AS (VALUES
    (NULL, 'event_id', 'id', 'default', NULL),
    (NULL, 'session_id', 'id', 'required', NULL),
    (NULL, 'user_id', 'id', 'required', NULL),
    (NULL, 'occurred_at', 'time', 'default', NULL),
    ('page_view', 'url', 'text', 'required', NULL),
    ('page_view', 'referrer', 'text', 'optional', NULL),
    ('page_view', 'duration_ms', 'count', 'optional', NULL),
    ('click', 'element_id', 'text', 'required', NULL),
    ('click', 'page_url', 'text', 'required', NULL),
    ('purchase', 'product_id', 'text', 'required', NULL),
    ('purchase', 'amount', 'amount', 'required', NULL),
    ('purchase', 'currency', 'text', 'default', 'KRW'),
    ('signup', 'method', 'method', 'default', 'email'),
    ('error', 'error_code', 'text', 'required', NULL),
    ('error', 'page_url', 'text', 'required', NULL),
    ('error', 'message', 'text', 'optional', NULL)
),
readings AS (
    SELECT t.feed_seq, t.event_type, t.received_at, r.*, m.kind, m.text,
        CASE WHEN m.kind = 'BOOLEAN' THEN (m.text = 'true')::INT::VARCHAR
            WHEN regexp_full_match(m.text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN m.text
            END AS digits,
        try_cast(digits AS DOUBLE) AS number,
        regexp_extract(m.text, '^(\d{{4}}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)'
            || '(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?$',
            ['date', 'clock', 'second', 'fraction', 'sign', 'hours', 'minutes']) AS iso
    FROM tagged t
    JOIN rules r ON t.event_type = coalesce(r.only_for, t.event_type)
    LEFT JOIN members m ON m.feed_seq = t.feed_seq AND m.key = r.field
),
converted AS (
    SELECT *,
        CASE WHEN abs(number) > 1e15 THEN NULL
            WHEN digits IS NOT NULL THEN trunc(try_cast(digits AS DECIMAL(30, 14))
                * CASE WHEN abs(number) > 2e10 THEN 1000 ELSE 1000000 END)::BIGINT
            WHEN iso.date >= '0001' THEN epoch_us(try_cast(iso.date AS TIMESTAMP))
                + ('0' || iso.clock[1:2])::BIGINT * 3600000000
                + ('0' || iso.clock[4:5])::BIGINT * 60000000
                + ('0' || iso.second)::BIGINT * 1000000 + rpad(iso.fraction, 6, '0')::BIGINT
                - (iso.sign || '0' || iso.hours)::BIGINT * 3600000000
                - (iso.sign || '0' || iso.minutes)::BIGINT * 60000000 END AS micros,
        CASE form WHEN 'time' THEN kind = 'VARCHAR' OR kind IN {NUMERIC_TYPES}
            WHEN 'amount' THEN digits IS NOT NULL
            WHEN 'count' THEN coalesce(number = floor(number), false)
            ELSE kind = 'VARCHAR' END AS right_type,
        CASE WHEN NOT right_type THEN NULL
            WHEN form = 'text' THEN text
            WHEN form = 'id' THEN {canonical_uuid("text")}
            WHEN form = 'method' AND text IN ('email', 'google', 'kakao') THEN text
            WHEN form = 'amount' AND number > 0 AND isfinite(number) THEN digits
            WHEN form = 'count' AND number >= 0 THEN try_cast(digits AS BIGINT)::VARCHAR
            WHEN form = 'time' AND micros BETWEEN -62135596800000000 AND 253402300799999999
                THEN micros::VARCHAR END AS sent
    FROM readings
),
checked AS (
    SELECT feed_seq, event_type, field, kind IS NULL AS left_out,
        CASE WHEN kind IS NOT NULL THEN sent
            WHEN form = 'time' THEN epoch_us(received_at)::VARCHAR ELSE fallback END AS value,
        field || CASE WHEN kind IS NULL THEN CASE WHEN presence = 'required' THEN ':missing' END
            WHEN sent IS NOT NULL OR (kind = 'NULL' AND presence = 'optional') THEN NULL
            WHEN NOT right_type THEN ':wrong_type'
            WHEN form IN ('id', 'time') THEN ':bad_format'
            WHEN form = 'method' THEN ':not_allowed'
            ELSE ':out_of_range' END AS fault
    FROM converted
),
records AS (
    SELECT t.feed_seq, t.raw_json, t.received_at, t.event_type,
        {_FEED_TEXT_COLUMNS},
        make_timestamp((max(value) FILTER (field = 'occurred_at'))::BIGINT) AS occurred_at,
        (max(value) FILTER (field = 'duration_ms'))::BIGINT AS duration_ms,
        (max(value) FILTER (field = 'amount'))::DOUBLE AS amount,
        coalesce(t.tag_fault, string_agg(fault, '; ' ORDER BY fault)) AS reasons
    FROM tagged t LEFT JOIN checked USING (feed_seq)
    GROUP BY t.feed_seq, t.raw_json, t.received_at, t.event_type, t.tag_fault
)"""

RECORDS_CTE = f"{FEED_CTE},\n{VALIDATION_CTE}"

# ``loaded_users`` and ``loaded_sessions``: the dimension keys after loading all staged rows.
LOADED_DIMENSIONS_CTE = f"""good_users AS (
    SELECT * FROM new_users WHERE user_id IS NOT NULL AND platform IN {PLATFORMS}
),
loaded_users AS (
    SELECT user_id FROM app_users UNION SELECT user_id FROM good_users
),
good_sessions AS (
    SELECT * FROM new_sessions SEMI JOIN loaded_users USING (user_id) WHERE session_id IS NOT NULL
),
loaded_sessions AS (
    SELECT session_id, user_id FROM app_sessions
    UNION ALL
    SELECT session_id, arg_min(user_id, row_id)
    FROM good_sessions ANTI JOIN app_sessions USING (session_id) GROUP BY session_id
)"""


def build_routed_cte(on_stored_events: bool) -> str:
    """Build the ``routed`` CTE, which labels each row of ``records`` with its load outcome.

    If ``on_stored_events`` is set, records are also deduplicated against the events in ``flat``.
    """
    content = f"row(session_id, user_id, event_type, {PROPERTY_NAMES})"
    stored_events_sql = f"SELECT event_id, occurred_at, NULL, {content} FROM flat"
    return f"""known AS (
    SELECT *, {content} AS content
    FROM records SEMI JOIN app_sessions USING (session_id) SEMI JOIN app_users USING (user_id)
    WHERE reasons IS NULL
),
holders AS (
    FROM (SELECT event_id, occurred_at, feed_seq, content FROM known
        {"UNION ALL " + stored_events_sql if on_stored_events else ""})
    QUALIFY row_number() OVER (PARTITION BY event_id, occurred_at ORDER BY feed_seq NULLS FIRST) = 1
),
routed AS (
    SELECT r.*, CASE WHEN r.reasons IS NOT NULL THEN 'invalid'
        WHEN k.feed_seq IS NULL THEN 'orphan'
        WHEN r.event_id IS NULL OR h.feed_seq = r.feed_seq THEN 'stored'
        WHEN h.content IS NOT DISTINCT FROM k.content THEN 'repeat'
        ELSE 'conflict' END AS outcome
    FROM records r
    LEFT JOIN known k ON k.feed_seq = r.feed_seq
    LEFT JOIN holders h ON h.event_id = r.event_id AND h.occurred_at = r.occurred_at
)"""


def build_backfill_keys_cte(users_table: str, sessions_table: str) -> str:
    """Build the ``backfill_keys`` CTE, with one row per new event key in the valid backfill rows.

    ``contents`` is the number of distinct payloads for the key.
    """
    property_columns = ", ".join(
        f"properties.{name.strip()}" for name in PROPERTY_NAMES.split(",")
    )
    return f"""loadable AS (
    SELECT *, list_count([{property_columns.replace(",", "::VARCHAR,")}])::INT AS property_count
    FROM backfill_events SEMI JOIN {sessions_table} USING (session_id) SEMI JOIN {users_table} USING (user_id)
    WHERE event_id IS NOT NULL AND occurred_at IS NOT NULL AND event_type IN {FIVE_TYPES}
),
backfill_keys AS (
    SELECT event_id, timezone('UTC', l.occurred_at) AS occurred_at, count(*) AS copies,
        count(DISTINCT row(session_id, user_id, event_type, {property_columns})) AS contents,
        min(session_id) AS session_id, min(user_id) AS user_id, min(event_type) AS event_type,
        min(property_count) AS property_count
    FROM loadable l ANTI JOIN web_events USING (event_id, occurred_at)
    GROUP BY event_id, l.occurred_at
)"""


# ``reports``: the three chart datasets, computed from ``logged`` and ``user_rates``.
REPORTS_CTE = f"""reports AS (
    SELECT 'type' AS report, event_type AS item, 'all' AS period, count(*) AS total,
        {pct("count(*)", "sum(count(*)) OVER ()")} AS pct
    FROM logged GROUP BY event_type
    UNION ALL
    SELECT 'hour', event_type, strftime(occurred_at, '%Y-%m-%d %H'), count(*), NULL
    FROM logged GROUP BY 2, 3
    UNION ALL
    (SELECT 'user', user_id, 'all', total_events, error_rate_pct FROM user_rates
    ORDER BY error_rate_pct DESC, total_events DESC, user_id LIMIT 10)
)"""
