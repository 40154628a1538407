"""The data model: allowed values, column defaults and the schemas of all tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Expected share of traffic for each event type, in percent.
EVENT_WEIGHTS = {"page_view": 60, "click": 25, "purchase": 5, "signup": 5, "error": 5}
EVENT_TYPES = tuple(EVENT_WEIGHTS)

# Allowed values, and defaults for missing fields.
PLATFORMS = ("web", "mobile", "api")
SIGNUP_METHODS = ("email", "google", "kakao")
DEFAULT_COUNTRY = "KR"
DEFAULT_CURRENCY = "KRW"
DEFAULT_SIGNUP_METHOD = "email"

# Composite key: rows with the same event ID but different timestamps are distinct events.
EVENT_KEY = ["event_id", "occurred_at"]

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by those in ``field_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


PROPERTIES = columns(
    url=TEXT,
    referrer=TEXT,
    duration_ms=LONG,
    element_id=TEXT,
    page_url=TEXT,
    product_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    method=TEXT,
    error_code=TEXT,
    message=TEXT,
)
ENVELOPE = columns(
    event_id=TEXT, session_id=TEXT, user_id=TEXT, event_type=TEXT, occurred_at=TIME
)

USERS = columns(user_id=TEXT, created_at=TIME, country=TEXT, platform=TEXT)
SESSIONS = columns(session_id=TEXT, user_id=TEXT, started_at=TIME, user_agent=TEXT)
EVENTS = columns(ENVELOPE, properties=PROPERTIES)
DEAD_LETTERS = columns(id=LONG, raw_json=TEXT, error_message=TEXT, received_at=TIME)

# Event schema used by databases and exports, with properties serialized as a JSON string.
PACKED_EVENTS = columns(ENVELOPE, properties=TEXT)

# Staging tables awaiting ingestion.
NEW_USERS = columns(columns(row_id=LONG), USERS)
NEW_SESSIONS = columns(columns(row_id=LONG), SESSIONS)
BACKFILL = columns(EVENTS, batch_id=LONG)
FEED = columns(feed_seq=LONG, raw_json=TEXT, received_at=TIME)
FEED_FILES = columns(file_id=LONG, received_at=TIME, content=TEXT)
