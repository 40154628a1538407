"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall import schema

NOON = datetime(2026, 4, 20, 12, tzinfo=timezone.utc)

SCHEMAS = {
    "app_users": schema.USERS,
    "app_sessions": schema.SESSIONS,
    "web_events": schema.PACKED_EVENTS,
    "broken_events": schema.DEAD_LETTERS,
    "new_users": schema.NEW_USERS,
    "new_sessions": schema.NEW_SESSIONS,
    "backfill_events": schema.BACKFILL,
    "raw_events": schema.FEED,
}


def uid(number):
    return f"abcdef00-0000-4000-8000-{number:012x}"


def noon_plus(**offset):
    return NOON + timedelta(**offset)


def user(number, **values):
    return {
        "user_id": uid(number),
        "created_at": NOON,
        "country": "KR",
        "platform": "web",
    } | values


def make_session(number, owner=1, **values):
    return {
        "session_id": uid(number),
        "user_id": uid(owner),
        "started_at": NOON,
    } | values


def make_event(number, kind="page_view", time=NOON, session=1, user=1, **properties):
    return {
        "event_id": uid(number),
        "session_id": uid(session),
        "user_id": uid(user),
        "event_type": kind,
        "occurred_at": time,
        "properties": properties,
    }


def record(kind="signup", leave_out=(), **fields):
    """Return a raw event as a JSON string, defaulting to user 1 and session 1."""
    payload = {"event_type": kind, "session_id": uid(1), "user_id": uid(1)} | fields
    return json.dumps(
        {key: value for key, value in payload.items() if key not in leave_out}
    )


def make_feed_rows(texts, first=1, time=NOON):
    return [
        {"feed_seq": n, "raw_json": t, "received_at": time}
        for n, t in enumerate(texts, first)
    ]


def create_arrow_table(rows, table_schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def create_df(spark, rows, table_schema=schema.EVENTS):
    return spark.createDataFrame(create_arrow_table(rows, table_schema), table_schema)


def seed_user_and_session(store):
    """Seed the store with user 1 and session 1, and return it."""
    users_df = create_df(store.spark, [user(1)], schema.USERS)
    return store.import_tables(
        users_df, create_df(store.spark, [make_session(1)], schema.SESSIONS)
    )


def write_dataset(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), table_schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def to_multiset(rows, *columns):
    """Convert a DataFrame or list of dicts to a multiset of tuples (all columns by default)."""
    rows = (
        rows if isinstance(rows, list) else collect_dicts(rows.select(*columns or "*"))
    )
    return Counter(
        tuple(_normalize_value(row[name]) for name in columns or row) for row in rows
    )


def to_sorted_tuples(rows, *columns):
    """Return the selected columns (all by default) as a sorted list of tuples."""
    return sorted(
        to_multiset(rows, *columns).elements(),
        key=lambda row: [(v is None, v) for v in row],
    )


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc)
    if isinstance(value, dict):
        return tuple(
            sorted((key, item) for key, item in value.items() if item is not None)
        )
    return value
