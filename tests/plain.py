"""Row-by-row reference implementation in pure Python, used to verify the Spark jobs."""

import json
import math
import re
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
UUID_PATTERN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
)
ISO_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)"
    r"(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):?([0-5]\d))?)?",
    re.ASCII,
)
FIELDS_BY_EVENT_TYPE = {
    "page_view": ["url", "referrer", "duration_ms"],
    "click": ["element_id", "page_url"],
    "purchase": ["product_id", "amount", "currency"],
    "signup": ["method"],
    "error": ["error_code", "page_url", "message"],
}
ENVELOPE_FIELDS = ["event_id", "session_id", "user_id", "occurred_at"]
INVALID_JSON = object()


class FieldValidationError(Exception):
    pass


def load_json(text):
    """Parse strict JSON with numbers as Decimals, returning ``INVALID_JSON`` on failure."""
    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def json_identity(value):
    """Return a hashable comparison key for a JSON value, where 1 equals 1.0 but not true."""
    if isinstance(value, dict):
        return frozenset((key, json_identity(item)) for key, item in value.items())
    if isinstance(value, list):
        return ("array", *map(json_identity, value))
    return type(value).__name__, value


def validate(raw_json, received_at):
    """Validate a raw record and return (event type, valid non-null values, rejection reasons)."""
    payload = load_json(raw_json)
    if not isinstance(payload, dict):
        return None, {}, "$:malformed"
    if "event_type" not in payload:
        return None, {}, "event_type:missing"
    if payload["event_type"] not in list(FIELDS_BY_EVENT_TYPE):
        return None, {}, "event_type:not_allowed"
    defaults = {
        "event_id": None,
        "occurred_at": received_at,
        "currency": "KRW",
        "method": "email",
    }
    values, errors = {}, []
    for name in ENVELOPE_FIELDS + FIELDS_BY_EVENT_TYPE[payload["event_type"]]:
        if name in ("referrer", "duration_ms", "message") and payload.get(name) is None:
            continue
        try:
            if name not in payload and name not in defaults:
                raise FieldValidationError("missing")
            values[name] = (
                _validate_field(name, payload[name])
                if name in payload
                else defaults[name]
            )
        except FieldValidationError as error:
            errors.append(f"{name}:{error}")
    values = {name: value for name, value in values.items() if value is not None}
    return payload["event_type"], values, "; ".join(sorted(errors)) or None


def parse_stored_properties(text):
    """Parse event properties from stored JSON, skipping missing or invalid fields."""
    payload, properties = load_json(text), {}
    for name in {name for names in FIELDS_BY_EVENT_TYPE.values() for name in names}:
        value = payload.get(name) if isinstance(payload, dict) else None
        if isinstance(value, Decimal if name in ("amount", "duration_ms") else str):
            try:
                properties[name] = _validate_field(name, value)
            except FieldValidationError:
                pass
    return properties


def page(address):
    return re.split(r"[?#]", address)[0]


def expected_inserted_events(feed, stored_events, users, sessions):
    """Return the events that loading a feed should insert, as (event type, values) pairs."""
    seen_keys = {(row["event_id"], row["occurred_at"]) for row in stored_events}
    inserted = []
    for row in sorted(feed, key=lambda row: row["feed_seq"]):
        event_type, values, reasons = validate(row["raw_json"], row["received_at"])
        if (
            reasons
            or values["user_id"] not in users
            or values["session_id"] not in sessions
        ):
            continue
        key = values.get("event_id", object()), values["occurred_at"]
        if key not in seen_keys:
            seen_keys.add(key)
            inserted.append((event_type, values))
    return inserted


def expected_batch_violations(rows, stored_events, users, sessions, start, end):
    """Return each batch's constraint violations when batches are applied sequentially."""
    existing_keys = {(row["event_id"], row["occurred_at"]) for row in stored_events}
    batches, violations = defaultdict(list), {}
    for row in rows:
        batches[row["batch_id"]].append(row)
    for batch_id, batch in sorted(batches.items()):
        batch_keys = ((row["event_id"], row["occurred_at"]) for row in batch)
        key_counts = Counter(key for key in batch_keys if None not in key)
        checks = {
            "key": [
                count > 1 or key in existing_keys for key, count in key_counts.items()
            ],
            "month": [
                not start <= (row["occurred_at"] or start) < end for row in batch
            ],
            "null": [
                row[name] is None
                for row in batch
                for name in [*ENVELOPE_FIELDS, "event_type"]
            ],
            "orphan": [row["user_id"] not in {None, *users} for row in batch]
            + [row["session_id"] not in {None, *sessions} for row in batch],
            "type": [
                row["event_type"] not in {None, *FIELDS_BY_EVENT_TYPE} for row in batch
            ],
        }
        violations[batch_id] = (
            ",".join(name for name in checks if any(checks[name])) or None
        )
        if violations[batch_id] is None:
            existing_keys.update(key_counts)
    return violations


def _validate_field(name, value):
    if name == "occurred_at":
        return _parse_timestamp(value)
    if name in ("duration_ms", "amount"):
        return _parse_quantity(name, value)
    if not isinstance(value, str):
        raise FieldValidationError("wrong_type")
    if name in ENVELOPE_FIELDS:
        if not UUID_PATTERN.fullmatch(value):
            raise FieldValidationError("bad_format")
        return str(uuid.UUID(value))
    if name == "method" and value not in ("email", "google", "kakao"):
        raise FieldValidationError("not_allowed")
    return value


def _parse_quantity(name, value):
    is_numeric_string = isinstance(value, str) and NUMBER_PATTERN.fullmatch(value)
    if not (is_numeric_string or isinstance(value, bool | Decimal)):
        raise FieldValidationError("wrong_type")
    number = Decimal(value)
    if name == "amount":
        if not 0 < float(number) < math.inf:
            raise FieldValidationError("out_of_range")
        return float(number)
    if number != number.to_integral_value():
        raise FieldValidationError("wrong_type")
    if not 0 <= number < 2**63:
        raise FieldValidationError("out_of_range")
    return int(number)


def _parse_timestamp(value):
    if not isinstance(value, str | Decimal):
        raise FieldValidationError("wrong_type")
    try:
        if isinstance(value, Decimal) or NUMBER_PATTERN.fullmatch(value):
            number = Decimal(value)
            if number and number.adjusted() > 30:
                raise OverflowError
            epoch_time = Fraction(number) if number and number.adjusted() > -30 else 0
            micros_per_unit = 1000 if abs(epoch_time) > 2e10 else 10**6
            return EPOCH + timedelta(microseconds=int(epoch_time * micros_per_unit))
        if not (match := ISO_TIMESTAMP_PATTERN.fullmatch(value)):
            raise ValueError
        *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
        offset = timedelta(hours=int(hours), minutes=int(minutes)) * (
            -1 if sign == "-" else 1
        )
        local_time = datetime(
            *map(int, datetime_parts), int(fraction.ljust(6, "0")[:6]), timezone(offset)
        )
        return local_time.astimezone(timezone.utc)
    except (ValueError, OverflowError):
        raise FieldValidationError("bad_format") from None
