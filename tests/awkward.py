"""A small edge-case dataset full of ties, boundary values, nulls, duplicates and orphaned ids.

All data is synthetic, including the malformed JSON strings.
"""

import json
import random
from datetime import timedelta

from footfall.queries.setting import NOW, utc
from footfall.schema import EVENT_TYPES, PLATFORMS
from tests.rows import uid

TICK = timedelta.resolution

BOUNDARY_TIMES = [
    utc(2025, 12, 31, 23, 45),
    utc(2026, 1, 8),
    utc(2026, 2, 20, 6, 30),
    utc(2026, 3, 1),
    utc(2026, 3, 10),
    utc(2026, 4, 1),
    NOW - timedelta(days=90),
    NOW - timedelta(days=7),
    NOW - timedelta(days=1),
    NOW,
]
TIME_OFFSETS = [
    timedelta(minutes=m) + d * TICK
    for m in (0, 0, 1, 10, 30, 60)
    for d in (-1, 0, 0, 1)
]
URLS = [
    "/",
    "/?a=1",
    "/home",
    "/home#top",
    "/Home",
    "/pay",
    "/basket",
    "",
    "?q",
    "/é",
    "/😀",
]
ERROR_MESSAGES = [
    "Order 12 FAILED",
    " order\t7x  failed\nline 2",
    "",
    "\nonly later",
    "ÄB c٣",
    "a\r\nb",
]
EDGE_CASE_PROPERTIES = [
    "{}",
    "",
    "null",
    '["url"]',
    '{"url": "/home"',
    '{"url": "/home"} x',
    '{"url": "/home",}',
    '{"url": 5, "page_url": null, "error_code": 500, "amount": "9900", "duration_ms": "7"}',
    '{"url": "/a", "url": "/home", "URL": "/b", "duration_ms": 12.0, "amount": 99e2}',
    '{"url": "/home", "duration_ms": 12.5, "amount": 0, "product_id": "P1", "method": 1}',
    '{"url": "/pay", "duration_ms": -1, "nested": {"page_url": "/basket"}}',
    '{"url": "/pay", "duration_ms": 9223372036854775807, "page_url": "/basket"}',
]
EDGE_CASE_VALUES = [None, 5, 12.5, -1, True, "", "12", "NaN", "Email", [1], {"a": 1}]


def generate_edge_case_tables(seed=1):
    """Generate all eight tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    events = _random_stored_events(rng)
    payloads = _random_raw_json(rng, events)
    return {
        "app_users": [_random_user(rng, n) for n in range(14)],
        "app_sessions": [_random_session(rng, n) for n in range(24)],
        "web_events": [
            row | {"properties": _random_properties_json(rng, row["properties"])}
            for row in events
        ],
        "broken_events": _random_dead_letters(rng, payloads),
        "new_users": _random_dimension_updates(
            rng, [_random_user(rng, rng.randrange(10, 22)) for _ in range(40)]
        ),
        "new_sessions": _random_dimension_updates(
            rng, [_random_session(rng, rng.randrange(20, 32)) for _ in range(40)]
        ),
        "backfill_events": _random_backfill_rows(rng, events),
        "raw_events": [
            {
                "feed_seq": 3 * n - 50,
                "raw_json": payload,
                "received_at": _random_arrival_time(rng),
            }
            for n, payload in enumerate(payloads)
        ],
    }


def _random_timestamp(rng):
    return rng.choice(BOUNDARY_TIMES) + rng.choice(TIME_OFFSETS)


def _random_arrival_time(rng):
    return rng.choice(BOUNDARY_TIMES[-2:]) + rng.choice(TIME_OFFSETS)


def _random_user(rng, index):
    return {
        "user_id": uid(index),
        "created_at": _random_timestamp(rng) - timedelta(days=rng.choice([0, 60])),
        "country": rng.choice(["KR", "kr", "KR ", "", "*"]),
        "platform": rng.choice(PLATFORMS),
    }


def _random_session(rng, index):
    return {
        "session_id": uid(index),
        "user_id": uid(rng.randrange(16) if index else 0),
        "started_at": _random_timestamp(rng),
        "user_agent": rng.choice(
            [None, "", " blank", "App/1 (a; web)", "앱/2", "x" * 40_000]
        ),
    }


def _random_dimension_updates(rng, rows):
    """Assign unordered row ids and randomly inject nulls and invalid platforms."""
    row_ids = rng.sample(range(-20, 500), len(rows))
    for row, row_id in zip(rows, row_ids):
        if "platform" in row and rng.random() < 0.2:
            row["platform"] = rng.choice(["Web", "tablet", ""])
        row.update({name: None for name in row if rng.random() < 0.15}, row_id=row_id)
    return rows


def _random_event(rng, index):
    event_type = rng.choices([*EVENT_TYPES, "scroll"], [6, 4, 2, 1, 6, 0.5])[0]
    properties = {
        "page_view": {
            "url": rng.choice(URLS),
            "referrer": rng.choice([*URLS, None, "https://far.example/?q"]),
            "duration_ms": rng.choice([None, 0, 1, 2, 700, 701, 2**40]),
        },
        "click": {"element_id": rng.choice("aAbcd"), "page_url": rng.choice(URLS[:4])},
        "purchase": {
            "product_id": rng.choice(["P1", "p1", ""]),
            "amount": rng.choice([9900.0, 0.5, 120.25]),
            "currency": rng.choice(["KRW", "krw", None]),
        },
        "signup": {"method": rng.choice(["email", "kakao", None])},
        "error": {
            "error_code": rng.choice(["500", "404", ""]),
            "page_url": rng.choice([*URLS[:4], "/pay", "/never-viewed"]),
            "message": rng.choice([*ERROR_MESSAGES, None]),
        },
    }.get(event_type, {"url": "/home"})
    return {
        "event_id": uid(index),
        "session_id": uid(0 if rng.random() < 1 / 3 else rng.randrange(26)),
        "user_id": uid(rng.randrange(15)),
        "event_type": event_type,
        "occurred_at": _random_timestamp(rng),
        "properties": {
            name: value for name, value in properties.items() if value is not None
        },
    }


def _random_stored_events(rng):
    rows = (_random_event(rng, rng.randrange(900)) for _ in range(1500))
    return list({(row["event_id"], row["occurred_at"]): row for row in rows}.values())


def _random_properties_json(rng, properties):
    return (
        rng.choice(EDGE_CASE_PROPERTIES)
        if rng.random() < 0.15
        else json.dumps(properties)
    )


def _random_new_or_duplicate_event(rng, existing_events, index):
    """Return a new event, an exact duplicate, or an existing key with different content."""
    new_event = _random_event(rng, index)
    existing_event = rng.choice(existing_events)
    conflicting_event = new_event | {
        "event_id": existing_event["event_id"],
        "occurred_at": existing_event["occurred_at"],
    }
    return dict(
        rng.choices([new_event, existing_event, conflicting_event], [6, 2, 1])[0]
    )


def _random_backfill_rows(rng, events):
    pool, rows = events[:12], []
    for index in range(1000, 1300):
        pool.append(_random_new_or_duplicate_event(rng, pool, index))
        row = pool[-1] | {"batch_id": rng.randrange(-5, 150)}
        if rng.random() < 0.1:
            row[rng.choice(list(pool[-1]))] = None
        elif rng.random() < 0.05:
            row["occurred_at"] = rng.choice(
                [utc(1969, 12, 31), utc(2026, 6, 1), utc(2036, 2, 7)]
            )
        rows.append(row)
    base_event = _random_event(rng, 1300) | {
        "session_id": uid(0),
        "user_id": uid(0),
        "event_type": "click",
    }
    return [
        *rows,
        *(base_event | {"properties": p, "batch_id": 200} for p in (None, {})),
    ]


def _random_raw_json(rng, events):
    pool = events[:60]
    payloads = [None, "", "{}", " {} ", "null"]
    for index in range(2000, 2500):
        pool.append(_random_new_or_duplicate_event(rng, pool, index))
        fields = pool[-1] | pool[-1]["properties"]
        occurred_at = fields["occurred_at"]
        fields["occurred_at"] = rng.choice(
            [occurred_at.isoformat(), str(occurred_at)[:-6], occurred_at.timestamp()]
        )
        if rng.random() < 0.1:
            fields["event_id"] = fields["event_id"].replace("-", "").upper()
        if rng.random() < 0.2:
            del fields[rng.choice(list(fields))]
        if rng.random() < 0.2:
            fields.update(
                {
                    name: rng.choice(EDGE_CASE_VALUES)
                    for name in rng.sample(list(fields), 2)
                }
            )
        if rng.random() < 0.1:
            fields["event_type"] = f" {pool[-1]['event_type'].upper()}"
        payload = json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        payloads += rng.choices(
            [[payload], [payload, payload], [payload[:-1]], [payload + payload]],
            [30, 2, 1, 1],
        )[0]
    return payloads


def _random_dead_letters(rng, payloads):
    messages = [
        "turned down\nurl: is missing [absent]\nurl: twice [absent]\namount: a [b] too low [bound]",
        "amount: [bound]",
        "amount:[bound]\nAmount: x [bound]\nurl: x [kind] \nurl: x [kind]\r",
        "url: carriage\rreturn [kind]",
        "",
    ]
    return [
        {
            "id": 7 * n - 20,
            "raw_json": rng.choice(payloads[1:200]),
            "error_message": rng.choice(messages),
            "received_at": _random_timestamp(rng),
        }
        for n in range(150)
    ]
