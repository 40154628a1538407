"""Tests for record validation and parsing. Malformed and adversarial payloads are synthetic."""

import json
import random
from collections import defaultdict

import pytest

from footfall import schema
from footfall.operators import feed_quality, validation
from footfall.operators.events import (
    count_property_matches,
    serialize_properties,
    unpack,
)
from footfall.queries import records
from footfall.queries.setting import utc
from tests import plain
from tests.rows import (
    NOON,
    to_multiset,
    make_feed_rows,
    collect_dicts,
    make_event,
    create_df,
    to_sorted_tuples,
    read_rows,
    record,
    uid,
)

MISSING_ID_REASONS = "session_id:missing; user_id:missing"

# JSON-encoded boundary values for the validation rules.
NUMBERS = """0 -0 -0.0 1 -1 12.0 12.5 1e2 1E+2 15e-1 150e-1
    0e999999999 1e-999999999 1e999999999 1e308
    1e309 1e-320 1e-400 9223372036854775807 9223372036854775808 9223372036854775807.0
    9.223372036854775807e18 92233720368547758075e-1 1.00000000000000000001 0.00000001
    1.0000000000000000000000000000000000000001 100000000000000000000000000000000000000000
    20000000000 20000000000.0000001 -20000000001 2e10 1776858754.1234567 -1.9999999 1.776858754e9
    253402300799999 253402300799999.9999 253402300800000 -62135596800000 -62135596800001""".split()
TEXTS = """2026-04-22 2026-04-22Z 2026-04-22T 2026-04-22T08 2026-04-22T08:00 2026-04-22t08:00 2024
    2026-04-22T08:00Z 2026-04-22T08:00z 2026-04-22T08:00-03:30 2026-04-22T08:00-0030 12:30:00
    2026-04-22T08:00:00+09 2026-04-22T08:00:00+23:59 2026-04-22T08:00:00+24:00 2026-4-2
    2026-04-22T08:00:00+09:60 2026-04-22T24:00:00Z 2026-04-22T23:59:60Z 2026-04-22T08:60:00Z
    2026-04-22T08:00:00.Z 2026-04-22T08:00.5 2026-04-22T08:00:00.9999999999999999999999Z
    2026-02-29T00:00:00Z 2024-02-29 2026-13-01T00:00:00Z 2026-00-10 0000-12-31T23:00-05:00
    0001-01-01 0001-01-01T00:00+00:01 9999-12-31T23:59:59.9999999 9999-12-31T23:59-00:01
    1582-10-10 1969-12-31T23:59:59.5Z ２０２６-04-22 now epoch NaN Infinity 1d 0x10 +1 01 1. .5 12,400
    true ١٢ email Email kakao""".split()
TEXTS += [
    "",
    " 1",
    "1\n",
    "2026-04-22 08:00",
    "2026-04-22\n",
    " 2026-04-22",
    'a"1e5\\',
    "한글😀",
]
TEXTS += [
    uid(7),
    uid(7).upper(),
    uid(7).replace("-", ""),
    uid(7) + "\n",
    f"{{{uid(7)}}}",
    "1" * 32,
]
VALUES = [
    *NUMBERS,
    *map(json.dumps, NUMBERS + TEXTS),
    *("null", "true", "false", "[]", "[1e3]", '{"a": 1, "a": 2}', "1" * 32),
]


def run_validation(spark, payloads):
    rows = collect_dicts(
        validation.validate(create_df(spark, make_feed_rows(payloads), schema.FEED))
    )
    results = []
    for row in sorted(rows, key=lambda row: row["feed_seq"]):
        values = {name: row[name] for name in plain.ENVELOPE_FIELDS} | row["properties"]
        non_null_values = {
            name: value for name, value in values.items() if value is not None
        }
        results.append((row["event_type"], non_null_values, row["reasons"]))
    return results


def assert_matches_reference_validator(spark, payloads):
    results = run_validation(spark, payloads)
    expected = [plain.validate(payload, NOON) for payload in payloads]
    assert [
        row for row in zip(payloads, results, expected, strict=True) if row[1] != row[2]
    ] == []
    return results


def test_valid_records_are_cast_and_filled_with_defaults(spark):
    cases = {
        record("page_view", url="https://example.com"): {"url": "https://example.com"},
        record("page_view", url="", referrer=None): {"url": ""},
        record("page_view", url="/", duration_ms="12"): {"url": "/", "duration_ms": 12},
        record("purchase", product_id="P1", amount=9900): {
            "product_id": "P1",
            "amount": 9900.0,
            "currency": "KRW",
        },
        record("error", error_code="500", page_url="/"): {
            "error_code": "500",
            "page_url": "/",
        },
        record("click", element_id="a", page_url="/", amount=-1): {
            "element_id": "a",
            "page_url": "/",
        },
        record(occurred_at="2024-01-02T03:04:05+09:00", event_id=uid(9).upper()): {
            "method": "email",
            "occurred_at": utc(2024, 1, 1, 18, 4, 5),
            "event_id": uid(9),
        },
        record(occurred_at=1_700_000_000_000, method="kakao"): {
            "method": "kakao",
            "occurred_at": utc(2023, 11, 14, 22, 13, 20),
        },
    }
    envelope = {"session_id": uid(1), "user_id": uid(1), "occurred_at": NOON}
    assert run_validation(spark, cases) == [
        (json.loads(payload)["event_type"], envelope | values, None)
        for payload, values in cases.items()
    ]


def test_invalid_records_report_all_validation_errors(spark):
    cases = {
        record("purchase", product_id="P1", amount=0): "amount:out_of_range",
        record("purchase", product_id="P1", amount=-100): "amount:out_of_range",
        record(
            "purchase", product_id="P1", amount=1, currency=None
        ): "currency:wrong_type",
        record("unknown"): "event_type:not_allowed",
        record(None): "event_type:not_allowed",
        record("click"): "element_id:missing; page_url:missing",
        record("error", error_code=500, page_url="/"): "error_code:wrong_type",
        record("page_view", url="/", duration_ms=12.5): "duration_ms:wrong_type",
        record(
            method="sms", session_id="not-a-uuid"
        ): "method:not_allowed; session_id:bad_format",
        '{"event_type": "purchase"}': f"amount:missing; product_id:missing; {MISSING_ID_REASONS}",
        '{"event_type": "click", "event_type": "signup"}': MISSING_ID_REASONS,
        '{"\\u0065vent_type": "\\u0073ignup"}': MISSING_ID_REASONS,
        "\n {}\t": "event_type:missing",
    }
    assert [reasons for *_, reasons in run_validation(spark, cases)] == list(
        cases.values()
    )


def test_payload_is_malformed_unless_single_strict_json_object(spark):
    valid = record()
    payloads = [
        None,
        "",
        " ",
        "null",
        "1",
        f"[{valid}]",
        json.dumps(valid),
        valid[:-1],
        valid + valid,
    ]
    payloads += [
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid},1]",
        f"{valid}]",
        f"\ufeff{valid}",
        f"\f{valid}",
    ]
    payloads += [
        valid[:-1] + suffix
        for suffix in (",}", ',"a":NaN}', ',"a":01}', ',"a":"\t"}', "/**/}")
    ]
    payloads.append(valid.replace('"', "'"))
    assert run_validation(spark, payloads) == [(None, {}, "$:malformed")] * len(
        payloads
    )


def test_boundary_values_match_reference_for_every_field(spark):
    base_properties = {
        "url": "/",
        "element_id": "a",
        "page_url": "/",
        "product_id": "p",
        "error_code": "e",
    }
    payloads = [
        record(event_type, leave_out=[field], amount=1, **base_properties)[:-1] + suffix
        for event_type, fields in plain.FIELDS_BY_EVENT_TYPE.items()
        for field in fields
        + ["event_type", *plain.ENVELOPE_FIELDS] * (event_type == "signup")
        for suffix in ["}", *(f', "{field}": {value}}}' for value in VALUES)]
    ]
    results = assert_matches_reference_validator(spark, [*payloads, None])
    seen_errors = {
        error for *_, reasons in results if reasons for error in reasons.split("; ")
    }
    assert sorted(seen_errors) == validation.list_possible_errors()


def test_fuzzed_records_match_reference(spark, sample_dir):
    rng, payloads = random.Random(5), []
    for row in read_rows(sample_dir, "raw_events"):
        payload = row["raw_json"] or "{}"
        start = rng.randrange(len(payload))
        replacement = rng.choice(["", *'0159-+.eE:,"{}[] TZ\\', "null"])
        payloads += [
            payload,
            payload[:start] + replacement + payload[start + rng.randrange(3) :],
        ]
    assert_matches_reference_validator(spark, payloads)


def test_large_payloads_are_validated_without_truncation(spark):
    message = 'line "1" \\ 2e5\n' * 50_000
    large_payload = record("error", error_code="e", page_url="/", message=message)
    payloads = [
        large_payload,
        large_payload[:-1] + ', "occurred_at": 1.7e9}',
        large_payload + "!",
    ]
    results = assert_matches_reference_validator(spark, payloads)
    assert [values.get("message") for _, values, _ in results] == [
        message,
        message,
        None,
    ]


DEEPLY_NESTED_JSON = "[" * 1100 + '{"a": "]"}' + "]" * 1100
EXTREME_JSON_MEMBERS = [
    '"a": 1, "\\ud83d": 2',
    '"url": {"a": 1, "\\udc00": 2}, "\\\\ud83d": 1',
    f'"x": {DEEPLY_NESTED_JSON}, "y": {{"z": []}}, "duration_ms": 1e2',
    f'"referrer": {DEEPLY_NESTED_JSON}',
    *(
        f'"x": {DEEPLY_NESTED_JSON.replace(*mutation, 1)}'
        for mutation in [("]]", "]"), ("]]", "]}"), (":", ",")]
    ),
    f'"x": {DEEPLY_NESTED_JSON}}}, {{"y": 1',
    f'"x": {DEEPLY_NESTED_JSON}, "open',
    f'"x": {"7" * 1100}',
    f'"x": 0{"7" * 1100}',
    *(f'"duration_ms": 12.{"0" * 1100}{last_digit}' for last_digit in "01"),
    f'"referrer": "{"7" * 1100 + DEEPLY_NESTED_JSON[:1100]}"',
    *(f'"{"k" * 60_000}{suffix}" : 1' for suffix in ("", "\\q")),
]


def test_extreme_json_is_parsed_without_failure_or_corruption(spark):
    page_view_prefix = record("page_view", url="/")[:-1] + ","
    payloads = [
        f"{prefix}{members}}}"
        for members in EXTREME_JSON_MEMBERS
        for prefix in ("{", page_view_prefix)
    ]
    results = assert_matches_reference_validator(spark, payloads)
    assert sum(reasons is None for *_, reasons in results) == 6

    rows = [
        make_event(n) | {"properties": payload} for n, payload in enumerate(payloads)
    ]
    expected = [
        row | {"properties": plain.parse_stored_properties(row["properties"])}
        for row in rows
    ]
    assert to_multiset(
        unpack(create_df(spark, rows, schema.PACKED_EVENTS))
    ) == to_multiset(expected)
    assert feed_quality.detect_schema_drift(
        create_df(spark, make_feed_rows(payloads), schema.FEED)
    ).collect()


def test_stored_properties_are_parsed_without_type_coercion(spark):
    fields = ("url", "duration_ms", "amount")
    payloads = [f'{{"{field}": {value}}}' for field in fields for value in VALUES]
    rows = [
        make_event(n) | {"properties": payload} for n, payload in enumerate(payloads)
    ]
    unpacked_df = unpack(create_df(spark, rows, schema.PACKED_EVENTS))
    expected = [
        row | {"properties": plain.parse_stored_properties(row["properties"])}
        for row in rows
    ]
    assert to_multiset(unpacked_df) == to_multiset(expected)
    assert to_multiset(unpack(serialize_properties(unpacked_df))) == to_multiset(
        expected
    )


def test_serialized_properties_contain_validated_values(spark, data_dir):
    expected = {}
    for row in read_rows(data_dir, "raw_events"):
        event_type, values, reasons = plain.validate(
            row["raw_json"], row["received_at"]
        )
        properties = {
            name: value
            for name, value in values.items()
            if name not in plain.ENVELOPE_FIELDS
        }
        if not reasons:
            expected[row["feed_seq"]] = (
                event_type,
                properties,
                ",".join(sorted(properties)),
            )
    assert expected == {
        row.feed_seq: (row.event_type, json.loads(row.properties), row.property_keys)
        for row in records.event_properties(spark, data_dir).collect()
    }


def test_property_filters_compare_by_type_and_value(spark):
    events_df = create_df(
        spark,
        [
            make_event(1, duration_ms=100, url="100"),
            make_event(2, amount=0.1),
            make_event(3),
        ],
    )
    expected = {
        "{}": 3,
        '{"duration_ms": 1e2, "url": "100"}': 1,
        '{"amount": 0.10}': 1,
        '{"duration_ms": 100.5}': 0,
        '{"duration_ms": "100"}': 0,
        '{"duration_ms": 1e30}': 0,
        '{"url": 100}': 0,
        '{"referrer": null}': 0,
        '{"URL": "100"}': 0,
    }
    counts_df = count_property_matches(events_df, list(expected))
    assert to_sorted_tuples(counts_df, "filter_no", "matches") == list(
        enumerate(expected.values(), 1)
    )
    with pytest.raises(ValueError):
        count_property_matches(events_df, ["[]"])


def expected_dead_letter_matches(feed_rows, dead_letters):
    dead_letters_by_payload = defaultdict(list)
    for dead_letter in dead_letters:
        if (
            value := plain.load_json(dead_letter["raw_json"])
        ) is not plain.INVALID_JSON:
            dead_letters_by_payload[plain.json_identity(value)].append(dead_letter)
    return sorted(
        (
            row["feed_seq"],
            len(matches),
            min(dead_letter["id"] for dead_letter in matches),
            max(dead_letter["received_at"] for dead_letter in matches),
        )
        for row in feed_rows
        if (
            matches := dead_letters_by_payload.get(
                plain.json_identity(plain.load_json(row["raw_json"]))
            )
        )
    )


def test_dead_letters_match_by_json_value(spark):
    literals = [
        *VALUES,
        "100",
        "1e41",
        "10e40",
        "1e37",
        "1" + "0" * 37,
        "1e-38",
        "1e-8",
        "-1e41",
    ]
    payloads = [None, "", "{", "1 2", *literals, "0." + "0" * 37 + "1", '[1.0,"1e42"]']
    payloads += [
        f'{{"b": [{value}, null], "a": {{"y": 1, "x": 2}}}}' for value in literals
    ]
    payloads += [
        f'{{"a":0,"\\u0061":{{"x":2.0,"y":1}},\n"b":[{value},null]}}'
        for value in literals
    ]
    surrogate_cases = [
        "\\ud83d",
        "\\uD83D",
        "\\ud83e",
        "?",
        "\\ufffd",
        "\ufffd",
        "\ufffdd83d",
        "\\\\ud83d",
    ]
    payloads += [f'{{"a": "{text}", "{text}": 1}}' for text in surrogate_cases]
    payloads += ["[" + "[0]," * 600 + f"[{last_value}]]" for last_value in (1, 2)]
    feed_rows = make_feed_rows(payloads)
    dead_letters = [
        row | {"id": row["feed_seq"], "error_message": ""} for row in feed_rows
    ]
    matched_df = feed_quality.match_dead_letters(
        create_df(spark, feed_rows, schema.FEED),
        create_df(spark, dead_letters, schema.DEAD_LETTERS),
    )
    assert to_sorted_tuples(matched_df) == expected_dead_letter_matches(
        feed_rows, dead_letters
    )


def test_large_and_deeply_nested_dead_letters_match_by_json_value(spark):
    def make_nested_json(depth, inner, wrapper=('{"a":1,"b":', "}")):
        return wrapper[0] * depth + inner + wrapper[1] * depth

    def make_large_array(item):
        return "[" + ",".join([item] * 600) + "]"

    reordered_wrapper = ('{ "\\u0062": ', ', "a": 1.0}')
    nines = "9" * 1200
    zeros = "0" * 1200
    # Synthetic payloads: equal as JSON values within a group, distinct across groups.
    groups = [
        [make_large_array('{"a":1,"b":"]"}'), make_large_array('{"b": "]", "a": 1e0}')],
        [make_large_array('{"a":2,"b":"]"}')],
        [
            '{"a":1}',
            f'{{"a":1.{zeros}}}',
            f'{{"a":{make_nested_json(1200, "0")},"a":1}}',
        ],
        [
            make_nested_json(500, make_large_array("[1]")),
            make_nested_json(500, make_large_array("[ 1.0 ]"), reordered_wrapper),
        ],
        [
            make_nested_json(499, make_large_array("[1]")),
            make_nested_json(499, make_large_array("[ 1.0 ]"), reordered_wrapper),
        ],
        [f"{nines}1", f"{nines}.1e1"],
        [f"{nines}2"],
        [f"1e{nines}", f"0.1e1{zeros}", f"0.01E+1{zeros[1:]}1"],
        [f"1e-{nines}", f"10e-1{zeros}"],
        [f"1e1{zeros}", f"10e{nines}"],
        [f"1e{nines[:18]}", f"0.1e1{zeros[:18]}"],
    ]
    for depth in (498, 499, 500, 501, 1000, 2600):
        for inner, equivalent in (
            ("[1e50]", "[10e49]"),
            ("[]", "[ ]"),
            ('"\\ud83d"', '"\\uD83D"'),
        ):
            groups.append(
                [
                    make_nested_json(depth, inner),
                    make_nested_json(depth, equivalent, reordered_wrapper),
                ]
            )
    for length in (24_998, 24_999, 60_000):
        for suffix in "xy":
            groups.append(
                [
                    f'{{"{key_char * length}{suffix}" : 1}}'
                    for key_char in ("k", "\\u006b")
                ]
            )
    payloads = [payload for group in groups for payload in group]
    feed_rows = make_feed_rows(
        [*payloads, make_nested_json(1200, "[1,]"), make_large_array("{}") + "1"]
    )
    dead_letters = [
        row | {"id": row["feed_seq"], "error_message": ""} for row in feed_rows
    ]
    matched_df = feed_quality.match_dead_letters(
        create_df(spark, feed_rows, schema.FEED),
        create_df(spark, dead_letters, schema.DEAD_LETTERS),
    )
    seq_by_payload = {row["raw_json"]: row["feed_seq"] for row in feed_rows}
    expected = [
        (seq_by_payload[payload], len(group), seq_by_payload[group[0]])
        for group in groups
        for payload in group
    ]
    assert to_sorted_tuples(matched_df, "feed_seq", "matches", "first_id") == expected


def test_dead_letter_query_matches_reference_on_dataset(spark, data_dir):
    feed_rows = read_rows(data_dir, "raw_events")
    dead_letters = read_rows(data_dir, "broken_events")
    expected = expected_dead_letter_matches(feed_rows, dead_letters)
    assert (
        to_sorted_tuples(records.match_dead_letters(spark, data_dir)) == expected != []
    )
