"""Tests that the plain JSON fast path bypasses the variant parser and returns the same properties.

All payloads here, including the malformed ones, are synthetic test data.
"""

from pyspark.sql.functions import lit, parse_json

from footfall.functions import jsontext
from footfall.operators.events import unpack
from footfall.schema import PROPERTIES

MEMBERS = '"url": "/a", "referrer":"/b", "duration_ms": 5, "amount": 1.5'
VALUES = [
    *('""', '"x"', '"12"', r'"éé\n\"\/"', r'"\ud83d"', r'"😀"', '"😀"'),
    *(r'"\u0000"', r'"\x"', '"\t"', "'x'", "null", "true", "NaN"),
    *(
        "0",
        "0.00",
        "-0",
        "-3",
        "07",
        "7",
        "7.",
        "7.0",
        "0.0000001",
        "123456789.125",
        "1e2",
    ),
    *("9" * 18, "9" * 19, "9007199254740993", f"{'9' * 18}.{'9' * 18}"),
    *(
        "[]",
        "[1, null]",
        "[1,]",
        '{"url": "/d"}',
        '{"a":1,}',
        "[[1]]",
        "1,",
        "1} {",
        "",
    ),
]


def parse_properties(spark, payloads):
    events = spark.createDataFrame(
        list(enumerate(payloads)), "n long, properties string"
    )
    return [properties for _, properties in sorted(unpack(events).collect())]


def test_plain_json_bypasses_variant_parser(spark, monkeypatch):
    monkeypatch.setattr(jsontext, "_parse_document", lambda text: parse_json(lit("0")))
    (properties,) = parse_properties(spark, [f'{{{MEMBERS}, "screen": {{"w": 1}}}}'])
    assert (*properties[:3], properties.amount) == ("/a", "/b", 5, 1.5)


def test_fast_path_matches_variant_parser(spark):
    payloads = ["{}", ""] + [
        f'{{{prefix}"{name}": {value}}}'
        for name in (*PROPERTIES.names, "other", "URL", r"url", "_corrupt_record")
        for value in VALUES
        for prefix in ("", f"{MEMBERS},")
    ]
    # A leading space disables the fast path, forcing the variant parser.
    parsed = parse_properties(spark, payloads + [f" {payload}" for payload in payloads])
    assert dict(zip(payloads, parsed)) == dict(zip(payloads, parsed[len(payloads) :]))
