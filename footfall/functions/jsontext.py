"""Strict JSON parsing built on Spark's variant type.

``from_json`` coerces the number 500 to the string "500", cannot distinguish a null from a missing
key, and tolerates some syntax errors. Variant parsing avoids these problems but is slower, so
``from_json`` is used only for inputs that a regex check shows to be unaffected by all three.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    instr,
    isnull,
    length,
    lit,
    md5,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    str_to_map,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from footfall.functions.jsonlimits import (
    JSON_STRING,
    may_exceed_limits,
    parsable,
    hash_deep_values,
    hash_long_key,
)
from footfall.functions.numbers import JSON_NUMBER, canonicalize_number

# Maps the first two letters of a ``schema_of_variant`` result to its JSON type.
_JSON_TYPES = {
    "ST": "string",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "BO": "boolean",
    "VO": "null",
    "AR": "array",
    "OB": "object",
}

# Values both parsers read identically: no escaped surrogates, no exponents, and limited precision.
PLAIN_STRING = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4})*+"'
)
PLAIN_COUNT = r"(?:0|[1-9]\d{0,17}+)"
PLAIN_DECIMAL = rf"{PLAIN_COUNT}(?:\.\d{{1,18}}+)?+"

_MAX_PLAIN_BYTES = 2**20
_PLAIN_KEY = r'"[\w.-]{0,100}+"'


def with_parsed_json(rows: DataFrame, column: str) -> DataFrame:
    """Parse a JSON column, adding the ``document`` variant and the sanitized ``json_text``."""
    sanitized_df = rows.withColumn("json_text", parsable(column))
    return sanitized_df.withColumn("document", _parse_document(col("json_text")))


def with_parsed_json_fast_path(
    rows: DataFrame, column: str, schema: StructType, field_patterns: Mapping[str, str]
) -> DataFrame:
    """Like :func:`with_parsed_json`, but parse plain objects into the ``_plain`` struct instead.

    An object is plain if each member in ``schema`` matches its regex in ``field_patterns`` and all
    other members hold plain values, nested at most one level. Otherwise ``_plain`` is null.
    """
    text = col(column)
    is_plain = (octet_length(text) <= _MAX_PLAIN_BYTES) & text.rlike(
        _build_plain_object_pattern(field_patterns)
    )
    return (
        rows.withColumn("_plain", from_json(when(is_plain, text), schema))
        .withColumn("json_text", when(isnull("_plain"), parsable(column)))
        .withColumn("document", _parse_document(col("json_text")))
    )


def _build_plain_object_pattern(field_patterns: Mapping[str, str]) -> str:
    def container_pattern(opening: str, item: str, closing: str) -> str:
        return rf"\{opening}(?:(?:{item})(?:, *+(?!\{closing})|(?=\{closing})))*+\{closing}"

    keys_by_pattern = defaultdict(list)
    for key, pattern in field_patterns.items():
        keys_by_pattern[pattern].append(key)
    known_members = [
        f'"(?:{"|".join(keys)})": *+(?:{pattern})'
        for pattern, keys in keys_by_pattern.items()
    ]
    scalar = f"(?:{PLAIN_STRING}|-?{PLAIN_DECIMAL}|true|false|null)"
    value_patterns = [
        scalar,
        container_pattern("[", scalar, "]"),
        container_pattern("{", f"{_PLAIN_KEY}: *+{scalar}", "}"),
    ]
    unknown_member = f'(?!"(?:{"|".join(field_patterns)})"){_PLAIN_KEY}: *+(?:{"|".join(value_patterns)})'
    return (
        r"\A"
        + container_pattern("{", "|".join([*known_members, unknown_member]), "}")
        + r"\z"
    )


def is_object(document: Column, text: Column) -> Column:
    """Check whether the text parsed successfully as a JSON object."""
    return document.isNotNull() & text.rlike(r"\A\s*+\{")


def _parse_document(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. An object whose only closing
    brace is the last character cannot have any. All other input is first parsed in an array,
    followed by its own hash as a sentinel, which must come back as the second element.
    """
    is_flat_object = text.startswith("{") & (instr(text, "}") == length(text))
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == sentinel
    return try_parse_json(when(is_flat_object, text).when(is_single_value, text))


def members(document: Column) -> Column:
    """Return an object's top-level members as a map from key to variant."""
    return document.try_cast("map<string,variant>")


def get_member(document: Column, key: str) -> Column:
    """Return the value of a top-level key as a variant, or null if the key is missing."""
    return try_variant_get(document, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_map = str_to_map(lit(",".join(map(":".join, _JSON_TYPES.items()))))
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 2))


def may_contain_key(text: Column, key: str) -> Column:
    """Return false if the JSON text cannot contain the key. Cheaper than a key lookup."""
    return text.contains(key) | text.contains("\\u00")


def get_member_text(document: Column, key: str) -> Column:
    """Return the value of a top-level key as a string, regardless of its JSON type."""
    return try_variant_get(document, f"$.{key}", "string")


def get_string_member(document: Column, key: str) -> Column:
    """Return the value of a top-level key if it is a JSON string, otherwise null."""
    is_string = schema_of_variant(get_member(document, key)) == "STRING"
    return when(is_string, get_member_text(document, key))


def get_exact_member_text(document: Column, text: Column, key: str) -> Column:
    """Like :func:`get_member_text`, but preserve the full precision of numbers.

    A variant stores numbers with an exponent or more than 38 digits as doubles. In those rare
    cases, the document's ``text`` is reparsed with its numbers quoted.
    """
    quoted = regexp_replace(
        text, rf'\G((?:{JSON_STRING}|[^"\d-]++)*+)({JSON_NUMBER})', '$1"$2"'
    )
    return when(
        schema_of_variant(get_member(document, key)) == "DOUBLE",
        get_member_text(try_parse_json(quoted), key),
    ).otherwise(get_member_text(document, key))


def set_member(text: Column, key: str, value: Column) -> Column:
    """Set a top-level key in the text of a non-empty JSON object.

    The pair is appended, overriding any earlier duplicate key and leaving the rest unchanged.
    """
    body = regexp_replace(text, r"\}\s*+\z", "")
    return concat(body, overlay(to_json(struct(value.alias(key))), lit(","), 1))


def canonicalize_json(document: Column, text: Column) -> Column:
    """Return the canonical string form of a JSON value, or null if ``document`` is null.

    Key order, whitespace, escapes and number formatting are normalized at every depth.
    ``text`` must be the original input, since ``document`` is lossy beyond the parser's limits.
    """

    def canonicalize_token(token: Column) -> Column:
        is_number = token.rlike(r"\A[\d-]")
        return when(is_number, canonicalize_number(token)).otherwise(
            hash_long_key(token)
        )

    def hash_fragment(fragment: Column) -> Column:
        # No canonical number is the double 2e0, so this pair cannot collide with a real value.
        digest = sha2(coalesce(to_json(try_parse_json(fragment)), fragment), 256)
        return format_string('[2e0,"%s"]', digest)

    pattern = rf'{JSON_STRING}(?:\s*+:)?|{JSON_NUMBER}|[^"\d-]++'
    tokens = regexp_extract_all(text, lit(pattern), 0)
    normalized = hash_deep_values(
        array_join(transform(tokens, canonicalize_token), ""), hash_fragment
    )
    may_contain_double = text.rlike(r"(?<![^\s:,\[])-?(?:[\d.]++[eE]|[\d.]{38})")
    value = when(
        document.isNotNull() & (may_contain_double | may_exceed_limits(text)),
        try_parse_json(normalized),
    ).otherwise(document)
    return to_json(value)
