"""Parse, serialize and filter on event properties, the fields specific to each event type."""

import json
from decimal import Decimal
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)

from footfall.functions import jsontext
from footfall.functions.numbers import (
    parse_positive_double,
    parse_bigint,
    null_outside_range,
)
from footfall.schema import DOUBLE, LONG, PROPERTIES, TEXT

_PLAIN_VALUES = {
    TEXT: jsontext.PLAIN_STRING,
    LONG: jsontext.PLAIN_COUNT,
    DOUBLE: f"(?=[0.]*+[1-9]){jsontext.PLAIN_DECIMAL}",
}

# Per-property regexes matching values that need no further validation.
PLAIN_PROPERTIES = {
    field.name: f"{_PLAIN_VALUES[field.dataType]}|null" for field in PROPERTIES
}


def parse_properties(plain_struct: Column, text: Column, document: Column) -> Column:
    """Build the properties struct from the fast-path ``plain_struct``, or else the parsed JSON.

    Types are not coerced: values of the wrong JSON type, negative durations and non-positive
    amounts all become null.
    """

    def parse_field(name: str) -> Column:
        if PROPERTIES[name].dataType == TEXT:
            return jsontext.get_string_member(document, name)
        value = jsontext.get_member(document, name)
        is_number = jsontext.json_type(value) == "number"
        if PROPERTIES[name].dataType == DOUBLE:
            return when(
                is_number,
                parse_positive_double(jsontext.get_member_text(document, name)),
            )
        long_value = when(
            schema_of_variant(value) == "BIGINT", value.cast("long")
        ).when(
            is_number,
            parse_bigint(jsontext.get_exact_member_text(document, text, name)),
        )
        return null_outside_range(long_value, 0, 2**63 - 1)

    fields = (
        when(plain_struct.isNotNull(), plain_struct[n])
        .when(jsontext.may_contain_key(text, n), parse_field(n))
        .alias(n)
        for n in PROPERTIES.names
    )
    return struct(*fields)


def empty_properties() -> Column:
    """Return a properties struct with every field set to null."""
    return struct(
        *(lit(None).cast(field.dataType).alias(field.name) for field in PROPERTIES)
    )


def properties_to_json() -> Column:
    """Serialize the ``properties`` struct to a JSON object, omitting null fields."""
    return to_json("properties", {"ignoreNullFields": "true"})


def property_names() -> Column:
    """Return the sorted names of an event's non-null properties."""
    names = sorted(PROPERTIES.names)
    return array_compact(array(*(when(_property_col(n).isNotNull(), n) for n in names)))


@cache
def fingerprint() -> Column:
    """Return a 64-bit hash of an event's non-key columns.

    Fingerprints are only compared between events with the same key, so the collision probability
    stays at 2^-64 regardless of table size. Null flags are included because ``xxhash64`` skips
    nulls and could not otherwise distinguish which field holds a value.
    """
    content_cols = [F.col(name) for name in ("session_id", "user_id", "event_type")]
    content_cols += map(_property_col, PROPERTIES.names)
    return xxhash64(*(expr for col in content_cols for expr in (col.isNull(), col)))


def properties_contain(filter_json: str) -> Column:
    """Whether an event has every key and value of a JSON object such as ``{"url": "/home"}``.

    Numbers compare by value and never equal strings. The result is a conjunction of equalities
    on struct fields, which Spark pushes into the Parquet scan of the store.
    """
    filters = json.loads(filter_json, parse_float=Decimal, parse_int=Decimal)
    if not isinstance(filters, dict):
        raise ValueError(f"a property filter must be a JSON object: {filter_json}")
    return reduce(
        and_,
        (_property_equals(name, value) for name, value in filters.items()),
        lit(True),
    )


def _property_equals(name: str, value: object) -> Column:
    data_type = PROPERTIES[name].dataType if name in PROPERTIES.names else None
    if data_type == TEXT and isinstance(value, str):
        return _property_col(name).eqNullSafe(value)
    if data_type == DOUBLE and isinstance(value, Decimal):
        return _property_col(name).eqNullSafe(float(value))
    if (
        data_type == LONG
        and isinstance(value, Decimal)
        and 0 <= value < 2**63
        and value == int(value)
    ):
        return _property_col(name).eqNullSafe(int(value))
    return lit(False)


def _property_col(name: str) -> Column:
    return F.col(f"properties.{name}")
