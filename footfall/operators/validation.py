"""Validation of raw JSON records: a single projection with no shuffle, for batch and streaming.

An error is formatted as ``field:code``. A record's ``reasons`` column holds its errors, sorted and
joined by ``"; "``, or null if the record is valid. The error codes are:

- ``malformed``: the text is not exactly one JSON object (the field is ``$``)
- ``missing``: a required key is absent
- ``wrong_type``: the value has the wrong JSON type, or is null in a non-nullable field
- ``bad_format``: the text is not a valid UUID or timestamp
- ``out_of_range``: the number is too small or too large
- ``not_allowed``: the value is not one of the field's allowed values

A record without a known ``event_type`` reports only that error. Otherwise all envelope and
type-specific fields are validated, and other keys are dropped.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, split, struct, when

from footfall import schema
from footfall.functions import jsontext, numbers
from footfall.functions.ids import canonical_uuid
from footfall.functions.times import parse_time
from footfall.operators.frames import with_columns_no_inline

MALFORMED = "$:malformed"
SEPARATOR = "; "


@dataclass(frozen=True)
class ValueFormat:
    """The accepted JSON types and conversion rule for a value.

    ``convert`` parses the text of a value whose type is in ``json_types``, and returns null if it
    is invalid. The error code is then ``code``, or ``wrong_type`` if ``fits`` is false.
    """

    json_types: tuple[str, ...]
    convert: Callable[[Column], Column] = lambda text: text
    code: str = "wrong_type"
    fits: Callable[[Column], Column] = lambda text: lit(True)


@dataclass(frozen=True)
class FieldSpec:
    """A field of the given event types. It is required unless it is optional or has a default."""

    form: ValueFormat
    event_types: tuple[str, ...] = schema.EVENT_TYPES
    optional: bool = False
    default: Callable[[], Column] | None = None

    @property
    def required(self) -> bool:
        return not self.optional and self.default is None


def _parse_count(text: Column) -> Column:
    value = when(numbers.spells_number(text), numbers.parse_bigint(text))
    return when(value >= 0, value)


_NUMERIC_JSON_TYPES = ("number", "string", "boolean")

TEXT = ValueFormat(("string",))
UUID = ValueFormat(("string",), canonical_uuid, "bad_format")
TIME = ValueFormat(("string", "number"), parse_time, "bad_format")
METHOD = ValueFormat(
    ("string",), lambda t: when(t.isin(*schema.SIGNUP_METHODS), t), "not_allowed"
)
COUNT = ValueFormat(
    _NUMERIC_JSON_TYPES,
    _parse_count,
    "out_of_range",
    fits=lambda text: numbers.spells_number(text) & numbers.is_integer(text),
)
AMOUNT = ValueFormat(
    _NUMERIC_JSON_TYPES,
    lambda text: when(numbers.spells_number(text), numbers.parse_positive_double(text)),
    "out_of_range",
    fits=numbers.spells_number,
)

FIELDS = {
    # A missing event id stays null here; one is generated during ingestion.
    "event_id": FieldSpec(UUID, default=lambda: lit(None)),
    "session_id": FieldSpec(UUID),
    "user_id": FieldSpec(UUID),
    "occurred_at": FieldSpec(TIME, default=lambda: col("received_at")),
    "url": FieldSpec(TEXT, ("page_view",)),
    "referrer": FieldSpec(TEXT, ("page_view",), optional=True),
    "duration_ms": FieldSpec(COUNT, ("page_view",), optional=True),
    "element_id": FieldSpec(TEXT, ("click",)),
    "page_url": FieldSpec(TEXT, ("click", "error")),
    "product_id": FieldSpec(TEXT, ("purchase",)),
    "amount": FieldSpec(AMOUNT, ("purchase",)),
    "currency": FieldSpec(
        TEXT, ("purchase",), default=lambda: lit(schema.DEFAULT_CURRENCY)
    ),
    "method": FieldSpec(
        METHOD, ("signup",), default=lambda: lit(schema.DEFAULT_SIGNUP_METHOD)
    ),
    "error_code": FieldSpec(TEXT, ("error",)),
    "message": FieldSpec(TEXT, ("error",), optional=True),
}


def validate(records: DataFrame) -> DataFrame:
    """Validate all fields of raw records (``raw_json``, ``received_at``) and cast them to events.

    Adds ``event_type``, the envelope, the ``properties`` struct and ``reasons`` to the input
    columns. No records are dropped; invalid fields are set to null.
    """
    validated = check_fields(parse(records))
    with_properties = validated.withColumn(
        "properties", struct(*schema.PROPERTIES.names)
    )
    return with_properties.drop("json_text", "document", *schema.PROPERTIES.names)


def parse(records: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``event_type``, which is null for unknown types."""
    parsed = jsontext.with_parsed_json(records, "raw_json")
    document = col("document")
    event_type = col("event_type")
    with_type = with_columns_no_inline(
        parsed,
        document=document,
        event_type=jsontext.get_member_text(document, "event_type"),
    )
    return with_type.withColumn(
        "event_type", when(event_type.isin(*schema.EVENT_TYPES), event_type)
    )


def check_fields(parsed: DataFrame, names: Iterable[str] = tuple(FIELDS)) -> DataFrame:
    """Add a typed column for each field in ``names``, and any validation errors as ``reasons``."""
    raw_cols, typed_cols, output_cols, reasons = _build_check_columns(tuple(names))
    validated = (
        parsed.withColumns(raw_cols).withColumns(typed_cols).withColumns(output_cols)
    )
    return with_columns_no_inline(validated, reasons=reasons).drop(
        *raw_cols, *typed_cols
    )


def split_reasons(reasons: Column | str = "reasons") -> Column:
    """Return a record's validation errors as an array, or null if it is valid."""
    return split(reasons, SEPARATOR)


def list_possible_errors() -> list[str]:
    """Return a sorted list of every error that validation can report."""
    errors = {MALFORMED, "event_type:missing", "event_type:not_allowed"}
    for name, field in FIELDS.items():
        codes = ["wrong_type", field.form.code] + ["missing"] * field.required
        errors.update(f"{name}:{code}" for code in codes)
    return sorted(errors)


@cache
def _build_check_columns(names: tuple[str, ...]) -> tuple[dict, dict, dict, Column]:
    """Build the expressions for each step: raw, typed, with defaults applied, and ``reasons``."""
    document = col("document")
    raw_cols = {}
    typed_cols = {}
    output_cols = {}
    error_cols = {}
    for name in names:
        field = FIELDS[name]
        applies = col("event_type").isin(*field.event_types)
        json_type, text, typed = (
            col(f"_{name}_{step}") for step in ("kind", "text", "typed")
        )
        raw_cols[f"_{name}_kind"] = when(
            applies, jsontext.json_type(jsontext.get_member(document, name))
        )
        raw_cols[f"_{name}_text"] = when(
            applies, _extract_raw_text(document, name, field.form)
        )
        has_valid_type = json_type.isin(*field.form.json_types)
        typed_cols[f"_{name}_typed"] = when(has_valid_type, field.form.convert(text))
        default = field.default() if field.default else None
        output_cols[name] = when(applies & json_type.isNull(), default).otherwise(typed)
        error_cols[name] = (
            when(json_type.isNull(), when(applies & field.required, f"{name}:missing"))
            .when(typed.isNotNull() | ((json_type == "null") & field.optional), None)
            .when(has_valid_type & field.form.fits(text), f"{name}:{field.form.code}")
            .otherwise(f"{name}:wrong_type")
        )
    joined_errors = concat_ws(SEPARATOR, *(error_cols[name] for name in sorted(names)))
    reasons = (
        when(joined_errors != "", joined_errors)
        .when(col("event_type").isNotNull(), None)
        .when(~jsontext.is_object(document, col("raw_json")), MALFORMED)
        .when(
            jsontext.get_member(document, "event_type").isNull(), "event_type:missing"
        )
        .otherwise("event_type:not_allowed")
    )
    return raw_cols, typed_cols, output_cols, reasons


def _extract_raw_text(document: Column, name: str, value_format: ValueFormat) -> Column:
    """Extract a field as text. In numeric fields that accept booleans, these become 1 or 0."""
    if "number" not in value_format.json_types:
        return jsontext.get_member_text(document, name)
    text = jsontext.get_exact_member_text(document, col("json_text"), name)
    if "boolean" not in value_format.json_types:
        return text
    value = jsontext.get_member(document, name)
    as_digit = value.try_cast("int").cast("string")
    return when(jsontext.json_type(value) == "boolean", as_digit).otherwise(text)
