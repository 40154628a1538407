"""Exact arithmetic on counts and JSON number literals.

Literals are processed as digit strings. A cast would treat ``1.00000000000000000001`` as an
integer, and would take minutes on a malicious exponent such as ``1e-999999999``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    lpad,
    ltrim,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    right,
    rpad,
    rtrim,
    struct,
    substring,
    when,
)

from footfall.functions.arrays import bind_once

JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_BIGINT_DIGITS = 19
_DECIMAL_DIGITS = 38

# Digits beyond this precision cannot affect how a number rounds to a double.
_DOUBLE_DIGITS = 800


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return ``100 * count / total`` rounded half up to one decimal, or null if ``total`` is 0.

    Integer arithmetic avoids floating-point error when rounding ties: 1 of 16 gives 6.3.
    """
    count, total = (
        F.col(col) if isinstance(col, str) else col for col in (count, total)
    )
    return when(total > 0, integer_divide(count * 2000 + total, total * 2) / 10.0)


def null_outside_range(value: Column, low: int, high: int) -> Column:
    """Return ``value`` if it is within ``[low, high]``, otherwise null. Evaluates it only once."""
    return get(F.filter(array(value), lambda x: x.between(low, high)), 0)


def spells_number(text: Column) -> Column:
    """Check whether the entire string is a single JSON number."""
    return text.rlike(rf"\A{JSON_NUMBER}\z")


def is_integer(text: Column) -> Column:
    """Check whether a number literal has an integer value, such as ``12.0`` or ``1.2e1``."""
    return _apply_to_number_parts(text, _has_no_fraction)


def parse_bigint(text: Column) -> Column:
    """Parse a number literal as a bigint, returning null if it is fractional or overflows."""
    parsed = _apply_to_number_parts(
        text, lambda number: when(_has_no_fraction(number), _scale_to_bigint(number, 0))
    )
    return when(text.rlike("[.eE]"), parsed).otherwise(text.try_cast("long"))


def parse_positive_double(text: Column) -> Column:
    """Parse a number literal as a double, returning null unless it is finite and positive."""
    value = text.try_cast("double")
    return when((value > 0) & (value < float("inf")), value)


def parse_epoch_micros(text: Column) -> Column:
    """Convert epoch seconds to microseconds. Magnitudes above 2e10 are read as milliseconds."""

    def to_micros(number: Column) -> Column:
        is_millis = (number.point > 11) | ((number.point == 11) & (number.digits > "2"))
        return _scale_to_bigint(number, when(is_millis, 3).otherwise(6))

    return _apply_to_number_parts(text, to_micros)


def canonicalize_number(text: Column) -> Column:
    """Return a number's canonical JSON form, which round-trips through a variant losslessly.

    Numbers that fit a decimal use plain notation. All others are encoded as a pair of the tag
    ``1e0`` and their digits, which cannot collide because no other number keeps an exponent.
    """

    def format_number(number: Column) -> Column:
        sign = number.sign
        digits = number.digits
        point = number.point.try_cast("int")
        precision = greatest(number.point, length(digits)) - least(number.point, lit(0))
        shift = _apply_to_number_parts(
            regexp_replace(text, r"[eE].*", ""), lambda mantissa: mantissa.point
        )
        exponent = regexp_extract(text, r"[eE](.+)", 1)
        exact_point = bind_once(
            shift.cast("int"), lambda offset: _add_exact(exponent, offset)
        )
        tagged_pair = format_string('[1e0,"%s%se%s"]', sign, digits, exact_point)
        return (
            when(digits == "", "0")
            .when(precision > _DECIMAL_DIGITS, tagged_pair)
            .when(point >= length(digits), concat(sign, rpad(digits, point, "0")))
            .when(point <= 0, concat(sign, lit("0."), repeat(lit("0"), -point), digits))
            .otherwise(concat(sign, overlay(digits, lit("."), point + 1, 0)))
        )

    return _apply_to_number_parts(text, format_number)


def shorten_number(text: Column) -> Column:
    """Return a bounded-length JSON number that parses to the same double, bigint and timestamp."""

    def format_number(number: Column) -> Column:
        sticky_digit = when(length(number.digits) > _DOUBLE_DIGITS, "1").otherwise("0")
        point = greatest(least(number.point, lit(1e9)), lit(-1e9))
        leading_digits = substring(number.digits, 1, _DOUBLE_DIGITS)
        return format_string(
            "%s0.%s%se%.0f", number.sign, leading_digits, sticky_digit, point
        )

    return _apply_to_number_parts(text, format_number)


def _apply_to_number_parts(text: Column, func: Callable[[Column], Column]) -> Column:
    """Decompose a number as ``sign 0.digits * 10^point`` and apply ``func`` to that struct.

    ``digits`` has no leading or trailing zeros.
    """
    significand = ltrim(regexp_replace(text, r"[eE].*|[-.]", ""), lit("0"))
    scale = length(regexp_extract(text, r"\.(\d+)", 1))
    exponent = coalesce(
        regexp_substr(text, lit(r"(?<=[eE]).+")).try_cast("double"), lit(0)
    )
    number = struct(
        when(text.startswith("-"), "-").otherwise("").alias("sign"),
        rtrim(significand, lit("0")).alias("digits"),
        (length(significand) - scale + exponent).alias("point"),
    )
    return bind_once(number, func)


def _add_exact(text: Column, addend: Column) -> Column:
    """Add an int to an arbitrary-precision integer string. An empty string is treated as 0."""
    width = _BIGINT_DIGITS - 1
    is_negative = text.startswith("-")
    sign = when(is_negative, -1).otherwise(1)
    digits = ltrim(text, lit("+-0"))
    head = concat(lit("0"), left(digits, length(digits) - width))
    tail = concat(lit("0"), right(digits, lit(width))).cast("long") + sign * addend

    def propagate_carry(carry: int, old_digit: str, new_digit: str) -> Column:
        prefix = rtrim(head, lit(old_digit))
        last_digit = (right(prefix, lit(1)).cast("int") + carry).cast("string")
        return rpad(
            overlay(prefix, last_digit, length(prefix)), length(head), new_digit
        )

    high_digits = when(tail < 0, propagate_carry(-1, "0", "9")).when(
        tail >= 10**width, propagate_carry(1, "9", "0")
    )
    low_digits = lpad(pmod(tail, lit(10**width)).cast("string"), width, "0")
    magnitude = ltrim(concat(high_digits.otherwise(head), low_digits), lit("0"))
    signed_sum = concat(when(is_negative, "-").otherwise(""), magnitude)
    return when(length(digits) <= width, (sign * tail).cast("string")).otherwise(
        signed_sum
    )


def _has_no_fraction(number: Column) -> Column:
    return (number.digits == "") | (length(number.digits) <= number.point)


def _scale_to_bigint(number: Column, shift: Column | int) -> Column:
    """Return the integer part of ``number * 10^shift``, or null if it overflows a bigint."""
    width = number.point + shift
    padded = concat(number.sign, rpad(number.digits, width.try_cast("int"), "0"))
    return when((number.digits == "") | (width <= 0), 0).when(
        width <= _BIGINT_DIGITS, padded.try_cast("long")
    )
