"""Rewrite JSON to fit within Spark's parser limits without changing its validity.

The parser rejects very long keys and numbers and very deep nesting, and produces a corrupt value
for a key containing a lone surrogate. All of these are valid JSON. Only inputs that may contain one
are rewritten. Their top-level members keep their types and, for our purposes, their values.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    btrim,
    col,
    concat,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    rpad,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_parse_json,
    when,
)

from footfall.functions.arrays import index_range, bind_once
from footfall.functions.numbers import JSON_NUMBER, integer_divide, shorten_number

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_REPLACEMENT_CHAR = "\ufffd"

# Parser limits. The number length and nesting depth include a safety margin.
_LONGEST_KEY = 50_000
_LONGEST_NUMBER = 900
_DEEPEST = 500

# These control characters never appear in valid JSON, so they are safe to use as delimiters.
_START, _END = "\x01", "\x02"


@cache
def parsable(column: str) -> Column:
    """Sanitize a JSON string column for parsing, replacing lone surrogates with U+FFFD.

    Where :func:`may_exceed_limits` is true, long keys are hashed, long numbers lose digits that
    cannot affect the result, and deeply nested containers are validated and then emptied.
    """
    text = col(column)
    safe_pattern = rf"[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\."
    repaired = regexp_replace(
        text, rf"\G((?:{safe_pattern})*+){_SURROGATE}", f"$1{_REPLACEMENT_CHAR}"
    )
    sanitized = when(text.contains("\\u"), repaired).otherwise(text)

    def limit_depth(json_text: Column) -> Column:
        return when(
            _may_exceed_depth(json_text), _empty_nested_containers(json_text)
        ).otherwise(json_text)

    return when(
        may_exceed_limits(text), bind_once(_shorten_tokens(sanitized), limit_depth)
    ).otherwise(sanitized)


def may_exceed_limits(text: Column) -> Column:
    """Check whether the JSON text may exceed any of the parser's limits."""
    long_key = rf'(?={JSON_STRING}\s*+:)"(?:[^"\\]|\\.){{{_LONGEST_KEY // 2}}}+'
    long_number = rf"[\d.eE+-]{{{_LONGEST_NUMBER}}}"
    long_token = f"(?:{long_key}|{long_number})"
    has_long_token = text.rlike(
        rf'\A(?:(?!{long_token})(?:{JSON_STRING}|[^"]))*+{long_token}'
    )
    return (octet_length(text) > _LONGEST_NUMBER) & (
        has_long_token | _may_exceed_depth(text)
    )


def escape_lone_surrogates(text: Column) -> Column:
    """Escape lone surrogates so that strings differing only in them remain distinct.

    Each becomes U+FFFD followed by its hex digits. An existing U+FFFD is escaped by doubling it.
    """

    def escape_token(token: Column) -> Column:
        replacement = concat(lit(_REPLACEMENT_CHAR), lower(substring(token, 3, 4)))
        return (
            when(token.rlike(rf"\A{_SURROGATE}\z"), replacement)
            .when(token.rlike(r"(?i)\A(\\ufffd|\x{fffd})\z"), _REPLACEMENT_CHAR * 2)
            .otherwise(token)
        )

    pattern = rf"(?s){_SURROGATE_PAIR}|\\u\p{{XDigit}}{{4}}|\\.|[^\\\x{{fffd}}]++|."
    tokens = regexp_extract_all(text, lit(pattern), 0)
    escaped = array_join(transform(tokens, escape_token), "")
    return when(text.rlike(r"(?i)\\u(d[89a-f]|fffd)|\x{fffd}"), escaped).otherwise(text)


def hash_long_key(token: Column) -> Column:
    """Replace the key with its hash if a token of valid JSON is a long key followed by a colon.

    The hash is independent of how the key is escaped, and is padded to a length that no unhashed
    key can have.
    """
    key = try_parse_json(token).cast("string")
    threshold = _LONGEST_KEY // 2
    hashed_key = concat(lit('"'), rpad(sha2(key, 256), threshold, " "), lit('":'))
    may_be_long = (
        token.startswith('"') & token.endswith(":") & (octet_length(token) > threshold)
    )
    return when(may_be_long & (length(key) >= threshold), hashed_key).otherwise(token)


def hash_deep_values(text: Column, hash_func: Callable[[Column], Column]) -> Column:
    """Replace arrays and objects nested too deeply in valid JSON with their ``hash_func`` result.

    The text is split at every multiple of the maximum depth and the fragments are replaced
    innermost first, so ``hash_func`` only receives JSON that the parser accepts.
    """

    def hash_segments(segments: Column) -> Column:
        def build_fragment(index: Column, depth: Column, delimited: Column) -> Column:
            segment = when((depth > 1) & (depth % _DEEPEST == 1), delimited).otherwise(
                segments[index]
            )
            return struct(
                index.alias("at"), depth.alias("depth"), segment.alias("text")
            )

        def on_open(index: Column, prior_opens: Column) -> Column:
            return build_fragment(
                index, 2 * prior_opens - index + 1, concat(lit(_START), segments[index])
            )

        def on_close(index: Column, prior_closes: Column) -> Column:
            return build_fragment(
                index,
                index - 2 * prior_closes,
                overlay(segments[index], lit(_END), 2, 0),
            )

        return bind_once(
            sort_array(_map_by_bracket(segments, on_open, on_close)), hash_bottom_up
        )

    def hash_bottom_up(fragments: Column) -> Column:
        num_passes = integer_divide(array_max(fragments["depth"]) - 1, _DEEPEST)
        return aggregate(
            index_range(num_passes), array_join(fragments["text"], ""), hash_innermost
        )

    def hash_innermost(delimited: Column, _: Column) -> Column:
        def hash_if_complete(fragment: Column) -> Column:
            is_complete = fragment.startswith(_START) & fragment.endswith(_END)
            return when(
                is_complete, hash_func(btrim(fragment, lit(_START + _END)))
            ).otherwise(fragment)

        pattern = f"{_START}?[^{_START}{_END}]*+{_END}?"
        fragments = regexp_extract_all(delimited, lit(pattern), 0)
        return array_join(transform(fragments, hash_if_complete), "")

    def limit_depth(json_text: Column) -> Column:
        return when(
            _may_exceed_depth(json_text),
            bind_once(_split_at_brackets(json_text), hash_segments),
        ).otherwise(json_text)

    return bind_once(text, limit_depth)


def _may_exceed_depth(text: Column) -> Column:
    return text.rlike(rf'\A(?:(?:{JSON_STRING}|[^"\[{{]++)*+[\[{{]){{{_DEEPEST}}}+')


def _shorten_tokens(text: Column) -> Column:
    def shorten_token(token: Column) -> Column:
        # The parser stops after the first value, so it reads the key and ignores the colon.
        is_key = (
            token.startswith('"')
            & token.endswith(":")
            & try_parse_json(token).isNotNull()
        )
        hashed_key = concat(lit('"'), sha2(token, 256), lit('":'))
        return (
            when(length(token) < _LONGEST_NUMBER, token)
            .when(token.rlike(r"\A-?\d"), shorten_number(token))
            .when((octet_length(token) > _LONGEST_KEY) & is_key, hashed_key)
            .otherwise(token)
        )

    pattern = rf'{JSON_STRING}(?:[ \t\r\n]*+:)?|{JSON_NUMBER}|[^"\d-]++|(?s:.+)'
    return array_join(
        transform(regexp_extract_all(text, lit(pattern), 0), shorten_token), ""
    )


def _empty_nested_containers(text: Column) -> Column:
    """Return the root array or object with nested containers emptied, or null if any is invalid.

    The text is split at brackets and sorted by depth. This yields a flat list of all containers,
    with empty placeholders for their children, that is valid if and only if the input is.
    """

    def sort_by_depth(segments: Column) -> Column:
        def build_fragment(depth: Column, index: Column, *texts: Column) -> Column:
            return struct(
                depth.alias("depth"), index.alias("at"), concat(*texts).alias("text")
            )

        def on_open(index: Column, prior_opens: Column) -> Column:
            return array(
                build_fragment(
                    2 * prior_opens - index + 1, index, lit(","), segments[index]
                )
            )

        def on_close(index: Column, prior_closes: Column) -> Column:
            depth = index - 2 * prior_closes
            bracket = substring(segments[index], 1, 1)
            placeholder = build_fragment(
                depth - 1, index, translate(bracket, ']}"', "[{!"), segments[index]
            )
            return array(build_fragment(depth, index, bracket), placeholder)

        return sort_array(flatten(_map_by_bracket(segments, on_open, on_close)))

    def extract_root(fragments: Column) -> Column:
        outer_text = array_join(
            F.filter(fragments, lambda x: x["depth"] < 1)["text"], ""
        )
        root_text = array_join(
            F.filter(fragments, lambda x: x["depth"] == 1)["text"], ""
        )
        containers = try_parse_json(
            concat(lit("["), array_join(fragments["text"], ""), lit("]"))
        )
        return when(
            outer_text.isin("[]", "{}") & containers.isNotNull(),
            substr(root_text, lit(2)),
        )

    return bind_once(bind_once(_split_at_brackets(text), sort_by_depth), extract_root)


def _split_at_brackets(text: Column) -> Column:
    """Split JSON text before each bracket that is outside a string literal."""
    pattern = rf'[\[\]{{}}](?:{JSON_STRING}|[^\[\]{{}}"]++)*+|(?s:.+)'
    return regexp_extract_all(btrim(text, lit(" \t\r\n")), lit(pattern), 0)


def _map_by_bracket(segments: Column, on_open: Callable, on_close: Callable) -> Column:
    """Map each segment with ``on_open`` or ``on_close``, depending on its leading bracket.

    The callback receives the segment index and the number of preceding brackets of the same kind.
    """
    indices = index_range(size(segments))
    open_results = transform(
        F.filter(indices, lambda i: segments[i].rlike(r"\A[\[{]")), on_open
    )
    close_results = transform(
        F.filter(indices, lambda i: ~segments[i].rlike(r"\A[\[{]")), on_close
    )
    return concat(open_results, close_results)
