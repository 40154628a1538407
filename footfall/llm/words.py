"""Column expressions for words, word n-grams and lines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from footfall.functions.arrays import index_range, bind_once
from footfall.functions.text import lower_ascii


def _build_run_pattern_excluding(characters: Iterable[str]) -> str:
    """Build a regex that matches one or more characters not in ``characters``.

    They are listed individually because the JVM checks those with a single table lookup, whereas
    it tests ranges sequentially.
    """
    return "[^" + "".join(rf"\x{ord(character):02x}" for character in characters) + "]+"


# Words are delimited by ASCII whitespace.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = _build_run_pattern_excluding(WHITESPACE)

# Terms are also delimited by ASCII punctuation. Matching compares ASCII-lowercased terms.
TERM = _build_run_pattern_excluding(
    chr(code) for code in range(128) if not chr(code).isalnum()
)


def count_words(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD)).cast("long")


def count_terms(text: Column) -> Column:
    """Count the terms in a text."""
    return regexp_count(text, lit(TERM)).cast("long")


def extract_terms(text: Column) -> Column:
    """Extract the ASCII-lowercased terms of a text, in order."""
    return regexp_extract_all(lower_ascii(text), lit(TERM), 0)


def ngram_at(words: Column | str, start: Column, length: Column | int) -> Column:
    """Return ``length`` words from the zero-based index ``start``, joined by spaces."""
    return concat_ws(" ", F.slice(words, start + 1, length))


def word_ngrams(words: Column, length: Column | int) -> Column:
    """Return all n-grams of ``length`` words, in order."""

    def build_ngrams(bound_words: Column) -> Column:
        starts = index_range(size(bound_words) - length + 1)
        return transform(starts, lambda start: ngram_at(bound_words, start, length))

    return bind_once(words, build_ngrams)


def remove_lines(text: Column, line_break: str, line_indices: Column) -> Column:
    """Remove the lines at the zero-based ``line_indices``. A null array leaves the text as is."""

    def select_remaining_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), line_indices), lambda i: lines[i]
        )

    filtered_text = concat_ws(
        "\n", bind_once(split(text, line_break), select_remaining_lines)
    )
    return when(line_indices.isNull(), text).otherwise(filtered_text)
