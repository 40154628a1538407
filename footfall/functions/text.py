"""String helpers for page URLs, client names and error signatures."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

UNKNOWN = "?"


def strip_query_and_fragment(url: Column | str) -> Column:
    """Strip a URL's query string and fragment. The result may be empty and never contains ``#``."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def extract_client(user_agent: Column | str) -> Column:
    """Return the leading ``client/version`` token of a user agent, or ``?`` if there is none."""
    first_token = substring_index(user_agent, " ", 1)
    return when(first_token != "", first_token).otherwise(UNKNOWN)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # For ASCII-only text, ``lower`` is equivalent to ``translate`` and much faster.
    fast_path = when(octet_length(text) == length(text), lower(text))
    return fast_path.otherwise(translate(text, ascii_uppercase, ascii_lowercase))


def message_signature(message: Column | str) -> Column:
    """Return a message's first line in lowercase, masking words that contain a digit with ``#``."""
    first_line = substring_index(coalesce(message, lit("")), "\n", 1)
    normalized = trim(regexp_replace(first_line, r"[ \t]+", " "))
    return lower_ascii(
        regexp_replace(normalized, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")
    )
