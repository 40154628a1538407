"""Find and mask credentials in a single automaton pass, regardless of the number of rules.

A backward pass over a batch of texts marks the offsets where any rule's match starts. Each rule's
own automaton then runs forward from only those few offsets to find the end of the match.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from footfall.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_matcher,
    compile_start_finder,
)
from footfall.llm.tasks import map_texts


class Rule(NamedTuple):
    """A detection rule that matches ``context`` followed by ``secret``, both greedily.

    A match is reported if the secret has at least ``min_length`` bytes. Shorter matches still
    consume their input. The span covers only the secret unless ``whole_match`` adds the context.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    whole_match: bool = False


# Generic patterns: credential assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Published formats for common service keys and standard tokens.
FORMAT_RULES = (
    Rule("github", "(gh[oprsu]_|github_pat_)[A-Za-z0-9_]+", min_length=40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    Rule("stripe", "[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    Rule("google", "AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=36),
    Rule(
        "bearer",
        "[A-Za-z0-9+/_.~=-]+",
        context="(?i:authorization: *bearer) +",
        min_length=16,
    ),
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=]+(\r?\n[A-Za-z0-9+/=]+)*",
        context=r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----[ \r\n]*",
        min_length=40,
    ),
)
RULES = BASE_RULES + FORMAT_RULES


class Scanner(NamedTuple):
    """Compiled rules: a shared match-start automaton plus per-rule context and secret automata."""

    rules: tuple[Rule, ...]
    starts: Automaton
    parts: tuple[tuple[Automaton, Automaton], ...]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the (``kind``, ``start``, ``end``) spans in each full text.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by rule order.
    Each rule yields its leftmost non-overlapping matches; matches of different rules may overlap.
    Null or empty text has no spans. Rows are scanned independently without a shuffle, so duplicate
    rows get the same result. An existing ``secrets`` column is replaced, other columns are
    preserved, and empty input yields empty output.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets", map_texts(partial(scan_texts, compile_rules(rules)), return_type)
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[secret]"
) -> DataFrame:
    """Replace each group of overlapping secrets in ``text`` with ``mask``, preserving nulls."""
    masked = map_texts(partial(_mask_texts, compile_rules(rules), mask), "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def compile_rules(rules: Sequence[Rule]) -> Scanner:
    """Compile rules into transition tables, rejecting secret patterns that match empty input."""
    matchers = tuple(
        (compile_matcher(rule.context), compile_matcher(rule.secret)) for rule in rules
    )
    if any(secret.accepts[secret.start] for _, secret in matchers):
        raise ValueError("a secret must have at least one byte")
    start_finder = compile_start_finder(
        [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
    )
    return Scanner(tuple(rules), start_finder, matchers)


def scan_texts(
    scanner: Scanner, texts: list[bytes]
) -> list[list[tuple[str, int, int]]]:
    """Return the sorted (kind, start, end) spans of each UTF-8 text, as code point offsets."""
    joined = SEPARATOR.join(texts)
    data = np.frombuffer(joined, np.uint8)
    states = scanner.starts.states(data[::-1])[::-1]
    match_starts = np.flatnonzero((scanner.starts.accepts != 0)[states])
    rule_masks = scanner.starts.accepts[states[match_starts]]
    spans = sorted(
        (start if rule.whole_match else secret_start, rule_index, end)
        for rule_index, (rule, matchers) in enumerate(zip(scanner.rules, scanner.parts))
        for start, secret_start, end in _find_matches(
            *matchers, joined, match_starts[(rule_masks >> rule_index) & 1 == 1]
        )
        if end - secret_start >= rule.min_length
    )

    text_starts = np.cumsum([0] + [len(text) + len(SEPARATOR) for text in texts])
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    spans_by_text = [[] for _ in texts]
    for start, rule_index, end in spans:
        text_index = text_starts.searchsorted(start, "right") - 1
        byte_offsets = np.array([text_starts[text_index], start, end])
        char_base, char_start, char_end = (
            byte_offsets - continuation_offsets.searchsorted(byte_offsets)
        ).tolist()
        spans_by_text[text_index].append(
            (
                scanner.rules[rule_index].kind,
                char_start - char_base,
                char_end - char_base,
            )
        )
    return spans_by_text


def _find_matches(
    context: Automaton, secret: Automaton, data: bytes, starts: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield a rule's leftmost non-overlapping matches as (start, secret start, end) in bytes."""
    index = 0
    while index < len(starts):
        for secret_start in reversed(
            list(context.match_ends(data, int(starts[index])))
        ):
            if end := max(secret.match_ends(data, secret_start), default=0):
                break
        yield int(starts[index]), secret_start, end
        index = starts.searchsorted(end)


def _mask_texts(scanner: Scanner, mask: str, texts: list[bytes]) -> list[str]:
    results = []
    for encoded, spans in zip(texts, scan_texts(scanner, texts)):
        text = encoded.decode(errors="replace")
        unmasked_parts = []
        cursor = 0
        for _, start, end in spans:
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        results.append(mask.join([*unmasked_parts, text[cursor:]]))
    return results
