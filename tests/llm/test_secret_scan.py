"""Secret scanning tests. All credentials in this file are fake."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from footfall.llm import queries
from footfall.llm.automaton import compile_matcher
from footfall.llm.secret_scan import (
    RULES,
    Rule,
    compile_rules,
    find_secrets,
    mask_secrets,
    scan_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    collect_and_check_rows,
    write_corpus,
)

SCANNER = compile_rules(RULES)
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "token",
        "API_Key",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é",
        ".",
        "AKIA",
        "A1" * 4,
    ),
    *(
        "ab01" * 3,
        "ghp_",
        "xoxb-",
        "sk_test_",
        "AIza",
        "eyJa",
        ".eyJb.",
        "Authorization: Bearer ",
    ),
    "-----BEGIN RSA PRIVATE KEY-----\n",
]
TEXT_STRATEGY = some.lists(some.sampled_from(FRAGMENTS), max_size=40).map("".join)


def by_regular_expressions(text):
    spans = [
        (match.start("secret"), rule_index, rule.kind, match.end("secret"))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?a:{rule.context})(?P<secret>{rule.secret})", text or ""
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@settings(deadline=None, database=None, max_examples=300)
@given(some.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_single_pass_scan_matches_per_rule_regexes(texts):
    actual = scan_texts(SCANNER, [text.encode() for text in texts])
    assert actual == list(map(by_regular_expressions, texts))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é Secret = 'abcdef'", [("assign", 12, 18)]),
        ("secret=abcde", []),
        ("token=token: swallowed", []),
        ("xAKIA" + "Z" * 16, [("access", 1, 21)]),
        ("AKIA" + "Z" * 15, []),
        ("f" * 23 + " " + "f" * 24, [("hex", 24, 48)]),
        ("ghp_" + "X" * 36, [("github", 0, 40)]),
        ("token" + " " * 5000 + "=zzzzzz", [("assign", 5006, 5012)]),
    ],
    ids=range(8),
)
def test_match_boundaries(text, spans):
    assert scan_texts(SCANNER, [b"token=", text.encode(), b"f"]) == [[], spans, []]


def test_dfa_is_minimal_and_state_propagates_across_chunks():
    assert len(compile_matcher("(a|b)*abb").moves) == 5
    parity_dfa = compile_matcher("(aa)*")
    states = parity_dfa.states(np.frombuffer(b"a" * 1001, np.uint8))
    assert list(parity_dfa.accepts[states]) == [0, 1] * 500 + [0]


@pytest.mark.parametrize("secret", ["a*", "^a", r"(a)\1", "a+?"])
def test_rejects_patterns_unsupported_by_dfa(secret):
    with pytest.raises(ValueError):
        compile_rules([Rule("odd", secret)])


def test_scans_and_masks_edge_case_rows(spark):
    rows = [(1, f"é token={HEX} end", "a"), (2, prose(2, 400_000) + " " + HEX, "a")]
    rows += EDGE_CASE_DOCUMENTS
    for row in collect_and_check_rows(find_secrets(create_df(spark, rows)), rows):
        assert list(map(tuple, row.secrets)) == by_regular_expressions(row.text)
    masked = {
        (row.doc_id, row.text) for row in mask_secrets(create_df(spark, rows)).collect()
    }
    assert masked == {
        (doc_id, text and text.replace(HEX, "[secret]")) for doc_id, text, _ in rows
    }


def test_query_returns_spans_and_digest(spark, tmp_path):
    documents = [(1, f"token={HEX} ghp_{'X' * 36}", "a"), (2, None, "a")]
    rows = queries.secret_scan(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    base_spans = "assign:0:38,hex:6:38"
    assert sorted(map(tuple, rows)) == [
        (
            1,
            1,
            0,
            1,
            sha256(base_spans.encode()).hexdigest(),
            base_spans + ",github:39:79",
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_query_assignment_span_includes_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = ["é Secret = 'abcdef'", "password = abcde", f"my_API_KEY: AKIA{'Z' * 16}"]
    documents = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    rows = queries.secret_scan(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    expected = [
        (1, 0, 0, "assign:2:18"),
        (0, 0, 0, ""),
        (1, 1, 0, "assign:3:32,access:12:32"),
    ]
    assert sorted(map(tuple, rows)) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(expected)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.secret_scan(spark, write_corpus(tmp_path)).collect() == []
