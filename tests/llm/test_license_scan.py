import random
import re

from footfall.llm import queries
from footfall.llm.license_scan import find_licenses
from footfall.llm.license_templates import FAMILY_NAMES, NOTICES
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    read_rows,
    collect_and_check_rows,
    write_corpus,
)

MIT = NOTICES[0].text


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    # The notices are altered on purpose.
    texts = {
        101: MIT.replace("any person", "any natural or legal person").replace(
            "merge, ", ""
        ),
        102: MIT.replace("without restriction", "with some restriction"),
        103: "Permission is hereby granted free of charge "
        + "x " * 20
        + "without restriction",
        104: " ".join(reversed(MIT.split())),
        105: prose(5, 100_000) + "\n# " + MIT.upper().replace(" ", "\n# "),
    }
    texts |= {
        doc_id: f"{prose(doc_id, 9)} {notice.text}"
        for doc_id, notice in enumerate(NOTICES)
    }
    input_rows = [
        (doc_id, text, "a") for doc_id, text in texts.items()
    ] * 2 + EDGE_CASE_DOCUMENTS
    rows = collect_and_check_rows(
        find_licenses(create_df(spark, input_rows), NOTICES), input_rows
    )
    licenses_by_id = {row.doc_id: row.licenses for row in rows if row.licenses}
    expected = {doc_id: [notice.label] for doc_id, notice in enumerate(NOTICES)}
    labels = {
        doc_id: [match.label for match in matches]
        for doc_id, matches in licenses_by_id.items()
    }
    assert labels == expected | {101: ["mit"], 105: ["mit"]}
    assert 0.6 < licenses_by_id[101][0].score < licenses_by_id[105][0].score == 1
    assert licenses_by_id[105][0].first_word == 100_000


def test_query_finds_same_license_names_as_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(4)
    fragments = [
        "GNU General",
        "public",
        "License",
        "MIT",
        "apache",
        "CC",
        "by",
        "mité",
        "licensed",
    ]
    documents = read_rows(sample_dir, "documents") + [(-1, None, "a")]
    documents += [
        (-n, "-".join(rng.choices(fragments, k=n % 30)), "a") for n in range(2, 200)
    ]
    results = queries.license_scan(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    results = {row.doc_id: row for row in results}
    names = {template.label: template.text.lower().split() for template in FAMILY_NAMES}
    for doc_id, text, _ in documents:
        lowered = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        matches = [
            (pos, label)
            for pos, word in enumerate(words)
            for label, name in names.items()
            if word == name[0] and words[pos : pos + len(name)] == name
        ]
        match_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = sorted({label for _, label in matches})
        row = results[doc_id]
        assert row[1:6] == (len(words), len(matches), *match_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
    assert "cc-by,cc-by-nc" in {row.labels for row in results.values()}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.license_scan(spark, write_corpus(tmp_path)).collect() == []
