import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa

from footfall.llm import queries
from footfall.llm.line_dedup import remove_duplicate_runs
from footfall.llm.suffix_array import INITIAL_PREFIX_LENGTH, build_suffix_array
from footfall.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    collect_and_check_rows,
    write_corpus,
)


def split_lines(text):
    """Split text into encoded lines, attaching blank lines to the preceding line."""
    lines = []
    for line in (text or "").encode().split(b"\n"):
        if line.strip() or not lines:
            lines.append(line)
        else:
            lines[-1] += b"\n" + line
    return lines


def brute_force(rows, min_lines, min_words):
    """Deduplicate each text by comparing every run of lines with all earlier runs."""
    documents = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    line_counts = Counter(
        line.strip() for _, text in documents for line in split_lines(text)
    )
    seen, results = set(), {}
    for doc_id, text in documents:
        lines, removed = [line.strip() for line in split_lines(text)], set()
        for start in range(len(lines)):
            for end in range(start, len(lines)):
                if not lines[end] or line_counts[lines[end]] == 1:
                    break
                run = tuple(lines[start : end + 1])
                is_long = (
                    len(run) >= min_lines or len(b" ".join(run).split()) >= min_words
                )
                if is_long and run in seen:
                    removed.update(range(start, end + 1))
                seen.add(run)
        deduplicated = b"\n".join(
            line for i, line in enumerate(split_lines(text)) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated.decode() if removed else text,
            len(removed),
        )
    return Counter(results[row[:2]] for row in rows)


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(40)]
    sequences += [[0] * 15, [0] * 11 + [2], [1, 2] * 7, sequences[0]]
    prefix = rng.choices(range(3), k=5 * INITIAL_PREFIX_LENGTH)
    boundary_lengths = [
        depth + delta
        for depth in (
            INITIAL_PREFIX_LENGTH,
            2 * INITIAL_PREFIX_LENGTH,
            4 * INITIAL_PREFIX_LENGTH,
        )
        for delta in (-1, 0, 1)
    ]
    sequences += [
        prefix[:length] + tail for length in boundary_lengths for tail in ([], [], [3])
    ]
    sequences += [
        [0] * 5 * INITIAL_PREFIX_LENGTH,
        [0] * 3 * INITIAL_PREFIX_LENGTH + [2],
        prefix,
        prefix,
    ]
    rows, suffixes = [], []
    for sequence_id, sequence in enumerate(sequences):
        for offset, (previous, symbol) in enumerate(zip([None, *sequence], sequence)):
            row = {
                "position": 100 * sequence_id + offset,
                "offset": offset,
                "symbol": symbol,
            }
            rows.append(
                row | {"previous": previous, "remaining": len(sequence) - offset}
            )
            suffixes.append((sequence[offset:], row["position"]))
    adjacent_pairs = pairwise([([], 0), *sorted(suffixes)])
    expected = [
        (position, rank, len(commonprefix([suffix, previous_suffix])))
        for rank, ((previous_suffix, _), (suffix, position)) in enumerate(
            adjacent_pairs
        )
    ]
    with Scratch(spark) as scratch:
        result_df = build_suffix_array(
            spark.createDataFrame(pa.Table.from_pylist(rows)), len(rows), scratch
        )
        assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_duplicate_run_removal_matches_brute_force(spark):
    rng = random.Random(2)
    line_pool = [
        "a",
        "b",
        " b\r",
        "c c",
        "",
        "  ",
        *(prose(size, size) for size in (25, 24, 49, 50)),
    ]
    input_rows = [
        (
            doc_id,
            "\n".join(
                rng.choices([*line_pool, prose(-doc_id, 3)], k=rng.randint(1, 9))
            ),
            "a",
        )
        for doc_id in range(100, 220)
    ]
    input_rows += [
        (1, "w\nx\ny\nz", "a"),
        (2, "before\nw\nx\n\ny\nz\nafter", "a"),
        (3, "x\ny", "a"),
        (4, "again\n" * 20, "a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = collect_and_check_rows(
        remove_duplicate_runs(create_df(spark, input_rows)), input_rows
    )
    assert Counter((r.doc_id, r.text, r.n_removed_lines) for r in rows) == brute_force(
        input_rows, 3, 50
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert [rows_by_id[n].text for n in (1, 2, 3, 4)] == [
        "w\nx\ny\nz",
        "before\nafter",
        "x\ny",
        "again",
    ]
    assert list(map(tuple, rows_by_id[2].removed_runs)) == [(1, 4, 1, 0)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.line_dedup(spark, write_corpus(tmp_path)).collect() == []
