import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from footfall.llm import queries
from footfall.llm.gray_index import find_spanning_edges
from footfall.llm.simhash import group_near_duplicates
from footfall.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    prose,
    collect_and_check_rows,
    write_corpus,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[i : i + 3]), 42):064b}" for i in starts
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force(fingerprints, max_distance):
    return groups(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*pair) <= max_distance
        ),
    )


@pytest.mark.parametrize(("limit", "leaf_size"), [(3, 3), (3, 1024), (4, 50)])
def test_index_connected_components_match_brute_force(spark, limit, leaf_size):
    rng = random.Random(limit)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(limit - 1, limit + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    dense_cluster = [fingerprints[2] ^ low_bits for low_bits in range(400)]
    fingerprints = sorted({fp - 2**63 for fp in fingerprints + dense_cluster})
    with Scratch(spark) as scratch:
        fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        edges = (
            find_spanning_edges(fingerprints_df, limit, scratch, leaf_size)
            .distinct()
            .collect()
        )
    assert groups(fingerprints, edges) == brute_force(fingerprints, limit)


def test_assigns_fingerprints_and_components_to_edge_case_rows(spark):
    input_rows = [
        (1, "ONE", "a"),
        (None, prose("same id", 55), "a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = collect_and_check_rows(
        group_near_duplicates(create_df(spark, input_rows)), input_rows
    )
    assert all(row.fingerprint % 2**64 == plain_fingerprint(row.text) for row in rows)
    duplicates = {
        (row.doc_id, row.component_id) for row in rows if row.doc_id != row.component_id
    }
    assert duplicates == {
        (9004, 1),
        (9002, 9001),
        (9003, 9001),
        (None, 9001),
        (None, 9006),
    }


def test_query_groups_near_duplicates_transitively(spark, tmp_path):
    rng, words, texts = (
        random.Random(5),
        prose(5, 600).split(),
        [None, "a b", "a b c d"],
    )
    for step in range(60):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts += [" ".join(words), prose(step + 10, 30)]
    fingerprints = list(map(plain_fingerprint, texts))
    components = brute_force(set(fingerprints), 3)
    assert any(
        distance(fp, other) > 3 for fp in fingerprints for other in components[fp]
    )
    expected = [
        (n, f"{fp:016x}", min(map(fingerprints.index, components[fp])))
        for n, fp in enumerate(fingerprints)
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(n, text, "a") for n, text in enumerate(texts)]
    )
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, data_dir).collect()))
        == expected
    )
