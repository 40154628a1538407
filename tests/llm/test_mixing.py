from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_df, prose, write_corpus


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(
    spark, tmp_path
):
    # The 9,000 words are weighted 1:2:3:1. "b" hits the cap first, "a" only after redistribution.
    sizes = {"B": 5000, "a": 1000, "b": 100, None: 2900}
    texts = [
        (prose(n, 50), source)
        for source, size in sizes.items()
        for n in range(size // 50)
    ]
    documents = [
        (doc_id, *row) for doc_id, row in enumerate([*texts, (None, "a"), ("", "b")])
    ]
    rows = queries.source_mix(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    targets = {"B": 2850, "a": 3000, "b": 300, None: 2850}
    assert sorted(row.doc_id for row in rows) == list(range(len(documents)))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], target)
        }
        assert sum(row.taken for row in source_rows) == target
    assert all(row.taken <= 3 * row.size for row in rows)


def test_shards_contain_disjoint_blocks_of_source_text(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SOURCES_PER_TREE", 2)
    input_rows = [
        (n, prose(n, 20 + n), "acd"[n % 3]) for n in range(90)
    ] + EDGE_CASE_DOCUMENTS
    weights = {
        "source": ["a", "a", "b", "c", None, "absent"],
        "weight": [1, 2, 4, 1, None, 9],
    }
    weights = spark.createDataFrame(pa.table(weights))

    def collect_segments(docs_df):
        mix = mixing.mix_sources(
            docs_df, weights, share=0.1, block_words=16, shard_blocks=50
        )
        return mix.texts(docs_df).collect()

    segments = collect_segments(create_df(spark, input_rows))
    assert Counter(segments) == Counter(
        collect_segments(create_df(spark, input_rows[::-1]).repartition(5))
    )

    words = {
        (doc_id, source): (text or "").encode().split()
        for doc_id, text, source in input_rows
    }
    total_words = sum(map(len, words.values()))
    usage_counts = Counter()
    slot_counts = Counter()
    for segment in segments:
        positions = range(segment.first_word, segment.first_word + segment.n_words)
        assert segment.text.encode().split() == [
            words[segment.doc_id, segment.source][n] for n in positions
        ]
        usage_counts.update(
            (segment.source, segment.epoch, segment.doc_id, pos) for pos in positions
        )
        slot_counts.update(
            (segment.shard, segment.place, segment.block_offset + n)
            for n in range(len(positions))
        )
    assert set(usage_counts.values()) == set(slot_counts.values()) == {1}
    expected = {
        source: round(total_words * weight / 70)
        for source, weight in {"a": 2, "b": 4, "c": 1}.items()
    }
    assert Counter(key[0] for key in usage_counts) == expected
    source_a_size = sum(
        len(doc_words) for (_, source), doc_words in words.items() if source == "a"
    )
    assert (
        sum(key[:2] == ("a", 0) for key in usage_counts)
        == source_a_size
        < expected["a"]
    )
    block_counts = Counter(shard for shard, _, offset in slot_counts if offset == 0)
    assert (
        len(block_counts) > 10
        and max(block_counts.values()) - min(block_counts.values()) <= 2
    )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_samples_follow_hypergeometric_distribution(scale):
    counts = np.array([50, 0, 30, 20]) * scale
    size = 40 * scale
    rng = np.random.default_rng(0)
    draws = np.array(
        [mixing.sample_hypergeometric(counts, size, rng) for _ in range(3000)]
    )
    assert (
        (draws.sum(axis=1) == size).all()
        and (0 <= draws).all()
        and (draws <= counts).all()
    )
    probs = counts / counts.sum()
    assert draws.mean(axis=0) == pytest.approx(size * probs, rel=0.02)
    assert draws.var(axis=0) == pytest.approx(size * probs * (1 - probs) * 0.6, rel=0.1)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 256, 1000])
def test_blocks_are_permuted(size):
    index = np.arange(size + 1)
    perm_a, perm_b = (
        mixing.permute_index(index, 0 * index + size, 0 * index + key) for key in (1, 2)
    )
    assert sorted(perm_a) == list(index) and perm_a[-1] == size
    assert size < 7 or list(perm_a) != list(perm_b)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.source_mix(spark, write_corpus(tmp_path)).collect() == []
