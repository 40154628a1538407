"""Synthetic data tests: validity, expected distributions and determinism for a given seed."""

import json
import uuid
from collections import Counter
from math import sqrt

from footfall import Dataset
from footfall.operators.synthetic import generate_events
from footfall.plans import seeding
from footfall.queries.setting import NOW
from footfall.schema import EVENT_WEIGHTS, PLATFORMS
from tests.rows import to_multiset


def assert_matches_distribution(values, weights):
    counts = Counter(values)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        prob = weight / sum(weights.values())
        sample_size = counts.total()
        assert (
            abs(counts[value] - sample_size * prob)
            <= 5 * sqrt(sample_size * prob * (1 - prob)) + 1
        )


def assert_distinct_uuids(values, expected_count):
    assert len(values) == expected_count and values == {
        str(uuid.UUID(value)) for value in values
    }


def test_generated_events_depend_on_seed_not_partitioning(spark, awkward_dir):
    sessions = Dataset(spark, awkward_dir).sessions
    events = to_multiset(generate_events(sessions, 200, NOW))
    assert to_multiset(generate_events(sessions.repartition(5), 200, NOW)) == events
    assert not to_multiset(generate_events(sessions, 200, NOW, seed=1)) & events


def test_seeding_is_idempotent(store):
    for expected_inserts in (10, 0):
        seeding.seed_accounts(store, 5, NOW, sessions_per_user=2)
        assert seeding.seed_events(store, 10, NOW) == expected_inserts
    assert [table.read().count() for table in store.tables.values()] == [5, 10, 10, 0]
