"""Test that key conflicts between batches resolve as in a sequential load, in few passes."""

import random

import pyarrow as pa

from footfall.operators.claims import resolve_claims
from footfall.sources.scratch import Scratch
from tests.rows import to_sorted_tuples

CLAIMS_SCHEMA = pa.schema({"batch_id": pa.int64(), "key": pa.int64()})


class CountingScratch(Scratch):
    """Scratch storage that counts conflict resolution passes.

    The count starts at -1 because unresolved claims are measured before every pass and once
    more at the end.
    """

    passes = -1

    def save_and_measure(self, rows, /, **metrics):
        self.passes += 1
        return super().save_and_measure(rows, **metrics)


def settle(spark, batches, **options):
    rows = [
        {"batch_id": batch_id, "key": key}
        for batch_id, keys in batches.items()
        for key in keys
    ]
    claims_df = spark.createDataFrame(pa.Table.from_pylist(rows, CLAIMS_SCHEMA))
    with CountingScratch(spark) as scratch:
        accepted_df = resolve_claims(
            scratch.save(claims_df), ["key"], scratch, **options
        )
        return to_sorted_tuples(accepted_df), scratch.passes


def resolve_claims_sequentially(batches):
    batch_by_key = {}
    for batch_id in sorted(batches):
        if batch_by_key.keys().isdisjoint(batches[batch_id]):
            batch_by_key |= dict.fromkeys(batches[batch_id], batch_id)
    return sorted((batch_id, key) for key, batch_id in batch_by_key.items())


def test_resolves_chain_of_1000_batches_in_one_pass(spark):
    batches = {i * 10**6: {i, i + 1} for i in range(-500, 500)}
    assert settle(spark, batches) == (resolve_claims_sequentially(batches), 1)


def test_resolves_conflicts_across_blocks_with_hot_key(spark):
    rng = random.Random(0)
    batches = {batch_id: set(rng.sample(range(400), 2)) for batch_id in range(190)}
    for batch_id in range(0, 190, 3):
        batches[batch_id].add(-1)
    accepted, passes = settle(spark, batches | {None: {1, 2}}, mask_words=1)
    assert accepted == resolve_claims_sequentially(batches) and 1 < passes <= 3


def test_empty_input_requires_no_passes(spark):
    assert settle(spark, {}) == ([], 0)
