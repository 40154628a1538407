"""Tests that load counts stay exact when executor loss is simulated by dropping shuffle output."""

import random
import threading

import pytest

from footfall.queries import loads
from tests.rows import to_multiset, run_sql


@pytest.fixture
def retried_stages(spark):
    """Unregister all shuffle output at random intervals; yield a function counting retried stages."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    rng = random.Random(0)
    scheduler = sc._jsc.sc().dagScheduler()
    output_tracker = sc._jsc.env().mapOutputTracker()
    first_stage_id = scheduler.nextStageId()

    def drop_shuffle_outputs():
        while not stop_event.wait(rng.uniform(0.1, 1.0)):
            output_tracker.removeOutputsOnExecutor(sc._jsc.env().executorId())

    def count_retried_stages():
        stage_ids = range(first_stage_id, scheduler.nextStageId())
        stages = filter(None, map(sc.statusTracker().getStageInfo, stage_ids))
        return sum(stage.currentAttemptId > 0 for stage in stages)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield count_retried_stages
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loads.ingest_events, loads.INGEST_EVENTS_SQL),
        (loads.nightly_backfill, loads.NIGHTLY_BACKFILL_SQL),
    ],
    ids=["ingest", "nightly"],
)
def test_load_is_exact_after_stage_retries(
    spark, awkward_dir, retried_stages, query, sql
):
    expected = to_multiset(run_sql(awkward_dir, sql)[1])
    for _ in range(10):
        assert to_multiset(query(spark, awkward_dir)) == expected
        if retried_stages():
            return
    pytest.fail("no loss hit a running job")
