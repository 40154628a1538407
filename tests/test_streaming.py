"""Streaming job tests: run limits, restarts and state across micro-batch boundaries."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from footfall import schema
from footfall.plans.drills import PlannedStop, stopping_after
from footfall.queries import streams
from footfall.queries.setting import utc
from footfall.sources.feeds import read_feed_stream
from footfall.streaming import detectors, monitors
from footfall.streaming.loader import Loader, RunTotals
from footfall.streaming.replay import Replay
from tests import plain
from tests.rows import (
    NOON,
    create_arrow_table,
    noon_plus,
    to_multiset,
    make_feed_rows,
    collect_dicts,
    make_event,
    create_df,
    to_sorted_tuples,
    read_rows,
    record,
    make_session,
    uid,
    user,
    seed_user_and_session,
)


@pytest.fixture
def inbox(tmp_path):
    """Write three feed files with 2, 2 and 1 valid records, plus one invalid record each."""
    folder = tmp_path / "inbox"
    folder.mkdir()
    for index, valid_count in enumerate((2, 2, 1)):
        payloads = [record(occurred_at=f"2026-0{3 - index}-01")] * valid_count + ["{}"]
        path = folder / f"{index}.parquet"
        pq.write_table(
            create_arrow_table(make_feed_rows(payloads, first=10 * index), schema.FEED),
            path,
        )
        os.utime(path, (time.time() - 60 + index,) * 2)
    return str(folder)


@pytest.fixture
def accounts(spark):
    sessions = create_df(
        spark, [make_session(1, owner=1), make_session(2, owner=2)], schema.SESSIONS
    )
    return sessions, create_df(spark, [user(1), user(2)], schema.USERS)


def create_replay(spark, tmp_path, *batches):
    rows = [
        row | {"part": index} for index, batch in enumerate(batches) for row in batch
    ]
    events = create_df(spark, rows, schema.columns(schema.EVENTS, part=schema.LONG))
    return Replay(events, col("part"), str(tmp_path / "replay"))


def drain_with_retries(job):
    """Drain a job, failing each micro-batch once after its writes to force a retry."""
    original_commit = job.commit
    failed_txn_ids = set()

    def fail_once(batch, txn_id, scratch):
        original_commit(batch, txn_id, scratch)
        if txn_id not in failed_txn_ids:
            failed_txn_ids.add(txn_id)
            raise PlannedStop

    job.commit = fail_once
    while True:
        try:
            job.drain()
            break
        except StreamingQueryException as exc:
            assert "PlannedStop" in str(exc)
    job.commit = original_commit


def collect_snapshots(replay, job, *columns):
    """Return the job's result after each replayed batch and after the job finishes."""
    snapshots = []
    while replay.deliver():
        drain_with_retries(job)
        snapshots.append(to_sorted_tuples(job.result(), *columns))
    job.finish()
    job.finish()
    return [*snapshots, to_sorted_tuples(job.result(), *columns)]


def test_limits_apply_between_batches_and_next_run_resumes(spark, store, inbox):
    def create_loader():
        return Loader(
            read_feed_stream(spark, inbox, files_per_batch=1),
            seed_user_and_session(store),
        )

    assert create_loader().run(row_limit=3) == RunTotals(
        1, batches=2, records=6, stored_events=4
    )
    assert store.events.read().count() == 4
    assert create_loader().run(until_idle=True) == RunTotals(
        2, batches=1, records=2, stored_events=1
    )
    assert create_loader().run(time_limit=0.5) == RunTotals(3)
    assert store.events.partitions() == ["2026-01-01", "2026-02-01", "2026-03-01"]
    assert (store.events.read().count(), store.dead_letters.read().count()) == (5, 3)
    assert spark.streams.active == []


def test_time_limit_lets_running_batch_finish(spark, store, inbox):
    feed = read_feed_stream(spark, inbox, files_per_batch=1)
    loader = Loader(
        feed, seed_user_and_session(store), after_batch=lambda: time.sleep(3)
    )
    assert loader.run(time_limit=3) == RunTotals(
        1, batches=1, records=3, stored_events=2
    )
    assert (store.events.read().count(), store.dead_letters.read().count()) == (2, 1)


def test_loader_recovers_from_failure_between_writes(spark, store, inbox):
    feed = read_feed_stream(spark, inbox)
    with stopping_after(seed_user_and_session(store)) as failing_store:
        Loader(feed, failing_store).run()
    events = to_multiset(store.events.read())
    assert (events.total(), store.dead_letters.read().count()) == (5, 0)
    Loader(feed, store).drain()
    assert (
        to_multiset(store.events.read()) == events
        and store.dead_letters.read().count() == 3
    )
    assert to_sorted_tuples(
        store.ledger.read(), "stored_events", "repeats", "dead_letters"
    ) == [(5, 0, 3)]


def test_stream_ingest_matches_row_by_row_reference_load(spark, data_dir):
    user_ids = {row["user_id"] for row in read_rows(data_dir, "app_users")}
    session_ids = {row["session_id"] for row in read_rows(data_dir, "app_sessions")}
    feed = read_rows(data_dir, "raw_events")
    stored = read_rows(data_dir, "web_events")
    expected = [
        {"event_id": None, "event_type": event_type, **values}
        | {"event_month": values["occurred_at"].date().replace(day=1)}
        for event_type, values in plain.expected_inserted_events(
            feed, stored, user_ids, session_ids
        )
    ]
    inserted = collect_dicts(streams.stream_ingest(spark, data_dir))
    assert set(to_multiset(inserted + stored, *schema.EVENT_KEY).values()) == {1}
    source_ids = {row["event_id"] for row in expected}
    masked = [
        row if row["event_id"] in source_ids else row | {"event_id": None}
        for row in inserted
    ]
    assert to_multiset(masked) == to_multiset(expected, *inserted[0])


def test_hourly_counts_include_late_events(spark, tmp_path):
    replay = create_replay(
        spark,
        tmp_path,
        [make_event(1)],
        [make_event(2), make_event(3, time=noon_plus(days=-80))],
    )
    job = monitors.HourlyCounts(replay.stream(), str(tmp_path / "job"))
    first, second, _ = collect_snapshots(replay, job, "hour", "total")
    assert (first, second) == ([(NOON, 1)], [(noon_plus(days=-80), 1), (NOON, 2)])


def test_watchlist_adds_and_removes_users(spark, tmp_path, accounts):
    non_error_events = [make_event(n) for n in range(10, 20)] + [
        make_event(n, session=2) for n in range(20, 29)
    ]
    replay = create_replay(
        spark,
        tmp_path,
        [make_event(1, "error"), make_event(2, "error", session=2)],
        non_error_events,
    )
    job = monitors.ErrorWatchlist(replay.stream(), *accounts, str(tmp_path / "job"))
    assert collect_snapshots(replay, job, "user_id", "total_events", "error_rate_pct")[
        :2
    ] == [
        [(uid(1), 1, 100.0), (uid(2), 1, 100.0)],
        [(uid(2), 10, 10.0)],
    ]


def test_deduplication_keys_do_not_expire(spark, tmp_path):
    old_time = noon_plus(days=-400)
    second_batch = [make_event(1, "click", old_time), make_event(1, "click")]
    replay = create_replay(
        spark,
        tmp_path,
        [make_event(1, "signup", old_time), make_event(1, "error", old_time)],
        second_batch,
    )
    job = monitors.EventDeduplicator(
        replay.stream(), str(tmp_path / "job"), ["event_type"]
    )
    *_, deduplicated = collect_snapshots(replay, job, "occurred_at", "event_type")
    assert deduplicated == [(old_time, "error"), (NOON, "click")]


def test_alerts_are_written_when_their_window_closes(spark, tmp_path, accounts):
    second_batch = [
        make_event(3, "error", session=2),
        *(make_event(n, "error", noon_plus(hours=5)) for n in (4, 5, 6)),
    ]
    replay = create_replay(
        spark, tmp_path, [make_event(1, "error"), make_event(2, "error")], second_batch
    )
    job = detectors.PlatformAlerts(replay.stream(), *accounts, str(tmp_path / "job"))
    first_alerts, last_alerts = (
        [(noon_plus(hours=h, minutes=m), 3) for m in (-45, -30, -15, 0)] for h in (0, 5)
    )
    assert collect_snapshots(replay, job, "window_start", "error_count") == [
        [],
        first_alerts,
        first_alerts + last_alerts,
    ]


def test_visits_span_batches_and_split_when_inactivity_gap_is_exceeded(spark, tmp_path):
    last_start = noon_plus(minutes=60, microseconds=1)
    first_end = noon_plus(minutes=30)
    last_end = noon_plus(minutes=80)
    second_batch = [
        make_event(2, time=first_end),
        make_event(3, "error", last_start),
        make_event(4, time=last_end),
    ]
    replay = create_replay(spark, tmp_path, [make_event(1, "purchase")], second_batch)
    job = detectors.Visits(replay.stream(), str(tmp_path / "job"))
    first_visit = (uid(1), NOON, first_end, 2, 1, 0)
    last_visit = (uid(1), last_start, last_end, 2, 0, 1)
    assert collect_snapshots(replay, job) == [
        [],
        [first_visit],
        [first_visit, last_visit],
    ]


def test_out_of_order_replay_raises(spark, tmp_path):
    replay = create_replay(
        spark, tmp_path, [make_event(1)], [make_event(2, time=noon_plus(days=-1))]
    )
    with pytest.raises(RuntimeError, match="late rows"):
        replay.play(detectors.Visits(replay.stream(), str(tmp_path / "job")))


def test_far_future_event_does_not_advance_watermark_and_late_event_is_quarantined(
    spark, tmp_path
):
    batches = (
        [make_event(1), make_event(2, time=utc(2236, 1, 1))],
        [make_event(3)],
        [make_event(4, time=noon_plus(days=-1))],
    )
    replay = create_replay(spark, tmp_path, *batches)
    job = detectors.Visits(replay.stream(), str(tmp_path / "job"))
    query = job.start()
    while replay.deliver():
        query.processAllAvailable()
    query.stop()
    job.finish()
    assert to_sorted_tuples(job.result(), "event_count") == [(2,)]
    quarantined = to_sorted_tuples(job.untimely.read(), "event_id", "reason")
    assert quarantined == [(uid(2), "early"), (uid(4), "late")]


def test_error_bursts_report_out_of_order_events(spark, tmp_path):
    burst = [make_event(n, "error", noon_plus(minutes=n)) for n in range(3)]
    replay = create_replay(
        spark, tmp_path, burst, [make_event(9, "click", noon_plus(seconds=90))]
    )
    job = detectors.ErrorBursts(replay.stream(), str(tmp_path / "job"))
    with pytest.raises(RuntimeError, match="late rows"):
        replay.play(job)
    assert to_sorted_tuples(job.untimely.read(), "event_id", "reason") == [
        (uid(9), "late")
    ]


def test_pre_epoch_events_are_not_late(spark, tmp_path):
    pre_epoch_time = utc(1969, 12, 31, 15)
    replay = create_replay(
        spark, tmp_path, [make_event(1, time=pre_epoch_time), make_event(2)]
    )
    job = replay.play(detectors.Visits(replay.stream(), str(tmp_path / "job")))
    assert to_sorted_tuples(job.result(), "first_at") == [(pre_epoch_time,), (NOON,)]


def test_old_clicks_are_evicted_from_join_state(spark, tmp_path):
    pairs = [
        [make_event(n, k, noon_plus(days=n), page_url="/") for k in ("click", "error")]
        for n in range(5)
    ]
    replay = create_replay(spark, tmp_path, sum(pairs, []))
    job = replay.play(detectors.FailingClicks(replay.stream(), str(tmp_path / "job")))
    click_state = (
        spark.read.format("statestore").option("joinSide", "left").load(job.checkpoint)
    )
    assert (job.result().count(), click_state.count()) == (5, 1)


def test_clicks_join_errors_from_later_batches(spark, tmp_path):
    error_events = [
        make_event(2, "error", noon_plus(seconds=60), page_url="/a#x"),
        make_event(3, "error", noon_plus(seconds=60, microseconds=1), page_url="/a"),
        make_event(4, "error", page_url="/b"),
    ]
    replay = create_replay(
        spark, tmp_path, [make_event(1, "click", page_url="/a?q")], error_events
    )
    job = detectors.FailingClicks(replay.stream(), str(tmp_path / "job"))
    assert collect_snapshots(replay, job, "click_id", "error_id", "page")[-1] == [
        (uid(1), uid(2), "/a")
    ]


def test_error_burst_extends_across_batches_until_non_error_event(spark, tmp_path):
    event_types = ["error"] * 4 + ["click", "error", "error"]
    events = [
        make_event(n, event_type, noon_plus(days=n))
        for n, event_type in enumerate(event_types)
    ]
    replay = create_replay(
        spark, tmp_path, events[:2], events[2:3], events[3:6], events[6:]
    )
    job = detectors.ErrorBursts(replay.stream(), str(tmp_path / "job"))
    expected = [[], [(uid(0), 3)], [(uid(0), 4)], [(uid(0), 4)]]
    assert collect_snapshots(replay, job, "first_event_id", "errors")[:4] == expected
