"""Tests for batch loads: written rows, rejected rows and idempotent reruns."""

import os

import pytest
from pyspark.sql.functions import explode, expr, lit

from footfall import Dataset, Store, schema
from footfall.operators.traffic import count_by_hour, count_by_type
from footfall.plans import application, backfill, ingest, publish, rollup
from footfall.plans.dimensions import LoadCounts, load_sessions, load_users
from footfall.plans.drills import stopping_after
from footfall.queries import constraints, loads
from footfall.queries.setting import DECLARED_TIMES, NOW, utc
from footfall.sources.feeds import read_feed
from footfall.sources.lease import StoreBusyError
from footfall.sources.scratch import Scratch
from tests import plain
from tests.rows import (
    NOON,
    noon_plus,
    to_multiset,
    make_feed_rows,
    make_event,
    create_df,
    to_sorted_tuples,
    read_rows,
    record,
    make_session,
    uid,
    user,
    seed_user_and_session,
    write_dataset,
)

TIME = "2026-02-01T00:00:00Z"
OUTCOMES = [
    (record(event_id=uid(5), occurred_at=TIME, session_id=uid(99)), "orphan"),
    (record(event_id=uid(5), occurred_at=TIME), "stored"),
    (
        record(event_id=uid(5).upper(), occurred_at=1_769_904_000, method="email"),
        "repeat",
    ),
    (record(event_id=uid(5), occurred_at=TIME, method="kakao"), "conflict"),
    (record(event_id=uid(5), occurred_at="0001-01-01"), "stored"),
    (record(event_id=uid(5), occurred_at="9999-12-31T23:59:59.999999"), "stored"),
    (record(), "stored"),
    (record(), "stored"),
    ("{}", "invalid"),
    ("{}", "invalid"),
    (None, "invalid"),
]


def create_feed_df(spark, payloads, **options):
    return create_df(spark, make_feed_rows(payloads, **options), schema.FEED)


def read_user_and_session_ids(data_dir):
    user_ids = {row["user_id"] for row in read_rows(data_dir, "app_users")}
    return user_ids, {row["session_id"] for row in read_rows(data_dir, "app_sessions")}


def test_users_are_inserted_once_and_never_updated(spark, store):
    rows = [
        user(1, row_id=1, country="US"),
        user(2, row_id=4, country="JP"),
        user(2, row_id=3, country=None, created_at=None),
        user(2, row_id=2, platform="Web"),
        user(3, row_id=5, user_id=None, platform=None),
    ]
    input_df = create_df(spark, rows, schema.NEW_USERS)
    assert load_users(seed_user_and_session(store), input_df, NOW, "a") == LoadCounts(
        5, 2, 1
    )
    assert load_users(store, input_df, NOW, "a") == LoadCounts(5, 2, 0)
    assert to_sorted_tuples(store.users.read()) == [
        (uid(1), NOON, "KR", "web"),
        (uid(2), NOW, "KR", "web"),
    ]
    assert to_sorted_tuples(store.rejected_users.read(), "row_id", "reason") == [
        (2, "platform:not_allowed"),
        (5, "platform:null; user_id:null"),
    ]


def test_loads_with_same_id_keep_all_rejected_rows(spark, store):
    for user_number in (1, 2, 2):
        input_df = create_df(
            spark, [user(user_number, row_id=1, platform="tv")], schema.NEW_USERS
        )
        assert load_users(store, input_df, NOW, "today") == LoadCounts(1, 1, 0)
    assert to_sorted_tuples(store.rejected_users.read(), "user_id") == [
        (uid(1),),
        (uid(2),),
    ]


def test_fault_injection_raises_if_never_triggered(store):
    with pytest.raises(RuntimeError, match="was to be stopped"), stopping_after(store):
        pass


def test_summary_recovers_after_failure_without_rewriting_other_months(spark, store):
    seed_user_and_session(store).import_tables(
        events=create_df(spark, [make_event(1, time=utc(2026, 1, 5))])
    )
    january_files = store.keep_summary().summary.read().inputFiles()
    feed = create_feed_df(spark, [record(), record()])
    with stopping_after(store, store.events) as failing_store:
        ingest.ingest(failing_store, feed, Scratch(spark))
    assert store.summary.read().count() == 1
    ingest.ingest(store, feed, Scratch(spark))
    assert to_multiset(store.summary.read().drop("month")) == to_multiset(
        count_by_hour(store.events.read())
    )
    assert store.summary.read(["2026-01-01"]).inputFiles() == january_files


def test_session_requires_existing_user(spark, store):
    rows = [
        make_session(2, owner=9, row_id=1),
        make_session(2, row_id=2),
        make_session(3, row_id=3, user_id=None),
    ]
    load_sessions(
        seed_user_and_session(store),
        create_df(spark, rows, schema.NEW_SESSIONS),
        NOW,
        "a",
    )
    stored = to_sorted_tuples(store.sessions.read(), "session_id", "user_id")
    assert stored == [(uid(1), uid(1)), (uid(2), uid(1))]
    rejected = to_sorted_tuples(store.rejected_sessions.read(), "row_id", "reason")
    assert rejected == [(1, "user_id:unknown"), (3, "user_id:null")]


def test_interrupted_backfill_completes_on_rerun(spark, store):
    valid = [make_event(n, time=utc(2026, n, 1), url="/") for n in (1, 2, 3)]
    conflicting = [make_event(7, url="/"), make_event(7, referrer="/")]
    rows = [
        row | {"batch_id": 1}
        for row in [*valid, valid[0], *conflicting, make_event(8, session=9)]
    ]
    input_df = create_df(spark, rows, schema.BACKFILL)

    with stopping_after(seed_user_and_session(store), store.events) as failing_store:
        backfill.merge_events(failing_store, input_df, NOW, "a", months_per_commit=2)
    assert store.events.partitions() == ["2026-01-01", "2026-02-01"]
    committed_files = set(store.events.read().inputFiles())

    assert backfill.merge_events(store, input_df, NOW, "a") == LoadCounts(7, 3, 1)
    assert to_multiset(store.events.read(), *schema.EVENTS.names) == to_multiset(valid)
    assert committed_files < set(store.events.read().inputFiles())
    reasons = ["event_id:conflict", "event_id:conflict", "session_id:unknown"]
    assert to_sorted_tuples(store.rejected_events.read(), "reason") == [
        (reason,) for reason in reasons
    ]


def test_nightly_load_rejects_concurrent_runs_and_resumes(spark, store):
    inputs = (
        create_df(spark, [user(1, row_id=1)], schema.NEW_USERS),
        create_df(spark, [make_session(1, row_id=1)], schema.NEW_SESSIONS),
        create_df(spark, [make_event(1) | {"batch_id": 1}], schema.BACKFILL),
    )
    with Store(spark, store.root.path).job_lease("nightly"), pytest.raises(
        StoreBusyError
    ):
        backfill.run_nightly(store, *inputs, NOW)
    with stopping_after(store, store.users) as failing_store:
        backfill.run_nightly(failing_store, *inputs, NOW)
    load_summary = backfill.run_nightly(store, *inputs, NOW)
    assert to_sorted_tuples(
        load_summary, "target", "inserted", "skipped", "rows_after"
    ) == [
        ("events", 1, 0, 1),
        ("sessions", 1, 0, 1),
        ("users", 0, 1, 1),
    ]


def test_rejected_batch_keys_do_not_block_later_batches(spark, store):
    rows = [
        make_event(key) | {"batch_id": batch}
        for batch in range(7)
        for key in (batch, batch + 1)
    ]
    input_df = create_df(spark, rows, schema.BACKFILL)
    for _ in range(2):
        batch_results = backfill.append_batches(
            seed_user_and_session(store), input_df, NOW, "a"
        )
        assert to_sorted_tuples(batch_results, "batch_id", "committed") == [
            (n, n % 2 == 0) for n in range(7)
        ]
        assert to_sorted_tuples(store.events.read(), "event_id") == [
            (uid(n),) for n in range(8)
        ]
    other_df = create_df(spark, [make_event(99) | {"batch_id": 1}], schema.BACKFILL)
    with pytest.raises(RuntimeError, match="holds 8 rows of a, not 1"):
        backfill.append_batches(store, other_df, NOW, "a")


def test_batch_results_match_sequential_load(spark, data_dir):
    rows = read_rows(data_dir, "backfill_events")
    stored = read_rows(data_dir, "web_events")
    sizes = to_multiset(rows, "batch_id")
    expected = plain.expected_batch_violations(
        rows, stored, *read_user_and_session_ids(data_dir), *DECLARED_TIMES
    )
    assert to_sorted_tuples(loads.write_events(spark, data_dir)) == [
        (
            batch,
            sizes[batch,],
            violations,
            not violations,
            0 if violations else sizes[batch,],
        )
        for batch, violations in expected.items()
    ]


def test_ingest_routes_each_record_exactly_once_after_failure(spark, store):
    feed = create_feed_df(spark, [payload for payload, _ in OUTCOMES])
    with stopping_after(seed_user_and_session(store)) as failing_store:
        ingest.ingest(failing_store, feed, Scratch(spark))
    events = to_multiset(store.events.read())
    assert len(to_multiset(store.events.read(), *schema.EVENT_KEY)) == 5
    assert store.dead_letters.read().count() == 0

    for expected_dead_letters in (5, 0):
        result = ingest.ingest(store, feed, Scratch(spark))
        outcomes = [
            outcome
            for _, outcome in to_sorted_tuples(result.outcomes, "feed_seq", "outcome")
        ]
        assert outcomes == [outcome for _, outcome in OUTCOMES]
        assert (result.events_written, result.letters_written) == (
            0,
            expected_dead_letters,
        )
    assert to_multiset(store.events.read()) == events
    assert to_sorted_tuples(
        store.dead_letters.read(), "feed_seq", "raw_json", "error_message"
    ) == [
        (1, OUTCOMES[0][0], "$:orphan"),
        (4, OUTCOMES[3][0], "$:conflict"),
        (9, "{}", "event_type:missing"),
        (10, "{}", "event_type:missing"),
        (11, None, "$:malformed"),
    ]


def test_dead_letters_get_unique_ids_and_are_not_duplicated(spark, store):
    existing = {
        "id": 40,
        "raw_json": "{}",
        "error_message": "prose",
        "received_at": NOON,
    }
    store.import_tables(dead_letters=create_df(spark, [existing], schema.DEAD_LETTERS))
    assert (
        ingest.reject_invalid(
            store, create_feed_df(spark, ["{}", "{}", record()], first=39)
        )
        == 2
    )
    assert (
        ingest.reject_invalid(
            store, create_feed_df(spark, ["{}", "{}", record(), ""], first=39)
        )
        == 1
    )
    assert (
        ingest.reject_invalid(
            store, create_feed_df(spark, ["{}"], first=39), source="other"
        )
        == 1
    )
    dead_letters = to_sorted_tuples(store.dead_letters.read(), *existing)
    assert (
        dead_letters[0] == tuple(existing.values())
        and len({row[0] for row in dead_letters}) == 5
    )


def test_all_invalid_records_become_dead_letters(spark, data_dir):
    feed = read_rows(data_dir, "raw_events")
    validated = [
        row | {"error_message": plain.validate(row["raw_json"], NOON)[2]}
        for row in feed
    ]
    inserted = loads.write_dead_letters(spark, data_dir)
    assert to_multiset(inserted, *validated[0]) == to_multiset(
        [row for row in validated if row["error_message"]]
    )
    id_counts = to_multiset(inserted, "id") + to_multiset(
        read_rows(data_dir, "broken_events"), "id"
    )
    assert set(id_counts.values()) == {1} and (None,) not in id_counts


def test_replay_interrupted_between_writes_creates_no_duplicates(spark, store):
    payloads = [
        record(" SIGNUP"),
        record(" SIGNUP"),
        record("Signup", method="sms"),
        "{}",
    ]
    ingest.ingest(
        seed_user_and_session(store), create_feed_df(spark, payloads), Scratch(spark)
    )
    unrecoverable = to_multiset(store.dead_letters.read().filter("feed_seq > 2"))

    with stopping_after(store) as failing_store:
        ingest.replay(failing_store, ingest.tidy_event_type, Scratch(spark))
    assert (store.events.read().count(), store.dead_letters.read().count()) == (2, 4)
    for recovered in (2, 0):
        outcomes = ingest.replay(store, ingest.tidy_event_type, Scratch(spark))
        assert outcomes.filter("NOT kept").count() == recovered
        assert (
            store.events.read().count() == 2
            and to_multiset(store.dead_letters.read()) == unrecoverable
        )


def test_hourly_summary_merge_is_idempotent(spark, tmp_path):
    summary = rollup.get_hourly_table(spark, str(tmp_path))
    history = [make_event(1), make_event(2, time=noon_plus(days=-60))]
    late_events = [make_event(3, time=noon_plus(minutes=59)), make_event(4, "click")]
    rollup.merge_event_counts(summary, create_df(spark, history), "history")
    february_files = summary.read(["2026-02-01"]).inputFiles()
    for _ in range(2):
        rollup.merge_event_counts(summary, create_df(spark, late_events), "late")
    assert to_multiset(summary.read().drop("month")) == to_multiset(
        count_by_hour(create_df(spark, history + late_events))
    )
    assert summary.read(["2026-02-01"]).inputFiles() == february_files


def test_summary_counts_are_exact_for_any_time_range(spark, tmp_path):
    summary = rollup.get_hourly_table(spark, str(tmp_path))
    events = create_df(
        spark, [make_event(n, time=noon_plus(minutes=10 * n)) for n in range(30)]
    )
    rollup.merge_event_counts(summary, events, "history")
    for start, end in [
        (0, 120),
        (10, 50),
        (50, 70),
        (25, 245),
        (60, 61),
        (30, 30),
        (200, 100),
    ]:
        bounds = noon_plus(minutes=start), noon_plus(minutes=end)
        rollup_counts = rollup.type_counts(summary, events, *bounds)
        assert to_multiset(rollup_counts) == to_multiset(count_by_type(events, *bounds))


def test_text_line_numbers_are_stable_across_split_sizes_and_mtimes(
    spark, store, tmp_path
):
    payloads = [payload or "{\r}{" for payload, _ in OUTCOMES]
    (tmp_path / "feed.jsonl").write_text("\ufeff" + "\r\n".join(payloads) + "\n \t\n")
    for split_bytes, written in (("200", 5), ("1MB", 0)):
        os.utime(tmp_path / "feed.jsonl", (10**9 + written,) * 2)
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        reopened_store = seed_user_and_session(Store(session, store.root.path))
        feed = read_feed(session, str(tmp_path / "feed.jsonl"), text=True)
        result = ingest.ingest(reopened_store, feed, Scratch(session))
        expected = [(line, outcome) for line, (_, outcome) in enumerate(OUTCOMES, 1)]
        assert to_sorted_tuples(result.outcomes, "feed_seq", "outcome") == expected
        assert (result.events_written, result.letters_written) == (written, written)


def test_backfill_accepts_events_from_any_year(spark, store):
    years = explode(lit([-5, 1, 1582, 1969, 12_000]))
    input_df = create_df(
        spark, [make_event(1) | {"batch_id": 1}], schema.BACKFILL
    ).withColumn("year", years)
    input_df = input_df.withColumn(
        "occurred_at", expr("timestamp(make_date(year, 10, 10))")
    )
    for inserted in (5, 0):
        counts = backfill.merge_events(seed_user_and_session(store), input_df, NOW, "a")
        assert counts == LoadCounts(5, 0, inserted)


def test_publishing_replaces_previous_reports(spark, store):
    dimensions = seed_user_and_session(store).sessions.read(), store.users.read()
    folder = store.root / "reports"
    publish.publish_reports(
        create_df(spark, [make_event(1), make_event(2, "click")]), *dimensions, folder
    )
    reports = publish.publish_reports(
        create_df(spark, [make_event(3, "error")]), *dimensions, folder
    )
    assert store.root.folders("reports") == list(reports)
    for name, path in publish.get_current_paths(spark, folder).items():
        assert [spark.read.parquet(p).count() for p in (path, f"{folder}/{name}")] == [
            1,
            1,
        ]
    assert to_sorted_tuples(publish.combine_reports(reports)) == [
        ("hour", "error", "2026-04-20 12", 1, None),
        ("type", "error", "all", 1, 100.0),
        ("user", uid(1), "all", 1, 100.0),
    ]


def test_failed_load_publishes_no_reports(spark, store, tmp_path):
    dataset = Dataset(spark, write_dataset(tmp_path / "data", app_users=[user(1)]))
    with stopping_after(store, store.sessions) as failing_store:
        application.load_and_report(failing_store, dataset, store.root / "reports", NOW)
    assert store.users.read().count() == 1 and "reports" not in store.root.names()


def test_constraint_violations_are_written_with_reasons(spark, tmp_path):
    rows = [
        make_event(1),
        make_event(2, "scroll", utc(2026, 6, 1)),
        make_event(3) | {"properties": None},
    ]
    data_dir = write_dataset(
        tmp_path / "data", backfill_events=[r | {"batch_id": 1} for r in rows]
    )
    constraints.check_columns(spark, data_dir, str(tmp_path / "out"))
    violations = spark.read.parquet(str(tmp_path / "out/backfill_events"))
    assert to_sorted_tuples(violations, "event_id", "reason") == [
        (uid(2), "event_type:not_allowed; occurred_at:out_of_range")
    ]
