"""Tests that loads prefilter stored events before comparing keys, even when spanning every hour."""

from pyspark.sql.functions import col, lit, struct, timestamp_seconds, to_json

from footfall.functions.ids import derive_uuid
from footfall.functions.properties import empty_properties
from footfall.operators import admission, frames
from footfall.plans import backfill
from footfall.plans.ingest import ingest
from footfall.queries.setting import NOW, utc
from footfall.sources.scratch import Scratch
from tests.rows import uid


def test_late_loads_shuffle_few_stored_keys(spark, store, monkeypatch):
    # One event every 3 minutes covers January and four days of February. Every 20th is redelivered.
    events = spark.range(16_800).select(
        derive_uuid(col("id")).alias("event_id"),
        lit(uid(1)).alias("session_id"),
        lit(uid(2)).alias("user_id"),
        lit("signup").alias("event_type"),
        timestamp_seconds(col("id") * 180 + utc(2026, 1, 1).timestamp()).alias(
            "occurred_at"
        ),
        empty_properties().withField("method", lit("email")).alias("properties"),
        col("id").alias("batch_id"),
    )
    users = frames.create_literal_df(
        spark, [(uid(2), NOW, "KR", "web")], store.users.schema
    )
    sessions = frames.create_literal_df(
        spark, [(uid(1), uid(2), NOW, "app")], store.sessions.schema
    )
    store.import_tables(users, sessions, events)
    duplicates = events.filter("batch_id % 20 = 0")
    candidate_counts = []

    def spy_on_row_count(func, arg_index):
        def wrapper(*args):
            candidate_counts.append(args[arg_index].count())
            return func(*args)

        return wrapper

    monkeypatch.setattr(
        backfill, "with_conflicts", spy_on_row_count(admission.with_conflicts, 1)
    )
    monkeypatch.setattr(
        admission, "find_exceptions", spy_on_row_count(admission.find_exceptions, 3)
    )
    feed = duplicates.select("batch_id", to_json(struct("*")), lit(NOW))
    assert backfill.merge_events(store, duplicates, NOW, "late").skipped == 840
    with Scratch(spark) as scratch:
        result = ingest(
            store, feed.toDF("feed_seq", "raw_json", "received_at"), scratch
        )
    assert result.repeats == 840
    assert len(candidate_counts) == 2 and max(candidate_counts) < 900


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "BLOOM_WORDS", 16)
    lookup_keys = spark.range(0, 5000, 10).select(col("id").cast("int"))
    candidates = [
        row.id
        for row in frames.bloom_prefilter(
            spark.range(5000), lookup_keys, ["id"]
        ).collect()
    ]
    assert (
        set(range(0, 5000, 10)) <= set(candidates)
        and len(set(candidates)) == len(candidates) < 5000
    )
