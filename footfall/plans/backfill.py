"""Bulk loads of typed events of any age, accepted per row or in atomic batches."""

from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from footfall.functions.times import truncate_to_month
from footfall.operators.admission import deduplicate_by_key, with_conflicts
from footfall.operators.claims import resolve_claims
from footfall.operators.constraints import EVENT_RULES, validate_rows, with_exists_flag
from footfall.operators.frames import create_literal_df, skew_join, union_by_name
from footfall.plans.dimensions import LoadCounts, load_sessions, load_users, quarantine
from footfall.schema import EVENT_KEY
from footfall.sources.scratch import Scratch
from footfall.sources.store import Store, collect_event_hours, find_candidate_duplicates
from footfall.sources.table import TransactionId

# Maps each row-level error code to the violation reported for the row's batch.
_VIOLATIONS = {
    "out_of_range": "month",
    "null": "null",
    "unknown": "orphan",
    "not_allowed": "type",
}


def merge_events(
    store: Store,
    rows: DataFrame,
    now: datetime,
    load_id: str,
    months_per_commit: int = 12,
) -> LoadCounts:
    """Insert events with new keys into their month partitions, tagged with ``load_id``.

    Rows that violate a constraint, or have conflicting values for the same new key, go to
    ``store.rejected_events``. Exact duplicates are inserted once. After a failure, rerun the job:
    months that were already committed are skipped, and only the rest are written.
    """
    with store.lease, Scratch(store.spark) as scratch:
        validated = validate_rows(rows, EVENT_RULES, now, **_read_parent_tables(store))
        validated, input_metrics = scratch.save_and_measure(
            validated, rows=count("*"), hours=collect_event_hours()
        )
        is_new = col("reason").isNull() & ~col("is_stored")
        new_row_month = when(is_new, unix_date(truncate_to_month()))
        existing = find_candidate_duplicates(
            store.events, validated, input_metrics["hours"]
        )
        classified, pending_metrics = scratch.save_and_measure(
            with_conflicts(validated, existing), months=collect_set(new_row_month)
        )
        rejected_count = quarantine(store.rejected_events, classified, load_id)

        inserted_count = 0
        for months in batched(sorted(pending_metrics["months"]), months_per_commit):
            events = deduplicate_by_key(
                classified.filter(new_row_month.isin(*months)), EVENT_KEY, "batch_id"
            )
            inserted_count += store.append_events(
                events.withColumn("source", lit(load_id))
            )
        return LoadCounts(input_metrics["rows"], rejected_count, inserted_count)


def run_nightly(
    store: Store,
    new_users: DataFrame,
    new_sessions: DataFrame,
    backfill: DataFrame,
    now: datetime,
    load_id: str | None = None,
) -> DataFrame:
    """Run the scheduled bulk load (users, sessions, then events) and return row counts per table.

    Each stage waits for the store lease, so the streaming loader can run between stages. Raises
    ``StoreBusyError`` only if another nightly load is running. The default ``load_id`` uses the
    date of ``now``, so a same-day rerun completes the load without quarantining rows twice.
    """
    load_id = load_id or f"nightly-{now:%Y-%m-%d}"
    stages = {
        "users": (load_users, new_users),
        "sessions": (load_sessions, new_sessions),
        "events": (merge_events, backfill),
    }
    audit_rows = []
    with store.job_lease("nightly"):
        for target, (load, rows) in stages.items():
            table = store.tables[target]
            with store.lease.waiting():
                rows_before = table.read().count()
                counts = load(store, rows, now, load_id)
                rows_after = table.read().count()
            if rows_after != rows_before + counts.inserted:
                raise RuntimeError(
                    f"{target} went from {rows_before} to {rows_after} rows after {counts}"
                )
            audit_rows.append(
                (
                    target,
                    counts.offered,
                    counts.rejected,
                    counts.inserted,
                    counts.skipped,
                )
                + (rows_before, rows_after)
            )
    return create_literal_df(
        store.spark,
        audit_rows,
        "target string, offered long, rejected long, inserted long, skipped long,"
        " rows_before long, rows_after long",
    )


def append_batches(
    store: Store,
    rows: DataFrame,
    now: datetime,
    load_id: str,
    allowed_time_range: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Append each batch atomically, as if processed sequentially in ascending ``batch_id`` order.

    Returns each batch's ``violations``: ``null``, ``type``, ``month`` (outside
    ``allowed_time_range``), ``orphan``, and ``key`` for a key that is duplicated within the batch,
    already stored, or in an earlier committed batch. All valid batches become visible in a single
    commit. A rerun with the same ``load_id`` returns the same results and writes nothing.
    """
    rules = (
        EVENT_RULES.limited_to("occurred_at", *allowed_time_range)
        if allowed_time_range
        else EVENT_RULES
    )
    with store.lease, Scratch(store.spark) as scratch:
        validated = validate_rows(rows, rules, now, **_read_parent_tables(store))
        validated, input_metrics = scratch.save_and_measure(
            validated, hours=collect_event_hours()
        )
        existing = find_candidate_duplicates(
            store.events, validated, input_metrics["hours"]
        )
        existing = existing.filter(~col("source").eqNullSafe(load_id))
        claims = (
            validated.dropna(subset=EVENT_KEY).groupBy("batch_id", *EVENT_KEY).count()
        )
        claims = scratch.save(
            with_exists_flag(claims, existing, EVENT_KEY, "is_stored")
        )

        violation_cols = (
            when(col("reason").contains(f":{error_code}"), violation)
            for error_code, violation in _VIOLATIONS.items()
        )
        row_violations = validated.select(
            "batch_id", explode(array(*violation_cols)).alias("violation")
        )
        duplicate_keys = claims.filter((col("count") > 1) | col("is_stored"))
        failed_batches = scratch.save(
            union_by_name(
                [row_violations.dropna(), _key_violations(duplicate_keys)]
            ).distinct()
        )
        superseded = _find_superseded_claims(
            claims.select("batch_id", *EVENT_KEY), failed_batches, scratch
        )

        violations_agg = array_join(sort_array(collect_set("violation")), ",").alias(
            "violations"
        )
        violations = (
            union_by_name([failed_batches, _key_violations(superseded)])
            .groupBy("batch_id")
            .agg(violations_agg)
        )
        is_committed = col("violations").isNull()
        # The results are returned to the caller, so their scratch space must outlive this block.
        batch_results, expected = Scratch(store.spark).save_and_measure(
            validated.groupBy("batch_id")
            .agg(count("*").alias("offered"))
            .join(violations, "batch_id", "left")
            .withColumn("committed", is_committed)
            .withColumn("written", when(is_committed, col("offered")).otherwise(0)),
            rows=zeroifnull(F.sum("written")),
        )
        events = validated.join(
            batch_results.filter("committed"), "batch_id", "left_semi"
        )
        store.append_events(
            events.withColumn("source", lit(load_id)), TransactionId(load_id)
        )
        if (stored_count := store.events_from(load_id).count()) != expected["rows"]:
            raise RuntimeError(
                f"the store holds {stored_count} rows of {load_id}, not {expected['rows']}"
            )
        return batch_results


def _find_superseded_claims(
    claims: DataFrame, failed_batches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the (batch, key) pairs whose key belongs to a committed batch with a lower id.

    Whether a batch commits depends on the earlier batches that share its keys, because a failed
    batch reserves no keys. Only keys that appear in more than one batch are considered.
    """
    duplicate_keys = claims.groupBy(*EVENT_KEY).count().filter("count > 1")
    conflicting = scratch.save(
        skew_join(claims, duplicate_keys, EVENT_KEY, "left_semi")
    )
    accepted = resolve_claims(
        conflicting.join(failed_batches, "batch_id", "left_anti"), EVENT_KEY, scratch
    )
    key_holders = accepted.withColumnRenamed("batch_id", "holder")
    return conflicting.join(key_holders, EVENT_KEY).filter("holder < batch_id")


def _key_violations(claims: DataFrame) -> DataFrame:
    return claims.select("batch_id", lit("key").alias("violation"))


def _read_parent_tables(store: Store) -> dict[str, DataFrame]:
    return {"session_id": store.sessions.read(), "user_id": store.users.read()}
