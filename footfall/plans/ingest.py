"""Ingest raw JSON records as events. Rejected records are dead-lettered and never fail the load.

Every written row carries its origin: its feed name and ``feed_seq``. Both writes skip records
that already exist, so a load can be rerun, or resumed after a failure between the two writes,
regardless of how the records are batched.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    trim,
    when,
    zeroifnull,
)

from footfall.functions import jsontext
from footfall.functions.text import lower_ascii
from footfall.functions.times import truncate_to_month
from footfall.operators import admission
from footfall.operators.admission import ORIGIN_COLUMNS
from footfall.operators.frames import unique_row_id
from footfall.operators.validation import validate
from footfall.sources.feeds import with_source_metadata
from footfall.sources.scratch import Scratch
from footfall.sources.store import Store, collect_event_hours, find_candidate_duplicates


@dataclass(frozen=True)
class IngestResult:
    """The result of a load.

    ``outcomes`` holds every record with its ``outcome``, and the first four counts summarize
    it. The last two are the numbers of rows written by this attempt.
    """

    outcomes: DataFrame = field(repr=False)
    records: int
    stored: int
    repeats: int
    refused: int
    events_written: int
    letters_written: int


def ingest(
    store: Store, feed: DataFrame, scratch: Scratch, source: str = "feed"
) -> IngestResult:
    """Validate, route and write feed records, as read by ``footfall.sources.feeds``.

    ``feed_seq`` must be unique within the feed named by ``source``. The outcomes are materialized
    in ``scratch`` and remain readable until the caller cleans it up.
    """
    with store.lease:
        records = with_source_metadata(feed, source, store.known_files, scratch)
        outcomes, metrics = _route(store, records, "position", scratch)
        new_count = metrics["new"]
        rejected_count = metrics["invalid"] + metrics["turned_away"]
        events_written = (
            store.append_events(outcomes.filter("is_new")) if new_count else 0
        )

        reason = coalesce("reasons", concat(lit("$:"), "outcome"))
        rejected = outcomes.filter(_is_rejected()).withColumn("reasons", reason)
        dead_letters_written = dead_letters_stored = (
            _append_dead_letters(store, rejected, metrics) if rejected_count else 0
        )
        if dead_letters_written != rejected_count:
            dead_letters_stored = (
                _read_dead_letters_in_bounds(store, metrics)
                .join(rejected, ORIGIN_COLUMNS, "left_semi")
                .count()
            )
        if (events_written, dead_letters_stored) != (new_count, rejected_count):
            raise RuntimeError(
                f"the store took {events_written} of {new_count} events and {dead_letters_stored} of {rejected_count} dead letters"
            )
    stored_count = metrics["records"] - metrics["repeats"] - rejected_count
    return IngestResult(
        outcomes,
        metrics["records"],
        stored_count,
        metrics["repeats"],
        rejected_count,
        events_written,
        dead_letters_written,
    )


def reject_invalid(store: Store, feed: DataFrame, source: str = "feed") -> int:
    """Write invalid records to the dead-letter table, ignoring valid ones."""
    invalid = validate(feed).dropna(subset=["reasons"]).select(*feed.columns, "reasons")
    with store.lease, Scratch(store.spark) as scratch:
        invalid, bounds = scratch.save_and_measure(invalid, **_feed_bounds_aggs())
        return _append_dead_letters(
            store, invalid.withColumn("source", lit(source)), bounds
        )


def tidy_event_type(letters: DataFrame) -> DataFrame:
    """Trim and lowercase ``event_type`` in the raw JSON. For use with :func:`replay`."""
    raw_json = col("raw_json")
    raw_type = jsontext.get_string_member(col("document"), "event_type")
    normalized = lower_ascii(trim(raw_type))
    repaired = when(
        raw_type != normalized, jsontext.set_member(raw_json, "event_type", normalized)
    ).otherwise(raw_json)
    parsed = jsontext.with_parsed_json(letters, "raw_json")
    return parsed.withColumn("raw_json", repaired).drop("json_text", "document")


def only_orphans(letters: DataFrame) -> DataFrame:
    """Filter to dead letters whose session or user was unknown. For use with :func:`replay`."""
    return letters.filter(col("error_message") == f"$:{admission.ORPHAN}")


def replay(
    store: Store, repair: Callable[[DataFrame], DataFrame], scratch: Scratch
) -> DataFrame:
    """Reprocess the dead letters returned by ``repair``, which may rewrite their ``raw_json``.

    Records that are now stored, or duplicate a stored event, are deleted from the dead-letter
    table. The rest are unchanged. Events are committed first, so after a failure between the two
    commits, the next replay only deletes the dead letters. Returns each replayed record's
    ``outcome`` and whether it is ``kept`` in the dead-letter table.
    """
    with store.lease:
        outcomes, metrics = _route(
            store, repair(store.dead_letters.read()), "id", scratch
        )
        if metrics["new"]:
            store.append_events(outcomes.filter("is_new"))
        resolved = outcomes.filter(~_is_rejected())
        if months := store.dead_letters.partitions_of(resolved):
            remaining = store.dead_letters.read(months).join(
                resolved, "id", "left_anti"
            )
            store.dead_letters.replace(remaining, months)
    return outcomes.withColumn("kept", _is_rejected())


def _route(
    store: Store, records: DataFrame, order_col: str, scratch: Scratch
) -> tuple[DataFrame, dict]:
    """Classify each record once, before either table changes. Return the outcomes and metrics."""
    records, input_metrics = scratch.save_and_measure(
        admission.with_fingerprint_and_id(validate(records)),
        records=count("*"),
        invalid=count("reasons"),
        hours=collect_event_hours(),
        **_feed_bounds_aggs(),
    )
    existing = find_candidate_duplicates(store.events, records, input_metrics["hours"])
    lookup_tables = store.users.read(), store.sessions.read(), existing
    exceptions, exception_metrics = scratch.save_and_measure(
        admission.find_exceptions(records, *lookup_tables, order_col),
        exceptions=count("*"),
        repeats=count_if(col("exception") == admission.REPEAT),
        turned_away=count_if(col("exception").isin(*admission.REJECTED_OUTCOMES)),
    )
    new_count = (
        input_metrics["records"]
        - input_metrics["invalid"]
        - exception_metrics["exceptions"]
    )
    return admission.with_outcome(
        records, exceptions, order_col
    ), input_metrics | exception_metrics | {"new": new_count}


def _append_dead_letters(store: Store, rejected: DataFrame, bounds: dict) -> int:
    """Append rejected records that are not yet in the dead-letter table, assigning new ids.

    The max id is committed with the rows, so it only has to be scanned for after an import.
    """
    table = store.dead_letters
    last_id = (
        table.note("last_id") or table.read().agg(zeroifnull(F.max("id"))).scalar()
    )
    letters = rejected.join(
        _read_dead_letters_in_bounds(store, bounds), ORIGIN_COLUMNS, "left_anti"
    ).withColumns(
        {
            "id": unique_row_id(*ORIGIN_COLUMNS),
            "error_message": col("reasons"),
            "received_month": truncate_to_month("received_at"),
        }
    )
    with_ids = letters.withColumn("id", letters.id + last_id + 1)
    # Assigning ids already distributed the rows evenly, so no further shuffle is needed.
    return table.replace(with_ids, (), arrange=False, notes={"last_id": F.max("id")})


def _feed_bounds_aggs() -> dict[str, Column]:
    """Return aggregate expressions for the records' received months and ``feed_seq`` range."""
    return {
        "months": collect_set(truncate_to_month("received_at")),
        "first_seq": F.min("feed_seq"),
        "last_seq": F.max("feed_seq"),
    }


def _read_dead_letters_in_bounds(store: Store, bounds: dict) -> DataFrame:
    """Read only the dead letters in the month partitions and ``feed_seq`` range of ``bounds``."""
    in_bounds = col("feed_seq").between(
        lit(bounds["first_seq"]), lit(bounds["last_seq"])
    )
    return store.dead_letters.read(bounds["months"]).filter(in_bounds)


def _is_rejected() -> Column:
    return col("outcome").isin(*admission.REJECTED_OUTCOMES)
