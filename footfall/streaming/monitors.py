"""Streaming jobs that accept events in any order. With no watermark, they never drop late rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from footfall.functions.times import truncate_to_month
from footfall.operators import errors
from footfall.operators.admission import exclude_existing_keys, deduplicate_by_key
from footfall.operators.events import is_type, join_session_owner
from footfall.operators.feed_quality import count_rejects_by_hour
from footfall.operators.frames import union_by_name
from footfall.operators.traffic import count_by_hour
from footfall.plans import rollup
from footfall.schema import DATE, EVENT_KEY, columns
from footfall.sources.keyed import KeyedTable
from footfall.sources.scratch import Scratch
from footfall.sources.store import filter_events_by_hours, collect_event_hours
from footfall.sources.table import TransactionId, Table
from footfall.streaming.runner import StreamingJob


class HourlyCounts(StreamingJob):
    """Maintains event counts per hour and event type in ``table``.

    The state holds one counter per group, so it grows with the time range, not with event volume.
    """

    output_mode = "update"

    def __init__(self, events: DataFrame, folder: str):
        super().__init__(events, folder)
        self.table = rollup.get_hourly_table(self.spark, f"{folder}/hourly_counts")

    def transform(self) -> DataFrame:
        return count_by_hour(self.source).withColumn("month", truncate_to_month("hour"))

    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        self.table.upsert(scratch.save(batch_df), rollup.KEY_COLUMNS)

    def result(self) -> DataFrame:
        """Return the counts as of the last commit."""
        return self.table.read().drop("month")


class RejectRates(StreamingJob):
    """Maintains the reject rate and most common validation error per arrival hour in ``table``."""

    output_mode = "update"

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed, folder)
        self._rates = count_rejects_by_hour(feed).withColumn(
            "month", truncate_to_month("hour")
        )
        self.table = Table(
            self.spark, f"{folder}/reject_rates", self._rates.schema, "month"
        )

    def transform(self) -> DataFrame:
        return self._rates

    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        self.table.upsert(scratch.save(batch_df), ["hour"])

    def result(self) -> DataFrame:
        """Return the reject rates as of the last commit."""
        return self.table.read().drop("month")


class ErrorWatchlist(StreamingJob):
    """Maintains a ``watchlist`` of users with a high cumulative error rate.

    Each micro-batch is aggregated by session before it is joined to sessions and users, which a
    stream-static join would not allow, and is then merged into the per-user ``totals``. Both tables
    are updated only for users with new events.
    """

    _LAYOUT = (
        "user_id string, platform string, total_events long, error_count long,"
        " error_rate_pct double, last_error_at timestamp"
    )

    def __init__(
        self, events: DataFrame, sessions: DataFrame, users: DataFrame, folder: str
    ):
        super().__init__(events, folder)
        self.totals = KeyedTable(
            self.spark, f"{folder}/user_totals", self._LAYOUT, ["user_id"]
        )
        self.watchlist = KeyedTable(
            self.spark, f"{folder}/watchlist", self._LAYOUT, ["user_id"]
        )
        self._sessions, self._users = sessions, users

    def transform(self) -> DataFrame:
        return self.source.select("session_id", "event_type", "occurred_at")

    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        last_error = F.max(when(is_type("error"), col("occurred_at"))).alias(
            "last_error_at"
        )
        session_counts_df = batch_df.groupBy("session_id").agg(
            *errors.error_count_aggs(), last_error
        )
        enriched_df = join_session_owner(
            scratch.save(session_counts_df), self._sessions, self._users
        )
        increments_df = scratch.save(self._per_user(enriched_df))
        self.totals.put(
            self._per_user(
                union_by_name([self.totals.read(increments_df), increments_df])
            ),
            txn_id,
        )
        is_below_threshold = col("error_rate_pct") < errors.HIGH_ERROR_RATE
        self.watchlist.put(
            self.totals.read(increments_df).withColumn("removed", is_below_threshold),
            txn_id,
        )

    def result(self) -> DataFrame:
        """Return the users currently on the watchlist."""
        return self.watchlist.read()

    def _per_user(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("user_id", "platform").agg(
            *errors.error_rollup_aggs(), F.max("last_error_at").alias("last_error_at")
        )


class EventDeduplicator(StreamingJob):
    """Appends only the first event for each key to ``table``, however late a duplicate arrives.

    Keys are checked against the table itself, so they never expire and no state store has to hold
    the full history. Within a micro-batch, the first duplicate by ``order_by`` is kept.
    """

    def __init__(self, events: DataFrame, folder: str, order_by: list[str]):
        super().__init__(events, folder)
        schema = columns(events.schema, event_month=DATE)
        self.table = Table(
            self.spark, f"{folder}/events", schema, "event_month", ["occurred_at"]
        )
        self._order = order_by

    def transform(self) -> DataFrame:
        return self.source.dropna(subset=EVENT_KEY).withColumn(
            "event_month", truncate_to_month()
        )

    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        deduplicated_df, metrics = scratch.save_and_measure(
            deduplicate_by_key(batch_df, EVENT_KEY, *self._order),
            hours=collect_event_hours(),
        )
        self.table.append(
            exclude_existing_keys(
                deduplicated_df,
                filter_events_by_hours(self.table, metrics["hours"]),
                EVENT_KEY,
            )
        )
        self.table.merge_small_folders()

    def result(self) -> DataFrame:
        """Return the deduplicated events written so far."""
        return self.table.read().drop("event_month")
