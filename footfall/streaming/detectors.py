"""Streaming jobs that depend on event-time order: alerts, visits, failing clicks and error bursts.

Jobs with a watermark tolerate events that are out of order by less than ``watermark_delay``. No
events are dropped: late and future-dated events are quarantined intact in the job's ``untimely``
table, from which they can be reprocessed with the batch operators.
"""

import json
from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    session_window,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from footfall.functions.text import strip_query_and_fragment
from footfall.functions.times import time_bucket_index, to_micros, truncate_to_month
from footfall.operators import errors
from footfall.operators.events import select_events_of_type, is_type, join_session_owner
from footfall.operators.frames import union_by_name
from footfall.schema import DATE, TEXT, columns
from footfall.sources.files import Folder
from footfall.sources.keyed import KeyedTable
from footfall.sources.scratch import Scratch
from footfall.sources.table import TransactionId, Table
from footfall.streaming.runner import StreamingJob

WATERMARK_DELAY = timedelta(minutes=10)

_END_OF_INPUT = TransactionId("end of input")

# Spark's watermark starts at the Unix epoch and drops earlier events, e.g. from unset device clocks.
# To avoid that, jobs watermark a ``clock`` column: event time shifted forward by whole days.
_WATERMARK_OFFSET = timedelta(days=730_000)


class OrderedJob(StreamingJob):
    """Base class for jobs that quarantine early and late events in ``untimely`` with a ``reason``.

    An event is ``early`` if it is more than ``max_lead`` ahead of processing time. It is skipped
    because it would make all subsequent events ``late``. Pass None for time-sorted historical data.
    """

    def __init__(self, events: DataFrame, folder: str, max_lead: timedelta | None):
        super().__init__(events, folder)
        schema = columns(events.schema, reason=TEXT, month=DATE)
        self.untimely = Table(self.spark, f"{folder}/untimely", schema, "month")
        self.is_early = lit(False)
        if max_lead is not None:
            self.is_early = col("occurred_at") > current_timestamp() + max_lead

    def late_rows(self) -> int:
        return self.untimely.read().count()

    def _set_aside(self, events: DataFrame, txn_id: TransactionId) -> None:
        reason = when(col("is_early"), "early").otherwise("late")
        quarantined_df = events.withColumns(
            {"reason": reason, "month": truncate_to_month(current_timestamp())}
        )
        self.untimely.append(quarantined_df, txn_id)
        self.untimely.merge_small_folders()


class WatermarkedJob(OrderedJob):
    """Appends the output of a stateful query over ``timely`` events to ``table``.

    Spark silently drops events behind the watermark, so a copy of every event bypasses the query.
    Events at or behind the watermark are quarantined, even if an open window could accept them.
    """

    table: Table

    def __init__(self, events: DataFrame, folder: str, max_lead: timedelta | None):
        super().__init__(events, folder, max_lead)
        self.timely = events.filter(~self.is_early)

    @abstractmethod
    def stateful(self) -> DataFrame:
        """Return the watermarked stateful query."""

    def finished(self, output_df: DataFrame) -> DataFrame:
        """Convert the stateful query's output into rows for ``table``."""
        return output_df

    def transform(self) -> DataFrame:
        passthrough_df = self.source.select(
            struct("*", self.is_early.alias("is_early")).alias("event")
        )
        return union_by_name([self.stateful(), passthrough_df])

    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        event = col("event")
        is_late = unix_micros(event.occurred_at + _WATERMARK_OFFSET) <= self._watermark(
            txn_id.number
        )
        # Evaluate the batch even if it was already written, so that Spark can commit its state.
        staged_df, metrics = scratch.save_and_measure(
            batch_df.filter(event.isNull() | event.is_early | is_late),
            output=count_if(event.isNull()),
            untimely=count(event),
        )
        if metrics["untimely"]:
            self._set_aside(
                staged_df.filter(event.isNotNull()).select("event.*"), txn_id
            )
        if metrics["output"]:
            self.table.append(
                self.finished(staged_df.filter(event.isNull())), txn_id, arrange=False
            )
            self.table.merge_small_folders()

    def result(self) -> DataFrame:
        """Return the rows written so far."""
        return self.table.read().drop("month")

    def _watermark(self, batch_id: int) -> int:
        """Return a batch's late-event cutoff in microseconds: the previous batch's watermark."""
        if batch_id == 0:
            return 0
        offsets = Folder(self.spark, self.checkpoint).read_text(
            f"offsets/{batch_id - 1}"
        )
        return json.loads(offsets.splitlines()[1])["batchWatermarkMs"] * 1000


class PlatformAlerts(WatermarkedJob):
    """Appends an alert to ``table`` for each platform and sliding window with a high error rate.

    The stream aggregates by session, so hot sessions are combined map-side. All sessions in a
    window are evicted from state together, and only then rolled up by their owner's platform.
    """

    def __init__(
        self,
        events: DataFrame,
        sessions: DataFrame,
        users: DataFrame,
        folder: str,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
        min_errors: int = 3,
        watermark_delay: timedelta = WATERMARK_DELAY,
        max_lead: timedelta | None = WATERMARK_DELAY,
    ):
        super().__init__(events, folder, max_lead)
        watermarked_df = _with_shifted_watermark(self.timely, "clock", watermark_delay)
        schema = (
            "platform string, window_start timestamp, total_events long, error_count long,"
            " error_rate_pct double"
        )
        self.table = Table(self.spark, f"{folder}/alerts", schema)
        window = F.window("clock", _format_interval(length), _format_interval(slide))
        self._counts = watermarked_df.groupBy(window, "session_id").agg(
            *errors.error_count_aggs()
        )
        self._sessions = sessions
        self._users = users
        self._min_errors = min_errors

    def stateful(self) -> DataFrame:
        return self._counts

    def finish(self) -> None:
        self.table.append(self.finished(self.open_groups(self._counts)), _END_OF_INPUT)

    def finished(self, output_df: DataFrame) -> DataFrame:
        return (
            join_session_owner(output_df, self._sessions, self._users)
            .groupBy(
                "platform",
                (col("window.start") - _WATERMARK_OFFSET).alias("window_start"),
            )
            .agg(*errors.error_rollup_aggs())
            .filter(col("error_count") >= self._min_errors)
            .filter(col("error_rate_pct") >= errors.HIGH_ERROR_RATE)
        )


class Visits(WatermarkedJob):
    """Splits sessions into visits on inactivity longer than ``gap`` and appends completed visits.

    Spark merges session windows within each task before the shuffle, so a hot session is reduced
    to a few rows.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        watermark_delay: timedelta = WATERMARK_DELAY,
        max_lead: timedelta | None = WATERMARK_DELAY,
    ):
        super().__init__(events, folder, max_lead)
        watermarked_df = _with_shifted_watermark(self.timely, "clock", watermark_delay)
        visit_window = session_window("clock", _format_interval(gap))
        self._visits = watermarked_df.groupBy(visit_window, "session_id").agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            count("*").alias("event_count"),
            count_if(is_type("purchase")).alias("purchase_count"),
            count_if(is_type("error")).alias("error_count"),
        )
        schema = self.finished(self._visits).schema
        self.table = Table(self.spark, f"{folder}/visits", schema, "month")

    def stateful(self) -> DataFrame:
        return self._visits

    def finish(self) -> None:
        self.table.append(self.finished(self.open_groups(self._visits)), _END_OF_INPUT)

    def finished(self, output_df: DataFrame) -> DataFrame:
        return output_df.drop("session_window").withColumn(
            "month", truncate_to_month("first_at")
        )


class FailingClicks(WatermarkedJob):
    """Appends click-error pairs where the error follows on the same page within ``max_gap``.

    The join key includes a time bucket of width ``max_gap``, and each error joins its own bucket
    and the previous one. This spreads a hot session across tasks and compares each error only with
    recent clicks. To handle skew within a bucket, clicks are salted with ``num_salts`` values and
    errors are replicated to each. Neither ``max_gap`` nor ``num_salts`` may change across restarts.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        max_gap: timedelta = timedelta(seconds=60),
        watermark_delay: timedelta = WATERMARK_DELAY,
        max_lead: timedelta | None = WATERMARK_DELAY,
        num_salts: int = 4,
    ):
        if num_salts < 1:
            raise ValueError(f"there must be at least one lane: {num_salts}")
        super().__init__(events, folder, max_lead)

        def build_join_side(
            event_type: str, property_name: str, bucket_expr: Column
        ) -> DataFrame:
            events_df = self.timely.withColumn(
                property_name, col(f"properties.{property_name}")
            )
            filtered_df = select_events_of_type(
                events_df,
                event_type,
                page=strip_query_and_fragment("properties.page_url"),
            )
            return _with_shifted_watermark(
                filtered_df, f"{event_type}_clock", watermark_delay
            ).select(
                col("event_id").alias(f"{event_type}_id"),
                col("occurred_at").alias(f"{event_type}_at"),
                f"{event_type}_clock",
                "session_id",
                "page",
                property_name,
                bucket_expr.alias("bucket"),
            )

        bucket = time_bucket_index(max_gap)
        click_time = col("click_clock")
        error_time = col("error_clock")
        clicks_df = build_join_side("click", "element_id", bucket)
        errors_df = build_join_side(
            "error", "error_code", explode(array(bucket - 1, bucket))
        )
        clicks_df = clicks_df.withColumn(
            "lane", pmod(xxhash64("click_id"), lit(num_salts)).cast("int")
        )
        errors_df = errors_df.withColumn("lane", explode(lit(list(range(num_salts)))))
        self._pairs = (
            clicks_df.join(errors_df, ["session_id", "page", "bucket", "lane"])
            .filter(
                error_time.between(
                    click_time,
                    click_time + expr(f"INTERVAL {_format_interval(max_gap)}"),
                )
            )
            .select(
                *("click_id", "click_at", "error_id", "error_at"),
                *("session_id", "page", "element_id", "error_code"),
                truncate_to_month("click_at").alias("month"),
            )
        )
        self.table = Table(
            self.spark, f"{folder}/failing_clicks", self._pairs.schema, "month"
        )

    def stateful(self) -> DataFrame:
        return self._pairs


class ErrorBursts(OrderedJob):
    """Maintains in ``table`` the runs of at least ``min_errors`` consecutive errors in a session.

    Events must arrive in order, with equal timestamps in the same batch; others are quarantined.
    Unfinished runs are stored in ``open_runs``, where a micro-batch upserts only its own sessions.
    Spark's per-key state would route all events of a hot session through a single task.
    """

    _RUN = (
        "session_id string, first_event_id string, first_at timestamp, last_at timestamp,"
        " errors long"
    )

    def __init__(
        self,
        events: DataFrame,
        folder: str,
        min_errors: int = 3,
        max_lead: timedelta | None = WATERMARK_DELAY,
    ):
        super().__init__(events, folder, max_lead)
        burst_key = ["first_event_id", "first_at"]
        self.table = KeyedTable(self.spark, f"{folder}/bursts", self._RUN, burst_key)
        self.open_runs = KeyedTable(
            self.spark, f"{folder}/open_runs", self._RUN, ["session_id"]
        )
        self._min_errors = min_errors

    def transform(self) -> DataFrame:
        return self.source.withColumn("is_early", self.is_early)

    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        # Open runs are committed last, so a retry starts from the same state.
        if self.open_runs.table.has(txn_id):
            return
        event_micros = unix_micros("occurred_at")
        high_water_mark = self.open_runs.table.note("reached")
        in_order = ~col("is_early") & (
            event_micros > high_water_mark if high_water_mark is not None else True
        )
        events, metrics = scratch.save_and_measure(
            batch_df,
            untimely=count_if(~in_order),
            reached=F.max(when(in_order, event_micros)),
        )
        if metrics["untimely"]:
            self._set_aside(events.filter(~in_order), txn_id)
        events = events.filter(in_order)
        runs_df = scratch.save(
            errors.find_error_runs(events, self.open_runs.read(events))
        )
        self.table.put(runs_df.filter(col("errors") >= self._min_errors), txn_id)
        last_runs_df = runs_df.groupBy("session_id").agg(
            max_by(struct("*"), "is_open").alias("run")
        )
        last_runs_df = last_runs_df.select(
            "run.*", (~col("run.is_open")).alias("removed")
        )
        self.open_runs.put(last_runs_df, txn_id, reached=metrics["reached"])

    def result(self) -> DataFrame:
        """Return the bursts detected so far, including those still open."""
        return self.table.read()


def _with_shifted_watermark(
    events: DataFrame, col_name: str, watermark_delay: timedelta
) -> DataFrame:
    shifted_df = events.withColumn(col_name, col("occurred_at") + _WATERMARK_OFFSET)
    return shifted_df.withWatermark(col_name, _format_interval(watermark_delay))


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
