"""Long-running loader that ingests raw records into the store in micro-batches.

The stream is stateless and has no watermark. Events can arrive months late, and a watermark would
either drop them or miss their duplicates. Records are deduplicated against the store instead.
"""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import truncate_to_day, truncate_to_month
from footfall.operators import admission
from footfall.plans.ingest import ingest
from footfall.sources.scratch import Scratch
from footfall.sources.store import Store
from footfall.sources.table import TransactionId
from footfall.streaming.runner import StreamingJob

log = logging.getLogger(__name__)


@dataclass
class RunTotals:
    """Counts of the batches, records and events committed by one loader run."""

    run_no: int
    batches: int = 0
    records: int = 0
    stored_events: int = 0


class Loader(StreamingJob):
    """Loads a stream of raw records, e.g. from ``read_feed_stream``, into a store.

    ``name`` identifies the feed within the store. ``store.ledger`` records each micro-batch's
    counts by arrival day, and ``after_batch`` is called after each commit.
    """

    def __init__(
        self,
        feed: DataFrame,
        store: Store,
        name: str = "feed",
        after_batch: Callable[[], object] | None = None,
    ):
        super().__init__(feed, store.root / f"_loaders/{name}")
        self.store = store
        self.name = name
        self.totals = RunTotals(0)
        self._after_batch = after_batch
        self._in_batch = threading.Lock()
        self._at_limit: Callable[[], bool] = lambda: False
        self._stopping = False
        self._failure: Exception | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        last_run_df = (
            self.store.ledger.read()
            .filter(col("feed") == self.name)
            .agg(F.max("run_no"))
        )
        self.totals = RunTotals((last_run_df.first()[0] or 0) + 1)
        self._stopping, self._failure = False, None
        return super().start(**trigger)

    def run(
        self, row_limit: int = 0, time_limit: float = 0, until_idle: bool = False
    ) -> RunTotals:
        """Load until ``row_limit`` events are stored or ``time_limit`` seconds have passed.

        A limit of 0 means unlimited. Limits are checked between micro-batches, so a run may
        overshoot; the next run resumes from the first unprocessed batch. With ``until_idle`` the
        run also ends once all available input is processed; otherwise it waits for more.
        """
        deadline = time.monotonic() + time_limit if time_limit else float("inf")
        self._at_limit = lambda: (
            0 < row_limit <= self.totals.stored_events or time.monotonic() >= deadline
        )
        query = self.start()
        try:
            if until_idle:
                query.processAllAvailable()
            while (
                not until_idle
                and not self._at_limit()
                and not query.awaitTermination(1)
            ):
                pass
        finally:
            with self._in_batch:
                self._stopping = True
            query.stop()
            self._at_limit = lambda: False
        if self._failure:
            raise self._failure
        log.info("feed %s: %s", self.name, self.totals)
        return self.totals

    def commit(
        self, batch_df: DataFrame, txn_id: TransactionId, scratch: Scratch
    ) -> None:
        # The ledger is written last, so any batch recorded in it is fully committed.
        if self.store.ledger.has(txn_id):
            return
        with self.store.lease.waiting():
            result = ingest(self.store, batch_df, scratch, self.name)
            self.store.ledger.append(
                self._account(result.outcomes, txn_id), txn_id, arrange=False
            )
            store = self.store
            for table in (
                store.events,
                store.dead_letters,
                store.ledger,
                store.known_files,
            ):
                table.merge_small_folders()
        self.totals.batches += 1
        self.totals.records += result.records
        self.totals.stored_events += result.stored
        if self._after_batch:
            self._after_batch()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._in_batch:
            if self._stopping:
                # Returning normally would make Spark mark the batch as committed.
                raise InterruptedError(
                    "the run is over, so this batch is left for the next"
                )
            try:
                super()._on_batch(batch_df, batch_id)
            except Exception as exc:
                self._failure = exc
                raise
            if self._at_limit():
                self._stop_after_batch(self.spark.streams.get(self._query_id()))

    def _stop_after_batch(self, query: StreamingQuery) -> None:
        """Stop before the next micro-batch. A query cannot be stopped from its own thread."""
        self._stopping = True
        threading.Thread(target=query.stop, daemon=True).start()
        while query.isActive:
            time.sleep(0.01)

    def _account(self, outcomes_df: DataFrame, txn_id: TransactionId) -> DataFrame:
        outcome = col("outcome")
        daily_counts_df = outcomes_df.groupBy(
            truncate_to_day("received_at").alias("received_day")
        ).agg(
            count("*").alias("records"),
            count_if(outcome == admission.STORED).alias("stored_events"),
            count_if(outcome == admission.REPEAT).alias("repeats"),
            count_if(outcome.isin(*admission.REJECTED_OUTCOMES)).alias("dead_letters"),
        )
        return daily_counts_df.withColumns(
            {
                "feed": lit(self.name),
                "run_no": lit(self.totals.run_no),
                "batch_no": lit(txn_id.number),
                "received_month": truncate_to_month("received_day"),
            }
        )
