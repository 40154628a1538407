"""The event store: users, sessions, month-partitioned events and dead letters under one root."""

from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from footfall import schema
from footfall.functions.properties import fingerprint
from footfall.functions.times import time_bucket_index, truncate_to_month
from footfall.operators.events import filter_time_range
from footfall.operators.frames import bloom_prefilter
from footfall.schema import DATE, LONG, TEXT, TIME, columns
from footfall.session import configure
from footfall.sources import summary
from footfall.sources.files import Folder
from footfall.sources.lease import Lease
from footfall.sources.table import VERSIONS_DIR, TransactionId, Table

# Provenance: ``source`` is the originating feed or load, and ``feed_seq`` the record within it.
_SOURCE_METADATA = columns(source=TEXT, feed_seq=LONG)

STORED_EVENTS = columns(
    schema.EVENTS,
    _SOURCE_METADATA,
    received_at=TIME,
    fingerprint=LONG,
    event_month=DATE,
)
STORED_DEAD_LETTERS = columns(
    schema.DEAD_LETTERS, _SOURCE_METADATA, received_month=DATE
)
LEDGER = columns(
    feed=TEXT,
    run_no=IntegerType(),
    batch_no=LONG,
    received_day=DATE,
    records=LONG,
    stored_events=LONG,
    repeats=LONG,
    dead_letters=LONG,
    received_month=DATE,
)
KNOWN_FILES = columns(source=TEXT, digest=TEXT, received_at=TIME)

IMPORT_SOURCE = "import"

# Maximum number of gaps between requested hours that a key lookup skips, longest first.
_SKIPPED_GAPS = 100

# Above this many requested hours in a month, a per-row time filter costs more than it saves.
_BUSY_HOURS = 360

# Epoch hours of the October 1582 Gregorian cutover gap, where Spark shifts pushed-down bounds.
_CALENDAR_REFORM = range(-3_394_512, -3_394_224)


class Store:
    """The four application tables, plus an hourly summary, load metadata and quarantine tables.

    Events are partitioned by month and sorted by time, so time range queries benefit from
    partition pruning and row group skipping. Properties are stored as a struct, so reports read
    only the fields they use. Jobs hold ``store.lease`` while validating and writing. Once the
    summary exists, every job refreshes it before releasing the lease.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_commit: Callable[[Table], None] | None = None,
    ):
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self.lease = Lease(
            Folder(spark, self.root / "_lease"), on_success=self._update_summary
        )
        self._on_commit = on_commit

        self.users = self.table("users", schema.USERS)
        self.sessions = self.table("sessions", schema.SESSIONS)
        self.events = self.table("events", STORED_EVENTS, "event_month", "occurred_at")
        self.dead_letters = self.table(
            "broken_events", STORED_DEAD_LETTERS, "received_month", "received_at"
        )
        self.ledger = self.table(
            "load_ledger", LEDGER, "received_month", "received_day"
        )
        self.known_files = self.table("known_files", KNOWN_FILES, None, "source")
        self.summary = self.table(
            "hourly_counts", summary.SUMMARY_SCHEMA, "month", *summary.KEY_COLUMNS
        )
        self.rejected_users = self._quarantine("rejected_users", schema.NEW_USERS)
        self.rejected_sessions = self._quarantine(
            "rejected_sessions", schema.NEW_SESSIONS
        )
        self.rejected_events = self._quarantine("rejected_events", schema.BACKFILL)

    @property
    def tables(self) -> dict[str, Table]:
        """The four application tables, keyed by SQL view name."""
        return {
            "users": self.users,
            "sessions": self.sessions,
            "events": self.events,
            "broken_events": self.dead_letters,
        }

    def table(
        self,
        name: str,
        table_schema: StructType | str,
        partition_col: str | None = None,
        *sort_by: str,
    ) -> Table:
        """Return a table under the store's root directory."""
        hooks = self._on_commit, self.lease.check
        return Table(
            self.spark, self.root / name, table_schema, partition_col, sort_by, *hooks
        )

    def job_lease(self, job_name: str) -> Lease:
        """Return a lease that prevents concurrent runs of a job, even while the first run waits."""
        return Lease(Folder(self.spark, self.root / f"_jobs/{job_name}"))

    def keep_summary(self) -> "Store":
        """Materialize event counts by hour and type in ``summary`` and keep them up to date."""
        with self.lease:
            self.summary.create()
        return self

    def create(self) -> "Store":
        """Create any missing application tables as empty tables."""
        for table in self.tables.values():
            table.create()
        return self

    def scan_events(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return events from ``start`` (inclusive) to ``end`` (exclusive). Both are optional."""
        return filter_time_range(self.events.read(), start, end)

    def events_from(self, source: str) -> DataFrame:
        """Return the events ingested by the given feed or load."""
        return self.events.read().filter(col("source") == source)

    def sql(
        self, query: str, events: DataFrame | None = None, /, **parameters: object
    ) -> DataFrame:
        """Run a SQL query on the ``users``, ``sessions``, ``events`` and ``broken_events`` views.

        ``parameters`` bind to ``:name`` markers. Filter on ``event_month`` for partition pruning.
        If the time range is known, pass its :meth:`scan_events` result as this query's ``events``.
        """
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        if events is None:
            return self.spark.sql(query, parameters or None)
        events.createOrReplaceTempView("events")
        try:
            return self.spark.sql(query, parameters or None)
        finally:
            self.events.read().createOrReplaceTempView("events")

    def month_spans(self) -> dict[str, tuple[int, int]]:
        """Return the ``[start, end)`` bounds of each event month in epoch microseconds."""
        month = explode(lit(self.events.partitions()).cast("array<string>")).alias(
            "month"
        )
        bounds = (unix_micros(add_months("month", n).cast("timestamp")) for n in (0, 1))
        rows = (
            self.spark.range(0, 1, 1, 1)
            .select(month)
            .select("month", *bounds)
            .collect()
        )
        return {month: (start, end) for month, start, end in rows}

    def append_events(
        self, events: DataFrame, txn_id: TransactionId | None = None
    ) -> int:
        """Append validated events to their monthly partitions."""
        return self.events.append(add_storage_columns(events), txn_id)

    def import_tables(
        self,
        users: DataFrame | None = None,
        sessions: DataFrame | None = None,
        events: DataFrame | None = None,
        dead_letters: DataFrame | None = None,
    ) -> "Store":
        """Populate empty tables from another system without validating keys or constraints.

        Previously imported tables are skipped, so a failed import can be retried.
        """
        if dead_letters is not None:
            dead_letters = dead_letters.withColumns(
                {
                    "feed_seq": col("id"),
                    "received_month": truncate_to_month("received_at"),
                }
            )
        if events is not None:
            events = add_storage_columns(events)
        txn_id = TransactionId(IMPORT_SOURCE)
        with self.lease:
            for table, df in zip(
                self.tables.values(), (users, sessions, events, dead_letters)
            ):
                if df is None or table.has(txn_id):
                    continue
                if table.partitions():
                    raise ValueError(
                        f"cannot import into {table.folder.path}: it is not empty"
                    )
                table.append(df.withColumn("source", lit(IMPORT_SOURCE)), txn_id)
        return self

    def unused_folders(self, subdir: str = "") -> list[str]:
        """Return orphaned directories left by earlier runs, across all tables in the store."""
        names = self.root.folders(subdir)
        if VERSIONS_DIR in names:
            return self.table(subdir, columns()).unused_folders()
        folders = (name for name in names if not name.startswith("_"))
        return [
            path for name in folders for path in self.unused_folders(f"{subdir}{name}/")
        ]

    def _update_summary(self) -> None:
        if self.summary.exists():
            summary.refresh_summary(self.summary, self.events)

    def _quarantine(self, name: str, input_schema: StructType) -> Table:
        return self.table(
            name, columns(input_schema, reason=TEXT, load_id=TEXT), "load_id"
        )


def collect_event_hours() -> Column:
    """Return an aggregate of distinct (month, hour) pairs for :func:`filter_events_by_hours`."""
    month_hour = struct(
        truncate_to_month().cast("string"), time_bucket_index(timedelta(hours=1))
    )
    return collect_set(when(col("occurred_at").isNotNull(), month_hour))


def filter_events_by_hours(events: Table, hours: list[Row]) -> DataFrame:
    """Return a superset of the events in ``hours`` (:func:`collect_event_hours`) for key lookups.

    Only matching monthly partitions are read. Files are sorted by time, so other time ranges are
    skipped, unless roughly half or more of a month's hours are requested.
    """
    hours_per_month = Counter(month for month, _ in hours)
    full_scan_months = {
        month for month, count in hours_per_month.items() if count > _BUSY_HOURS
    }
    epoch_hours = sorted(hour for month, hour in hours if month not in full_scan_months)
    if not epoch_hours:
        return events.read(full_scan_months)
    gaps = [
        (prev_hour + 1, next_hour)
        for prev_hour, next_hour in zip(epoch_hours, epoch_hours[1:])
    ]
    gaps = sorted(
        (gap for gap in gaps if gap[0] < gap[1]), key=lambda gap: gap[0] - gap[1]
    )
    bounds = sorted(
        [epoch_hours[0], *sum(gaps[:_SKIPPED_GAPS], ()), epoch_hours[-1] + 1]
    )
    predicates = (
        _hour_range_predicate(start, end)
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    filtered_df = events.read(hours_per_month.keys() - full_scan_months).filter(
        " OR ".join(predicates)
    )
    return (
        filtered_df.unionByName(events.read(full_scan_months))
        if full_scan_months
        else filtered_df
    )


def find_candidate_duplicates(
    events: Table, incoming_df: DataFrame, hours: list[Row]
) -> DataFrame:
    """Return stored events that may share a key with a row in ``incoming_df``.

    ``hours`` is the result of :func:`collect_event_hours` on ``incoming_df``. A load with
    late-arriving events touches nearly every hour, so a Bloom filter drops non-matching events
    at scan time to avoid shuffling every key in the table.
    """
    return bloom_prefilter(
        filter_events_by_hours(events, hours), incoming_df, schema.EVENT_KEY
    )


def add_storage_columns(events: DataFrame) -> DataFrame:
    """Add the store's metadata columns to events. Missing provenance columns are set to null."""
    missing_cols = {
        name: lit(None) for name in STORED_EVENTS.names if name not in events.columns
    }
    return events.withColumns(
        missing_cols
        | {"fingerprint": fingerprint(), "event_month": truncate_to_month()}
    )


def _hour_range_predicate(start: int, end: int) -> str:
    start = _CALENDAR_REFORM.start if start in _CALENDAR_REFORM else start
    end = _CALENDAR_REFORM.stop if end in _CALENDAR_REFORM else end
    lower_bound, upper_bound = (
        f"timestamp_seconds({hour * 3600})" for hour in (start, end)
    )
    return f"(occurred_at >= {lower_bound} AND occurred_at < {upper_bound})"
