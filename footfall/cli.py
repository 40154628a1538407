"""Command-line interface with one subcommand per manual or scheduled job."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from footfall.functions.times import as_utc
from footfall.plans import (
    application,
    backfill,
    database,
    ingest,
    maintenance,
    publish,
    seeding,
)
from footfall.session import get_session
from footfall.sources.dataset import Dataset
from footfall.sources.feeds import read_feed, read_feed_stream
from footfall.sources.jdbc import Database
from footfall.sources.lease import StoreBusyError
from footfall.sources.pruning import sql_skipping_months
from footfall.sources.scratch import Scratch
from footfall.sources.store import Store
from footfall.streaming.loader import Loader

log = logging.getLogger("footfall")

# Exit code that tells a scheduler to retry later (EX_TEMPFAIL).
EXIT_BUSY = 75

Options = argparse.Namespace


def run(store: Store, options: Options) -> None:
    """Create the store, load a dataset's users, sessions and feed, and publish the reports."""
    dataset = Dataset(store.spark, options.data)
    _show_reports(
        application.load_and_report(store, dataset, store.root / "reports", options.now)
    )


def import_dataset(store: Store, options: Options) -> None:
    """Import a dataset's users, sessions, events and dead letters into an empty store."""
    dataset = Dataset(store.spark, options.data)
    store.import_tables(
        dataset.users, dataset.sessions, dataset.events, dataset.dead_letters
    )


def seed(store: Store, options: Options) -> None:
    """Seed the store with synthetic users, sessions and events for load testing."""
    seeding.seed_accounts(
        store, options.users, options.now, options.sessions, options.seed
    )
    lookback = timedelta(days=options.days)
    added_count = seeding.seed_events(
        store, options.events, options.now, lookback, options.seed
    )
    print(added_count, "events added")


def nightly(store: Store, options: Options) -> None:
    """Load a dataset's new users, new sessions and backfill, and reconcile the row counts."""
    dataset = Dataset(store.spark, options.data)
    inputs = dataset.new_users, dataset.new_sessions, dataset.backfill
    backfill.run_nightly(store, *inputs, options.now, options.load_id).show()


def ingest_files(store: Store, options: Options) -> None:
    """Ingest raw record files as a one-off batch."""
    feed_df = read_feed(store.spark, options.feed, options.text)
    with Scratch(store.spark) as scratch:
        print(ingest.ingest(store, feed_df, scratch, options.name))


def stream(store: Store, options: Options) -> None:
    """Stream raw record files into the store as they arrive in a directory."""
    feed_df = read_feed_stream(store.spark, options.inbox, options.text, options.files)
    loader = Loader(feed_df, store, options.name)
    print(loader.run(options.row_limit, options.time_limit, options.until_idle))


def replay(store: Store, options: Options) -> None:
    """Normalize the event type of dead-letter records and load those that now pass validation."""
    with Scratch(store.spark) as scratch:
        ingest.replay(store, ingest.tidy_event_type, scratch).groupBy(
            "outcome"
        ).count().show()


def report(store: Store, options: Options) -> None:
    """Publish the three reports under the store's root directory."""
    tables = store.events.read(), store.sessions.read(), store.users.read()
    _show_reports(publish.publish_reports(*tables, store.root / "reports"))
    print(
        *publish.get_current_paths(store.spark, store.root / "reports").values(),
        sep="\n",
    )


def summarise(store: Store, options: Options) -> None:
    """Materialize event counts by hour and type, which subsequent jobs keep up to date."""
    store.keep_summary().summary.read().drop("month").orderBy(
        "hour", ascending=False
    ).show()


def sql(store: Store, options: Options) -> None:
    """Run a SQL query against the users, sessions, events and broken_events views."""
    sql_skipping_months(store, options.query).show(options.rows, truncate=False)


def expire(store: Store, options: Options) -> None:
    """Drop the monthly event partitions that end at or before a cutoff."""
    print("expired:", *maintenance.expire_months(store, options.cutoff))
    if unused_dirs := store.events.unused_folders():
        print(
            "no storage was freed; delete these folders to finish:",
            *unused_dirs,
            sep="\n",
        )


def compact(store: Store, options: Options) -> None:
    """Compact small files in closed monthly partitions of the events, dead letters and ledger."""
    for table in (store.events, store.dead_letters, store.ledger):
        for month in maintenance.compact_months(
            store, options.now, options.file_mb * 2**20, table
        ):
            print("compacted:", table.folder.path, month)


def unused(store: Store, options: Options) -> None:
    """List directories that are no longer referenced by any table, for manual deletion."""
    with store.lease:
        for directory in store.unused_folders():
            print(directory)


def to_database(store: Store, options: Options) -> None:
    """Export missing rows from the store to a relational database, creating tables as needed."""
    print("added:", database.export_store(store, _build_database(options)))


def from_database(store: Store, options: Options) -> None:
    """Import missing rows from a relational database into the store."""
    print("added:", database.mirror(_build_database(options), store))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Web event logs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job, *required_args: str):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, wait=False)
        for argument in ("store", *required_args):
            subparser.add_argument(argument)
        subparser.add_argument(
            "--now",
            type=timestamp,
            default=datetime.now(timezone.utc),
            help="default: the clock",
        )
        if job not in (stream, nightly):
            subparser.add_argument(
                "--wait", action="store_true", help="queue if the store is busy"
            )
        return subparser.add_argument

    add_command("run", run, "data")
    add_command("import", import_dataset, "data")

    add_option = add_command("seed", seed)
    add_option("--users", type=int, default=50)
    add_option("--sessions", type=int, default=3, help="per user")
    add_option("--events", type=int, default=3000)
    add_option("--days", type=float, default=90, help="how far back the events reach")
    add_option("--seed", type=int, default=0, help="each seed adds its events once")

    add_option = add_command("nightly", nightly, "data")
    add_option("--load-id", help="default: one per day")

    add_option = add_command("ingest", ingest_files, "feed")
    add_option(
        "--name", default="feed", help="the feed within which feed_seq is unique"
    )
    add_option(
        "--text",
        action="store_true",
        help="the files hold JSON lines and are not Parquet",
    )

    add_option = add_command("stream", stream, "inbox")
    add_option(
        "--name", default="feed", help="the feed within which feed_seq is unique"
    )
    add_option(
        "--text",
        action="store_true",
        help="the files hold JSON lines and are not Parquet",
    )
    add_option("--files", type=int, help="the most files in one micro-batch")
    add_option("--row-limit", type=int, default=0, help="0 means none")
    add_option("--time-limit", type=float, default=0, help="in seconds; 0 means none")
    add_option(
        "--until-idle", action="store_true", help="stop when nothing is left to load"
    )

    add_command("replay", replay)
    add_command("report", report)
    add_command("summarise", summarise)
    add_command("sql", sql, "query")(
        "--rows", type=int, default=100, help="the most rows to print"
    )
    add_command("expire", expire)("cutoff", type=timestamp)
    add_command("compact", compact)(
        "--file-mb", type=int, default=256, help="the size of a new file"
    )
    add_command("unused", unused)
    for name, job in (("to-database", to_database), ("from-database", from_database)):
        add_option = add_command(name, job, "url")
        add_option("--options", type=Path, help="a file of key=value JDBC options")
        add_option(
            "--connections", type=int, default=8, help="the most that are open at once"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        store = Store(get_session(), options.store)
        with store.lease.waiting() if options.wait else nullcontext():
            options.job(store, options)
    except StoreBusyError as exc:
        log.error("%s", exc)
        return EXIT_BUSY
    except AnalysisException as exc:
        log.error("%s", exc.getMessage())
        return 1
    return 0


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def _build_database(options: Options) -> Database:
    """Build the JDBC config. Passwords come from a file to keep them out of the process list."""
    lines = options.options.read_text().splitlines() if options.options else []
    jdbc_options = dict(line.split("=", 1) for line in lines if "=" in line)
    return Database(options.url, jdbc_options, options.connections)


def _show_reports(reports: dict[str, DataFrame]) -> None:
    for name, report_df in reports.items():
        print(name)
        report_df.show(10, truncate=False)
