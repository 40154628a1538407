"""End-to-end pipeline: create the store, load it, then publish the reports."""

from datetime import datetime

from pyspark.sql import DataFrame

from footfall.plans.dimensions import load_sessions, load_users
from footfall.plans.ingest import ingest
from footfall.plans.publish import publish_reports
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch
from footfall.sources.store import Store


def load_and_report(
    store: Store,
    dataset: Dataset,
    reports_folder: str,
    now: datetime,
    load_id: str = "initial",
) -> dict[str, DataFrame]:
    """Load a dataset's users, sessions and raw feed, in that order, then publish the reports.

    A failed stage raises, so reports are never built from a partial load. Rerun the job to
    complete the load.
    """
    with store.lease, Scratch(store.spark) as scratch:
        store.create().import_tables(users=dataset.users)
        load_users(store, dataset.new_users, now, load_id)
        store.import_tables(sessions=dataset.sessions)
        load_sessions(store, dataset.new_sessions, now, load_id)
        ingest(store, dataset.feed, scratch)
    return publish_reports(
        store.events.read(), store.sessions.read(), store.users.read(), reports_folder
    )
