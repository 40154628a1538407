"""Fixed reference times and working store setup for the built-in queries."""

from datetime import datetime, timezone

from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch
from footfall.sources.store import Store


def utc(*components: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*components, tzinfo=timezone.utc)


NOW = utc(2026, 4, 22, 12, 30)

# Time range of the event table's declared monthly partitions: start inclusive, end exclusive.
DECLARED_TIMES = (utc(2026, 1, 1), utc(2026, 6, 1))


def create_working_store(dataset: Dataset, *table_names: str) -> Store:
    """Create a scratch store containing copies of the named dataset tables."""
    store = Store(dataset.spark, Scratch(dataset.spark) / "store")
    return store.import_tables(**{name: getattr(dataset, name) for name in table_names})
