"""Read-only access to a directory of Parquet exports, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schema
from footfall.operators.events import unpack
from footfall.session import configure


class Dataset:
    """Reader for up to ten tables, each at ``<path>/<name>.parquet``.

    Four are application tables, five are staging tables awaiting ingestion, and one contains
    events from a second collector.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    @property
    def users(self) -> DataFrame:
        """``app_users``: one row per user."""
        return self._read("app_users", schema.USERS)

    @property
    def sessions(self) -> DataFrame:
        """``app_sessions``: one row per session."""
        return self._read("app_sessions", schema.SESSIONS)

    @property
    def packed_events(self) -> DataFrame:
        """``web_events``: stored events, with properties serialized as a JSON string."""
        return self._read("web_events", schema.PACKED_EVENTS)

    @property
    def events(self) -> DataFrame:
        """Stored events with typed properties. Only the properties a job uses are computed."""
        return unpack(self._read("web_events", schema.PACKED_EVENTS))

    @property
    def dead_letters(self) -> DataFrame:
        """``broken_events``: the dead-letter table of rejected records."""
        return self._read("broken_events", schema.DEAD_LETTERS)

    @property
    def new_users(self) -> DataFrame:
        """``new_users``: staged users, not yet validated."""
        return self._read("new_users", schema.NEW_USERS)

    @property
    def new_sessions(self) -> DataFrame:
        """``new_sessions``: staged sessions, not yet validated."""
        return self._read("new_sessions", schema.NEW_SESSIONS)

    @property
    def backfill(self) -> DataFrame:
        """``backfill_events``: typed historical events with source batch IDs, not yet validated."""
        return self._read("backfill_events", schema.BACKFILL)

    @property
    def feed(self) -> DataFrame:
        """``raw_events``: one row per delivery of a raw JSON record."""
        return self._read("raw_events", schema.FEED)

    @property
    def feed_files(self) -> DataFrame:
        """``feed_files``: one row per received JSON Lines file, with its full content."""
        return self._read("feed_files", schema.FEED_FILES)

    @property
    def watched_events(self) -> DataFrame:
        """``watch_events``: additional events for the stored sessions, kept outside the store."""
        return unpack(self._read("watch_events", schema.PACKED_EVENTS))

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.path}/{table_name}.parquet"
        )
