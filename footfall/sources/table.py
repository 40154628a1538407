"""A Parquet table with atomic commits.

Spark writes each change to a new directory, ``write=<id>/<partition>=<value>/``. The change is
committed by publishing a JSON manifest of the table's directories under ``_versions/``. A job that
fails before then leaves the table unchanged, which plain ``append`` and ``overwrite`` do not
guarantee.

A directory dropped from the table is only deleted from storage if the same ``Table`` instance wrote
it. Directories from earlier runs are never deleted here; :meth:`Table.unused_folders` lists them.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from math import log
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from footfall.operators.frames import create_literal_df
from footfall.schema import TEXT, columns
from footfall.sources.files import Folder
from footfall.sources.scratch import observe_metrics

VERSIONS_DIR = "_versions"

# A long-running writer retains this many of its own manifests for in-flight readers.
_RETAINED_VERSIONS = 20

# Compaction starts at this many similarly sized directories, each below this size in bytes.
MERGE_FANOUT = 8
_MERGED_BYTES = 2**30


class TransactionId(NamedTuple):
    """An idempotency key for a commit: a writer ID and its increasing sequence number."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)


class Table:
    """A single-writer table with a fixed schema. A table that does not exist yet reads as empty.

    ``partition_col`` is a low-cardinality column, such as a month; its values are treated as
    strings. Files are sorted by ``sort_by``. ``before_commit`` can raise to abort a commit, and
    ``on_commit`` is called after each commit. Instances in the same run that share ``own_files``
    may delete each other's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str | None = None,
        sort_by: Sequence[str] = (),
        on_commit: Callable[["Table"], None] | None = None,
        before_commit: Callable[[], None] = lambda: None,
        own_files: set[str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = [partition_col] if partition_col else []
        self.sort_by = list(sort_by)
        self._on_commit = on_commit
        self._before_commit = before_commit
        self._own_files = set() if own_files is None else own_files

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self.read_folders(
            _filter_by_partitions(self._current().folders, partitions)
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read a subset of the directories listed by :meth:`folders`."""
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(columns(self.schema, write=TEXT))
        paths = [self.folder / name for name in folders]
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def folders(self) -> dict[str, list[str]]:
        """Return the directory names for each partition. Directory contents are immutable."""
        folders_by_partition = defaultdict(list)
        for name in self._current().folders:
            folders_by_partition[_parse_partition_value(name)].append(name)
        return dict(folders_by_partition)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._current().number > 0

    def note(self, name: str) -> object:
        """Return the latest committed metadata value for ``name``, or None."""
        return self._current().notes.get(name)

    def partitions(self) -> list[str]:
        """Return the sorted partition values."""
        return sorted(
            {_parse_partition_value(name) for name in self._current().folders}
        )

    def file_sizes(self) -> dict[str, list[int]]:
        """Return each partition's data file sizes in bytes."""
        sizes: dict[str, list[int]] = {}
        for name in self._current().folders:
            sizes.setdefault(_parse_partition_value(name), []).extend(
                self.folder.parquet_sizes(name)
            )
        return sizes

    def has(self, txn_id: TransactionId) -> bool:
        """Return whether this transaction, or a later one from the same writer, was committed."""
        return self._current().steps.get(txn_id.writer, -1) >= txn_id.number

    def unused_folders(self) -> list[str]:
        """Return orphaned directories, which can be deleted while no writer is active."""
        live_folders = set(self._current().folders)
        live_write_dirs = {name.partition("/")[0] for name in live_folders}
        write_dirs = {name for name in self.folder.names() if name.startswith("write=")}
        partition_dirs = {
            name
            for write_dir in live_write_dirs
            for name in self._partition_folders(write_dir)
        }
        return [
            self.folder / name
            for name in sorted(
                (write_dirs - live_write_dirs) | (partition_dirs - live_folders)
            )
        ]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Version(1))

    def append(
        self, rows: DataFrame, txn_id: TransactionId | None = None, arrange: bool = True
    ) -> int:
        """Append rows and return the row count, or 0 if ``txn_id`` was already committed.

        Rows are rebalanced into evenly sized files unless ``arrange`` is false.
        """
        return self.replace(rows, (), txn_id, arrange)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        txn_id: TransactionId | None = None,
        arrange: bool = True,
        verify: Callable[[DataFrame], None] | None = None,
        notes: dict[str, object] | None = None,
    ) -> int:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        ``verify`` receives the rows as written and can raise to abort the commit. ``notes`` are
        small JSON metadata values committed with the data. Aggregate expressions in ``notes`` are
        evaluated over the rows; a null result leaves the previous value unchanged.
        """
        if txn_id and self.has(txn_id):
            return 0
        base_version = self._current()
        notes = notes or {}
        metrics = {
            name: value for name, value in notes.items() if isinstance(value, Column)
        }
        written_folders, metric_values = self._write(rows, arrange, **metrics)
        if verify:
            verify(self.read_folders(written_folders))
        row_count = metric_values.pop("count")
        notes = {
            name: value
            for name, value in (notes | metric_values).items()
            if value is not None
        }
        self._commit(
            base_version,
            written_folders,
            _filter_by_partitions(base_version.folders, partitions),
            txn_id,
            notes,
        )
        return row_count

    def merge_small_folders(self) -> None:
        """Run size-tiered compaction on partitions with ``MERGE_FANOUT`` directories in a tier.

        Calling this after each small append keeps both the directory count and write amplification
        logarithmic. Compacted directories are left on storage because other jobs may still be
        reading them.
        """
        tiers = defaultdict(list)
        for partition, names in self.folders().items():
            for name in names if len(names) >= MERGE_FANOUT else []:
                if (size := sum(self.folder.parquet_sizes(name))) < _MERGED_BYTES:
                    tiers[partition, int(log(size + 2**20, MERGE_FANOUT))].append(name)
        if to_compact := [
            name
            for tier in tiers.values()
            if len(tier) >= MERGE_FANOUT
            for name in tier
        ]:
            base_version = self._current()
            self._own_files -= {
                *to_compact,
                *(name.partition("/")[0] for name in to_compact),
            }
            self._commit(
                base_version,
                self._write(self.read_folders(to_compact), arrange=True)[0],
                to_compact,
            )

    def drop(self, partitions: Iterable[object]) -> None:
        """Drop whole partitions without reading or writing any rows."""
        base_version = self._current()
        if dropped_folders := _filter_by_partitions(base_version.folders, partitions):
            self._commit(base_version, [], dropped_folders)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``rows``."""
        partitions_df = rows.select(col(*self._partition_by).cast("string")).distinct()
        return sorted(value for (value,) in partitions_df.collect())

    def upsert(
        self, rows: DataFrame, key_cols: list[str], txn_id: TransactionId | None = None
    ) -> None:
        """Upsert rows by ``key_cols``, rewriting only the affected partitions.

        ``rows`` is evaluated more than once, so it should be materialized first.
        """
        if affected_partitions := self.partitions_of(rows):
            unchanged_df = self.read(affected_partitions).join(
                rows, key_cols, "left_anti"
            )
            self.replace(
                unchanged_df.unionByName(rows.select(self.schema.names)),
                affected_partitions,
                txn_id,
            )

    def _write(
        self, rows: DataFrame, arrange: bool, **metrics: Column
    ) -> tuple[list[str], dict]:
        rows = rows.select(
            *(col(column.name).cast(column.dataType) for column in self.schema)
        )
        if arrange:
            # Unlike ``repartition``, this hint lets Spark split a skewed partition across tasks.
            rows = rows.hint("rebalance", *self._partition_by)
        rows, observation = observe_metrics(rows, count=count("*"), **metrics)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self.sort_by)
        write_dir = f"write={uuid4().hex}"
        rows.write.partitionBy(*self._partition_by).parquet(self.folder / write_dir)
        written_folders = (
            self._partition_folders(write_dir) if self._partition_by else [write_dir]
        )
        self._own_files.update([write_dir, *written_folders])
        return written_folders, observation.get

    def _commit(
        self,
        base_version: _Version,
        added_folders: list[str],
        dropped_folders: list[str],
        txn_id: TransactionId | None = None,
        notes: dict[str, object] | None = None,
    ) -> None:
        self._before_commit()
        live_folders = sorted(
            {*base_version.folders, *added_folders} - set(dropped_folders)
        )
        transactions = base_version.steps | dict([txn_id] if txn_id else [])
        self._publish(
            _Version(
                base_version.number + 1,
                live_folders,
                transactions,
                base_version.notes | (notes or {}),
            )
        )

        live_write_dirs = {name.partition("/")[0] for name in live_folders}
        orphaned_write_dirs = {
            name.partition("/")[0] for name in dropped_folders
        } - live_write_dirs
        expired_manifest = _version_path(base_version.number - _RETAINED_VERSIONS)
        for name in self._own_files & {
            *dropped_folders,
            *orphaned_write_dirs,
            expired_manifest,
        }:
            self.folder.remove(name)
            self._own_files.remove(name)
        if self._on_commit:
            self._on_commit(self)

    def _publish(self, version: _Version) -> None:
        """Publish a manifest, raising ``FileExistsError`` if another writer committed first."""
        temp_path = f"{VERSIONS_DIR}/{uuid4().hex}.draft"
        self.folder.write_text(temp_path, json.dumps(asdict(version)))
        self.folder.rename(temp_path, _version_path(version.number))
        self._own_files.add(_version_path(version.number))

    def _current(self) -> _Version:
        manifests = [
            name for name in self.folder.names(VERSIONS_DIR) if name.endswith(".json")
        ]
        if not manifests:
            return _Version()
        return _Version(
            **json.loads(self.folder.read_text(f"{VERSIONS_DIR}/{manifests[-1]}"))
        )

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self.folder.names(write_dir)
            if "=" in name
        ]


def _version_path(number: int) -> str:
    return f"{VERSIONS_DIR}/{number:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])


def _filter_by_partitions(
    folders: list[str], partitions: Iterable[object] | None
) -> list[str]:
    if partitions is None:
        return folders
    partition_values = set(map(str, partitions))
    return [
        name for name in folders if _parse_partition_value(name) in partition_values
    ]
