"""Maintenance of the store's month-partitioned tables: retention and compaction.

Both default to the events table unless ``table`` is given, and both remove folders from the table
atomically. As elsewhere in the library, a folder is only physically deleted if this run wrote
it; ``store.unused_folders()`` lists the others.
"""

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from footfall.functions.times import first_of_month
from footfall.sources.store import Store
from footfall.sources.table import Table

# Files are split by row count rather than size, so they may exceed the target by this factor.
_OVERSIZE_FACTOR = 1.5


def expire_months(
    store: Store, cutoff: datetime, table: Table | None = None
) -> list[str]:
    """Drop and return the month partitions ending at or before ``cutoff``, without reading rows."""
    table = table or store.events
    with store.lease:
        expired = list_closed_months(table, cutoff)
        table.drop(expired)
        return expired


def compact_months(
    store: Store,
    now: datetime,
    target_bytes: int = 256 * 2**20,
    table: Table | None = None,
) -> list[str]:
    """Compact closed month partitions into files of about ``target_bytes``.

    A partition is compacted if it has an oversized file, or two files that would fit into one.
    The new files are range-partitioned by time. Each month is read back, verified against the old
    files and committed separately, so completed months survive an interruption. Returns the
    months that were compacted.
    """
    table, compacted = table or store.events, []
    with store.lease:
        sizes_by_month = table.file_sizes()
        for month in list_closed_months(table, now):
            sizes = sorted(sizes_by_month[month])
            if sizes[-1] > target_bytes * _OVERSIZE_FACTOR or (
                sizes[1:] and sum(sizes[:2]) <= target_bytes
            ):
                _rewrite_partition(table, month, ceil(sum(sizes) / target_bytes))
                compacted.append(month)
    return compacted


def list_closed_months(table: Table, cutoff: datetime) -> list[str]:
    """Return the table's month partitions that end at or before ``cutoff``."""
    cutoff_month = _parse_year_month(str(first_of_month(cutoff)))
    return [
        month for month in table.partitions() if _parse_year_month(month) < cutoff_month
    ]


def _parse_year_month(month: str) -> list[int]:
    return [int(part) for part in month.rsplit("-", 2)[:2]]


def _rewrite_partition(table: Table, month: str, num_files: int) -> None:
    original = table.read([month])

    def verify_checksum(written: DataFrame) -> None:
        if _checksum(written) != _checksum(original):
            raise RuntimeError(
                f"the new files of {month} do not hold the rows of the old ones"
            )

    # Also partition by the first column, an id, so a skewed timestamp can span several files.
    repartitioned = original.repartitionByRange(
        num_files, *table.sort_by, original.columns[0]
    )
    table.replace(repartitioned, [month], arrange=False, verify=verify_checksum)


def _checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum: the row count and the sum of the row hashes."""
    return df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
    ).first()
