"""Insert-only loads of users and sessions. New keys are added; existing rows are never updated."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from footfall.operators.admission import exclude_existing_keys, deduplicate_by_key
from footfall.operators.constraints import (
    SESSION_RULES,
    USER_RULES,
    Rules,
    validate_rows,
)
from footfall.sources.scratch import Scratch
from footfall.sources.store import Store
from footfall.sources.table import Table


@dataclass(frozen=True)
class LoadCounts:
    """Input, rejected and inserted row counts for a table load."""

    offered: int
    rejected: int
    inserted: int

    @property
    def skipped(self) -> int:
        """Number of rows skipped as duplicates of an existing key or of another row in the load."""
        return self.offered - self.rejected - self.inserted


def load_users(
    store: Store, rows: DataFrame, now: datetime, load_id: str
) -> LoadCounts:
    """Insert new users, deduplicating by id and keeping the row with the lowest ``row_id``.

    Invalid rows go to ``store.rejected_users`` under ``load_id``.
    """
    with store.lease:
        validated = validate_rows(rows, USER_RULES, now)
        return _insert_new_rows(
            validated, USER_RULES, store.users, store.rejected_users, load_id
        )


def load_sessions(
    store: Store, rows: DataFrame, now: datetime, load_id: str
) -> LoadCounts:
    """Insert new sessions, as in :func:`load_users`. Each must reference an existing user."""
    with store.lease:
        validated = validate_rows(rows, SESSION_RULES, now, user_id=store.users.read())
        return _insert_new_rows(
            validated, SESSION_RULES, store.sessions, store.rejected_sessions, load_id
        )


def quarantine(table: Table, validated: DataFrame, load_id: str) -> int:
    """Append rows that have a rejection ``reason`` to ``table`` and return their count.

    Rows quarantined by an earlier attempt are counted but not written again.
    """
    rejected = validated.dropna(subset=["reason"]).withColumn("load_id", lit(load_id))
    rejected = rejected.select(
        *(col(column.name).cast(column.dataType) for column in table.schema)
    )
    table.append(rejected.exceptAll(table.read([load_id])))
    return rejected.count()


def _insert_new_rows(
    validated: DataFrame,
    rules: Rules,
    table: Table,
    quarantine_table: Table,
    load_id: str,
) -> LoadCounts:
    with Scratch(table.spark) as scratch:
        validated, metrics = scratch.save_and_measure(validated, offered=count("*"))
        rejected_count = quarantine(quarantine_table, validated, load_id)
        deduplicated = deduplicate_by_key(
            validated.filter(col("reason").isNull()), rules.key, "row_id"
        )
        inserted_count = table.append(
            exclude_existing_keys(deduplicated, table.read(), rules.key)
        )
        return LoadCounts(metrics["offered"], rejected_count, inserted_count)
