"""A merge-on-read keyed table whose updates write only the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StructType

from footfall.sources.table import TransactionId, Table


class KeyedTable:
    """A table that appends updates and resolves the latest version of each key on read.

    It is compacted once the appended rows outnumber the base rows. This limits write amplification
    to 2x over time and keeps stale rows to at most half of the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, key: list[str]):
        self.table = Table(
            spark, path, f"{schema_ddl}, version long, removed boolean", sort_by=key
        )
        self._columns = StructType.fromDDL(schema_ddl).names
        self._key = key

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the keys in ``keys_df``."""
        df = self.table.read()
        if keys_df is not None:
            df = df.join(keys_df.select(self._key).distinct(), self._key, "left_semi")
        latest = max_by(struct(*self._columns, "removed"), "version").alias("latest")
        current_df = df.groupBy(self._key).agg(latest).select("latest.*")
        return current_df.filter(~col("removed")).drop("removed")

    def put(self, df: DataFrame, txn_id: TransactionId, **notes: object) -> None:
        """Idempotently upsert one row per changed key. Rows with ``removed`` true are deletes."""
        if self.table.has(txn_id):
            return
        version, base_count, added_count = (
            self.table.note(name) or 0 for name in ("version", "kept", "added")
        )
        is_deleted = col("removed") if "removed" in df.columns else lit(False)
        df = df.withColumns({"version": lit(version + 1), "removed": is_deleted})
        row_counts = {"added" if base_count else "kept": count("*") + added_count}
        self.table.replace(
            df, (), txn_id, notes=notes | row_counts | {"version": version + 1}
        )
        if base_count and self.table.note("added") > base_count:
            current_df = self.read().withColumns(
                {"version": lit(0), "removed": lit(False)}
            )
            self.table.replace(current_df, notes={"kept": count("*"), "added": 0})
        self.table.merge_small_folders()
