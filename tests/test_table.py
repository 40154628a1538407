"""Tests for atomic table writes, the writer lease and scratch space."""

import os
import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from footfall.operators.frames import create_literal_df
from footfall.sources.files import Folder
from footfall.sources.keyed import KeyedTable
from footfall.sources.lease import Lease, LeaseLostError, StoreBusyError
from footfall.sources.scratch import Scratch, get_checkpoint_dir
from footfall.sources.table import MERGE_FANOUT, TransactionId, Table
from tests.rows import to_sorted_tuples

TABLE_SCHEMA = "key long, value string, part string"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call to simulate separate runs."""
    return lambda: Table(spark, str(tmp_path / "table"), TABLE_SCHEMA, "part")


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, list(values), TABLE_SCHEMA)


def list_file_partitions(folder):
    return sorted(path.parent.name for path in Path(folder).rglob("*.parquet"))


def test_new_table_is_empty_and_create_is_idempotent(open_table, rows):
    table = open_table()
    assert table.read().dtypes == rows().dtypes and to_sorted_tuples(table.read()) == []
    table.create()
    assert table.append(rows((1, "a", "x"))) == 1
    open_table().create()
    assert to_sorted_tuples(open_table().read()) == [(1, "a", "x")]


def test_replace_and_upsert_rewrite_only_affected_partitions(open_table, rows):
    table = open_table()
    special_chars = "07/a=b c:%41*"
    table.append(
        rows((1, "a", "x"), (2, "b", "x"), (3, "c", special_chars), (4, "d", "007"))
    )
    unaffected_files = table.read(["007"]).inputFiles()
    table.upsert(rows((2, "B", "x"), (5, "E", "new")), ["key"])
    table.replace(rows((6, "F", special_chars)), [special_chars])
    expected = [
        (1, "a", "x"),
        (2, "B", "x"),
        (4, "d", "007"),
        (5, "E", "new"),
        (6, "F", special_chars),
    ]
    assert to_sorted_tuples(table.read()) == expected
    assert table.read(["007"]).inputFiles() == unaffected_files


def test_append_is_idempotent_per_transaction_id(open_table, rows):
    txn_ids = [
        TransactionId("a", 0),
        TransactionId("a", 1),
        TransactionId("a", 1),
        TransactionId("a", 0),
        TransactionId("b", 0),
    ]
    assert [open_table().append(rows((1, "a", "x")), txn_id) for txn_id in txn_ids] == [
        1,
        1,
        0,
        0,
        1,
    ]


def test_failed_write_leaves_table_unchanged(spark, open_table, rows):
    def fail_verification(written_df):
        raise ValueError(written_df.count())

    table = open_table()
    table.append(rows((1, "a", "x")))
    failing_column = when(col("id") == 7, raise_error("no")).otherwise("v")
    with pytest.raises(Exception, match="no"):
        table.append(
            spark.range(8)
            .select("id", failing_column, lit("x"))
            .toDF(*table.schema.names)
        )
    with pytest.raises(ValueError, match="2"):
        table.replace(rows((2, "b", "x"), (3, "c", "y")), verify=fail_verification)
    assert to_sorted_tuples(open_table().read()) == [(1, "a", "x")]


def test_second_concurrent_commit_fails(open_table, rows):
    def commit_concurrent_write(written_df):
        open_table().append(rows((1, "first", "x")))

    with pytest.raises(FileExistsError):
        open_table().replace(rows((2, "second", "x")), verify=commit_concurrent_write)
    assert to_sorted_tuples(open_table().read()) == [(1, "first", "x")]


def test_drop_deletes_only_folders_written_by_current_run(open_table, rows, tmp_path):
    open_table().append(rows((1, "a", "old"), (2, "b", "kept")))
    table = open_table()
    table.append(rows((3, "c", "own")))
    table.drop(["old", "own"])
    assert to_sorted_tuples(table.read()) == [(2, "b", "kept")]
    assert list_file_partitions(tmp_path) == ["part=kept", "part=old"]
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=old"]


def test_lease_is_exclusive_until_released(spark, tmp_path):
    holder, contender = (Lease(Folder(spark, str(tmp_path))) for _ in range(2))
    with pytest.raises(KeyError), holder:
        with holder, pytest.raises(StoreBusyError), contender:
            pass
        with pytest.raises(StoreBusyError), contender:
            pass
        raise KeyError
    with contender:
        pass
    assert os.listdir(tmp_path) == []


def test_active_lease_is_renewed_and_stale_lease_expires(spark, tmp_path):
    holder, contender = (
        Lease(Folder(spark, str(tmp_path)), timedelta(seconds=1)) for _ in range(2)
    )
    (tmp_path / "left-by-a-killed-job").touch()
    with holder.waiting(pause=0.1):
        time.sleep(1.3)
        with pytest.raises(StoreBusyError), contender:
            pass
    assert os.listdir(tmp_path) == ["left-by-a-killed-job"]


def test_waiting_job_acquires_lease_before_previous_holder_reacquires(spark, tmp_path):
    holder, contender = (Lease(Folder(spark, str(tmp_path))) for _ in range(2))
    acquisition_order = []

    def acquire_and_record(lease):
        with lease.waiting(pause=0.05):
            acquisition_order.append(lease)

    with holder:
        waiter = threading.Thread(target=acquire_and_record, args=[contender])
        waiter.start()
        while not any(tmp_path.glob("waiting-*")):
            time.sleep(0.01)
    acquire_and_record(holder)
    waiter.join()
    assert acquisition_order == [contender, holder]


def test_lost_lease_aborts_commit(spark, rows, tmp_path, monkeypatch):
    def fail_write(*args):
        raise OSError("the storage is away")

    folder = Folder(spark, str(tmp_path / "lease"))
    lease = Lease(folder, timedelta(seconds=0.3))
    table = Table(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, before_commit=lease.check
    )
    with pytest.raises(LeaseLostError), lease:
        monkeypatch.setattr(folder, "write_text", fail_write)
        time.sleep(0.4)
        table.append(rows((1, "a", "x")))
    assert to_sorted_tuples(table.read()) == []


def test_compaction_bounds_folder_count_after_small_appends(open_table, rows):
    table = open_table()
    input_rows = [(n, "a", "x") for n in range(2 * MERGE_FANOUT + 1)]
    for row in input_rows:
        table.append(rows(row), arrange=False)
        table.merge_small_folders()
        assert len(table.folders()["x"]) < MERGE_FANOUT
    assert to_sorted_tuples(table.read()) == input_rows


def test_small_upsert_writes_only_changed_keys(spark, tmp_path):
    def create_updates(count, value):
        return spark.range(count).select(
            col("id").alias("key"), lit(value).alias("value")
        )

    keyed = KeyedTable(spark, str(tmp_path), "key long, value string", ["key"])
    keyed.put(create_updates(100_000, "old"), TransactionId("a", 0))
    initial_files = set(keyed.table.read().inputFiles())
    for _ in range(2):
        keyed.put(
            create_updates(10, "new").withColumn("removed", col("key") < 3),
            TransactionId("a", 1),
        )
    assert (
        spark.read.parquet(
            *set(keyed.table.read().inputFiles()) - initial_files
        ).count()
        == 10
    )
    assert to_sorted_tuples(keyed.read().groupBy("value").count()) == [
        ("new", 7),
        ("old", 99_990),
    ]
    keyed.put(create_updates(100_000, "last"), TransactionId("a", 2))
    assert to_sorted_tuples(keyed.table.read().groupBy("value").count()) == [
        ("last", 100_000)
    ]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, rows):
    other_scratch_df = Scratch(spark).save(rows((1, "a", "x")))
    with Scratch(spark) as scratch:
        assert (scratch / "any").startswith(get_checkpoint_dir(spark))
        _, metrics = scratch.save_and_measure(rows(), count=F.count("*"))
        assert metrics == {"count": 0} and Folder(spark, scratch / "").names()
    assert Folder(spark, scratch / "").names() == []
    assert other_scratch_df.count() == 1
