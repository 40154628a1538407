"""Tests for retention and compaction of the store's monthly partitions."""

from pathlib import Path

import pytest

from footfall.plans import maintenance, seeding
from footfall.plans.drills import stopping_after
from footfall.queries.setting import NOW, utc
from tests.rows import to_multiset, make_event, create_df

MONTHS = ["2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01"]


@pytest.fixture
def filled(spark, store):
    days = [utc(2026, month, day) for month in range(1, 5) for day in (1, 2, 3, 20)]
    seeding.import_in_small_files(
        store, create_df(spark, [make_event(1, time=day) for day in days])
    )
    return store


def file_counts(store):
    sizes = store.events.file_sizes()
    return [len(sizes[month]) for month in MONTHS]


def test_retention_drops_only_fully_expired_partitions(filled):
    retained_files = filled.events.read(MONTHS[2:]).inputFiles()
    assert maintenance.expire_months(filled, utc(2026, 2, 28, 23, 59, 59)) == MONTHS[:1]
    assert maintenance.expire_months(filled, utc(2026, 3, 1)) == MONTHS[1:2]
    assert maintenance.expire_months(filled, utc(2026, 3, 15)) == []
    files_on_disk = [
        path.as_uri() for path in Path(filled.root.path).rglob("*.parquet")
    ]
    assert sorted(filled.events.read().inputFiles()) == sorted(retained_files)
    assert len(files_on_disk) == len(retained_files) and filled.unused_folders() == []


def test_compaction_resumes_and_preserves_rows(filled):
    rows = to_multiset(filled.events.read())
    assert file_counts(filled) == [4, 4, 4, 4]
    with stopping_after(filled) as failing_store:
        maintenance.compact_months(failing_store, NOW)
    assert (
        file_counts(filled) == [1, 4, 4, 4]
        and to_multiset(filled.events.read()) == rows
    )
    assert maintenance.compact_months(filled, NOW) == MONTHS[1:3]
    assert (
        file_counts(filled) == [1, 1, 1, 4]
        and to_multiset(filled.events.read()) == rows
    )


def test_compaction_uses_target_file_size(filled):
    size = sum(filled.events.file_sizes()[MONTHS[0]])
    maintenance.compact_months(filled, utc(2026, 2, 1), target_bytes=size // 2 + 1)
    assert file_counts(filled) == [2, 4, 4, 4]


def test_compaction_splits_oversized_file(filled):
    maintenance.compact_months(filled, utc(2026, 2, 1))
    (size,) = filled.events.file_sizes()[MONTHS[0]]
    maintenance.compact_months(filled, utc(2026, 2, 1), target_bytes=size // 2 + 1)
    assert file_counts(filled) == [2, 4, 4, 4]


def test_compaction_keeps_original_files_if_verification_fails(filled, monkeypatch):
    original_replace = filled.events.replace

    def replace_with_missing_row(df, *args, **kwargs):
        return original_replace(df.limit(3), *args, **kwargs)

    monkeypatch.setattr(filled.events, "replace", replace_with_missing_row)
    with pytest.raises(RuntimeError, match="do not hold the rows"):
        maintenance.compact_months(filled, NOW)
    assert file_counts(filled) == [4, 4, 4, 4] and filled.events.read().count() == 16
