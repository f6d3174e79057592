"""Tests for DailyTable maintenance: retention, compaction, crash recovery and file cleanup."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flowguard.sources import files
from flowguard.sources.daily import DailyTable
from flowguard.sources.workspace import create_local_dataframe

SCHEMA = "date date, item int, n bigint"
EPOCH = date(1970, 1, 1)


def add_up(rows, has_expired):
    item_col = when(~has_expired, col("item")).alias("item")
    return rows.groupBy("date", item_col).agg(F.sum("n").alias("n"))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda keep_days=2: DailyTable(
        spark, str(tmp_path), SCHEMA, "date", add_up, keep_days
    )


def append(table: DailyTable, batch_id: int, *entries: tuple[int, int]) -> None:
    rows = [(EPOCH + timedelta(day), item, 1) for day, item in entries]
    table.append(
        create_local_dataframe(table.spark, rows, SCHEMA),
        batch_id,
        max(entries, default=[None])[0],
    )


def read_table_contents(table: DailyTable) -> dict:
    rows = table.read().collect()
    counts = {((row.date - EPOCH).days, row.item): row.n for row in rows}
    assert len(counts) == len(rows)
    return counts


def test_compaction_rewrites_only_dirty_partitions_and_preserves_results(reopen):
    table = reopen()
    append(table, 0)
    assert read_table_contents(table) == {}
    append(table, 1, (-1, 1), (-1, 2), (4, 1), (5, 1))
    table.upkeep()
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        append(table, 2, (-1, 3), (6, 1))
    expected = {(-1, None): 3, (4, None): 1, (5, 1): 1, (6, 1): 1}
    assert read_table_contents(table) == expected
    table.upkeep()
    assert (
        read_table_contents(table)
        == read_table_contents(reopen(keep_days=30))
        == expected
    )
    files_after = table.read().inputFiles()
    assert len(files_after) == 4 and [
        Path(file).parent.name for file in files_before & set(files_after)
    ] == ["day=5"]


def test_restarts_keep_file_count_stable_and_preserve_unrelated_files(reopen, tmp_path):
    (unrelated_dir := tmp_path / "segment-of-someone-else").mkdir()
    file_counts = []
    for run in range(5):
        append(reopen(), run, (1, run), (2, run), (3, run))
        reopen().upkeep()
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert file_counts[2] == file_counts[3] == file_counts[4] and unrelated_dir.exists()
    assert (
        len(reopen().read().inputFiles()) == 3
        and sum(read_table_contents(reopen()).values()) == 15
    )


def test_files_from_previous_application_are_compacted_and_listed_but_not_deleted(
    reopen, tmp_path, new_run
):
    (unrelated_dir := tmp_path / "segment-of-someone-else").mkdir()
    for run in range(3):
        new_run()
        paths_before = set(tmp_path.rglob("*"))
        append(reopen(), run, (1, run), (2, run))
        reopen().upkeep()
        assert paths_before <= set(tmp_path.rglob("*"))
    expected = read_table_contents(reopen())
    for path in map(Path, reopen().superseded()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert read_table_contents(reopen()) == expected and sum(expected.values()) == 6
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 and unrelated_dir.exists()
    assert reopen().superseded() == []


@pytest.mark.parametrize("step", ["append", "upkeep"])
def test_crash_before_commit_does_not_lose_or_duplicate_rows(reopen, monkeypatch, step):
    original_publish, published = files.publish, []

    def fail_after_first_publish(*args):
        if published:
            raise InterruptedError
        published.append(original_publish(*args))

    append(reopen(), 0, (1, 1), (1, 2), (9, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish", fail_after_first_publish)
        append(reopen(), 1, (9, 1)) if step == "append" else reopen().upkeep()
    assert read_table_contents(reopen()) == {(1, None): 2, (9, 1): 1}
    append(reopen(), 1, (9, 1))
    reopen().upkeep()
    assert read_table_contents(reopen()) == {(1, None): 2, (9, 1): 2}
