"""Tests for scratch storage and batch writes to append and merge-on-read tables."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowguard.sources import files, workspace
from flowguard.sources.tables import FAN_IN, AppendTable, MergeOnReadTable
from flowguard.sources.workspace import create_local_dataframe

SCHEMA = "day int, n bigint"


def make_stub_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = workspace.materialize(
        spark.range(1, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    assert workspace.get_shared_folder(make_stub_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", None))


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, partition="day")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(
            create_local_dataframe(spark, [(batch_id, 1), (7, 1)], SCHEMA), batch_id
        )
    assert sorted(table.read().collect()) == [(0, 1), (1, 1), (7, 1), (7, 1)]
    assert sorted(
        row.batch for row in table.read_batches().filter("day = 7").collect()
    ) == [0, 1]


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def make_daily_sums_table(spark, path) -> MergeOnReadTable:
    return MergeOnReadTable(spark, str(path), SCHEMA, add_up)


def list_segments(path) -> set[str]:
    return {folder.name.removeprefix("batches-") for folder in path.glob("batches-*")}


def test_merges_changes_on_read_and_ignores_replayed_batch(spark, tmp_path):
    table = make_daily_sums_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.append(create_local_dataframe(spark, [(1, 1), (2, 1)], SCHEMA), 0)
    for _ in range(2):
        table.append(create_local_dataframe(spark, [(2, 5), (3, 5)], SCHEMA), 1)
    assert sorted(table.read().collect()) == [(1, 1), (2, 6), (3, 5)]
    assert sorted(table.read(before=1).collect()) == [(1, 1), (2, 1)]
    assert table.next_batch() == 2


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    table = make_daily_sums_table(spark, tmp_path)
    batch_df = create_local_dataframe(spark, [(1, 1)], SCHEMA)
    table.append(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "make_folder", fail_commit)
        table.append(batch_df, 1)
    assert list_segments(tmp_path) == {"0-0", "1-1"}
    assert table.read().collect() == [(1, 1)]
    table.append(batch_df, 1)
    assert table.read().collect() == [(1, 2)]


def test_compaction_bounds_write_amplification_and_deletes_only_current_run_segments(
    spark, tmp_path, new_run
):
    def make_batch_df(batch_id):
        return create_local_dataframe(
            spark, [(10 * batch_id + n, 1) for n in range(10)], SCHEMA
        ).coalesce(1)

    make_daily_sums_table(spark, tmp_path).append(make_batch_df(0), 0)
    new_run()
    table = make_daily_sums_table(spark, tmp_path)
    rows_written = []
    for batch_id in range(1, 3 * FAN_IN):
        existing_segments = list_segments(tmp_path)
        table.append(make_batch_df(batch_id), batch_id)
        new_segment_dirs = [
            tmp_path / f"batches-{name}"
            for name in list_segments(tmp_path) - existing_segments
        ]
        rows_written.append(
            sum(pq.read_table(folder).num_rows for folder in new_segment_dirs)
        )
    assert rows_written == [
        10 + 10 * FAN_IN * (batch_id % FAN_IN == 7) for batch_id in range(1, 3 * FAN_IN)
    ]
    assert table.read().count() == 30 * FAN_IN
    recent_segments = {f"{batch_id}-{batch_id}" for batch_id in range(16, 24)}
    assert list_segments(tmp_path) == {"0-0", "0-7", "8-15", "16-23", *recent_segments}
    assert table.superseded() == [
        f"{tmp_path}/_commits/batches-0-0",
        f"{tmp_path}/batches-0-0",
    ]


def test_cleanup_continues_across_restarts_within_run_and_keeps_unowned_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowguard.sources.tables.FAN_IN", 2)
    (tmp_path / "batches-0-2").mkdir()
    for batch_id in range(8):
        make_daily_sums_table(spark, tmp_path).append(
            create_local_dataframe(spark, [(1, 1)], SCHEMA), batch_id
        )
    assert make_daily_sums_table(spark, tmp_path).read().collect() == [(1, 8)]
    assert list_segments(tmp_path) == {
        "0-2",
        "0-3",
        "4-5",
        "6-6",
        "7-7",
        "6-7",
        "4-7",
        "0-7",
    }
