"""Parquet tables with idempotent writes keyed by batch ID.

Spark replays the last micro-batch after a failure. Each batch therefore writes only to its own
directories, and reads only data written by earlier batches.
"""

import functools
import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flowguard.sources import files

BATCH_COLUMN = "batch"
# Number of segments in one size tier that are compacted into a single segment of the next tier.
FAN_IN = 8

_COMMITS_FOLDER = "_commits"


class AppendTable:
    """An append-only table, laid out as ``[<partition>=<value>/]batch=<number>/``.

    Any Parquet reader can open it. Replaying a batch overwrites its partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition = partition
        self.schema = StructType.fromDDL(f"{schema}, {BATCH_COLUMN} bigint")
        self.columns = self.schema.names[:-1]
        files.make_folder(spark, path)

    def append(self, df: DataFrame, batch_id: int | Column) -> None:
        batch_df = df.select(*self.columns, lit(batch_id).alias(BATCH_COLUMN))
        if self.partition:
            # Rebalance so a small partition gets one file and a large one is split across tasks.
            rebalanced_df = batch_df.hint("rebalance", self.partition)
            writer = rebalanced_df.write.partitionBy(self.partition, BATCH_COLUMN)
        else:
            writer = batch_df.write.partitionBy(BATCH_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        return self.read_batches().select(*self.columns)

    def read_batches(self) -> DataFrame:
        """Read the table, including the ``batch`` column."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def batches(self) -> set[int]:
        """Return the IDs of the batches that added rows. Only for tables without ``partition``."""
        name_parts = (
            name.partition("=")
            for name in files.list_child_names(self.spark, self.path)
        )
        return {int(value) for key, _, value in name_parts if key == BATCH_COLUMN}


class _Segment(NamedTuple):
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}"


class MergeOnReadTable:
    """A table that is updated by appending changes, which are merged at read time.

    ``fold`` merges rows that share a key, and its result must not depend on how the rows were
    previously merged. Each batch writes only its own changes, as one segment. Every ``FAN_IN``
    segments in a size tier are compacted into one, so write amplification is logarithmic and
    readers open few segments. If ``order`` is set, each file is sorted by that column.

    ``_commits`` is the manifest of the segments that the table owns. A segment becomes visible only
    once its commit marker exists, so readers never see a partial batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.fold = fold
        self.order = order
        self.schema = StructType.fromDDL(schema)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding the batch ID ``before``."""
        return self._read(self._current(0, before))

    def next_batch(self) -> int:
        """Return the next batch ID, for writes that do not come from a stream."""
        return max((segment.last for segment in self._committed()), default=-1) + 1

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append changes already merged by key. A batch that is already committed is skipped."""
        self._commit(_Segment(batch_id, batch_id), lambda: changes_df)
        tier_size = FAN_IN
        while (batch_id + 1) % tier_size == 0:
            compacted_segment = _Segment(batch_id + 1 - tier_size, batch_id)
            input_segments = self._current(compacted_segment.first, batch_id + 1)
            self._commit(
                compacted_segment, functools.partial(self._read, input_segments)
            )
            tier_size *= FAN_IN
        for path in self.superseded():
            files.delete_if_owned(self.spark, path)

    def superseded(self) -> list[str]:
        """List the commit markers and directories of superseded segments past their grace period.

        The grace period protects replayed batches and in-flight readers. Paths written by the
        current application run are deleted as batches are appended, even across job restarts within
        that run. Paths from earlier runs remain listed for the operator to delete.
        """
        if (cutoff_batch_id := self.next_batch() - FAN_IN) <= 0:
            return []
        retained_segments = self._current(0, cutoff_batch_id)
        return [
            f"{parent_dir}/{segment.name}"
            for segment in sorted(self._committed())
            if segment.last < cutoff_batch_id and segment not in retained_segments
            for parent_dir in (f"{self.path}/{_COMMITS_FOLDER}", self.path)
        ]

    def _committed(self) -> list[_Segment]:
        names = files.list_child_names(self.spark, f"{self.path}/{_COMMITS_FOLDER}")
        return [_Segment(*map(int, name.split("-")[1:])) for name in names]

    def _current(self, start: int, before: float) -> list[_Segment]:
        """Return the minimal set of segments covering the batch IDs in ``[start, before)``."""
        selected_segments = []
        for segment in sorted(self._committed(), key=lambda s: (s.first, -s.last)):
            if segment.first >= start and segment.last < before:
                selected_segments.append(segment)
                start = segment.last + 1
        return selected_segments

    def _read(self, segments: list[_Segment]) -> DataFrame:
        segment_dirs = (f"{self.path}/{segment.name}" for segment in segments)
        df = self.spark.read.schema(self.schema).parquet(*segment_dirs)
        return self.fold(df).select(*self.schema.names) if len(segments) > 1 else df

    def _commit(self, segment: _Segment, build_df: Callable[[], DataFrame]) -> None:
        marker_path = f"{self.path}/{_COMMITS_FOLDER}/{segment.name}"
        if files.exists(self.spark, marker_path):
            return
        df = build_df().select(*self.schema.names)
        if self.order:
            df = df.hint("rebalance", self.order).sortWithinPartitions(self.order)
        df.write.mode("overwrite").parquet(f"{self.path}/{segment.name}")
        files.make_folder(self.spark, marker_path)
        files.register_owned_paths(marker_path, f"{self.path}/{segment.name}")
