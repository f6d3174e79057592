"""A day-partitioned Parquet table with compaction, tracked by a persisted manifest.

Rows are written in segments, each partitioned by day. The latest manifest maps each day to its
segments, so a change is committed only when its manifest is published, and a failure at any point
neither loses nor duplicates rows. The manifest also registers every segment before it is written,
which distinguishes the table's own orphaned files from files it does not own.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_date
from pyspark.sql.types import StructType

from flowguard.sources import files

_MANIFESTS = "_manifests"
_DAY = "day"
_SENTINEL_DAY = -(1 << 31)


@dataclass(frozen=True)
class _DailyManifest:
    """Table state. Days are Unix epoch days; those before ``horizon`` have expired permanently.

    ``days`` maps each day to the segments that contain it. ``owned`` maps each segment, including
    incomplete ones, to the horizon it was written with.
    """

    number: int = 0
    batch: int = -1
    latest_day: int = _SENTINEL_DAY
    horizon: int = _SENTINEL_DAY
    days: dict[str, list[str]] = field(default_factory=dict)
    owned: dict[str, int] = field(default_factory=dict)


class DailyTable:
    """A table that retains the latest ``keep_days`` days in full detail and rolls up older rows.

    ``fold`` takes a DataFrame and a boolean column marking expired rows, and merges the rows that
    share a key after expiry is applied. Its result must not depend on how the rows were previously
    merged, and it must preserve ``date_col``. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_col: str,
        fold: Callable[[DataFrame, Column], DataFrame],
        keep_days: int,
    ) -> None:
        if keep_days < 1:
            raise ValueError("at least one day must stay in detail")
        self.spark = spark
        self.path = path
        self.date = date_col
        self.fold = fold
        self.schema = StructType.fromDDL(schema)
        self.keep_days = keep_days

    def append(self, df: DataFrame, batch_id: int, latest_day: int | None) -> None:
        """Append rows and advance the high-water mark to ``latest_day``, even if ``df`` is empty.

        Idempotent: a batch that is already committed is skipped.
        """
        manifest = self._manifest()
        if batch_id <= manifest.batch:
            return
        manifest, added_days = self._write(
            manifest, self.fold(df, lit(False)), _SENTINEL_DAY
        )
        days = manifest.days | {
            day: manifest.days.get(day, []) + added_days[day] for day in added_days
        }
        latest_day = max(
            manifest.latest_day, _SENTINEL_DAY if latest_day is None else latest_day
        )
        self._publish(
            replace(manifest, batch=batch_id, latest_day=latest_day, days=days)
        )

    def read(self) -> DataFrame:
        """Return the table's rows, which are the same before and after compaction.

        The DataFrame remains readable until the second subsequent call to ``upkeep``.
        """
        manifest = self._manifest()
        dirty_days = self._untidy_days(manifest)
        compacted_df = self._rows(manifest, manifest.days.keys() - dirty_days)
        return (
            compacted_df.unionByName(self._folded(manifest, dirty_days))
            if dirty_days
            else compacted_df
        )

    def upkeep(self) -> None:
        """Compact only the days that are newly expired or span multiple segments.

        First deletes superseded paths, but only those written by the current application run.
        """
        for path in self.superseded():
            files.delete_if_owned(self.spark, path)
        manifest = self._manifest()
        if dirty_days := self._untidy_days(manifest):
            horizon = self._horizon(manifest)
            manifest, compacted_days = self._write(
                manifest, self._folded(manifest, dirty_days), horizon
            )
            days = {
                day: segments
                for day, segments in manifest.days.items()
                if day not in dirty_days
            } | compacted_days
            self._publish(replace(manifest, horizon=horizon, days=days))

    def superseded(self) -> list[str]:
        """List the paths the table wrote and no longer needs, including orphans from failed writes.

        Paths from earlier application runs are only listed; the operator must delete them.
        """
        manifest = self._manifest()
        paths = [
            self._manifest_path(n)
            for n in self._manifest_numbers()
            if n < manifest.number
        ]
        for segment in self._present(manifest):
            live_partitions = {
                f"{_DAY}={day}"
                for day, segments in manifest.days.items()
                if segment in segments
            }
            stale_partitions = (
                name
                for name in self._day_folders(segment)
                if name not in live_partitions
            )
            segment_dir = f"{self.path}/{segment}"
            paths += (
                [f"{segment_dir}/{name}" for name in stale_partitions]
                if live_partitions
                else [segment_dir]
            )
        return sorted(paths)

    def _horizon(self, manifest: _DailyManifest) -> int:
        return max(manifest.horizon, manifest.latest_day - self.keep_days + 1)

    def _untidy_days(self, manifest: _DailyManifest) -> set[str]:
        horizon = self._horizon(manifest)
        return {
            day
            for day, (segment, *other_segments) in manifest.days.items()
            if other_segments or manifest.owned[segment] <= int(day) < horizon
        }

    def _rows(self, manifest: _DailyManifest, days: Iterable[str]) -> DataFrame:
        partition_dirs = (
            f"{self.path}/{segment}/{_DAY}={day}"
            for day in days
            for segment in manifest.days[day]
        )
        return self.spark.read.schema(self.schema).parquet(*partition_dirs)

    def _folded(self, manifest: _DailyManifest, days: Iterable[str]) -> DataFrame:
        is_expired = unix_date(self.date) < self._horizon(manifest)
        return self.fold(self._rows(manifest, days), is_expired).select(
            *self.schema.names
        )

    def _day_folders(self, segment: str) -> list[str]:
        names = files.list_child_names(self.spark, f"{self.path}/{segment}")
        return [name for name in names if name.startswith(f"{_DAY}=")]

    def _present(self, manifest: _DailyManifest) -> dict[str, int]:
        live_segments = {
            segment for segments in manifest.days.values() for segment in segments
        }
        names = live_segments.union(files.list_child_names(self.spark, self.path))
        return {
            segment: horizon
            for segment, horizon in manifest.owned.items()
            if segment in names
        }

    def _write(
        self, manifest: _DailyManifest, df: DataFrame, horizon: int
    ) -> tuple[_DailyManifest, dict[str, list[str]]]:
        """Register and write a segment. Return the new manifest and the uncommitted day entries."""
        segment = f"segment-{uuid.uuid4().hex}"
        owned_segments = self._present(manifest) | {segment: horizon}
        manifest = self._publish(replace(manifest, owned=owned_segments))
        output_df = df.select(*self.schema.names, unix_date(self.date).alias(_DAY))
        files.register_owned_paths(segment_dir := f"{self.path}/{segment}")
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        output_df.hint("rebalance", _DAY).write.parquet(segment_dir, partitionBy=_DAY)
        partition_names = self._day_folders(segment)
        files.register_owned_paths(
            *(f"{segment_dir}/{name}" for name in partition_names)
        )
        return manifest, {name.partition("=")[2]: [segment] for name in partition_names}

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/{_MANIFESTS}/{version}.json"

    def _manifest_numbers(self) -> list[int]:
        names = files.list_child_names(self.spark, f"{self.path}/{_MANIFESTS}")
        return [
            int(stem)
            for name in names
            if (stem := name.removesuffix(".json")).isdigit()
        ]

    def _manifest(self) -> _DailyManifest:
        if not (versions := self._manifest_numbers()):
            return _DailyManifest()
        manifest_json = files.read_text(self.spark, self._manifest_path(max(versions)))
        return _DailyManifest(**json.loads(manifest_json))

    def _publish(self, updated_manifest: _DailyManifest) -> _DailyManifest:
        """Commit the next manifest version. Fails if another writer committed since it was read."""
        manifest = replace(updated_manifest, number=updated_manifest.number + 1)
        path = self._manifest_path(manifest.number)
        staging_path = f"{path}.{uuid.uuid4().hex}"
        files.write_text(self.spark, staging_path, json.dumps(asdict(manifest)))
        files.publish(self.spark, staging_path, path)
        files.register_owned_paths(path)
        return manifest
