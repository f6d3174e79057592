"""Read raw lines from headerless text files or from Parquet files with a ``line`` column.

All columns other than ``line`` are metadata. They pass through every job so that an alert or a
rejected line can be traced back to its source.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    raise_error,
)

from flowguard.sources import files

CAPTURE_SCHEMA = "line_id bigint, file_name string, line string"
FEED_SCHEMA = "message_id bigint, sensor_id bigint, captured_at timestamp, received_at timestamp, line string"
FORMATS = ("text", "parquet")


def get_metadata_columns(lines_df: DataFrame) -> list[str]:
    """Return the names of all columns except ``line``."""
    return [name for name in lines_df.columns if name != "line"]


def _get_target_partition_count(df: DataFrame) -> int | None:
    """Return the core count if the input partitions would leave at least half the cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores if 0 < 2 * df.rdd.getNumPartitions() <= num_cores else None


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition newly read input across all cores, unless it already has enough partitions.

    Parsing text costs far more than shuffling it.
    """
    num_partitions = _get_target_partition_count(df)
    return df.repartition(num_partitions) if num_partitions else df


def _assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign each text line a ``line_id``: the hash of its file path plus its line number.

    A task only knows a line's position within its split, so a first pass counts the lines per
    split. That yields one row per split, comparable to the split list Spark already holds.
    """
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
    split_stats_df = indexed_df.groupBy("file", "split").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    file_window = Window.partitionBy("file").orderBy("split")
    offsets_df = split_stats_df.withColumn(
        "before", F.sum("n").over(file_window) - col("n")
    )
    line_id = expr("file + before + (place - first)")
    missing_offset_error = raise_error(
        "the text files changed while they were being read"
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["file", "split"], "left")
    return joined_df.select(
        coalesce(line_id, missing_offset_error).alias("line_id"), "file_name", "line"
    )


@dataclass(frozen=True)
class LineSource:
    """A file, directory or glob of raw lines.

    If ``format`` is unset, paths ending in ``.parquet`` are read as Parquet and all others as text.
    ``schema`` applies only to Parquet input. Text input always uses ``CAPTURE_SCHEMA``.
    """

    path: str
    format: str | None = None
    schema: str = CAPTURE_SCHEMA

    def __post_init__(self) -> None:
        if self.format not in (None, *FORMATS):
            raise ValueError(
                f"unknown format {self.format!r}; choose from {', '.join(FORMATS)}"
            )

    @classmethod
    def of(
        cls, source: "LineSource | str", schema: str = CAPTURE_SCHEMA
    ) -> "LineSource":
        """Wrap a path in a ``LineSource``, or return an existing source unchanged."""
        return source if isinstance(source, cls) else cls(source, schema=schema)

    @property
    def is_text(self) -> bool:
        if self.format:
            return self.format == "text"
        return not self.path.rstrip("/").endswith(".parquet")

    @property
    def line_schema(self) -> str:
        """The schema of the lines passed to downstream jobs."""
        return CAPTURE_SCHEMA if self.is_text else self.schema

    def read(self, spark: SparkSession) -> DataFrame:
        return self.prepare(self._load(spark.read, self.path))

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int) -> DataFrame:
        """Stream new files from the path. Callers must run ``prepare`` on each micro-batch."""
        path = self.path
        if files.is_file(spark, path):
            # The file stream source only accepts directories and globs, so use a single-file glob.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, f"{{{file_name}}}")
        # By default Spark skips new files with timestamps over a week older than the latest file.
        reader = spark.readStream.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
        )
        return self._load(reader, path)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        """Prepare newly read lines for parsing: assign IDs to text lines and repartition if needed.

        A text line's ``line_id`` is stable across reads and consecutive within its file.
        """
        if not self.is_text:
            return repartition_if_needed(lines_df)
        numbered_df = _assign_line_ids(lines_df)
        num_partitions = _get_target_partition_count(lines_df)
        return (
            numbered_df.repartition(num_partitions) if num_partitions else numbered_df
        )

    def _load(self, reader, path: str) -> DataFrame:
        if not self.is_text:
            return reader.schema(self.schema).parquet(path)
        # Normalize the path, since batch and streaming readers format hostless URIs differently.
        file_hash = "xxhash64(replace(_metadata.file_path, ':///', ':/'))"
        return reader.text(path).selectExpr(
            f"shiftrightunsigned({file_hash}, 2) AS file",
            "_metadata.file_block_start AS split",
            "_metadata.file_name",
            "value AS line",
        )
