"""Base classes for streaming jobs: ingestion, quarantine, checkpoint recovery and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowguard.concurrency import run_concurrently
from flowguard.functions.times import period_start
from flowguard.layout import CONNECTION_LAYOUT, Layout
from flowguard.operators.parsing import FAULT_SCHEMA, sift_lines
from flowguard.sources import files
from flowguard.sources.lines import FEED_SCHEMA, LineSource
from flowguard.sources.tables import AppendTable, MergeOnReadTable
from flowguard.sources.workspace import cached

DEFAULT_FILES_PER_BATCH = 1_000
# Width of the receipt-time buckets used to look up previously seen message IDs.
RECEIPT_BUCKET_SECONDS = 600


@dataclass(frozen=True)
class Stream:
    """A job's input and output locations. A plain Parquet path as ``source`` uses the feed schema.

    ``checkpoint`` stores the source offsets and must only be used with this ``output`` folder.
    """

    spark: SparkSession
    source: LineSource | str
    output: str
    checkpoint: str

    def append_table(
        self, name: str, schema: str, partition_column: str | None = None
    ) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output}/{name}", schema, partition_column
        )

    def require_messages(self) -> None:
        if LineSource.of(self.source).is_text:
            raise ValueError(
                "plain text has no message ids; this job needs the feed as Parquet"
            )

    def claim_output(self) -> None:
        """Mark the output as in use, and reject a new checkpoint for existing output.

        A new checkpoint would restart batch IDs at 0 and overwrite earlier batches.
        """
        marker_path = f"{self.output}/_started"
        if files.exists(self.spark, marker_path) and not files.exists(
            self.spark, self.checkpoint
        ):
            raise ValueError(f"{self.output} was written with another checkpoint")
        files.make_folder(self.spark, self.checkpoint)
        files.make_folder(self.spark, marker_path)


class StreamJob(ABC):
    """Base class for jobs that consume a stream of raw lines and incrementally update output tables.

    Invalid lines are written to ``<output>/quarantine`` and never fail the job.
    """

    def __init__(self, stream: Stream) -> None:
        stream.claim_output()
        self.stream = stream
        self.source = LineSource.of(stream.source, FEED_SCHEMA)
        fields = StructType.fromDDL(self.source.line_schema)
        self.envelope_schema = StructType(
            [f for f in fields if f.name != "line"]
        ).toDDL()
        self.quarantine = stream.append_table(
            "quarantine", f"{self.envelope_schema}, {FAULT_SCHEMA}, line string"
        )
        self._logs: list[MergeOnReadTable] = []

    def log_table(self, name: str, schema: str, **options) -> MergeOnReadTable:
        table = MergeOnReadTable(
            self.stream.spark, f"{self.stream.output}/{name}", schema, **options
        )
        self._logs.append(table)
        return table

    def superseded(self) -> list[str]:
        """Return the superseded paths of the job's tables, which are eligible for cleanup."""
        return [path for table in self._logs for path in table.superseded()]

    @abstractmethod
    def process(self, lines_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A failed batch is replayed with the same arguments."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        interval: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If unset, process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}

        def process_batch(lines_df: DataFrame, batch_id: int) -> None:
            self.process(self.source.prepare(lines_df), batch_id)

        return (
            self.source.read_stream(self.stream.spark, files_per_batch)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.stream.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
        """Process everything that has arrived since the last run, and return the ``result``."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()


def _receipt_bucket() -> Column:
    return unix_seconds(period_start("received_at", RECEIPT_BUCKET_SECONDS)).alias(
        "receipt"
    )


class DeduplicatedStreamJob(StreamJob):
    """Base class for jobs that process each valid message exactly once, however late it is redelivered.

    A watermark would drop late messages, and without one Spark's built-in deduplication keeps every
    ID in the state store indefinitely. Seen IDs are stored in ``<output>/seen`` instead. A
    redelivery matches the original in every column, so the IDs are sorted by receipt time and each
    batch reads only the Parquet pages that cover its own receipt-time buckets.

    Subclasses filter messages and select columns before the single shuffle on ``message_id``.
    """

    # Columns required by ``store`` in addition to the envelope columns.
    columns: Sequence[str] = ()
    layout: Layout = CONNECTION_LAYOUT

    def __init__(self, stream: Stream) -> None:
        stream.require_messages()
        super().__init__(stream)
        self._seen = self.log_table(
            "seen", "message_id bigint, receipt bigint", order="receipt"
        )

    def enrich(self, records_df: DataFrame) -> DataFrame:
        """Add derived columns, such as model predictions."""
        return records_df

    def wanted(self) -> Column:
        """Return the predicate that selects which enriched messages are passed to ``store``."""
        return lit(True)

    @abstractmethod
    def store(self, messages_df: DataFrame, batch_id: int) -> None:
        """Write the deduplicated messages, none of which appeared in an earlier batch."""

    def process(self, lines_df: DataFrame, batch_id: int) -> None:
        parse_context = sift_lines(
            lines_df, self.enrich, self.wanted(), self.columns, self.layout
        )
        with (
            parse_context as (messages_df, rejected_df),
            cached(self._first_deliveries(messages_df, batch_id)) as new_messages_df,
        ):
            new_messages_df.count()
            run_concurrently(
                lines_df.sparkSession,
                lambda: self.store(new_messages_df, batch_id),
                lambda: self._seen.append(
                    new_messages_df.select("message_id", _receipt_bucket()), batch_id
                ),
                lambda: self.quarantine.append(rejected_df, batch_id),
            )

    def _first_deliveries(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        deduplicated_df = messages_df.dropDuplicates(["message_id"])
        if batch_id == 0:
            return deduplicated_df
        buckets = [
            row.receipt
            for row in messages_df.select(_receipt_bucket())
            .dropna()
            .distinct()
            .collect()
        ]
        if not buckets:
            return deduplicated_df
        bucket_filter = f"receipt IN ({', '.join(map(str, buckets))})"
        history_df = self._seen.read(before=batch_id).filter(bucket_filter)
        # Semi-join the history with this batch's IDs first, so that a small batch can be broadcast
        # and the history is scanned without being shuffled.
        duplicates_df = history_df.join(
            messages_df.select("message_id"), "message_id", "left_semi"
        )
        return deduplicated_df.join(duplicates_df, "message_id", "left_anti")
