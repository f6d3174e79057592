"""Streaming jobs that append alerts or parsed connection records to a table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from flowguard.concurrency import run_concurrently
from flowguard.functions.records import is_flagged
from flowguard.functions.times import utc_date
from flowguard.models.store import load_model
from flowguard.models.voting import Ensemble
from flowguard.operators.parsing import parse_lines
from flowguard.plans.detect import alert_schema, judge_lines
from flowguard.schema import CATEGORICAL, RECORD_SCHEMA
from flowguard.sources import files
from flowguard.sources.tables import BATCH_COLUMN
from flowguard.streaming.job import (
    DEFAULT_FILES_PER_BATCH,
    DeduplicatedStreamJob,
    Stream,
    StreamJob,
)


class Detector(StreamJob):
    """Appends an alert to ``<output>/alerts`` for every input line flagged by a saved model.

    The job is stateless and scores each line independently, so a redelivered message produces a
    duplicate alert.
    """

    def __init__(
        self, stream: Stream, model_path: str, template: str | None = None
    ) -> None:
        self.model = load_model(stream.spark, model_path)
        self.template = template
        super().__init__(stream)
        schema = f"{self.envelope_schema}, {alert_schema(self.model)}"
        self.alerts = stream.append_table("alerts", schema)

    def process(self, lines_df: DataFrame, batch_id: int) -> None:
        with judge_lines(lines_df, self.model, self.template) as (
            alerts_df,
            rejected_df,
        ):
            run_concurrently(
                lines_df.sparkSession,
                lambda: self.alerts.append(alerts_df, batch_id),
                lambda: self.quarantine.append(rejected_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


class FeedLoader(DeduplicatedStreamJob):
    """Loads deduplicated, parsed messages into ``<output>/connections``, partitioned by date."""

    # Cache and shuffle the raw line, since it is half the size of its parsed fields.
    columns = ("text",)

    def __init__(self, stream: Stream) -> None:
        super().__init__(stream)
        schema = f"{self.envelope_schema}, {RECORD_SCHEMA}, received_date date"
        self.connections = stream.append_table("connections", schema, "received_date")

    def enrich(self, records_df: DataFrame) -> DataFrame:
        return records_df.withColumn("text", col("line"))

    def store(self, messages_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(
            messages_df.withColumnRenamed("text", "line"), labelled=False
        )
        self.connections.append(
            parsed_df.withColumn("received_date", utc_date("received_at")), batch_id
        )

    def result(self) -> DataFrame:
        return self.connections.read()


class FamilyDetector(DeduplicatedStreamJob):
    """Writes one alert per flagged message to ``<output>/alerts``, partitioned by attack family."""

    columns = (*CATEGORICAL, "family", "votes")

    def __init__(self, stream: Stream, forest: Ensemble) -> None:
        super().__init__(stream)
        self.forest = forest
        schema = (
            f"{self.envelope_schema}, protocol_type string, service string, flag string, "
            "family string, votes int"
        )
        self.alerts = stream.append_table("alerts", schema, "family")

    def enrich(self, records_df: DataFrame) -> DataFrame:
        column_renames = {"predicted_family": "family", "family_votes": "votes"}
        return self.forest.name_families(records_df).withColumnsRenamed(column_renames)

    def wanted(self) -> Column:
        return is_flagged("family")

    def store(self, messages_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(messages_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _prediction_struct(forest: Ensemble) -> Column:
    return struct(forest.version_column(), "score", "predicted")


class RolloverDetector(DeduplicatedStreamJob):
    """Scores messages received before ``cutover`` with ``forest``, and the rest with ``successor``.

    The job can run before the successor is available. Messages received at or after the cutover
    are then buffered in ``<output>/waiting``. When restarted with the successor and the same
    checkpoint, the job drains this backlog first and then resumes the stream. Messages received
    before the cutover always go to the original forest, even if they arrive late, so each is scored
    exactly once by the correct model version. Markers in ``<output>/drained`` record the drained
    batches and the version that scored them, so later restarts do not reprocess them.
    """

    columns = ("period", "model_version", "score", "waiting_line")

    def __init__(
        self,
        stream: Stream,
        forest: Ensemble,
        cutover: datetime,
        successor: Ensemble | None = None,
    ) -> None:
        if cutover.tzinfo is None:
            raise ValueError("the cutover needs a time zone")
        super().__init__(stream)
        self.forest = forest
        self.cutover = cutover
        self.successor = successor
        schema = (
            f"{self.envelope_schema}, model_version bigint, score double, period string"
        )
        self.alerts = stream.append_table("alerts", schema, "period")
        self.waiting = stream.append_table("waiting", self.source.line_schema)

    def start(
        self,
        interval: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        if self.successor:
            self._drain(self.successor.version)
        return super().start(interval, files_per_batch)

    def _drained(self) -> set[int]:
        marker_names = files.list_child_names(
            self.stream.spark, f"{self.stream.output}/drained"
        )
        return {int(name.split("-")[1]) for name in marker_names}

    def _drain(self, version: int) -> None:
        """Score the buffered batches. Alerts keep their batch ID, so a retry overwrites partial output."""
        pending_batch_ids = sorted(self.waiting.batches() - self._drained())
        if not pending_batch_ids:
            return
        lines_df = self.waiting.read_batches().filter(
            col(BATCH_COLUMN).isin(pending_batch_ids)
        )
        scored_df = self.enrich(parse_lines(lines_df, labelled=False))
        self.alerts.append(scored_df.filter(is_flagged()), col(BATCH_COLUMN))
        for batch_id in pending_batch_ids:
            marker_path = (
                f"{self.stream.output}/drained/batch-{batch_id}-version-{version}"
            )
            files.make_folder(self.stream.spark, marker_path)

    def enrich(self, records_df: DataFrame) -> DataFrame:
        is_before_cutover = col("received_at") < lit(self.cutover)
        prediction = _prediction_struct(self.forest)
        scored_df = self.forest.transform(records_df).withColumn(
            "verdict", when(is_before_cutover, prediction)
        )
        if self.successor:
            prediction = coalesce("verdict", _prediction_struct(self.successor))
            scored_df = self.successor.transform(scored_df).withColumn(
                "verdict", prediction
            )
        return scored_df.drop("score", "predicted").select(
            "*",
            "verdict.*",
            when(is_before_cutover, "before_cutover")
            .otherwise("from_cutover")
            .alias("period"),
            when(col("verdict").isNull(), col("line")).alias("waiting_line"),
        )

    def wanted(self) -> Column:
        return is_flagged() | col("waiting_line").isNotNull()

    def store(self, messages_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._drained():
            # This batch is being replayed after a drain, which already scored its post-cutover messages.
            messages_df = messages_df.filter("period = 'before_cutover'")
        self.alerts.append(messages_df.filter("waiting_line IS NULL"), batch_id)
        if not self.successor:
            pending_df = messages_df.filter("waiting_line IS NOT NULL")
            self.waiting.append(
                pending_df.withColumnRenamed("waiting_line", "line"), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("period")
