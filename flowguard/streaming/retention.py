"""Streaming detector that keeps its alert table small through retention rollups and compaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flowguard.concurrency import run_concurrently
from flowguard.functions.records import is_flagged
from flowguard.functions.times import day_number, utc_date
from flowguard.models.store import get_model_layout, load_model
from flowguard.operators.parsing import sift_lines
from flowguard.sources.daily import DailyTable
from flowguard.streaming.job import DEFAULT_FILES_PER_BATCH, Stream, StreamJob

KEEP_DAYS = 7
MAINTENANCE_INTERVAL_BATCHES = 16

_SCHEMA = "received_date date, sensor_id bigint, message_id bigint, alerts bigint, max_score double"


def _roll_up_expired_alerts(rows: DataFrame, has_expired: Column) -> DataFrame:
    message_id = when(~has_expired, col("message_id")).alias("message_id")
    return rows.groupBy("received_date", "sensor_id", message_id).agg(
        F.sum("alerts").alias("alerts"), F.max("max_score").alias("max_score")
    )


class AlertStore(StreamJob):
    """Stores a saved model's alerts in ``<output>/alert_store``, partitioned by UTC receipt date.

    The retention window spans ``keep_days`` days, up to and including the latest date of any line,
    valid or not. Dates in the window have one row per flagged message. Older dates are rolled up
    to one row per sensor, with a null ``message_id``. ``alerts`` counts the deliveries aggregated
    into a row, including late ones, and ``max_score`` is their highest score.

    Maintenance rolls up expired days and compacts each day's files, including those from earlier
    runs. It runs every ``upkeep_batches`` batches and after each ``catch_up``, and does not change
    query results.
    """

    def __init__(
        self,
        stream: Stream,
        model_path: str,
        keep_days: int = KEEP_DAYS,
        upkeep_batches: int = MAINTENANCE_INTERVAL_BATCHES,
    ) -> None:
        stream.require_messages()
        self.model = load_model(stream.spark, model_path)
        self.upkeep_batches = upkeep_batches
        path = f"{stream.output}/alert_store"
        self.table = DailyTable(
            stream.spark,
            path,
            _SCHEMA,
            "received_date",
            _roll_up_expired_alerts,
            keep_days,
        )
        super().__init__(stream)

    def process(self, lines_df: DataFrame, batch_id: int) -> None:
        layout = get_model_layout(self.model)
        with sift_lines(
            lines_df, self.model.transform, is_flagged(), ["score"], layout
        ) as scored:
            run_concurrently(
                lines_df.sparkSession,
                lambda: self._store(scored.records, lines_df, batch_id),
                lambda: self.quarantine.append(scored.rejects, batch_id),
            )
        if (batch_id + 1) % self.upkeep_batches == 0:
            self.table.upkeep()

    def _store(self, alerts_df: DataFrame, lines_df: DataFrame, batch_id: int) -> None:
        columns = {"received_date": utc_date("received_at"), "alerts": lit(1)}
        rows = alerts_df.withColumns(columns).withColumnRenamed("score", "max_score")
        self.table.append(
            rows, batch_id, lines_df.agg(day_number(F.max("received_at"))).first()[0]
        )

    def catch_up(self, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
        self.start(files_per_batch=files_per_batch).awaitTermination()
        self.table.upkeep()
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read()

    def superseded(self) -> list[str]:
        return self.table.superseded()
