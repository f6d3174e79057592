"""Streaming queries that process all available feed data and return the job's output table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from flowguard.models.forest import read_latest_forest, read_oldest_and_latest_forests
from flowguard.models.linear import read_linear_model
from flowguard.models.voting import Ensemble
from flowguard.queries.features import category_vocabulary
from flowguard.schema import CATEGORICAL
from flowguard.sources.dataset import Dataset
from flowguard.sources.lines import FEED_SCHEMA
from flowguard.sources.workspace import new_scratch_path
from flowguard.streaming import delivery, detectors, monitors, retention
from flowguard.streaming.job import Stream

ROLLOVER_TIME = datetime(2025, 3, 10, tzinfo=timezone.utc)


class _FlakySender(delivery.SpoolSender):
    """Fault-injecting sender: every 100th id always fails, every 10th fails on the first try."""

    _refused: int | None = None

    def __call__(self, message_id: int, text: str) -> None:
        if message_id % 100 == 0 or (
            message_id % 10 == 0 and message_id != self._refused
        ):
            self._refused = message_id
            raise ConnectionError("the recipient is not available")
        super().__call__(message_id, text)


def _new_stream(spark: SparkSession, data_dir: str) -> Stream:
    scratch_dir = new_scratch_path(spark, "stream")
    feed_path = Dataset(spark, data_dir).path("feed_lines")
    return Stream(
        spark, feed_path, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    )


def _deployed_forest(spark: SparkSession, data_dir: str) -> Ensemble:
    return read_latest_forest(spark, Dataset(spark, data_dir).path("forest_nodes"))


def detect_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each message the latest forest flags, including redeliveries."""
    model_path = Dataset(spark, data_dir).path("forest_nodes")
    alerts = detectors.Detector(_new_stream(spark, data_dir), model_path).catch_up()
    return alerts.select(
        "message_id", "sensor_id", "captured_at", *CATEGORICAL, "message"
    )


def deliver_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send alerts through a flaky sender and join the delivery log with the received messages."""
    sender = _FlakySender(spark, new_scratch_path(spark, "spool"))
    model_path = Dataset(spark, data_dir).path("forest_nodes")
    config = _new_stream(spark, data_dir)
    delivery_log = delivery.AlertDispatcher(
        config, model_path, sender, max_tries=3
    ).catch_up()
    received = sender.accepted(spark).distinct().withColumnRenamed("text", "delivered")
    return delivery_log.drop("last_error").join(received, "message_id", "left")


def alert_store_upkeep_job(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Return the last seven days of alerts and daily rollups of older ones, after job restarts.

    The feed is split into ``runs`` batches, each with late and redelivered messages. Each run
    processes one batch and ends with table maintenance.
    """
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "alert-store")
    feed = spark.read.schema(FEED_SCHEMA).parquet(dataset.path("feed_lines"))
    config = Stream(
        spark,
        f"{scratch_dir}/inbox.parquet",
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
    )
    for run in range(runs):
        batch = feed.filter(pmod(xxhash64("message_id"), lit(runs)) == run)
        batch.write.mode("append").parquet(config.source)
        stored_alerts = retention.AlertStore(
            config, dataset.path("forest_nodes"), keep_days=7
        ).catch_up()
    return stored_alerts


def stream_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid feed messages as deduplicated, typed connection records."""
    return (
        detectors.FeedLoader(_new_stream(spark, data_dir))
        .catch_up()
        .drop("received_date")
    )


def stream_family_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per message that the latest forest assigns to an attack family."""
    job = detectors.FamilyDetector(
        _new_stream(spark, data_dir), _deployed_forest(spark, data_dir)
    )
    return job.catch_up().drop("received_at")


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from a detector that starts on the oldest forest and resumes on the latest."""
    old_forest, new_forest = read_oldest_and_latest_forests(
        spark, Dataset(spark, data_dir).path("forest_nodes")
    )
    config = _new_stream(spark, data_dir)
    detectors.RolloverDetector(config, old_forest, ROLLOVER_TIME).catch_up()
    alerts = detectors.RolloverDetector(
        config, old_forest, ROLLOVER_TIME, successor=new_forest
    ).catch_up()
    return alerts.select("message_id", "received_at", "model_version", "score")


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored messages and alerts per sensor and hour."""
    forest = _deployed_forest(spark, data_dir)
    return monitors.HourlyCounts(_new_stream(spark, data_dir), forest).catch_up()


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's alerts into incidents, so a burst pages an operator only once."""
    forest = _deployed_forest(spark, data_dir)
    return monitors.Incidents(_new_stream(spark, data_dir), forest).catch_up()


def stream_latest_alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest alert and running alert count per (sensor, protocol, service, flag)."""
    forest = _deployed_forest(spark, data_dir)
    return monitors.CurrentThreats(_new_stream(spark, data_dir), forest).catch_up()


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest forest's daily confusion matrix on labelled messages."""
    forest = _deployed_forest(spark, data_dir)
    return monitors.LiveAccuracy(_new_stream(spark, data_dir), forest).catch_up()


def stream_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the linear model's margin, to detect drift without labels."""
    model = read_linear_model(spark, Dataset(spark, data_dir).path("svm_terms"))
    quantiles = monitors.ScoreQuantiles(_new_stream(spark, data_dir), model).catch_up()
    return quantiles.withColumnRenamed("score", "margin")


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary protocols, services and flags in the feed that no model can encode."""
    vocabulary = category_vocabulary(spark, data_dir)
    return monitors.UnseenCategories(
        _new_stream(spark, data_dir), vocabulary
    ).catch_up()
