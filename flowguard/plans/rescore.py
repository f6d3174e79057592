"""Rescore historical traffic with a newer model and update the older model's alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from flowguard.functions.records import is_flagged
from flowguard.models.reports import with_both_verdicts
from flowguard.models.store import Scorer
from flowguard.operators.parsing import valid_records
from flowguard.sources.tables import MergeOnReadTable
from flowguard.sources.workspace import materialize

_RESULT_COLUMNS = ("sensor_id", "old_score", "new_score", "status")
_SCHEMA = (
    "message_id bigint, revision bigint, "
    "sensor_id bigint, old_score double, new_score double, status string"
)


def _latest_revision(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("revision", *_RESULT_COLUMNS)).alias("latest")
    return rows.groupBy("message_id").agg(latest).select("message_id", "latest.*")


def _compare_models(feed: DataFrame, old_model: Scorer, new_model: Scorer) -> DataFrame:
    old_flagged = is_flagged("old_predicted")
    new_flagged = is_flagged("new_predicted")
    status = (
        when(old_flagged & new_flagged, "confirmed")
        .when(new_flagged, "added")
        .otherwise("withdrawn")
    )
    scored_df = with_both_verdicts(
        valid_records(feed, labelled=False), old_model, new_model
    )
    return (
        scored_df.filter(old_flagged | new_flagged)
        .withColumn("status", status)
        .select("message_id", *_RESULT_COLUMNS)
    )


def _with_raised_status(alerts_df: DataFrame) -> DataFrame:
    return alerts_df.withColumns(
        {"new_score": lit(None).cast("double"), "status": lit("raised")}
    )


class AlertHistory:
    """Alert table with one row per message, whose ``status`` is 'raised' until it is rescored.

    Each upsert appends a new revision (merge-on-read), so its cost does not grow with the table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeOnReadTable(spark, path, _SCHEMA, _latest_revision)

    def read(self) -> DataFrame:
        return self._table.read().drop("revision")

    def record(self, feed: DataFrame, model: Scorer) -> None:
        """Store the alerts that ``model`` raises on raw feed lines."""
        flagged_df = model.transform(valid_records(feed, labelled=False)).filter(
            is_flagged()
        )
        self._merge(
            _with_raised_status(flagged_df.withColumnRenamed("score", "old_score"))
        )

    def rescore(self, feed: DataFrame, old_model: Scorer, new_model: Scorer) -> None:
        """Upsert alerts as 'confirmed', 'added' or 'withdrawn'. This is idempotent."""
        self._merge(_compare_models(feed, old_model, new_model))

    def record_and_rescore(
        self, feed: DataFrame, old_model: Scorer, new_model: Scorer
    ) -> None:
        """Record and then rescore alerts, parsing the feed and applying each model only once."""
        comparison_df = materialize(
            _compare_models(feed, old_model, new_model), "verdicts"
        )
        self._merge(_with_raised_status(comparison_df.filter("status != 'added'")))
        self._merge(comparison_df)

    def _merge(self, updates_df: DataFrame) -> None:
        revision = self._table.next_batch()
        deduplicated_df = updates_df.select("message_id", *_RESULT_COLUMNS).distinct()
        versioned_df = deduplicated_df.withColumn(
            "revision", lit(revision).cast("bigint")
        )
        self._table.append(versioned_df, revision)
