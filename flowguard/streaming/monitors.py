"""Streaming jobs that maintain incremental aggregates of the feed, including late messages.

Each monitor defines how messages map to rows of its table and how to merge rows with the same key.
A batch appends only its own partial aggregates. The same merge function combines batches when the
table is compacted or read, so the cost of a batch does not grow with the history.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, struct, when

from flowguard.functions.records import is_attack, is_flagged
from flowguard.functions.statistics import safe_divide
from flowguard.functions.times import (
    SECONDS_PER_HOUR,
    later_by_more_than,
    message_time,
    period_start,
    utc_date,
)
from flowguard.models.store import Scorer, get_model_layout
from flowguard.operators.sketches import (
    merge_group,
    merged_quantile_sketch,
    quantile_sketch,
    sketch_percentiles,
)
from flowguard.operators.vocabulary import with_unseen_values
from flowguard.schema import CATEGORICAL
from flowguard.streaming.job import DeduplicatedStreamJob, Stream


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


class Monitor(DeduplicatedStreamJob):
    """Base class for jobs that maintain an aggregate table at ``<output>/<name>``."""

    name: str
    schema: str

    def __init__(self, stream: Stream) -> None:
        super().__init__(stream)
        self.table = self.log_table(self.name, self.schema, fold=self.fold)

    @abstractmethod
    def contributions(self, messages_df: DataFrame) -> DataFrame:
        """Map new messages to rows of the aggregate table."""

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Aggregate rows that share a key."""

    def store(self, messages_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.fold(self.contributions(messages_df)), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ModelMonitor(Monitor):
    """Base class for monitors that aggregate a model's predictions."""

    def __init__(self, stream: Stream, model: Scorer) -> None:
        super().__init__(stream)
        self.model = model
        self.layout = get_model_layout(model)

    def enrich(self, records_df: DataFrame) -> DataFrame:
        return self.model.transform(records_df).withColumn("flagged", is_flagged())


class HourlyCounts(ModelMonitor):
    """Counts messages and alerts per sensor and UTC hour."""

    name = "hourly_counts"
    schema = "sensor_id bigint, hour_start timestamp, messages bigint, alerts bigint"
    columns = ("flagged",)

    def contributions(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumns(
            {
                "hour_start": period_start(message_time(), SECONDS_PER_HOUR),
                "messages": lit(1),
                "alerts": col("flagged").cast("int"),
            }
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("sensor_id", "hour_start").agg(
            *_sum_columns("messages", "alerts")
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "alert_rate", safe_divide("alerts", "messages")
        )


class CurrentThreats(ModelMonitor):
    """Tracks the running alert count and the latest alert per sensor and signature."""

    name = "current_threats"
    schema = (
        "sensor_id bigint, protocol_type string, service string, flag string, "
        "alerts bigint, first_at timestamp, last_at timestamp, last_message_id bigint"
    )
    columns = CATEGORICAL

    def wanted(self) -> Column:
        return col("flagged")

    def contributions(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumns(
            {
                "alerts": lit(1),
                "first_at": message_time(),
                "last_at": message_time(),
                "last_message_id": col("message_id"),
            }
        )

    def fold(self, df: DataFrame) -> DataFrame:
        latest_alert = F.max(struct("last_at", "last_message_id"))
        return df.groupBy("sensor_id", *CATEGORICAL).agg(
            *_sum_columns("alerts"),
            F.min("first_at").alias("first_at"),
            latest_alert["last_at"].alias("last_at"),
            latest_alert["last_message_id"].alias("last_message_id"),
        )


class Incidents(ModelMonitor):
    """Sessionizes each sensor's alerts into bursts separated by gaps longer than ``gap_seconds``.

    The table has one row per burst and service, which avoids storing an array of services.
    A late alert can bridge two bursts, in which case their rows are merged into a single burst.
    """

    name = "incidents"
    schema = (
        "sensor_id bigint, burst_start timestamp, burst_end timestamp, "
        "service string, alerts bigint"
    )
    columns = ("service",)
    gap_seconds = 300

    def wanted(self) -> Column:
        return col("flagged")

    def contributions(self, messages_df: DataFrame) -> DataFrame:
        event_time = message_time()
        return messages_df.withColumns(
            {"burst_start": event_time, "burst_end": event_time, "alerts": lit(1)}
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most ``gap_seconds`` apart.

        Intervals that start in the same ``gap_seconds`` bucket always belong to the same burst, so
        they are pre-aggregated. This limits each sensor's window partition to a few rows per bucket,
        even during a flood of alerts.
        """
        time_bucket = period_start("burst_start", self.gap_seconds).alias("slot")
        service_intervals_df = df.groupBy("sensor_id", time_bucket, "service").agg(
            F.min("burst_start").alias("start"),
            F.max("burst_end").alias("end"),
            *_sum_columns("alerts"),
        )
        intervals_df = service_intervals_df.groupBy("sensor_id", "slot").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
        burst_window = Window.partitionBy("sensor_id", "burst_start")
        prev_max_end = F.max("end").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = prev_max_end.isNull() | later_by_more_than(
            "start", prev_max_end, self.gap_seconds
        )
        bursts_df = (
            intervals_df.withColumn("opening", when(is_new_burst, col("start")))
            .withColumn("burst_start", F.max("opening").over(sensor_window))
            .withColumn("burst_end", F.max("end").over(burst_window))
            .selectExpr(
                "sensor_id AS its_sensor",
                "slot AS its_slot",
                "burst_start",
                "burst_end",
            )
        )
        return (
            service_intervals_df.join(
                bursts_df, expr("sensor_id <=> its_sensor AND slot = its_slot")
            )
            .groupBy("sensor_id", "burst_start", "burst_end", "service")
            .agg(*_sum_columns("alerts"))
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("sensor_id", "burst_start", "burst_end")
            .agg(*_sum_columns("alerts"), count("*").alias("services"))
        )


class LiveAccuracy(ModelMonitor):
    """Maintains a daily confusion matrix over labelled messages."""

    name = "live_accuracy"
    schema = "received_date date, tp bigint, fp bigint, tn bigint, fn bigint"
    columns = ("flagged", "attack")

    def enrich(self, records_df: DataFrame) -> DataFrame:
        return super().enrich(records_df).withColumn("attack", is_attack(self.layout))

    def wanted(self) -> Column:
        return col(self.layout.label).isNotNull()

    def contributions(self, messages_df: DataFrame) -> DataFrame:
        attack = col("attack")
        flagged = col("flagged")
        confusion_conditions = {
            "tp": attack & flagged,
            "fp": ~attack & flagged,
            "tn": ~attack & ~flagged,
            "fn": attack & ~flagged,
        }
        return messages_df.select(
            utc_date("received_at").alias("received_date"),
            *(
                condition.cast("bigint").alias(name)
                for name, condition in confusion_conditions.items()
            ),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("received_date").agg(*_sum_columns("tp", "fp", "tn", "fn"))

    def result(self) -> DataFrame:
        return self.table.read().withColumns(
            {
                "detection_rate": safe_divide("tp", col("tp") + col("fn")),
                "false_alarm_rate": safe_divide("fp", col("fp") + col("tn")),
            }
        )


class ScoreQuantiles(ModelMonitor):
    """Estimates daily percentiles of a model's score using one mergeable sketch per day."""

    name = "score_sketches"
    schema = "received_date date, messages bigint, sketch binary"
    columns = ("score",)
    percents: Sequence[int] = (5, 50, 95)

    def contributions(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.groupBy(
            utc_date("received_at").alias("received_date"), merge_group()
        ).agg(count("*").alias("messages"), quantile_sketch("score").alias("sketch"))

    def fold(self, df: DataFrame) -> DataFrame:
        merged_sketch = merged_quantile_sketch("sketch").alias("sketch")
        return df.groupBy("received_date").agg(*_sum_columns("messages"), merged_sketch)

    def result(self) -> DataFrame:
        percentiles = sketch_percentiles("sketch", self.percents, "score")
        return self.table.read().select("received_date", percentiles, "messages")


class UnseenCategories(Monitor):
    """Tracks protocols, services and flags in the feed that are not in the training vocabulary.

    ``vocabulary`` comes from ``learn_vocabulary``. The table has one row per value and sensor,
    which keeps the distinct sensor count exact.
    """

    name = "unseen_categories"
    schema = (
        "column_name string, value string, sensor_id bigint, "
        "messages bigint, first_received_at timestamp"
    )
    columns = ("unseen",)

    def __init__(self, stream: Stream, vocabulary: DataFrame) -> None:
        super().__init__(stream)
        self.vocabulary = vocabulary

    def enrich(self, records_df: DataFrame) -> DataFrame:
        return with_unseen_values(records_df, self.vocabulary)

    def wanted(self) -> Column:
        return size("unseen") > 0

    def contributions(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.selectExpr(
            "inline(unseen)",
            "sensor_id",
            "1L AS messages",
            "received_at AS first_received_at",
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("column_name", "value", "sensor_id").agg(
            *_sum_columns("messages"),
            F.min("first_received_at").alias("first_received_at"),
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("column_name", "value")
            .agg(
                *_sum_columns("messages"),
                count("sensor_id").alias("sensors"),
                F.min("first_received_at").alias("first_received_at"),
            )
        )
