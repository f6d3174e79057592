"""Data quality reports on raw input, before any downstream processing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from flowguard.functions.records import lookup_attack_family, is_attack
from flowguard.functions.times import SECONDS_PER_HOUR, later_by_more_than
from flowguard.operators.parsing import is_valid, parse_lines
from flowguard.schema import FIELDS


def audit_files(
    lines: DataFrame, by: Sequence[str], taxonomy: Mapping[str, str]
) -> DataFrame:
    """Report line validity and summarize the valid lines for each group of labelled lines."""
    valid = is_valid()
    return (
        parse_lines(lines, labelled=True)
        .groupBy(*by)
        .agg(
            count("*").alias("total_lines"),
            count_if(valid).alias("valid_lines"),
            count_if(valid & (col("field_count") > len(FIELDS))).alias("surplus_lines"),
            count_if(valid & is_attack()).alias("attack_lines"),
            count_if(valid & lookup_attack_family(taxonomy).isNull()).alias(
                "unlisted_lines"
            ),
            F.min(when(~valid, col("line_id"))).alias("first_bad_line_id"),
        )
    )


def audit_sensors(
    feed_df: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count deliveries and distinct, invalid, undated and late messages per sensor."""
    # Validate before the shuffle so that it moves a few flags instead of the raw text.
    messages_df = (
        parse_lines(feed_df, labelled=False)
        .groupBy(
            "message_id",
            "sensor_id",
            "received_at",
            (~is_valid()).alias("invalid"),
            col("captured_at").isNull().alias("undated"),
            later_by_more_than("received_at", "captured_at", late_after_seconds).alias(
                "late"
            ),
        )
        .agg(count("*").alias("deliveries"))
    )
    return messages_df.groupBy("sensor_id").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("messages"),
        count_if("invalid").alias("invalid_messages"),
        count_if("undated").alias("undated_messages"),
        count_if("late").alias("late_messages"),
        F.max("received_at").alias("last_received_at"),
    )
