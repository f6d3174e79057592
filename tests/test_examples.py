"""Tests for training set preparation."""

from pyspark.sql.functions import spark_partition_id

from flowguard.models import examples
from flowguard.operators.encoding import FeatureEncoder
from tests import building


def test_encoding_parallelism_scales_with_row_count_including_duplicates(
    spark, monkeypatch
):
    original_transform = FeatureEncoder._transform
    partition_counts = []

    def count_partitions_and_encode(encoder, df):
        partition_counts.append(df.select(spark_partition_id()).distinct().count())
        return original_transform(encoder, df)

    monkeypatch.setattr(FeatureEncoder, "_transform", count_partitions_and_encode)
    monkeypatch.setattr(examples, "MIN_PARTITION_ROWS", 100)
    records_df = building.make_records_df(spark, building.traffic(50, seed=5) * 8)
    with examples.training_set(records_df) as training:
        assert partition_counts == [4]
        assert (
            training.examples.select("draw").distinct().count() == training.size == 400
        )
