"""Tests for packing training examples into blocks."""

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from flowguard.models import examples, kinds, packing
from flowguard.models.binning import Binning
from flowguard.models.examples import training_set
from tests import building


@pytest.fixture(scope="module")
def records(spark):
    return building.make_records_df(spark, building.traffic(300, seed=5))


def test_blocks_preserve_vectors_partitioning_and_row_order(records, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 30)
    with training_set(records, ["record_id"], partitions=3) as training:
        expected = training.examples.withColumn("part", spark_partition_id()).collect()
        blocks = list(packing.unpack_blocks(training.blocks.toArrow().to_batches()))
        one_hot_spans = Binning.of(training.encoder.terms, {}).categories
    assert len(blocks) > 3
    actual = [
        (block.part, draw, label, list(categories), list(numeric_values))
        for block in blocks
        for draw, label, categories, numeric_values in zip(
            block.draws, block.labels, block.categories.T, block.numbers.T
        )
    ]
    for unpacked_row, row in zip(actual, expected, strict=True):
        vector = row.features.toArray()
        categories = [np.argmax(vector[span]) for span in one_hot_spans]
        assert unpacked_row == (
            row.part,
            row.draw,
            row.label,
            categories,
            list(vector[one_hot_spans[-1].stop :]),
        )


def test_content_hash_depends_on_data_not_partitioning(records):
    modified_df = records.withColumn(
        "hot", col("hot") + (col("record_id") == 7).cast("double")
    )
    hashes = []
    for df in (records, records.repartition(5), modified_df):
        with training_set(df, ["record_id"]) as training:
            hashes.append(training.content_hash)
    assert hashes[0] == hashes[1] != hashes[2]
