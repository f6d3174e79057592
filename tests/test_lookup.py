"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from flowguard.operators import vocabulary
from flowguard.operators.lookup import salted_join
from flowguard.queries import features, features_sql, live, live_sql
from flowguard.sources.workspace import create_local_dataframe
from tests.comparing import assert_matches_sql

NUM_ROWS = 6_000


@pytest.fixture
def only_shuffles(spark):
    """Disable automatic broadcast joins and AQE to simulate shuffle joins on a large cluster."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and a quarter have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [
        (0, "frequent"),
        (0, "again"),
        (5, "rare"),
        (-1, "unused"),
        (None, "null"),
    ]
    lookup_df = create_local_dataframe(spark, lookup_rows, "key bigint, name string")
    df = skewed.union(skewed.filter("id < 10"))
    salted_df = salted_join(df, lookup_df, "key", by="id", how=how)
    expected_df = df.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert sorted(salted_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, only_shuffles):
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS found")
    joined_df = salted_join(skewed, lookup_df, "key", by="id", how="left")
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("found")
    )
    assert max(row.n for row in partition_sizes_df.collect()) < NUM_ROWS / 4


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.one_hot_encode_heldout, features_sql.ACTIVE_SLOTS),
        (features.assemble_ordinal_examples, features_sql.ORDINAL_EXAMPLES),
        (live.stream_unseen_categories, live_sql.UNSEEN_CATEGORIES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_encoding_matches_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch, odd_data, query, statement
):
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, odd_data), statement, odd_data)
