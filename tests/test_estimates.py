"""Tests that approximate queries stay within their stated error bounds of the exact result."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import Row

from flowguard.operators import metrics, sketches
from flowguard.queries import evaluation, features, live, sql_parts
from flowguard.schema import FEATURES, NUMBER_FEATURES
from tests import brute_force
from tests.comparing import run_sql


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(sql: str, data_dir: str) -> list[Row]:
    return [Row(**row) for row in run_sql(f"SELECT * FROM {sql}", data_dir).to_pylist()]


def test_feature_quantiles(spark, data_dir):
    records_by_class = defaultdict(list)
    for row in query_rows(sql_parts.complete("train_records"), data_dir):
        records_by_class["normal" if row.labels == "normal" else "attack"].append(row)

    result = features.approx_feature_quantiles(spark, data_dir).collect()

    assert (
        len({row[:3] for row in result})
        == len(result)
        == len(records_by_class) * len(NUMBER_FEATURES) * 5
    )
    for row in result:
        values = [record[row.feature] for record in records_by_class[row.class_name]]
        assert row.records == len(values) and row.value in values
        assert brute_force.is_approx_percentile(row.value, values, row.pct, error=0.005)


def test_distinct_values(spark, data_dir):
    datasets = {
        name: query_rows(f"{name}_records", data_dir) for name in ("train", "test")
    }
    datasets["both"] = datasets["train"] + datasets["test"]

    result = features.approx_distinct_feature_values(spark, data_dir).collect()

    assert len({row[:2] for row in result}) == len(result) == 3 * len(FEATURES)
    for row in result:
        values = [record[row.feature] for record in datasets[row.data_set]]
        valid_values = [
            v
            for v in values
            if isinstance(v, str) or (v is not None and math.isfinite(v))
        ]
        assert row.value_count == len(valid_values)
        assert row.distinct_estimate == pytest.approx(len(set(valid_values)), rel=0.02)


def test_linear_model_auc(spark, data_dir):
    margins_sql = sql_parts.margins_sql(sql_parts.complete("test_records"), "record_id")
    rows = query_rows(
        f"(SELECT {sql_parts.BINARY_CLASS} AS actual, margin FROM {margins_sql})",
        data_dir,
    )

    (result,) = evaluation.approx_svm_auc(spark, data_dir).collect()

    normal_count = sum(row.actual == "normal" for row in rows)
    assert (result.attacks, result.normals) == (len(rows) - normal_count, normal_count)
    expected_auc = (
        pytest.approx(brute_force.auc(rows, "margin"), abs=0.002) if rows else None
    )
    assert result.auc == expected_auc


def test_daily_margin_quantiles(spark, data_dir):
    margins_by_date = defaultdict(list)
    for row in query_rows(
        sql_parts.margins_sql(sql_parts.MESSAGES, "message_id"), data_dir
    ):
        margins_by_date[row.received_at.date()].append(row.margin)

    result = live.stream_margin_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in result) == sorted(
        (d, p) for d in margins_by_date for p in (5, 50, 95)
    )
    for row in result:
        assert row.messages == len(margins_by_date[row.received_date])
        assert brute_force.is_approx_percentile(
            row.margin, margins_by_date[row.received_date], row.pct, error=0.01
        )


def test_error_bounds_hold_when_merging_many_partial_sketches(spark):
    num_rows = 400_000
    scored_df = spark.range(num_rows, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 'normal', 'attack') AS actual",
        f"id + (id % 2) * {num_rows / 2}D AS score",
    )
    # Two uniform distributions overlap by half, so 1/8 of the pairs are ranked incorrectly.
    assert metrics.approximate_auc(scored_df).first().auc == pytest.approx(
        0.875, abs=0.002
    )

    sketch_df = scored_df.filter("actual = 'normal'").agg(
        sketches.quantile_sketch("score").alias("s")
    )
    for row in sketch_df.select(
        sketches.sketch_percentiles("s", (1, 50, 99), "value")
    ).collect():
        assert row.value == pytest.approx(
            num_rows * row.pct / 100, abs=num_rows * 0.005
        )
