"""Tests for deployed models and batch inference jobs."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from flowguard.models.forest import (
    Forest,
    read_latest_forest,
    read_oldest_and_latest_forests,
    read_forests,
)
from flowguard.models.store import load_model
from flowguard.plans.detect import detect, score_records, preview_predictions
from flowguard.plans.rescore import AlertHistory
from flowguard.queries import sql_parts
from flowguard.queries.detection import explain_forest_alerts
from flowguard.schema import CATEGORICAL, NUMBER_FEATURES
from flowguard.sources.dataset import Dataset
from flowguard.sources.workspace import create_local_dataframe
from tests import building
from tests.building import NAN, make_attack_line, line, record, make_records_df
from tests.comparing import run_sql


@pytest.fixture
def forest_path(odd_data):
    return f"{odd_data}/forest_nodes.parquet"


def test_forest_votes_match_hand_computed_values(spark, forest_path):
    forest = read_latest_forest(spark, forest_path)
    records = [
        record(),
        record(serror_rate=0.4, hot=1.0),
        record(serror_rate=1.0, service="it's ${x}\\", count=101.0, flag="S0"),
        record(hot=NAN),
    ]
    scored_df = forest.name_families(forest.transform(make_records_df(spark, records)))
    columns = ("attack_votes", "predicted", "predicted_family", "family_votes")
    assert scored_df.orderBy("record_id").select(*columns).collect() == [
        (0, "normal", "normal", 3),
        (1, "normal", "normal", 2),
        (3, "attack", "DoS", 1),
        (None, None, None, None),
    ]


def test_tied_vote_predicts_normal(spark, forest_path):
    two_tree_forest, _ = read_forests(spark, forest_path)
    scored_row = two_tree_forest.transform(
        make_records_df(spark, [record(flag="REJ")])
    ).first()
    assert (scored_row.score, scored_row.predicted) == (0.5, "normal")


def test_read_latest_forest_rejects_table_without_trees(spark, tmp_path):
    rootless_nodes = [(1, 1, 2, None, None, None, "DoS")]
    path = building.write_rows(
        tmp_path / "nodes.parquet", "forest_nodes", rootless_nodes
    )
    with pytest.raises(ValueError, match="holds no trees"):
        read_latest_forest(spark, path)


def test_detect_on_text_input_is_idempotent(spark, forest_path, tmp_path):
    lines = [make_attack_line(labelled=False, service="100%s"), line(), "0,tcp"] * 2
    (tmp_path / "capture.txt").write_text("\n".join(lines))
    args = spark, forest_path, str(tmp_path / "capture.txt"), str(tmp_path / "output")
    detect(*args)

    alerts = detect(*args).collect()

    assert [alert.message for alert in alerts] == [
        "ALARM! ALARM! ALARM!\nAttack on network: \n"
        " protocol_type: tcp \n service: 100%s \n flag: S0"
    ] * 2
    assert spark.read.parquet(str(tmp_path / "output" / "quarantine")).count() == 2


def test_predictions_preserve_all_input_columns(spark, odd_data, forest_path, tmp_path):
    records_df = Dataset(spark, odd_data).table("test_records")
    predictions_df = score_records(
        records_df, load_model(spark, forest_path), str(tmp_path)
    )
    assert predictions_df.select(*records_df.columns).exceptAll(records_df).isEmpty()
    assert predictions_df.count() == records_df.count()


@pytest.mark.parametrize("invalid", [1, 30])
def test_invalid_lines_do_not_count_toward_preview_limit(spark, forest_path, invalid):
    lines = ["broken"] * invalid + [line()] * 10
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id bigint, line string"
    )
    preview_df = preview_predictions(
        lines_df, read_latest_forest(spark, forest_path), limit=3
    )
    assert sorted(row.line_id for row in preview_df.collect()) == [
        invalid,
        invalid + 1,
        invalid + 2,
    ]


def test_rescore_is_idempotent(spark, odd_data, forest_path, tmp_path):
    feed_df = Dataset(spark, odd_data).table("feed_lines")
    old_forest, new_forest = read_forests(spark, forest_path)
    history = AlertHistory(spark, str(tmp_path))
    history.record(feed_df, old_forest)
    raised_alerts = history.read().collect()
    assert {row.status for row in raised_alerts} == {"raised"}

    history.rescore(feed_df, old_forest, new_forest)
    merged_alerts = sorted(history.read().collect())
    AlertHistory(spark, str(tmp_path)).rescore(feed_df, old_forest, new_forest)

    assert sorted(history.read().collect()) == merged_alerts
    updated_ids = {
        row.message_id
        for row in merged_alerts
        if row.status in ("confirmed", "withdrawn")
    }
    assert updated_ids == {row.message_id for row in raised_alerts}


def test_detection_loads_only_required_model_versions(
    spark, forest_path, tmp_path, monkeypatch
):
    nodes_df = spark.read.parquet(forest_path).filter("model_version = 2")
    version_col = expr("explode(sequence(1L, 200L))")
    nodes_df.withColumn("model_version", version_col).write.parquet(
        path := str(tmp_path / "nodes")
    )
    monkeypatch.setattr("flowguard.models.forest.MAX_NODES", nodes_df.count())
    assert [
        forest.version for forest in read_oldest_and_latest_forests(spark, path)
    ] == [1, 200]
    records_df = make_records_df(spark, building.traffic(50, seed=2))
    loaded = load_model(spark, path)
    original = read_latest_forest(spark, forest_path)
    assert (
        loaded.transform(records_df).collect()
        == original.transform(records_df).collect()
    )


def compute_expected_explanation(forest: Forest, fields: dict) -> tuple[int, int, list]:
    """Traverse each tree in Python and return attack votes, root votes and feature contributions."""
    attack_votes, contributions = 0, Counter()
    for tree in forest.trees.values():
        node_id = 1
        while (node := tree[node_id]).feature is not None:
            if node.feature in CATEGORICAL:
                goes_left = fields[node.feature] == node.category
            else:
                is_numeric_split = (
                    node.feature in NUMBER_FEATURES and node.threshold is not None
                )
                goes_left = is_numeric_split and fields[node.feature] <= node.threshold
            if (child_id := 2 * node_id + (not goes_left)) not in tree:
                break
            contributions[node.feature] += (node.vote == "normal") - (
                tree[child_id].vote == "normal"
            )
            node_id = child_id
        attack_votes += node.vote != "normal"
    reasons = sorted(
        ((f, n) for f, n in contributions.items() if n), key=lambda r: (-r[1], r[0])
    )
    return (
        attack_votes,
        sum(tree[1].vote != "normal" for tree in forest.trees.values()),
        reasons,
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "empty_data"])
def test_alert_explanations_match_decision_paths(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forest = read_latest_forest(spark, f"{data_dir}/forest_nodes.parquet")
    messages = run_sql(f"SELECT * FROM {sql_parts.MESSAGES}", data_dir).to_pylist()
    explanations = [
        (m["message_id"], m["sensor_id"], *compute_expected_explanation(forest, m))
        for m in messages
    ]
    result_df = explain_forest_alerts(spark, data_dir)
    assert result_df.dtypes[2:] == [
        ("attack_votes", "int"),
        ("base_votes", "int"),
        ("reasons", "array<struct<feature:string,votes:int>>"),
    ]
    assert sorted(result_df.collect()) == sorted(
        r for r in explanations if 2 * r[2] > len(forest.trees)
    )
