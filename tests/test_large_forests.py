"""Tests for scoring forests by node table traversal and publishing new model versions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from flowguard.models import forest, kinds, paging
from flowguard.models.examples import training_set
from flowguard.models.fitting import fit_classifier
from flowguard.models.store import load_model
from flowguard.queries import sql_parts
from flowguard.queries.training import publish_deep_forest_job
from flowguard.schema import NUMBER_FEATURES
from tests import brute_force, building
from tests.comparing import run_sql


def group_nodes_by_tree(nodes) -> dict:
    trees = defaultdict(dict)
    for version, tree_no, node_no, *node in nodes:
        trees[version, tree_no][node_no] = node
    return trees


def walk(tree: dict, record: dict) -> list[int]:
    """Return the node numbers on a record's decision path."""
    path = [1]
    while True:
        feature, threshold, category, *_ = tree[path[-1]]
        if feature is None:
            return path
        goes_left = (
            record[feature] == category
            if threshold is None
            else record[feature] <= threshold
        )
        if (child := 2 * path[-1] + (not goes_left)) not in tree:
            return path
        path.append(child)


def majority_vote(votes: list[str]) -> str:
    return min(votes, key=lambda vote: (-votes.count(vote), vote))


def make_random_nodes(trees: int, size: int) -> list[tuple]:
    """Generate node rows for unbalanced trees in which some split nodes lack a child."""
    rng, rows = random.Random(0), []
    for tree_no in range(trees):
        pending = [1]
        for _ in range(size):
            node_no = pending.pop(rng.randrange(len(pending)))
            split = rng.choice(NUMBER_FEATURES), rng.random(), None
            if rng.random() < 0.1:
                split = "service", None, rng.choice(building.EDGE_CASE_SERVICES)
            if rng.random() < 0.2 and len(pending) > 20:
                split = None, None, None
            else:
                pending += [2 * node_no, 2 * node_no + 1]
            vote = rng.choice(["normal", "normal", "DoS", "R2L"])
            rows.append((5, 3 * tree_no, node_no, *split, vote))
    return rows


@pytest.mark.parametrize(
    "page_nodes", [paging.PAGE_NODES, 45_000], ids=["one page", "three pages"]
)
def test_forest_with_120_000_nodes_matches_reference_traversal(
    spark, tmp_path, monkeypatch, page_nodes
):
    monkeypatch.setattr(paging, "PAGE_NODES", page_nodes)
    nodes = make_random_nodes(trees=6, size=20_000)
    rng = random.Random(1)
    model = load_model(
        spark, building.write_rows(tmp_path / "n.parquet", "forest_nodes", nodes)
    )
    records = [
        building.record(
            service=service, **{name: rng.random() for name in NUMBER_FEATURES}
        )
        for service in rng.choices([*building.EDGE_CASE_SERVICES, "unseen"], k=500)
    ]

    scored_df = model.name_families(
        model.transform(building.make_records_df(spark, records))
    )

    trees = group_nodes_by_tree(nodes).values()
    votes_per_record = [
        [tree[walk(tree, record)[-1]][3] for tree in trees] for record in records
    ]
    assert scored_df.orderBy("record_id").select(
        "attack_votes", "predicted_family"
    ).collect() == [
        (len(votes) - votes.count("normal"), majority_vote(votes))
        for votes in votes_per_record
    ]
    assert model.pages == -(-len(nodes) // page_nodes)


def test_deep_forest_is_published_with_node_visit_counts(spark, sample_data):
    def load_labelled_records(table: str) -> list[dict]:
        sql = f"SELECT * FROM {sql_parts.complete(table)} JOIN attack_families ON label = labels"
        return run_sql(sql, sample_data).to_pylist()

    rows = publish_deep_forest_job(spark, sample_data).collect()

    existing_nodes = run_sql("SELECT * FROM forest_nodes", sample_data).to_pylist()
    assert {row[:7] for row in rows if row.model_version < 3} == {
        (*n.values(),) for n in existing_nodes
    }
    trees = group_nodes_by_tree(rows)
    test_records = load_labelled_records("test_records")
    for count_col, records in (
        ("train_count", load_labelled_records("train_records")),
        ("test_count", test_records),
    ):
        visits = Counter(
            (*key, n) for key, t in trees.items() for r in records for n in walk(t, r)
        )
        assert all(row[count_col] == visits[row[:3]] for row in rows)
    new_trees = [trees[3, tree_no] for tree_no in range(1, 41)]
    assert len(rows) == len(existing_nodes) + sum(map(len, new_trees))
    assert sum(max(tree).bit_length() - 1 > 10 for tree in new_trees) > 20
    for tree in new_trees:
        for node_no, (feature, *_, train_count, _) in tree.items():
            assert train_count and (2 * node_no in tree) == (
                2 * node_no + 1 in tree
            ) == bool(feature)
    predictions = [
        majority_vote([tree[walk(tree, record)[-1]][3] for tree in new_trees])
        for record in test_records
    ]
    scored_rows = [
        Row(actual=record["family"], predicted=family)
        for record, family in zip(test_records, predictions)
    ]
    assert brute_force.weighted_f1(scored_rows) >= 0.88


def test_deep_forest_caches_node_ids_without_changing_trees(spark):
    kind = kinds.RANDOM_FOREST
    params = {"num_trees": 3, "max_depth": 30}
    records_df = building.make_records_df(spark, building.traffic(400, seed=5))
    with training_set(records_df, ["record_id"]) as training:
        (cached_model,) = fit_classifier(training, kind, params).heads
        uncached_estimator = kind.estimator(params, training.seed).setCacheNodeIds(
            False
        )
        uncached_model = uncached_estimator.fit(training.examples)
    assert cached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
