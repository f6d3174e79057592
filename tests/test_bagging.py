"""Tests for training random forests in shared passes over the data."""

import pytest

from flowguard.models import bagging, draws, kinds
from flowguard.models.examples import training_set
from flowguard.models.fitting import fit_classifier
from flowguard.models.store import load_model, save_model
from tests import building


@pytest.fixture(scope="module")
def records(spark):
    return building.make_records_df(spark, building.traffic(600, seed=5))


def test_single_forest_matches_mllib_and_can_be_saved(
    spark, records, monkeypatch, tmp_path
):
    with training_set(records, ["record_id"], partitions=2) as training:
        expected = fit_classifier(training, kinds.RANDOM_FOREST, {"num_trees": 40})
        monkeypatch.setattr(bagging, "MIN_EXAMPLES_ALONE", 0)
        monkeypatch.setattr(kinds.RandomForestClassifier, "fit", None)
        actual = fit_classifier(training, kinds.RANDOM_FOREST, {"num_trees": 40})
    (actual_forest,), (mllib_forest,) = actual.heads, expected.heads
    assert (
        actual_forest.toDebugString.splitlines()[1:]
        == mllib_forest.toDebugString.splitlines()[1:]
    )
    assert actual_forest.featureImportances == mllib_forest.featureImportances
    save_model(spark, actual.pipeline(), str(tmp_path / "model"))
    models = load_model(spark, str(tmp_path / "model")), expected.pipeline()
    scores = [
        sorted(model.transform(records)["record_id", "score"].collect())
        for model in models
    ]
    assert scores[0] == scores[1]
