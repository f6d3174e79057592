import dataclasses
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, when

from flowguard.models import kinds
from flowguard.models.binning import learn_binnings
from flowguard.models.examples import training_set
from flowguard.models.fitting import fit_classifier
from tests import building


@pytest.fixture(scope="module")
def records(spark):
    return building.make_records_df(spark, building.traffic(400, seed=5))


@pytest.fixture(scope="module")
def training(records):
    with training_set(records, ["record_id"]) as training_data:
        yield training_data


def collect_classifier_scores(training, classifier) -> np.ndarray:
    scored_df = classifier.score_examples(training.examples).orderBy("record_id")
    return np.array([row.scores for row in scored_df.collect()])


def test_default_grid_sizes_and_fold_counts():
    sizes = {
        name: (len(kinds.expand_grid(spec.grid)), spec.folds)
        for name, spec in kinds.CLASSIFIER_SPECS.items()
    }
    assert sizes == {
        "dt": (50, 5),
        "svm": (15, 3),
        "rf": (4, 5),
        "gbt": (150, 5),
        "lr": (45, 3),
    }


def test_unknown_hyperparameter_is_rejected():
    with pytest.raises(ValueError, match="unknown settings .'numTrees'."):
        kinds.expand_grid({"numTrees": (5,)})


def test_bin_edges_are_computed_from_all_examples(spark):
    template_df = building.make_records_df(spark, [building.record()]).drop("record_id")
    records_df = (
        spark.range(12_000).withColumnRenamed("id", "record_id").crossJoin(template_df)
    )
    id_col = col("record_id").cast("double")
    records_df = records_df.withColumns(
        {"src_bytes": id_col, "hot": when(id_col < 60, id_col).otherwise(60)}
    )
    with training_set(records_df, ["record_id"]) as training:
        coarse_binning, fine_binning = learn_binnings(training, (4, 64)).values()
        feature_indices = {
            term.feature: index for index, term in enumerate(training.encoder.terms)
        }
    assert coarse_binning.borders[feature_indices["src_bytes"]].tolist() == [
        2999.5,
        5999.5,
        8999.5,
    ]
    assert fine_binning.borders[feature_indices["hot"]].tolist() == [
        value + 0.5 for value in range(60)
    ]


def test_fit_is_independent_of_default_parallelism(records, monkeypatch):
    monkeypatch.setattr("flowguard.models.examples.MIN_PARTITION_ROWS", 100)
    scores = []
    for parallelism in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with training_set(records, ["record_id"]) as training:
            assert training.partitions == 4
            scores.append(
                collect_classifier_scores(
                    training, fit_classifier(training, kinds.RANDOM_FOREST)
                )
            )
    assert (scores[0] == scores[1]).all()
