"""Tests for the training job and model persistence."""

import math
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from flowguard.models import kinds
from flowguard.models.examples import training_set
from flowguard.models.fitting import fit_classifier
from flowguard.models.store import load_model, save_model
from flowguard.operators.labels import BinaryLabeler, FamilyLabeler
from flowguard.plans.reproduce import (
    RunRecord,
    replay_training_run,
    train_with_run_record,
)
from flowguard.sources.lines import LineSource
from tests import building
from tests.building import NAN, line, record, make_records_df

SMALL_GRIDS = {
    "dt": {"max_depth": (1, 5)},
    "svm": {"reg_param": (0.01,), "max_iter": (10,)},
    "rf": {"num_trees": (3, 8)},
    "gbt": {"rounds": (1, 2), "max_depth": (2,)},
    "lr": {"max_iter": (10,), "l1_share": (0.2,)},
}


@pytest.fixture(scope="module")
def captures(tmp_path_factory):
    captures_dir = tmp_path_factory.mktemp("captures")
    edge_case_lines = ["0,tcp", line(labels="zero_day", hot=3)]
    for name, count, seed in (("train", 500, 1), ("test", 200, 2)):
        lines = [line(**fields) for fields in building.traffic(count, seed)]
        (captures_dir / name).write_text(
            "\n".join([*lines, *edge_case_lines, line(service=f"only in {name}")])
        )
    return str(captures_dir / "train"), str(captures_dir / "test")


def test_overwrite_is_opt_in_and_only_replaces_models(spark, tmp_path):
    model_path = str(tmp_path / "model")
    non_model_path = tmp_path / "notes"
    save_model(spark, PipelineModel([BinaryLabeler()]), model_path)
    with pytest.raises(FileExistsError):
        save_model(spark, PipelineModel([FamilyLabeler()]), model_path)
    save_model(spark, PipelineModel([FamilyLabeler()]), model_path, overwrite=True)
    assert isinstance(load_model(spark, model_path).stages[0], FamilyLabeler)

    non_model_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        save_model(
            spark, PipelineModel([BinaryLabeler()]), str(non_model_path), overwrite=True
        )
    assert non_model_path.read_text() == "keep me"


@pytest.mark.parametrize(
    "kind", kinds.CLASSIFIER_SPECS.values(), ids=list(kinds.CLASSIFIER_SPECS)
)
def test_trains_on_single_class_and_predicts_null_for_incomplete_records(spark, kind):
    train_df = make_records_df(spark, [record(hot=float(n)) for n in range(20)])
    with training_set(train_df, ["record_id"]) as training:
        model = fit_classifier(training, kind).pipeline()
    test_df = make_records_df(
        spark, [record(service="new"), record(hot=NAN), record(flag=None)]
    )
    predictions = model.transform(test_df).orderBy("record_id").collect()
    assert [row.predicted for row in predictions] == ["normal", None, None]


def test_replay_depends_on_input_lines_not_file_layout(spark, captures, tmp_path):
    model = train_with_run_record(
        spark, captures[0], str(tmp_path / "model"), seed=3, partitions=2
    )
    run_record = RunRecord.load(spark, str(tmp_path / "model"))
    replay_dir = tmp_path / "moved"
    replay_dir.mkdir()
    lines = sorted(Path(captures[0]).read_text().split("\n"))
    for part in range(3):
        (replay_dir / f"part-{part}").write_text("\n".join(lines[part::3]))
    replayed_model = replay_training_run(
        run_record, LineSource(str(replay_dir)).read(spark)
    )
    test_df = make_records_df(spark, building.traffic(50, seed=9))
    assert (
        replayed_model.transform(test_df).collect()
        == model.transform(test_df).collect()
    )
    with pytest.raises(ValueError, match="the run had 502 valid lines"):
        replay_training_run(
            run_record, LineSource(str(replay_dir / "part-0")).read(spark)
        )


def test_empty_training_set_raises_clear_error(spark):
    with pytest.raises(ValueError, match="no records to train on"):
        with training_set(make_records_df(spark, []), ["record_id"]):
            pass
