"""Train reproducibly, saving the run metadata needed to refit the same model on any cluster."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flowguard.models.examples import training_set
from flowguard.models.fitting import fit_classifier
from flowguard.models.kinds import Settings, get_classifier_spec
from flowguard.models.store import require_unused_path, save_model
from flowguard.operators.parsing import valid_records
from flowguard.sources.lines import LineSource
from flowguard.sources.workspace import create_local_dataframe, materialize


@dataclass(frozen=True)
class RunRecord:
    """Everything needed to reproduce a binary classifier, apart from the training data."""

    kind: str
    settings: Settings
    seed: int
    partitions: int
    training_rows: int

    def save(self, spark: SparkSession, model_path: str) -> None:
        json_df = create_local_dataframe(
            spark, [(json.dumps(asdict(self)),)], "record string"
        )
        json_df.coalesce(1).write.text(f"{model_path}/run")

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "RunRecord":
        return cls(**json.loads(spark.read.text(f"{model_path}/run").first()[0]))


def _fit(
    lines: DataFrame, model_type: str, hyperparams: Settings, seed: int, partitions: int
) -> tuple[PipelineModel, RunRecord]:
    records = materialize(valid_records(lines, labelled=True), "records")
    with training_set(records, seed=seed, partitions=partitions) as train_set:
        model = fit_classifier(
            train_set, get_classifier_spec(model_type), hyperparams
        ).pipeline()
    return model, RunRecord(model_type, hyperparams, seed, partitions, train_set.size)


def train_with_run_record(
    spark: SparkSession,
    source: LineSource | str,
    model_path: str,
    seed: int,
    partitions: int,
    model_type: str = "rf",
) -> PipelineModel:
    """Fit and save a classifier with its initial hyperparameters.

    The ``RunRecord`` is written to ``<model_path>/run``.
    """
    hyperparams = dict(get_classifier_spec(model_type).start)
    require_unused_path(spark, model_path)
    model, run_record = _fit(
        LineSource.of(source).read(spark), model_type, hyperparams, seed, partitions
    )
    save_model(spark, model, model_path)
    run_record.save(spark, model_path)
    return model


def replay_training_run(run_record: RunRecord, lines: DataFrame) -> PipelineModel:
    """Refit the encoder and classifier on the run's lines, in any row order or file layout."""
    model, replay_record = _fit(
        lines,
        run_record.kind,
        run_record.settings,
        run_record.seed,
        run_record.partitions,
    )
    if replay_record != run_record:
        raise ValueError(
            f"the run had {run_record.training_rows:,} valid lines, not {replay_record.training_rows:,}"
        )
    return model
