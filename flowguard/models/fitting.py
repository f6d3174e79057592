"""Fit a classifier and wrap it in a pipeline that maps typed records to class names.

A classifier consists of one or more MLlib models, called heads. It has a single head unless a
binary-only algorithm has to predict attack families, in which case each family gets a one-vs-rest
head.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    inline,
    lit,
    struct,
    when,
)

from flowguard.concurrency import map_concurrently
from flowguard.functions.literals import string_array_literal
from flowguard.functions.planning import with_column_no_codegen
from flowguard.functions.records import class_name, is_complete
from flowguard.models import bagging
from flowguard.models.examples import TrainingSet
from flowguard.models.kinds import ClassifierSpec, Settings
from flowguard.models.levels import Bootstrap
from flowguard.operators.encoding import FeatureEncoder, nominal_metadata
from flowguard.operators.labels import Stage


class Verdict(Stage):
    """Pipeline stage that derives per-class ``scores``, ``predicted`` and ``score`` from the heads.

    ``cut`` is the decision threshold for binary classification: ``score`` is the attack score, and
    an attack is predicted when it exceeds the threshold. Without a ``cut``, the highest-scoring
    class is predicted and ``score`` is that class's score.
    """

    classes = Param(Params._dummy(), "classes", "the class names, by number")
    cut = Param(Params._dummy(), "cut", "the score above which a record is an attack")
    one_vs_rest = Param(
        Params._dummy(), "one_vs_rest", "whether each class has its own head"
    )
    required = Param(
        Params._dummy(), "required", "features without which there is no verdict"
    )

    def __init__(
        self,
        classes: Sequence[str] = (),
        cut: float | None = None,
        one_vs_rest: bool = False,
    ) -> None:
        super().__init__()
        self._set(classes=list(classes), cut=cut, one_vs_rest=one_vs_rest, required=[])

    @property
    def head_columns(self) -> list[str]:
        """The output column of each head, holding a vector of that head's class scores."""
        one_vs_rest = self.getOrDefault(self.one_vs_rest)
        num_heads = len(self.getOrDefault(self.classes)) if one_vs_rest else 1
        return [f"_head_{index}" for index in range(num_heads)]

    def class_scores(self, outputs: Sequence[Column]) -> Column:
        """Combine the heads' output arrays into a single array of per-class scores."""
        if self.getOrDefault(self.one_vs_rest):
            return array(*(output[1] for output in outputs))
        return F.slice(outputs[0], 1, len(self.getOrDefault(self.classes)))

    def decide(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` columns derived from ``scores``."""
        threshold = self.getOrDefault(self.cut)
        if threshold is not None:
            score = col("scores")[1]
            return df.withColumns(
                {"score": score, "predicted": class_name(score > threshold)}
            )
        score = array_max("scores")
        class_names = string_array_literal(self.getOrDefault(self.classes))
        predicted = class_names[array_position("scores", score) - 1]
        return df.withColumns({"score": score, "predicted": predicted})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = self.class_scores(
            [vector_to_array(col(name)) for name in self.head_columns]
        )
        if required := self.getOrDefault(self.required):
            string_columns = [
                name for name, dtype in dataset.dtypes if dtype == "string"
            ]
            scores = when(is_complete(required, string_columns), scores)
        scored_df = with_column_no_codegen(dataset, "scores", scores)
        return self.decide(scored_df).drop(*self.head_columns, "features")


@dataclass(frozen=True)
class Classifier:
    """Fitted heads, with their feature encoder and verdict stage."""

    encoder: FeatureEncoder
    heads: Sequence[Model]
    verdict: Verdict

    @classmethod
    def of(cls, pipeline: PipelineModel) -> "Classifier":
        encoder, *heads, verdict = pipeline.stages
        return cls(encoder, heads, verdict.copy({verdict.required: []}))

    def pipeline(self) -> PipelineModel:
        """Return all stages as a persistable model that scores only complete records."""
        verdict = self.verdict.copy({self.verdict.required: self.encoder.inputs})
        return PipelineModel([self.encoder, *self.heads, verdict])

    def score_examples(self, examples: DataFrame) -> DataFrame:
        """Score rows that already have a ``features`` column."""
        return PipelineModel([*self.heads, self.verdict]).transform(examples)


def set_single_output_column(head: Model, column: str) -> Model:
    """Configure a model to output only probabilities, or raw margins if it has no probabilities."""
    head.setPredictionCol("")
    if head.hasParam("probabilityCol"):
        return head.setRawPredictionCol("").setProbabilityCol(column)
    return head.setRawPredictionCol(column)


def build_verdict_stage(training: TrainingSet, spec: ClassifierSpec) -> Verdict:
    is_binary = training.target.is_binary
    threshold = 0.5 if spec.gives_probability else 0.0
    return Verdict(
        training.classes,
        threshold if is_binary else None,
        spec.two_classes_only and not is_binary,
    )


def fit_classifier(
    training: TrainingSet,
    spec: ClassifierSpec,
    settings: Settings | None = None,
    where: Column | None = None,
    bootstrap: Bootstrap | None = None,
) -> Classifier:
    """Fit a classifier on all examples, or on those matching the ``where`` filter.

    A precomputed ``bootstrap`` lets a large forest skip sampling and yields the same model.
    """
    verdict = build_verdict_stage(training, spec)
    params = {**spec.start, **(settings or {})}
    if where is None and bagging.supports_shared_training(
        training, spec, [params], folds=1
    ):
        forest = bagging.fit(training, spec, params, bootstrap)
        return Classifier(
            training.encoder,
            [set_single_output_column(forest, *verdict.head_columns)],
            verdict,
        )

    one_vs_rest = verdict.getOrDefault(verdict.one_vs_rest)
    examples = training.examples if where is None else training.examples.filter(where)

    def fit_head(index: int) -> Model:
        label = col("label")
        if one_vs_rest:
            label = (
                (label == index)
                .cast("double")
                .alias("label", metadata=nominal_metadata(2))
            )
        elif spec.counts_classes_itself:
            label = label.alias("label", metadata={"ml_attr": {"type": "nominal"}})
        head = spec.estimator(settings or {}, training.seed).fit(
            examples.select("features", label)
        )
        return set_single_output_column(head, verdict.head_columns[index])

    # Cross-validation folds are already fitted concurrently, so fit their heads sequentially.
    workers = training.fits_at_once if where is None else 1
    heads = map_concurrently(
        training.spark, fit_head, range(len(verdict.head_columns)), workers
    )
    return Classifier(training.encoder, heads, verdict)


def fit_classifiers(
    training: TrainingSet, specs: Sequence[ClassifierSpec]
) -> dict[str, Classifier]:
    """Fit several classifiers concurrently with their default hyperparameters."""
    fitted = map_concurrently(
        training.spark,
        lambda spec: fit_classifier(training, spec),
        specs,
        training.fits_at_once,
    )
    return {
        spec.name: classifier for spec, classifier in zip(specs, fitted, strict=True)
    }


def score_with_classifiers(
    records: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return one row per complete record and ``model``, scanning and encoding the input once.

    The classifiers must come from the same training set.
    """
    encoder = next(iter(classifiers.values())).encoder
    df = encoder.transform(records).withColumnRenamed("features", "_shared")
    for name, classifier in classifiers.items():
        prediction = struct(lit(name).alias("model"), "score", "predicted")
        scored_df = classifier.score_examples(df.withColumn("features", col("_shared")))
        df = scored_df.withColumn(f"_by_{name}", prediction)
    predictions = array(*(f"_by_{name}" for name in classifiers))
    return df.select(*records.drop("model").columns, inline(predictions))
