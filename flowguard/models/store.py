"""Save and load models stored as ML pipelines, forest node tables or linear term tables."""

from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flowguard.layout import CONNECTION_LAYOUT, Layout
from flowguard.models.forest import read_latest_forest
from flowguard.models.linear import read_linear_model
from flowguard.operators.encoding import FeatureEncoder
from flowguard.sources import files


class Scorer(Protocol):
    """A model that scores typed records without fitting or requiring labels."""

    def transform(self, records: DataFrame, /) -> DataFrame:
        """Add the ``score`` and ``predicted`` ('normal', 'attack' or an attack family) columns.

        Both are null for a record with a null, NaN or infinite feature.
        """


def get_model_layout(model: Scorer) -> Layout:
    """Return a pipeline's training layout. Node and term tables use the connection layout."""
    stages = model.stages if isinstance(model, PipelineModel) else ()
    layouts = [
        stage.getOrDefault("layout")
        for stage in stages
        if isinstance(stage, FeatureEncoder)
    ]
    return Layout.from_dict(layouts[0]) if layouts else CONNECTION_LAYOUT


def _is_pipeline(spark: SparkSession, path: str) -> bool:
    return {"metadata", "stages"}.issubset(files.list_child_names(spark, path))


def require_unused_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists, so that a job fails fast rather than after hours of training."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def save_model(
    spark: SparkSession, model: PipelineModel, path: str, overwrite: bool = False
) -> None:
    """Save a fitted pipeline. ``overwrite`` only replaces a saved pipeline, never other data."""
    writer = model.write().session(spark)
    if overwrite and _is_pipeline(spark, path):
        writer = writer.overwrite()
    else:
        require_unused_path(spark, path)
    writer.save(path)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def load_model(spark: SparkSession, path: str) -> Scorer:
    """Load a saved pipeline, the latest forest in a node table, or a table of linear terms."""
    if _is_pipeline(spark, path):
        return load_pipeline(spark, path)
    columns = spark.read.parquet(path).columns
    if "node_no" in columns:
        return read_latest_forest(spark, path)
    if "weight" in columns:
        return read_linear_model(spark, path)
    raise ValueError(f"{path} is neither a saved pipeline, a forest nor a linear model")
