"""Run batch inference on raw lines or typed records with a saved model."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowguard.functions.records import format_alert_message, is_flagged
from flowguard.models.calibration import Calibration
from flowguard.models.examples import BINARY_TARGET
from flowguard.models.store import Scorer, get_model_layout, load_model
from flowguard.models.voting import Ensemble
from flowguard.operators.parsing import (
    parse_lines,
    route_lines,
    sift_lines,
    valid_records,
)
from flowguard.plans.load import quarantine
from flowguard.schema import LABEL
from flowguard.sources.lines import LineSource, get_metadata_columns
from flowguard.sources.workspace import write_table


def alert_schema(model: Scorer) -> str:
    """Return the DDL schema of the model's alerts, excluding the line metadata columns."""
    categorical_ddl = "".join(
        f"`{name}` string, " for name in get_model_layout(model).categorical
    )
    return f"{categorical_ddl}score double, predicted string, message string"


@contextmanager
def judge_lines(
    lines: DataFrame, model: Scorer, template: str | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Score raw lines and yield two DataFrames: one alert per flagged line, and the rejected lines.

    Lines are parsed with the model's layout and do not require a label.
    """
    layout = get_model_layout(model)
    columns = (*layout.categorical, "score", "predicted")
    with sift_lines(lines, model.transform, is_flagged(), columns, layout) as (
        flagged_df,
        rejected_df,
    ):
        yield flagged_df.withColumn(
            "message", format_alert_message(template, layout)
        ), rejected_df


def detect(
    spark: SparkSession,
    model_path: str,
    source: LineSource | str,
    output_dir: str,
    template: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write and return ``<output_dir>/alerts``, with invalid lines in ``<output_dir>/quarantine``.

    A rerun overwrites both tables, so it does not duplicate alerts. Set ``limit`` for a
    deterministic trial run on the first ``limit`` lines by ``line_id``.
    """
    model = load_model(spark, model_path)
    lines = LineSource.of(source).read(spark)
    if limit is not None:
        lines = lines.orderBy("line_id").limit(limit)
    with judge_lines(lines, model, template) as (alerts_df, rejected_df):
        quarantine(rejected_df, output_dir)
        return write_table(alerts_df, f"{output_dir}/alerts")


def score_lines(
    spark: SparkSession, model_path: str, source: LineSource | str, output_dir: str
) -> DataFrame:
    """Return the prediction and categorical features of every valid line, flagged or not.

    Lines are parsed with the model's layout and written to ``<output_dir>/verdicts``, with
    invalid lines in its ``route=quarantine`` partition.
    """
    model = load_model(spark, model_path)
    lines = LineSource.of(source).read(spark)
    layout = get_model_layout(model)
    scored_df = model.transform(parse_lines(lines, False, layout))
    columns = (*layout.categorical, "score", "predicted")
    return route_lines(
        scored_df, get_metadata_columns(lines), columns, f"{output_dir}/verdicts"
    ).records


def score_records(
    records: DataFrame,
    model: Scorer,
    output_dir: str,
    calibration: Calibration | None = None,
) -> DataFrame:
    """Write and return ``<output_dir>/predictions``: all input columns plus the prediction.

    A deployed forest also adds its version and the predicted attack family. Passing the model's
    ``calibration`` adds the ``probability`` of an attack.
    """
    scored_df = model.transform(records)
    if isinstance(model, Ensemble):
        scored_df = model.name_families(scored_df).select("*", model.version_column())
    if calibration:
        scored_df = calibration.transform(scored_df)
    return write_table(scored_df, f"{output_dir}/predictions")


def preview_predictions(
    lines: DataFrame, model: Scorer, limit: int = 1_000
) -> DataFrame:
    """Return predicted and actual classes for the first ``limit`` valid lines by ``line_id``.

    These are almost always within the first ``2 * limit`` lines, which can be found by reading
    only the ID column. The full input is parsed only if too many of those lines are invalid.
    """
    first_ids_df = lines.select("line_id").orderBy("line_id").limit(2 * limit)
    max_id = first_ids_df.agg(F.max("line_id")).first()[0]
    records = valid_records(lines.filter(col("line_id") <= max_id), labelled=True)
    if records.count() < limit:
        records = valid_records(lines, labelled=True)
    scored_df = model.transform(
        BINARY_TARGET.with_actual(records.orderBy("line_id").limit(limit))
    )
    return scored_df.select("line_id", LABEL, "actual", "score", "predicted")
