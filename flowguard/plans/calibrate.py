"""Calibrate a saved model's scores into probabilities using labelled records."""

from pyspark.sql import DataFrame

from flowguard.models.calibration import Calibration, fit_calibration
from flowguard.models.examples import BINARY_TARGET
from flowguard.models.store import Scorer, get_model_layout, require_unused_path


def calibrate(records: DataFrame, model: Scorer, path: str) -> Calibration:
    """Fit a calibration on the complete typed records, and save it to an unused ``path``.

    The model is not refitted. Its score must increase with the probability of an attack, as a
    margin or a forest's vote fraction does.
    """
    spark = records.sparkSession
    require_unused_path(spark, path)
    labelled_df = BINARY_TARGET.with_actual(records, get_model_layout(model))
    calibration = fit_calibration(model.transform(labelled_df))
    calibration.save(spark, path)
    return calibration
