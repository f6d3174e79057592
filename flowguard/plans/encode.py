"""Encode typed training records and write them out for training and for external tools."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowguard.functions.records import is_complete
from flowguard.models.examples import BINARY_CLASSES, BINARY_TARGET, class_label
from flowguard.operators.encoding import (
    MAX_INDICATOR_COLUMNS,
    FeatureEncoder,
    collect_vocabulary,
    with_indicator_columns,
)
from flowguard.operators.vocabulary import learn_vocabulary
from flowguard.sources.workspace import write_table

_log = logging.getLogger(__name__)


class ExampleTable(NamedTuple):
    examples: DataFrame
    incomplete_records: int


def write_vocabulary(records: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``<output_dir>/vocabulary``: category indices from the complete records."""
    return write_table(
        learn_vocabulary(records.filter(is_complete())), f"{output_dir}/vocabulary"
    )


def write_examples(records: DataFrame, key_col: str, output_dir: str) -> ExampleTable:
    """Write ``<output_dir>/examples``: each complete record's key, features and binary label."""
    complete_df = records.filter(is_complete())
    encoder = FeatureEncoder(collect_vocabulary(complete_df))
    encoded_df = encoder.transform(BINARY_TARGET.with_actual(complete_df))
    examples_df = encoded_df.select(key_col, "features", class_label(BINARY_CLASSES))
    written_df = write_table(examples_df, f"{output_dir}/examples")
    dropped_count = records.count() - written_df.count()
    _log.info(
        "left %d incomplete records out of %s/examples", dropped_count, output_dir
    )
    return ExampleTable(written_df, dropped_count)


def write_indicator_table(
    records: DataFrame, output_dir: str, keep_source: bool = False
) -> DataFrame:
    """Write and return ``<output_dir>/indicators``: the complete records, one-hot encoded.

    The indicator columns replace the three categorical columns, unless ``keep_source`` is set.
    """
    complete_df = records.filter(is_complete())
    vocabulary = collect_vocabulary(complete_df, MAX_INDICATOR_COLUMNS)
    one_hot_df = with_indicator_columns(complete_df, vocabulary, keep_source)
    return write_table(one_hot_df, f"{output_dir}/indicators")
