"""Build a vocabulary table of categorical values, and encode records by joining with it.

A vocabulary may be of any size. Its size is estimated first, and a small one is broadcast. A
larger one uses a shuffle join, with skewed join keys salted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    broadcast,
    col,
    desc,
    expr,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from flowguard.functions.literals import string_array_literal
from flowguard.functions.records import lookup_attack_family, is_attack
from flowguard.operators.counting import category_counts, running_totals
from flowguard.operators.lookup import SALT, replicate_by_salt, with_salt
from flowguard.schema import CATEGORICAL, SCREENED_FEATURES
from flowguard.sources.dataset import union_datasets
from flowguard.sources.workspace import materialize

MAX_BROADCAST_BYTES = 10_000_000
_BYTES_PER_ENTRY = 48


def learn_vocabulary(records: DataFrame) -> DataFrame:
    """Return each categorical value with its ``records`` count and one-hot index (``slot``).

    Indices are assigned by column, then by value in code point order.
    """
    counts_df = category_counts(records).withColumns(
        {
            "place": array_position(
                string_array_literal(CATEGORICAL), col("column_name")
            ),
            "slots": lit(1),
        }
    )
    indexed_df = running_totals(
        counts_df, by=[], order=["place", "value"], amounts=["slots"]
    )
    return indexed_df.selectExpr(
        "column_name", "value", "int(running_slots - 1) AS slot", "records"
    )


def _join_vocabulary(
    records: DataFrame, lookup_df: DataFrame, columns: Sequence[str], result_col: str
) -> DataFrame:
    """Add each ``<column>_<result_col>`` from a lookup keyed by ``column_name`` and ``value``."""
    lookups = {
        column: lookup_df.filter(col("column_name") == column).select(
            col("value").alias(column), col(result_col).alias(f"{column}_{result_col}")
        )
        for column in columns
    }
    estimated_bytes = lookup_df.agg(
        F.sum(octet_length("value") + _BYTES_PER_ENTRY)
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        for column in columns:
            records = records.join(broadcast(lookups[column]), column, "left")
        return records

    joined_df = salted_df = with_salt(records, *records.columns)
    for column in columns:
        replicated_df = replicate_by_salt(salted_df, lookups[column], column)
        joined_df = joined_df.join(replicated_df, [column, SALT], "left")
    return joined_df.drop(SALT)


def with_active_slots(records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a sparse one-hot encoding as ``width`` and ``active_slots``.

    Out-of-vocabulary values set no slot and are counted in ``unseen_values``.
    """
    records = _join_vocabulary(records, vocabulary, CATEGORICAL, "slot")
    slot_cols = [f"{column}_slot" for column in CATEGORICAL]
    active_slots = array_compact(array(*slot_cols))
    encoded_cols = {
        "width": lit(vocabulary.count()).cast("int"),
        "active_slots": active_slots,
        "unseen_values": len(CATEGORICAL) - size(active_slots),
    }
    return records.withColumns(encoded_cols).drop(*slot_cols)


def with_unseen_values(records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``unseen``, listing the ``column_name`` and ``value`` of each out-of-vocabulary value."""
    records = _join_vocabulary(records, vocabulary, CATEGORICAL, "slot")
    unseen_entries = []
    for column in CATEGORICAL:
        entry = struct(lit(column).alias("column_name"), col(column).alias("value"))
        unseen_entries.append(when(col(f"{column}_slot").isNull(), entry))
    result_df = records.withColumn("unseen", array_compact(array(*unseen_entries)))
    return result_df.drop(*(f"{column}_slot" for column in CATEGORICAL))


def ordinal_examples(
    records: DataFrame, key: str, taxonomy: Mapping[str, str]
) -> DataFrame:
    """Build ``features`` and a family ``label``, ordinal-encoding strings by descending frequency.

    Records without a family are dropped.
    """
    records = records.withColumn("family", lookup_attack_family(taxonomy)).filter(
        "family IS NOT NULL"
    )
    string_cols = [*CATEGORICAL, "family"]
    ranks_df = running_totals(
        category_counts(records, string_cols).withColumn("places", lit(1)),
        by=["column_name"],
        order=[desc("records"), "value"],
        amounts=["places"],
    )
    ranks_df = ranks_df.selectExpr(
        "column_name", "value", "double(running_places - 1) AS index"
    )
    records = _join_vocabulary(
        records, materialize(ranks_df, "ranks"), string_cols, "index"
    )
    feature_cols = [
        f"{name}_index" if name in CATEGORICAL else name for name in SCREENED_FEATURES
    ]
    return records.select(
        key, array(*feature_cols).alias("features"), col("family_index").alias("label")
    )


def find_exclusive_categories(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return categorical values found in only one dataset, with their record and attack counts."""
    counts_df = category_counts(
        union_datasets(train=train, test=test),
        in_train=col("data_set") == "train",
        attacks=is_attack(),
    )
    only_in = when(col("in_train") == 0, "test").when(
        expr("in_train = records"), "train"
    )
    return counts_df.select(
        "column_name", "value", only_in.alias("only_in"), "records", "attacks"
    ).filter("only_in IS NOT NULL")
