"""One-hot encoding, as a feature vector for classifiers or as human-readable indicator columns."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, expr

from flowguard.functions.literals import string_array_literal, text_literal
from flowguard.functions.statistics import total
from flowguard.layout import CONNECTION_LAYOUT, Layout
from flowguard.operators.counting import category_counts
from flowguard.operators.labels import Stage
from flowguard.schema import CATEGORICAL
from flowguard.sources.workspace import collect_bounded

# Each value adds a dimension to the model, which MLlib sends to every task.
MAX_VOCABULARY = 200_000
# Each value adds a column to the wide table.
MAX_INDICATOR_COLUMNS = 10_000

_INVALID_NAME_CHARS = re.compile(r"[^A-Za-z0-9_]")
_MAX_NAME_LENGTH = 100


class Term(NamedTuple):
    """One slot of the feature vector: a numeric field or one value of a categorical field."""

    feature: str
    category: str | None = None

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}_{self.category}"
        )


def values_by_column(
    count_rows: Iterable[Row], columns: Sequence[str]
) -> dict[str, list[str]]:
    """Map each column to its values in ``category_counts`` rows, sorted by code point."""
    vocabulary: dict[str, list[str]] = {column: [] for column in columns}
    for row in count_rows:
        if row.column_name in vocabulary:
            vocabulary[row.column_name].append(row.value)
    return {column: sorted(values) for column, values in vocabulary.items()}


def collect_vocabulary(
    records: DataFrame, limit: int = MAX_VOCABULARY
) -> dict[str, list[str]]:
    """Collect the distinct values of the three categorical columns. Expects complete records."""
    count_rows = collect_bounded(category_counts(records), limit, "the vocabulary")
    return values_by_column(count_rows, CATEGORICAL)


class FeatureEncoder(Stage):
    """Adds a ``features`` vector: one-hot indicators, then binary fields, then numeric fields.

    The vocabulary and layout are fixed during training and saved with the model, so slots stay
    consistent when scoring. Unseen or null categories encode as zeros and null numbers become NaN.
    """

    vocabulary = Param(
        Params._dummy(), "vocabulary", "the values of each encoded categorical"
    )
    numbers = Param(Params._dummy(), "numbers", "the number fields, in slot order")
    layout = Param(Params._dummy(), "layout", "where a line holds each field")

    def __init__(
        self,
        vocabulary: Mapping[str, Sequence[str]] | None = None,
        features: Sequence[str] | None = None,
        layout: Layout = CONNECTION_LAYOUT,
    ) -> None:
        super().__init__()
        vocabulary, features = vocabulary or {}, features or layout.features
        self._set(
            vocabulary={
                name: list(values) for name, values in vocabulary.items() if values
            },
            numbers=[name for name in layout.numbers_by_role if name in features],
            layout=layout.to_dict(),
        )

    @property
    def inputs(self) -> list[str]:
        """The names of the input feature columns."""
        return [*self.getOrDefault(self.vocabulary), *self.getOrDefault(self.numbers)]

    @property
    def terms(self) -> list[Term]:
        """The term for each slot of the feature vector, in order."""
        vocabulary = self.getOrDefault(self.vocabulary)
        indicators = [
            Term(name, value) for name in vocabulary for value in vocabulary[name]
        ]
        return indicators + [Term(name) for name in self.getOrDefault(self.numbers)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocabulary = self.getOrDefault(self.vocabulary)
        numeric_cols = self.getOrDefault(self.numbers)
        index_cols = [f"_{name}_index" for name in vocabulary]
        vector_cols = [f"_{name}_vector" for name in vocabulary]
        df = dataset
        for index_col, (name, values) in zip(
            index_cols, vocabulary.items(), strict=True
        ):
            indexer = StringIndexerModel.from_labels(
                values, name, index_col, handleInvalid="keep"
            )
            # Override the metadata: MLlib names slots after the values and rejects empty names.
            df = indexer.transform(df).withMetadata(
                index_col, nominal_metadata(len(values) + 1)
            )
        if vocabulary:
            # The category sizes are in the metadata, so fit() does not scan the data. dropLast
            # removes the slot for unseen values.
            encoder = OneHotEncoder(
                inputCols=index_cols, outputCols=vector_cols, dropLast=True
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=[*vector_cols, *numeric_cols],
            outputCol="features",
            handleInvalid="keep",
        )
        return assembler.transform(df).drop(*index_cols, *vector_cols)


def nominal_metadata(num_values: int) -> dict:
    """Build metadata that declares a column's cardinality, so MLlib can skip a scan."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def indicator_names(vocabulary: Mapping[str, Sequence[str]]) -> dict[str, Term]:
    """Map indicator column names to their terms, using ``<column>_<value>`` where it is valid.

    Names that are too long, contain anything but letters, digits and underscores, or collide
    case-insensitively are sanitized and suffixed with ``__<slot>``.
    """
    terms = [
        Term(name, value) for name, values in vocabulary.items() for value in values
    ]
    name_counts = Counter(term.name.lower() for term in terms)
    terms_by_name = {}
    for slot, term in enumerate(terms):
        name = _INVALID_NAME_CHARS.sub("_", term.name)[:_MAX_NAME_LENGTH]
        if (
            name != term.name
            or name_counts[name.lower()] > 1
            or re.search(r"__\d+$", name)
        ):
            name = f"{name}__{slot}"
        terms_by_name[name] = term
    return terms_by_name


def with_indicator_columns(
    records: DataFrame,
    vocabulary: Mapping[str, Sequence[str]],
    keep_source: bool = False,
) -> DataFrame:
    """Add one 0/1 column per categorical value, dropping the source columns unless ``keep_source``.

    Each indicator's metadata stores its source column and original value.
    """
    indicators = [
        expr(f"int(`{term.feature}` <=> {text_literal(term.category)})").alias(
            name, metadata={"column_name": term.feature, "value": term.category}
        )
        for name, term in indicator_names(vocabulary).items()
    ]
    wide_df = records.select("*", *indicators)
    return wide_df if keep_source else wide_df.drop(*vocabulary)


def indicator_totals(wide_df: DataFrame) -> DataFrame:
    """Count the ones and zeros in each indicator column, reported under its unsanitized name."""
    terms = {
        field.name: Term(field.metadata["column_name"], field.metadata["value"])
        for field in wide_df.schema
        if "column_name" in field.metadata
    }
    long_df = wide_df.selectExpr(
        f"posexplode(CAST(array({', '.join(terms)}) AS array<int>)) AS (slot, cell)"
    )
    totals_df = long_df.groupBy("slot").agg(
        total("cell").alias("ones"), count("*").alias("cells")
    )
    return totals_df.select(
        string_array_literal(term.name for term in terms.values())[col("slot")].alias(
            "indicator"
        ),
        string_array_literal(term.feature for term in terms.values())[
            col("slot")
        ].alias("column_name"),
        "ones",
        (col("cells") - col("ones")).alias("zeros"),
    )
