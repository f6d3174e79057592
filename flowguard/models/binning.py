"""Discretize feature vectors into slots: one per category or per bin of a numeric feature."""

import functools
import itertools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from flowguard.models.examples import TrainingSet
from flowguard.models.growing import Slots
from flowguard.operators.counting import running_totals
from flowguard.operators.encoding import Term


@dataclass(frozen=True)
class Binning:
    """The vector slice of each categorical feature, and numeric bin edges keyed by vector index."""

    categories: Sequence[slice]
    borders: Mapping[int, np.ndarray]

    @classmethod
    def of(
        cls, terms: Sequence[Term], bin_ranges: Mapping[int, Sequence[tuple]]
    ) -> "Binning":
        """Build a binning from each bin's (min, max), keyed by the numeric feature's index."""
        categories, edges = [], {}
        for _, group in itertools.groupby(
            enumerate(terms), lambda entry: entry[1].feature
        ):
            (start, term), *rest = group
            if term.category is not None:
                categories.append(slice(start, start + 1 + len(rest)))
                continue
            bin_mins, bin_maxes = (
                np.array(sorted(bin_ranges.get(start, []))).reshape(-1, 2).T
            )
            edges[start] = bin_maxes[:-1] / 2 + bin_mins[1:] / 2
        return cls(categories, edges)

    @classmethod
    def finest(cls, binnings: Sequence["Binning"]) -> "Binning":
        """Return a binning with the union of all edges, whose slots map onto each input binning."""
        edges = {
            feature_idx: np.unique(
                np.concatenate([binning.borders[feature_idx] for binning in binnings])
            )
            for feature_idx in binnings[0].borders
        }
        return cls(binnings[0].categories, edges)

    @functools.cached_property
    def slots(self) -> Slots:
        slot_counts = [span.stop - span.start for span in self.categories]
        slot_counts += [len(edges) + 1 for edges in self.borders.values()]
        features = np.repeat(np.arange(len(slot_counts)), slot_counts)
        return Slots(features, features < len(self.categories))

    @property
    def slot_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.slots.features))

    @property
    def first_slots(self) -> np.ndarray:
        """The index of each feature's first slot."""
        return np.unique(self.slots.features, return_index=True)[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bins = [vectors[:, span].argmax(axis=1) for span in self.categories]
        bins += [
            np.searchsorted(edges, vectors[:, feature_idx])
            for feature_idx, edges in self.borders.items()
        ]
        return np.stack(bins, axis=1) + self.first_slots

    def slots_for(self, finer: "Binning") -> np.ndarray:
        """Map each slot of ``finer`` to a slot of this binning, whose edges it must include."""
        bins = [np.arange(span.stop - span.start) for span in self.categories]
        for feature_idx, edges in self.borders.items():
            bins.append(
                np.searchsorted(edges, np.append(finer.borders[feature_idx], np.inf))
            )
        return np.concatenate(list(map(np.add, bins, self.first_slots))).astype(
            self.slot_type
        )


def learn_binnings(
    training: TrainingSet, bin_counts: Collection[int]
) -> dict[int, Binning]:
    """Learn a binning for each bin count, with edges at the exact quantiles of all examples.

    A numeric feature with no more distinct values than bins gets one bin per value.
    """
    terms = training.encoder.terms
    numeric_indices = [
        feature_idx for feature_idx, term in enumerate(terms) if term.category is None
    ]
    vectors_df = training.examples.select(
        vector_to_array(col("features")).alias("vector")
    )
    values_df = vectors_df.selectExpr("posexplode(vector) AS (place, value)")
    counts_df = (
        values_df.filter(col("place").isin(numeric_indices))
        .groupBy("place", "value")
        .count()
    )
    counts_df = counts_df.withColumn("values", lit(1))
    ranked_df = running_totals(counts_df, ["place"], ["value"], ["count", "values"])
    ranked_df = ranked_df.withColumn(
        "size", explode(array(*map(lit, sorted(bin_counts))))
    )
    quantile_sql = "(running_count - count) * size DIV total_count"
    bin_id = expr(f"IF(total_values <= size, running_values, {quantile_sql})")
    ranges_df = ranked_df.groupBy("size", "place", bin_id).agg(
        F.min("value"), F.max("value")
    )
    ranges_by_bin_count = {n_bins: {} for n_bins in bin_counts}
    for n_bins, feature_idx, _, bin_min, bin_max in ranges_df.collect():
        ranges_by_bin_count[n_bins].setdefault(feature_idx, []).append(
            (bin_min, bin_max)
        )
    return {
        n_bins: Binning.of(terms, bin_ranges)
        for n_bins, bin_ranges in ranges_by_bin_count.items()
    }
