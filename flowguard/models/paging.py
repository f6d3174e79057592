"""Traverse a forest stored as data when it is too large to inline in a query plan.

Nodes are sorted by tree and node number and split into pages of bounded size. A child's number is
greater than its parent's, so traversal only moves forward in that order. Pages are broadcast one at
a time as flat arrays, and traversal is vectorized over the rows of each batch. Records are
therefore never shuffled and no node becomes a hot key. Most forests fit in one page. For larger
ones, the records and their current nodes are written to scratch storage between pages.
"""

import functools
import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, shiftright, when

from flowguard.functions.planning import with_column_no_pushdown
from flowguard.models.voting import ROOT, Ensemble
from flowguard.operators.counting import running_totals
from flowguard.schema import CATEGORICAL, FEATURES, NORMAL, NUMBER_FEATURES
from flowguard.sources.files import delete_owned_folder
from flowguard.sources.workspace import (
    collect_bounded,
    materialize,
    new_scratch_path,
    write_table,
)

# A page takes about 60 bytes per node.
PAGE_NODES = 1_000_000
# Bounded because each record carries a node number per tree, and family and feature names are
# embedded in the query plan.
MAX_TREES = 10_000
MAX_NAMES = 10_000

_TRAVERSAL_SCHEMA = (
    "struct<ends: array<bigint>, votes: array<int>, credits: array<int>>"
)
_NOT_FOUND = -1


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, names: Sequence[str]
) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(names, pa.string()))
        .fill_null(_NOT_FOUND)
        .to_numpy()
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class _Page:
    """A page of nodes as flat arrays. Tree ``n`` occupies indices ``bounds[n]:bounds[n + 1]``.

    A node's test passes if the input indexed by ``reads`` is between ``lows`` and ``highs``, with
    strings encoded as their index in ``categories``. The node at index ``n`` takes step ``2n`` if
    it passes and ``2n + 1`` otherwise. The ``step_*`` arrays hold the resulting node number and
    vote, that node's index if traversal continues in this page, and the change in the attack vote.
    """

    inputs: Sequence[str]
    categories: Sequence[str]
    bounds: np.ndarray
    numbers: np.ndarray
    features: np.ndarray
    reads: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    step_numbers: np.ndarray
    step_votes: np.ndarray
    step_places: np.ndarray
    step_turns: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, forest: Ensemble) -> "_Page":
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        node_numbers = nodes["node_no"].to_numpy()
        inputs = _input_features(forest)
        bounds = np.append(
            np.searchsorted(nodes["tree_no"], forest.tree_numbers), len(nodes)
        )

        categories = nodes["category"].drop_null().unique().to_pylist()
        codes = _lookup_indices(nodes["category"], categories)
        is_categorical = (
            _lookup_indices(nodes["feature"], CATEGORICAL) != _NOT_FOUND
        ) & (codes != _NOT_FOUND)
        is_numeric = _lookup_indices(nodes["feature"], NUMBER_FEATURES) != _NOT_FOUND
        thresholds = np.where(is_numeric, nodes["threshold"].to_numpy(), np.nan)

        node_votes, *child_votes = (
            _lookup_indices(nodes[name], forest.families)
            for name in ("vote", "left_vote", "right_vote")
        )
        features = _lookup_indices(nodes["feature"], forest.features)
        can_descend = (np.stack(child_votes, axis=1) != _NOT_FOUND) & (
            features != _NOT_FOUND
        )[:, None]
        step_numbers = np.where(
            can_descend, 2 * node_numbers[:, None] + [0, 1], node_numbers[:, None]
        )
        step_votes = np.where(
            can_descend, np.stack(child_votes, axis=1), node_votes[:, None]
        )
        step_indices = np.empty(can_descend.shape, np.int32)
        for start, end in itertools.pairwise(bounds):
            indices = start + np.searchsorted(
                node_numbers[start:end], step_numbers[start:end]
            )
            step_indices[start:end] = np.where(
                can_descend[start:end] & (indices < end), indices, _NOT_FOUND
            )
        is_attack = np.array([family != NORMAL for family in forest.families], np.int8)
        return cls(
            inputs,
            categories,
            bounds,
            node_numbers,
            features.astype(np.int16),
            reads=_lookup_indices(nodes["feature"], inputs).astype(np.int16),
            lows=np.where(is_categorical, codes, -np.inf),
            highs=np.where(is_categorical, codes, thresholds),
            step_numbers=step_numbers.ravel(),
            step_votes=step_votes.astype(np.int16).ravel(),
            step_places=step_indices.ravel(),
            step_turns=(is_attack[step_votes] - is_attack[node_votes, None]).ravel(),
        )

    def values_of(self, columns: Sequence[pa.Array], size: int) -> np.ndarray:
        """Build a matrix with one row per input, plus a trailing NaN row for unknown features."""
        values = np.full((len(self.inputs) + 1, size), np.nan)
        for row, name, column in zip(values, self.inputs, columns):
            is_categorical = name in CATEGORICAL
            row[:] = (
                _lookup_indices(column, self.categories)
                if is_categorical
                else column.to_numpy(False)
            )
        return values

    def advance(
        self,
        values: np.ndarray,
        vote_codes: np.ndarray,
        ends: np.ndarray,
        votes: np.ndarray,
        contributions: np.ndarray,
    ) -> None:
        """Advance the traversals currently in this page, in place, until they end or leave it."""
        for tree in np.flatnonzero(np.diff(self.bounds)):
            start, end = self.bounds[tree : tree + 2]
            indices = start + np.searchsorted(
                self.numbers[start : end - 1], ends[:, tree]
            )
            rows = np.flatnonzero(self.numbers[indices] == ends[:, tree])
            indices = indices[rows]
            while len(rows):
                inputs = values[self.reads[indices], rows]
                steps = 2 * indices + ~(
                    (self.lows[indices] <= inputs) & (inputs <= self.highs[indices])
                )
                if contributions.size:
                    contributions[rows, self.features[indices]] += self.step_turns[
                        steps
                    ]
                indices = self.step_places[steps]
                done = indices == _NOT_FOUND
                ends[rows[done], tree] = self.step_numbers[steps[done]]
                votes[rows[done], tree] = vote_codes[self.step_votes[steps[done]]]
                rows, indices = rows[~done], indices[~done]


def _input_features(forest: Ensemble) -> list[str]:
    return [name for name in forest.features if name in FEATURES]


def _build_traversal_udf(
    page: Broadcast, vote_codes: np.ndarray, trees: int, credited: int
) -> Callable[..., Column]:
    """Build a UDF that takes the traversal state (null at the roots) and the input features."""

    @arrow_udf(_TRAVERSAL_SCHEMA)
    def walk_page(*columns: pa.Array) -> pa.Array:
        (prev_state, *inputs), local_page = columns, _Page(**page.value)
        size = len(prev_state)
        if prev_state.null_count:
            ends = np.full((size, trees), ROOT, np.int64)
            state = [
                ends,
                *(np.zeros((size, width), np.int32) for width in (trees, credited)),
            ]
        else:
            fields = zip(prev_state.flatten(), (trees, trees, credited))
            state = [
                np.array(field.flatten()).reshape(size, width)
                for field, width in fields
            ]
        local_page.advance(local_page.values_of(inputs, size), vote_codes, *state)
        return pa.StructArray.from_arrays(
            list(map(_to_list_array, state)), ["ends", "votes", "credits"]
        )

    return walk_page


@dataclass(frozen=True)
class PagedForest(Ensemble):
    """A forest that is broadcast and traversed one page at a time.

    ``nodes`` holds each node with its ``page`` and its children's votes (null for a missing child).
    """

    version: int
    tree_numbers: Sequence[int]
    families: Sequence[str]
    features: Sequence[str]
    base_votes: int
    nodes: DataFrame
    pages: int

    @classmethod
    def of(cls, nodes: DataFrame, version: int) -> "PagedForest":
        """Build a paged forest from the node table rows of a single version."""
        is_left = col("node_no") % 2 == 0
        child_votes_df = (
            nodes.filter(col("node_no") > ROOT)
            .groupBy("tree_no", shiftright("node_no", 1).alias("node_no"))
            .agg(
                F.max(when(is_left, col("vote"))).alias("left_vote"),
                F.max(when(~is_left, col("vote"))).alias("right_vote"),
            )
        )
        paged_df = nodes.join(
            child_votes_df, ["tree_no", "node_no"], "left"
        ).withColumn("page", lit(0))
        if (num_pages := math.ceil(nodes.count() / PAGE_NODES)) > 1:
            sort_cols = ["tree_no", "node_no"]
            ranked_df = running_totals(
                paged_df.withColumn("nodes", lit(1)), [], sort_cols, ["nodes"]
            )
            page = expr(f"(running_nodes - 1) DIV {PAGE_NODES}")
            paged_df = materialize(
                ranked_df.withColumn("page", page).select(paged_df.columns), "pages"
            )

        roots_df = nodes.filter(col("node_no") == ROOT).select("tree_no", "vote")
        root_votes = dict(
            collect_bounded(
                roots_df, MAX_TREES, f"the list of trees of version {version}"
            )
        )
        names_df = (
            nodes.unpivot([], ["vote", "feature"], "role", "name").dropna().distinct()
        )
        name_rows = sorted(
            collect_bounded(
                names_df, MAX_NAMES, f"the list of names of version {version}"
            )
        )
        return cls(
            version,
            sorted(root_votes),
            families=[name for role, name in name_rows if role == "vote"],
            features=[name for role, name in name_rows if role == "feature"],
            base_votes=sum(vote != NORMAL for vote in root_votes.values()),
            nodes=paged_df,
            pages=num_pages,
        )

    def splits(self, spark: SparkSession) -> DataFrame:
        splits_df = self.nodes.dropna(subset=["feature", "left_vote", "right_vote"])
        return splits_df.select("tree_no", "node_no", "feature")

    def _broadcast(self, number: int) -> Broadcast:
        nodes = self.nodes.filter(col("page") == number).toArrow()
        rooted_nodes = nodes.filter(
            pc.is_in(nodes["tree_no"], pa.array(self.tree_numbers, pa.int64()))
        )
        return self.nodes.sparkSession.sparkContext.broadcast(
            vars(_Page.of(rooted_nodes, self))
        )

    @functools.cached_property
    def _last_page(self) -> Broadcast:
        return self._broadcast(self.pages - 1)

    def _with_walks(
        self,
        records: DataFrame,
        codes: Mapping[str, int] | None = None,
        credited: int = 0,
    ) -> DataFrame:
        """Add the traversal state as ``_walk``, with contributions for ``credited`` features.

        ``credited`` is the number of features, or 0 to skip computing contributions.
        """
        spark, previous_path = records.sparkSession, None
        vote_codes = np.array(
            [(codes or {}).get(family, 0) for family in self.families], np.int32
        )

        def apply_page(df: DataFrame, page: Broadcast) -> DataFrame:
            traversal_udf = _build_traversal_udf(
                page, vote_codes, len(self.tree_numbers), credited
            )
            return with_column_no_pushdown(
                df, "_walk", traversal_udf("_walk", *_input_features(self))
            )

        df = records.withColumn("_walk", lit(None).cast(_TRAVERSAL_SCHEMA))
        for page_no in range(self.pages - 1):
            page, path = self._broadcast(page_no), new_scratch_path(spark, "walks")
            df = write_table(apply_page(df, page), path)
            page.destroy()
            if previous_path:
                delete_owned_folder(spark, previous_path)
            previous_path = path
        return apply_page(df, self._last_page)

    def _with_votes(
        self,
        records: DataFrame,
        name: str,
        codes: Mapping[str, int],
        aggregate_votes: Callable[[Column], Column],
    ) -> DataFrame:
        traversed_df = self._with_walks(records, codes)
        return traversed_df.withColumn(name, aggregate_votes(col("_walk.votes"))).drop(
            "_walk"
        )

    def _with_turns(self, records: DataFrame) -> DataFrame:
        repeat_sql = (
            "(net, place) -> array_repeat(if(net > 0, 1, -1) * (place + 1), abs(net))"
        )
        vote_changes = expr(f"flatten(transform(_walk.credits, {repeat_sql}))")
        traversed_df = self._with_walks(records, credited=len(self.features))
        return traversed_df.withColumn("_turns", vote_changes).drop("_walk")

    def _with_ends(self, records: DataFrame) -> DataFrame:
        return (
            self._with_walks(records)
            .withColumn("_ends", col("_walk.ends"))
            .drop("_walk")
        )
