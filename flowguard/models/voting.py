"""Forest inference, independent of how the trees are traversed.

Forests are stored as a table with one row per node: ``model_version``, ``tree_no``, ``node_no``,
``feature``, ``threshold``, ``category`` and ``vote``. Traversal starts at node 1 and moves from
node ``n`` to ``2n`` if the split condition is true and to ``2n + 1`` otherwise. It stops at a node
with no feature, or when the next node is missing. That terminal node's family is the tree's vote.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_remove,
    col,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from flowguard.functions.literals import string_array_literal
from flowguard.functions.records import class_name, is_complete
from flowguard.schema import NORMAL

NODE_SCHEMA = (
    "model_version bigint, tree_no bigint, node_no bigint, "
    "feature string, threshold double, category string, vote string"
)
ROOT = 1


class Ensemble(ABC):
    """Base class for one version of a forest model. Only trees with a root node are included.

    ``tree_numbers``, ``families`` (the voted classes) and ``features`` (the split features) are
    sorted in ascending order. ``base_votes`` is the number of root nodes that vote for an attack.
    """

    version: int
    tree_numbers: Sequence[int]
    families: Sequence[str]
    features: Sequence[str]
    base_votes: int

    @abstractmethod
    def splits(self, spark: SparkSession) -> DataFrame:
        """Return ``tree_no``, ``node_no`` and ``feature`` for each split with both children."""

    @abstractmethod
    def _with_votes(
        self,
        records: DataFrame,
        output_col: str,
        vote_codes: Mapping[str, int],
        aggregate_votes: Callable[[Column], Column],
    ) -> DataFrame:
        """Add ``output_col`` by applying ``aggregate_votes`` to an array of per-tree vote codes."""

    @abstractmethod
    def _with_turns(self, records: DataFrame) -> DataFrame:
        """Add ``_turns``, the 1-based indexes of the features whose splits changed a vote.

        An index is positive for a change from normal to attack and negative for the reverse.
        """

    @abstractmethod
    def _with_ends(self, records: DataFrame) -> DataFrame:
        """Add ``_ends``, the terminal node reached in each tree."""

    def version_column(self) -> Column:
        return lit(self.version).cast("bigint").alias("model_version")

    def transform(self, records: DataFrame) -> DataFrame:
        """Add ``attack_votes``, ``score`` (the fraction of attack votes) and ``predicted``.

        Predicting an attack requires a strict majority of the trees. All three columns are null
        for an incomplete record.
        """
        votes_df = self._with_votes(
            records,
            "attack_votes",
            {family: int(family != NORMAL) for family in self.families},
            lambda votes: when(is_complete(), size(array_remove(votes, 0))),
        )
        score = col("attack_votes") / len(self.tree_numbers)
        return votes_df.withColumns(
            {"score": score, "predicted": class_name(score > 0.5)}
        )

    def name_families(self, records: DataFrame) -> DataFrame:
        """Add the plurality vote as ``predicted_family`` and its count as ``family_votes``.

        Ties go to the first family in code point order. Both are null for an incomplete record.
        """
        codes = {family: code for code, family in enumerate(self.families)}
        votes_df = self._with_votes(
            records, "_votes", codes, lambda x: when(is_complete(), x)
        )
        count_exprs = (
            f"array_size(_votes) - array_size(array_remove(_votes, {code}))"
            for code in codes.values()
        )
        max_votes = array_max("_tally")
        top_family = string_array_literal(self.families)[
            array_position("_tally", max_votes) - 1
        ]
        return (
            votes_df.withColumn("_tally", expr(f"array({', '.join(count_exprs)})"))
            .withColumns({"predicted_family": top_family, "family_votes": max_votes})
            .drop("_votes", "_tally")
        )

    def explain(self, records: DataFrame) -> DataFrame:
        """Add ``base_votes`` (attack votes at the roots) and ``reasons`` (feature contributions).

        Moving from a node to its child contributes 1 to the node's feature if the vote changes from
        normal to attack, and -1 for the reverse. ``reasons`` lists each ``feature`` with nonzero
        net ``votes``, in descending order. These and ``base_votes`` sum to the attack votes.
        """
        changes = col("_turns")
        names = string_array_literal(self.features)

        def build_contribution(code: Column) -> Column:
            negated = size(array_remove(changes, code)) - size(
                array_remove(changes, -code)
            )
            return struct(negated.alias("against"), names[code - 1].alias("feature"))

        feature_codes = array_distinct(F.transform(changes, lambda code: F.abs(code)))
        contributions = sort_array(F.transform(feature_codes, build_contribution))
        reasons = F.transform(
            F.filter(contributions, lambda entry: entry["against"] != 0),
            lambda entry: struct(
                entry["feature"].alias("feature"), (-entry["against"]).alias("votes")
            ),
        )
        explanation_cols = {"base_votes": lit(self.base_votes), "reasons": reasons}
        return self._with_turns(records).withColumns(explanation_cols).drop("_turns")

    def end_nodes(self, records: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the terminal node's ``tree_no`` and ``node_no`` for each record and tree."""
        tree_ids = expr(
            f"array({', '.join(f'{tree_no}L' for tree_no in self.tree_numbers)})"
        )
        return (
            self._with_ends(records)
            .select(*keep_cols, posexplode("_ends").alias("position", "node_no"))
            .select(*keep_cols, tree_ids[col("position")].alias("tree_no"), "node_no")
        )
