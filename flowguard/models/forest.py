"""Load deployed forests from the node table described in ``voting``.

A small model version is compiled into a single SQL expression. A larger one is traversed as data
by ``paging``, with identical results.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flowguard.functions.literals import number_literal, text_literal
from flowguard.functions.planning import with_column_no_codegen
from flowguard.models.paging import PagedForest
from flowguard.models.voting import NODE_SCHEMA, ROOT, Ensemble
from flowguard.schema import CATEGORICAL, NORMAL, NUMBER_FEATURES
from flowguard.sources.workspace import collect_bounded, create_local_dataframe

# Above this size, planning and compiling the expression costs more than it saves.
MAX_COMPILED_NODES = 5_000
# Maximum number of nodes collected to the driver as Python objects for human-readable output.
MAX_NODES = 100_000


class Node(NamedTuple):
    feature: str | None
    threshold: float | None
    category: str | None
    vote: str

    def test_sql(self) -> str | None:
        """Return the split condition as SQL, or None if it is always false.

        A condition is always false when its feature is unknown or its operand is missing.
        """
        if self.feature in CATEGORICAL and self.category is not None:
            return f"`{self.feature}` = {text_literal(self.category)}"
        has_threshold = self.threshold is not None and not math.isnan(self.threshold)
        if self.feature in NUMBER_FEATURES and has_threshold:
            return f"`{self.feature}` <= {number_literal(self.threshold)}"
        return None


Tree = Mapping[int, Node]


def _traversal_sql(
    tree: Tree, leaf_sql: Callable[[int, Node], str], node_no: int = ROOT
) -> str:
    """Build SQL that traverses from ``node_no`` and evaluates ``leaf_sql`` at the terminal node."""
    node = tree[node_no]
    node_sql = leaf_sql(node_no, node)
    if node.feature is None:
        return node_sql
    left, right = (
        _traversal_sql(tree, leaf_sql, child) if child in tree else node_sql
        for child in (2 * node_no, 2 * node_no + 1)
    )
    condition = node.test_sql()
    return (
        right
        if condition is None or left == right
        else f"if({condition}, {left}, {right})"
    )


def _turns(tree: Tree, node_no: int) -> Iterator[tuple[str, int]]:
    """Yield each feature on a node's path that flips the vote to attack (1) or to normal (-1)."""
    while node_no != ROOT:
        parent = tree[node_no // 2]
        if sign := (parent.vote == NORMAL) - (tree[node_no].vote == NORMAL):
            yield parent.feature, sign
        node_no //= 2


@dataclass(frozen=True)
class Forest(Ensemble):
    """A forest compiled to SQL. ``nodes`` maps each ``tree_no`` to its nodes by ``node_no``."""

    version: int
    nodes: Mapping[int, Tree]

    @classmethod
    def of(cls, rows: Iterable[Row], version: int) -> "Forest":
        trees = {}
        for _, tree_no, node_no, *node in rows:
            trees.setdefault(tree_no, {})[node_no] = Node(*node)
        return cls(version, trees)

    @property
    def trees(self) -> dict[int, Tree]:
        """The trees that have a root node, ordered by ``tree_no``."""
        return {
            tree_no: tree
            for tree_no, tree in sorted(self.nodes.items())
            if ROOT in tree
        }

    @property
    def tree_numbers(self) -> list[int]:
        return list(self.trees)

    @property
    def families(self) -> list[str]:
        return sorted(
            {node.vote for tree in self.trees.values() for node in tree.values()}
        )

    @property
    def features(self) -> list[str]:
        split_features = {
            node.feature for tree in self.trees.values() for node in tree.values()
        }
        return sorted(split_features - {None})

    @property
    def base_votes(self) -> int:
        return sum(tree[ROOT].vote != NORMAL for tree in self.trees.values())

    def splits(self, spark: SparkSession) -> DataFrame:
        splits = [
            (tree_no, node_no, node.feature)
            for tree_no, tree in self.nodes.items()
            for node_no, node in tree.items()
            if node.feature is not None
            and 2 * node_no in tree
            and 2 * node_no + 1 in tree
        ]
        return create_local_dataframe(
            spark, splits, "tree_no bigint, node_no bigint, feature string"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the forest as a node table in the format that ``read_forests`` loads."""
        rows = [
            (self.version, tree_no, node_no, *node)
            for tree_no, tree in self.nodes.items()
            for node_no, node in tree.items()
        ]
        return create_local_dataframe(spark, rows, NODE_SCHEMA)

    def _with_votes(
        self,
        records: DataFrame,
        name: str,
        codes: Mapping[str, int],
        summary: Callable[[Column], Column],
    ) -> DataFrame:
        votes = self._per_tree(lambda _, node: str(codes[node.vote]))
        return with_column_no_codegen(records, name, summary(votes))

    def _with_turns(self, records: DataFrame) -> DataFrame:
        features = self.features

        def vote_changes_sql(tree: Tree) -> str:
            def leaf_sql(node_no: int, _: Node) -> str:
                codes = (
                    sign * (features.index(name) + 1)
                    for name, sign in _turns(tree, node_no)
                )
                return f"CAST(array({', '.join(map(str, codes))}) AS array<int>)"

            return _traversal_sql(tree, leaf_sql)

        vote_changes = expr(
            f"concat({', '.join(map(vote_changes_sql, self.trees.values()))})"
        )
        return with_column_no_codegen(records, "_turns", vote_changes)

    def _with_ends(self, records: DataFrame) -> DataFrame:
        return with_column_no_codegen(
            records, "_ends", self._per_tree(lambda node_no, _: f"{node_no}L")
        )

    def _per_tree(self, leaf_sql: Callable[[int, Node], str]) -> Column:
        return expr(
            f"array({', '.join(_traversal_sql(t, leaf_sql) for t in self.trees.values())})"
        )


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a node table with the same column order whether or not it is partitioned by version."""
    nodes_df = spark.read.schema(NODE_SCHEMA).parquet(path)
    return nodes_df.selectExpr("model_version", "* EXCEPT (model_version)")


def _versions(nodes_df: DataFrame) -> DataFrame:
    """Return the distinct model versions that have at least one root node."""
    return nodes_df.filter(col("node_no") == ROOT).select("model_version").distinct()


def collect_forest(nodes_df: DataFrame, version: int) -> Forest:
    """Collect one version's nodes to the driver, failing if there are more than ``MAX_NODES``."""
    return Forest.of(
        collect_bounded(nodes_df, MAX_NODES, f"version {version}"), version
    )


def _load_versions(nodes_df: DataFrame, versions: Iterable[int]) -> list[Ensemble]:
    """Load each version separately, so that the node limit applies per version."""
    forests = []
    for version in sorted(set(versions)):
        version_df = nodes_df.filter(col("model_version") == version)
        rows = version_df.limit(MAX_COMPILED_NODES + 1).collect()
        is_small = len(rows) <= MAX_COMPILED_NODES
        forests.append(
            Forest.of(rows, version)
            if is_small
            else PagedForest.of(version_df, version)
        )
    return forests


def _load_boundary_versions(
    spark: SparkSession, path: str, *agg_funcs: Callable[[str], Column]
) -> list[Ensemble]:
    nodes_df = read_nodes(spark, path)
    roots_df = nodes_df.filter(col("node_no") == ROOT)
    versions = roots_df.agg(
        *(agg_func("model_version") for agg_func in agg_funcs)
    ).first()
    if any(version is None for version in versions):
        raise ValueError(f"{path} holds no trees")
    return _load_versions(nodes_df, versions)


def read_forests(spark: SparkSession, path: str) -> list[Ensemble]:
    """Load every version that has at least one tree from a Parquet node table, oldest first."""
    nodes_df = read_nodes(spark, path)
    return _load_versions(
        nodes_df, (row.model_version for row in _versions(nodes_df).collect())
    )


def read_oldest_and_latest_forests(
    spark: SparkSession, path: str
) -> tuple[Ensemble, Ensemble]:
    """Load the lowest and highest versions, which are the same if only one exists."""
    forests = _load_boundary_versions(spark, path, F.min, F.max)
    return forests[0], forests[-1]


def read_latest_forest(spark: SparkSession, path: str) -> Ensemble:
    return _load_boundary_versions(spark, path, F.max)[0]
