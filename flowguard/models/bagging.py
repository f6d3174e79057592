"""Train shallow random forests for all candidates and folds together, in one pass per tree level.

Training uses MLlib's bin edges, bootstrap samples and feature subsets, so the forests are identical
to those from separate fits.
"""

import functools
import itertools
import json
import math
import time
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowguard.functions.literals import string_array_literal
from flowguard.models import levels
from flowguard.models.draws import NodeFeatureSampler
from flowguard.models.examples import TrainingSet
from flowguard.models.kinds import RANDOM_FOREST, ClassifierSpec, Settings
from flowguard.models.levels import (
    ROOT,
    Batches,
    Bootstrap,
    BinnedPartition,
    BinnedStore,
    Tree,
)
from flowguard.models.splitting import (
    BestSplits,
    best_splits,
    compute_gain,
    compute_impurity,
)
from flowguard.sources.workspace import create_local_dataframe, scratch_folder

# Below this many examples across all fits, building the binned store costs more than it saves.
MIN_FITTED_EXAMPLES = 500_000
# A single fit shares no passes, so it only benefits once MLlib's copy of the rows takes gigabytes.
MIN_EXAMPLES_ALONE = 3_000_000

_MAX_CONCURRENT_CANDIDATES = 4
# Above this limit MLlib processes a level in several steps, which changes the order in which it
# samples feature subsets.
_MAX_LEVEL_BYTES = 256 << 20
_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

Forest = Sequence[Tree]


def _feature_subset_size(features: int) -> int:
    return math.ceil(math.sqrt(features))


def supports_shared_training(
    training: TrainingSet,
    kind: ClassifierSpec,
    candidates: Sequence[Settings],
    folds: int,
) -> bool:
    """Return whether the fully specified candidates are shallow forests worth training together."""
    n_features = len(training.encoder.terms)
    bytes_per_bin = 8 * (max(len(training.classes), 2) + 1)

    def is_shallow(settings: Settings) -> bool:
        features_per_node = (
            _feature_subset_size(n_features)
            if settings["num_trees"] > 1
            else n_features
        )
        max_level_nodes = settings["num_trees"] * 2 ** (settings["max_depth"] - 1)
        return (
            0
            < max_level_nodes * features_per_node * settings["max_bins"] * bytes_per_bin
            <= _MAX_LEVEL_BYTES
        )

    n_fits = len(candidates) * folds
    return (
        kind.name == RANDOM_FOREST.name
        and training.size * n_fits
        >= (MIN_FITTED_EXAMPLES if n_fits > 1 else MIN_EXAMPLES_ALONE)
        and all(
            settings.keys() - {"impurity"} == RANDOM_FOREST.start.keys()
            for settings in candidates
        )
        and all(
            levels.supports_binned_training(training, settings) and is_shallow(settings)
            for settings in candidates
        )
    )


def _choose(tree: Tree, counts: np.ndarray) -> BestSplits:
    """Find each node's best split, evaluating only its sampled features, in sampling order."""
    slots = tree.coding.binning.slots
    cell_indices = []
    eval_order = []
    offset = 0
    for node_idx, feature_subset in enumerate(tree.wanted.values()):
        slot_ids = np.flatnonzero(
            np.isin(slots.features, tree.coding.fields(feature_subset))
        )
        cell_indices.append(node_idx * len(slots.features) + slot_ids)
        eval_order.append(
            offset
            + np.equal.outer(feature_subset, tree.coding.places[slot_ids]).nonzero()[1]
        )
        offset += len(slot_ids)
    return best_splits(
        slots,
        np.concatenate(cell_indices),
        counts,
        tree.impurity,
        np.concatenate(eval_order),
    )


def _train_forests(
    training: TrainingSet, store: BinnedStore, fits: Sequence[tuple[Settings, int]]
) -> list[Forest]:
    """Train one forest for each pair of fully specified settings and held-out fold."""
    n_features = len(training.encoder.terms)
    sampler = NodeFeatureSampler(
        training.spark, n_features, _feature_subset_size(n_features), training.seed
    )
    forests = []
    for settings, fold in fits:
        n_trees = settings["num_trees"]
        forests.append(
            [
                store.seedling(fold, settings, slice(n, None, n_trees))
                for n in range(n_trees)
            ]
        )
    trees = list(itertools.chain(*forests))
    node_counters = [itertools.count() for _ in forests]
    stacks = [[(tree_id, ROOT) for tree_id in range(len(forest))] for forest in forests]
    while any(stacks):
        for forest, stack, node_counter in zip(forests, stacks, node_counters):
            while stack:
                tree_id, node = stack.pop()
                feature_subset = (
                    sampler.subset(next(node_counter))
                    if len(forest) > 1
                    else range(n_features)
                )
                forest[tree_id].wanted[node] = feature_subset
        results = iter(store.measure(trees, _choose))
        for forest, stack in zip(forests, stacks):
            splits_by_tree = list(itertools.islice(results, len(forest)))
            for tree_id in sampler.tree_order(
                n for n, tree in enumerate(forest) if tree.wanted
            ):
                tree = forest[tree_id]
                stack += [
                    (tree_id, child)
                    for child in tree.divide(tree.wanted, splits_by_tree[tree_id])
                ]
                tree.wanted = {}
    return forests


def _majority_class(tree: Tree, node: int) -> int:
    return tree.counts[node].index(max(tree.counts[node]))


def _pruned_leaves(tree: Tree, node: int = ROOT) -> list[int]:
    """Return the leaves that remain after merging sibling leaves with the same prediction."""
    if node not in tree.splits:
        return [node]
    leaves = _pruned_leaves(tree, 2 * node) + _pruned_leaves(tree, 2 * node + 1)
    return (
        [node]
        if len(leaves) == 2
        and _majority_class(tree, leaves[0]) == _majority_class(tree, leaves[1])
        else leaves
    )


def _score_held_out(
    part: BinnedPartition, forests: Sequence[Forest], folds: int
) -> Batches:
    """Predict class probabilities for held-out examples.

    ``forests`` must be ordered by candidate, then by fold.
    """
    n_classes = forests[0][0].coding.classes
    leaf_indices = np.zeros(len(part.folds), np.int64)
    for forest_idx, forest in enumerate(forests):
        rows = np.flatnonzero(part.folds == forest[0].fold)
        votes = np.zeros((len(rows), n_classes))
        for tree in forest:
            rows_by_leaf = tree.route(part, rows, _pruned_leaves(tree))
            for leaf_idx, leaf_rows in enumerate(rows_by_leaf.values()):
                leaf_indices[leaf_rows] = leaf_idx
            counts = np.array([tree.counts[leaf] for leaf in rows_by_leaf])
            leaf_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            votes += leaf_probs.take(leaf_indices.take(rows), axis=0)
        votes /= sum(votes.T)[:, None]
        offsets = np.arange(0, votes.size + 1, n_classes, dtype=np.int32)
        yield pa.record_batch(
            {
                "candidate": np.full(len(rows), forest_idx // folds, np.int32),
                "fold": part.folds[rows],
                "label": part.codes[0][rows].astype(np.int32) % n_classes,
                "scores": pa.ListArray.from_arrays(offsets, votes.ravel()),
            }
        )


def iter_candidate_scores(
    training: TrainingSet,
    kind: ClassifierSpec,
    candidates: Sequence[Settings],
    folds: int,
) -> Iterator[tuple[Sequence[Settings], DataFrame]]:
    """Yield each group of candidates as it finishes, with every example's out-of-fold ``scores``.

    The ``candidate`` column is an index into the group. Each DataFrame is only valid until the next
    group is requested.
    """
    full_settings = [{**kind.start, **settings} for settings in candidates]
    bin_counts = {settings["max_bins"] for settings in full_settings}
    max_trees = max(settings["num_trees"] for settings in full_settings)
    actual_class = string_array_literal(training.classes)[col("label")]
    with levels.binned_store(training, folds, bin_counts, max_trees) as store:
        for group in itertools.batched(candidates, _MAX_CONCURRENT_CANDIDATES):
            fits = [
                ({**kind.start, **settings}, fold)
                for settings in group
                for fold in range(folds)
            ]
            scored_df = store.map(
                functools.partial(
                    _score_held_out,
                    forests=_train_forests(training, store, fits),
                    folds=folds,
                ),
                "candidate int, fold int, label int, scores array<double>",
            )
            yield group, scored_df.withColumn("actual", actual_class).drop("label")


def _to_mllib_nodes(tree: Tree) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's storage format, with IDs assigned in preorder."""
    leaves = _pruned_leaves(tree)
    binning = tree.coding.binning
    nodes = sorted(
        {leaf >> shift for leaf in leaves for shift in range(leaf.bit_length())},
        key=bin,
    )
    node_ids = {node: node_id for node_id, node in enumerate(nodes)}
    first_slots = binning.first_slots
    for node in nodes:
        counts = np.array(tree.counts[node], np.float64)
        impurity = compute_impurity(counts, tree.impurity)
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node not in leaves:
            slot, flipped = tree.splits[node]
            feature_idx = int(tree.coding.places[slot])
            first_slot = first_slots[binning.slots.features[slot]]
            if binning.slots.is_category[slot]:
                split = feature_idx, [float(not flipped)], 2
            else:
                split = (
                    feature_idx,
                    [binning.borders[feature_idx][slot - first_slot]],
                    -1,
                )
            child_counts = (
                np.array(tree.counts[child]) for child in (2 * node, 2 * node + 1)
            )
            gain = float(compute_gain(*child_counts, impurity, tree.impurity))
            split_fields = gain, node_ids[2 * node], node_ids[2 * node + 1], split
        node_stats = float(impurity), counts.tolist(), int(counts.sum())
        yield node_ids[node], float(
            _majority_class(tree, node)
        ), *node_stats, *split_fields


def fit(
    training: TrainingSet,
    kind: ClassifierSpec,
    settings: Settings,
    bootstrap: Bootstrap | None = None,
) -> RandomForestClassificationModel:
    """Fit one forest on all examples with fully specified settings and return an MLlib model."""
    spark = training.spark
    estimator = kind.estimator(settings, training.seed)
    bin_counts = [settings["max_bins"]]
    n_trees = settings["num_trees"]
    with levels.binned_store(training, None, bin_counts, n_trees, bootstrap) as store:
        (forest,) = _train_forests(training, store, [(settings, 0)])

    def build_metadata(model_type: str, params: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": int(1000 * time.time()),
                "sparkVersion": spark.version,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": len(training.encoder.terms),
                "numClasses": forest[0].coding.classes,
                "numTrees": n_trees,
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_rows = [
        (tree_id, build_metadata("DecisionTree", {}), 1.0) for tree_id in range(n_trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(forest)
        for node in _to_mllib_nodes(tree)
    ]
    # MLlib can only build a model from existing nodes by loading them from storage.
    with scratch_folder(spark, "forest") as model_dir:
        for name, file_format, rows, schema in (
            (
                "metadata",
                "text",
                [(build_metadata("RandomForest", params),)],
                "value string",
            ),
            (
                "treesMetadata",
                "parquet",
                tree_rows,
                "treeID int, metadata string, weights double",
            ),
            ("data", "parquet", node_rows, _SAVED_NODE_SCHEMA),
        ):
            create_local_dataframe(spark, rows, schema).coalesce(1).write.save(
                f"{model_dir}/{name}", file_format
            )
        return RandomForestClassificationModel.read().session(spark).load(model_dir)
