"""Train many classification trees level by level on a shared store of binned examples.

Every MLlib fit bins and caches its own copy of the rows, at four bytes per one-hot feature. The
store caches them once for all trees, with one code per field: ``finest_bin * classes + label``.
In each pass, tasks build class histograms per node and bin for every tree, and a shuffle sums
the partial histograms by tree.
"""

import functools
import itertools
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.concurrency import map_concurrently
from flowguard.models import draws, packing
from flowguard.models.binning import Binning
from flowguard.models.examples import MAX_PARTITION_ROWS, TrainingSet
from flowguard.models.growing import NO_SPLIT
from flowguard.models.kinds import Settings
from flowguard.models.packing import Batches, Block, iter_rows
from flowguard.models.splitting import IMPURITIES, BestSplits
from flowguard.sources.workspace import cached, write_table

ROOT = 1
MAX_DEPTH = 30

# Histograms are dense over a field's categories, so wider encodings fall back to MLlib.
_MAX_TERMS = 1_000
# For up to this many bins, MLlib computes the bin edges from a sample of this many rows.
_MAX_BINS, _BORDER_ROWS = 100, 10_000
_CHUNK_BYTES = 1 << 20
_CHUNK_SCHEMA = "part int, field int, number int, content binary"
_COUNT_SCHEMA = "tree bigint, content binary"
_DRAWS, _FOLDS = -2, -1
# Up to this many target nodes, full-column masks are faster than gathering each node's rows.
_MASKED_ENDS = 16
_GATHERED_ROWS = 2_048


@dataclass(frozen=True)
class Coding:
    """Lookup tables that map the stored codes to one binning.

    For each field, ``recoded`` maps a stored code to ``bin * classes + label`` in this binning.
    For each slot, ``tests`` holds the field index and the half-open range of codes that pass.
    """

    binning: Binning
    classes: int
    recoded: Sequence[np.ndarray]
    tests: np.ndarray

    @classmethod
    def of(cls, binning: Binning, finest: Binning, classes: int) -> "Coding":
        slots = np.split(
            binning.slots_for(finest).astype(np.int64), finest.first_slots[1:]
        )
        recoded, tests = [], []
        for field_idx, bins in enumerate(map(np.subtract, slots, binning.first_slots)):
            recoded.append((bins[:, None] * classes + np.arange(classes)).ravel())
            edges = np.searchsorted(bins, np.arange(bins[-1] + 2)) * classes
            is_category = field_idx < len(binning.categories)
            tests += [
                (field_idx, low * is_category, high)
                for low, high in itertools.pairwise(edges)
            ]
        return cls(binning, classes, recoded, np.array(tests, np.int32))

    @functools.cached_property
    def places(self) -> np.ndarray:
        """The feature vector index that each slot tests."""
        categorical = [
            np.arange(span.start, span.stop) for span in self.binning.categories
        ]
        numeric = [
            np.full(len(edges) + 1, idx) for idx, edges in self.binning.borders.items()
        ]
        return np.concatenate(categorical + numeric)

    @functools.cached_property
    def _field_at(self) -> dict[int, int]:
        return dict(zip(self.places.tolist(), self.binning.slots.features.tolist()))

    def fields(self, places: Iterable[int]) -> list[int]:
        """Return the distinct source fields of the given feature vector indices, sorted."""
        return sorted({self._field_at[feature_idx] for feature_idx in places})


class BinnedPartition(NamedTuple):
    """One partition of binned examples in row order, with its bootstrap sample counts."""

    draws: np.ndarray
    folds: np.ndarray
    codes: Sequence[np.ndarray]


@dataclass
class Tree:
    """A tree trained with ``fold`` held out. Node ``n`` has children ``2n`` and ``2n + 1``.

    ``bag`` selects the tree's bootstrap counts; without it, every row has weight 1. ``splits``
    maps a node to its slot and flipped flag, and ``counts`` to its class counts. ``wanted`` maps
    the nodes to aggregate in the next pass to their candidate feature indices.
    """

    coding: Coding
    fold: int
    depth: int
    impurity: str
    bag: slice | None = None
    splits: dict[int, tuple[int, bool]] = field(default_factory=dict)
    counts: dict[int, list[int]] = field(default_factory=dict)
    wanted: dict[int, Sequence[int]] = field(default_factory=dict)

    def can_grow(self, node: int) -> bool:
        return node < 1 << self.depth and max(self.counts[node]) < sum(
            self.counts[node]
        )

    def divide(self, nodes: Iterable[int], best_splits: BestSplits) -> list[int]:
        """Apply the best splits to the nodes and return the children that can be split further."""
        children = []
        for node, slot, flipped, left, right in zip(
            nodes, *(arr.tolist() for arr in best_splits)
        ):
            self.counts[node] = [sum(pair) for pair in zip(left, right)]
            if slot != NO_SPLIT:
                self.splits[node] = slot, flipped
                self.counts |= {2 * node: left, 2 * node + 1: right}
                children += filter(self.can_grow, (2 * node, 2 * node + 1))
        return children

    def route(
        self, part: BinnedPartition, rows: np.ndarray, ends: Collection[int]
    ) -> dict[int, np.ndarray]:
        """Return the rows that reach each node in ``ends``. None may be an ancestor of another."""
        path_nodes = {
            node >> shift for node in ends for shift in range(node.bit_length())
        }
        rows_by_node = {ROOT: rows}
        for node in sorted(path_nodes.difference(ends)):
            node_rows, (slot, flipped) = rows_by_node.pop(node), self.splits[node]
            field_idx, low, high = self.coding.tests[slot].tolist()
            codes = part.codes[field_idx].take(node_rows)
            passes = (codes >= low) & (codes < high) if low else codes < high
            for child, mask in (
                (2 * node + flipped, passes),
                (2 * node + 1 - flipped, ~passes),
            ):
                if child in path_nodes:
                    rows_by_node[child] = node_rows.compress(mask)
        return rows_by_node

    def _route_marked(
        self, part: BinnedPartition, row_mask: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Return the indices of the rows in ``row_mask`` that reach each node in ``wanted``."""
        if max(self.wanted) >= 2 * _MASKED_ENDS:
            return self.route(part, np.flatnonzero(row_mask), self.wanted)
        path_nodes = {
            node >> shift for node in self.wanted for shift in range(node.bit_length())
        }
        masks = {ROOT: row_mask}
        for node in sorted(path_nodes.difference(self.wanted)):
            node_mask, (slot, flipped) = masks.pop(node), self.splits[node]
            field_idx, low, high = self.coding.tests[slot].tolist()
            passes = node_mask & (part.codes[field_idx] < high)
            if low:
                passes &= part.codes[field_idx] >= low
            masks |= {
                2 * node + flipped: passes,
                2 * node + 1 - flipped: node_mask ^ passes,
            }
        return {node: np.flatnonzero(masks[node]) for node in self.wanted}

    def count(self, part: BinnedPartition, weights: np.ndarray) -> np.ndarray:
        """Compute weighted class counts by field and bin for each node in ``wanted``."""
        rows_by_node = self._route_marked(part, weights > 0)
        histograms = []
        for node, feature_indices in self.wanted.items():
            node_rows = rows_by_node[node]
            node_weights = (
                weights.take(node_rows).astype(np.float64) if self.bag else None
            )
            for field_idx in self.coding.fields(feature_indices):
                recoded = self.coding.recoded[field_idx]
                by_code = np.bincount(
                    part.codes[field_idx].take(node_rows), node_weights, len(recoded)
                )
                histograms.append(np.bincount(recoded, by_code))
        return np.concatenate(histograms).astype(np.int32)


def _map_partitions(
    batches: Batches, types: Sequence[np.dtype], action: Callable
) -> Batches:
    for _, chunks in itertools.groupby(iter_rows(batches), lambda chunk: chunk[0]):
        by_field = itertools.groupby(chunks, lambda chunk: chunk[1])
        buffers = {
            idx: b"".join(chunk[3] for chunk in group) for idx, group in by_field
        }
        if _FOLDS in buffers:
            bootstrap_counts = np.frombuffer(buffers.get(_DRAWS, b""), np.uint8)
            codes = [
                np.frombuffer(buffers[idx], dtype) for idx, dtype in enumerate(types)
            ]
            yield from action(
                BinnedPartition(
                    bootstrap_counts, np.frombuffer(buffers[_FOLDS], np.int32), codes
                )
            )


def _count(part: BinnedPartition, trees: Mapping[int, Tree]) -> Batches:
    @functools.lru_cache(maxsize=1)
    def get_bootstrap_weights(forest_size: int) -> np.ndarray:
        """Return weights by tree and row. Cached because gathering the strided counts is slow."""
        num_rows = len(part.draws) // forest_size
        by_row = part.draws[: num_rows * forest_size].reshape(num_rows, forest_size)
        by_tree = np.empty((forest_size, num_rows), np.uint8)
        for start in range(0, num_rows, _GATHERED_ROWS):
            by_tree[:, start : start + _GATHERED_ROWS] = by_row[
                start : start + _GATHERED_ROWS
            ].T
        return by_tree

    for fold in sorted({tree.fold for tree in trees.values()}):
        rows = np.flatnonzero(part.folds != fold)
        train_part = BinnedPartition(
            part.draws, part.folds[rows], [codes.take(rows) for codes in part.codes]
        )
        tree_ids = [n for n, tree in trees.items() if tree.fold == fold]
        unit_weights = np.ones(len(rows), bool)
        for tree_id in tree_ids:
            tree = trees[tree_id]
            weights = (
                get_bootstrap_weights(tree.bag.step)[tree.bag.start, : len(rows)]
                if tree.bag
                else unit_weights
            )
            counts = tree.count(train_part, weights)
            yield pa.record_batch({"tree": [tree_id], "content": [counts.tobytes()]})


def _sum_histograms(
    batches: Batches, trees: Mapping[int, Tree], conclude: Callable
) -> Batches:
    for tree_id, partials in itertools.groupby(iter_rows(batches), lambda row: row[0]):
        counts = sum(
            np.frombuffer(content, np.int32).astype(np.int64) for _, content in partials
        )
        result = conclude(
            trees[tree_id], counts.reshape(-1, trees[tree_id].coding.classes).T
        )
        yield pa.record_batch(
            {"tree": [tree_id], "content": [cloudpickle.dumps(result)]}
        )


@dataclass(frozen=True)
class BinnedStore:
    """The binned examples, with ``codings`` keyed by held-out fold and number of bins."""

    pieces: DataFrame
    types: Sequence[np.dtype]
    codings: Mapping[tuple[int, int], Coding]

    def seedling(self, fold: int, settings: Settings, bag: slice | None = None) -> Tree:
        coding = self.codings[fold, settings["max_bins"]]
        return Tree(
            coding, fold, settings["max_depth"], settings.get("impurity", "gini"), bag
        )

    def map(
        self, action: Callable[[BinnedPartition], Batches], schema: str
    ) -> DataFrame:
        map_fn = functools.partial(_map_partitions, types=self.types, action=action)
        return self.pieces.mapInArrow(map_fn, schema)

    def measure(
        self, trees: Sequence[Tree], conclude: Callable[[Tree, np.ndarray], Any]
    ) -> list:
        """Aggregate each tree's counts by class and cell and apply ``conclude`` on the executors.

        The result is None for a tree with no ``wanted`` nodes.
        """
        active_trees = {
            n: replace(tree, counts={}) for n, tree in enumerate(trees) if tree.wanted
        }
        parallelism = self.pieces.sparkSession.sparkContext.defaultParallelism
        results_df = (
            self.map(functools.partial(_count, trees=active_trees), _COUNT_SCHEMA)
            .repartition(min(parallelism, len(active_trees)), "tree")
            .sortWithinPartitions("tree")
            .mapInArrow(
                functools.partial(
                    _sum_histograms, trees=active_trees, conclude=conclude
                ),
                _COUNT_SCHEMA,
            )
        )
        results = {
            tree_id: cloudpickle.loads(content)
            for tree_id, content in results_df.collect()
        }
        return [results.get(tree_id) for tree_id in range(len(trees))]


def supports_binned_training(training: TrainingSet, settings: Settings) -> bool:
    """Return whether trees with these fully resolved settings can be trained on a binned store."""
    return (
        training.size <= training.partitions * 4 * MAX_PARTITION_ROWS
        and len(training.encoder.terms) <= _MAX_TERMS
        and 1 <= settings.get("max_depth", 0) <= MAX_DEPTH
        and 2 <= settings.get("max_bins", 0) <= _MAX_BINS
        and settings.get("impurity", "gini") in IMPURITIES
    )


def _assign_folds(block: Block, folds: int | None) -> np.ndarray:
    """Return each row's fold. Without ``folds``, use fold 1 so that fold 0 holds out no rows."""
    return (block.draws % folds if folds else np.ones_like(block.draws)).astype(
        np.int32
    )


def _select_sampled_rows(
    batches: Batches, folds: int | None, places: Sequence[Sequence[np.ndarray]]
) -> Batches:
    """Yield the numeric features of the sampled rows for each fold.

    ``places`` holds, by fold and partition, indices into the rows outside that fold.
    """
    offsets = [0] * len(places)
    for block in packing.unpack_blocks(batches):
        if not np.isfinite(block.numbers).all():
            raise ValueError("features must not be NaN or infinite")
        row_folds = _assign_folds(block, folds)
        for fold, by_partition in enumerate(places):
            rows = np.flatnonzero(row_folds != fold)
            indices = by_partition[block.part] - offsets[fold]
            offsets[fold] += len(rows)
            sampled = block.numbers[
                :, rows[indices[(indices >= 0) & (indices < len(rows))]]
            ]
            yield pa.record_batch({"fold": [fold], "content": [sampled.T.tobytes()]})


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return the edges nearest to each quantile, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    edge_indices, target = [], expected_size / bins
    for idx, (count_before, count_after) in enumerate(
        itertools.pairwise(counts.cumsum().tolist())
    ):
        if abs(count_before - target) < abs(count_after - target):
            edge_indices.append(idx)
            target += expected_size / bins
    return midpoints[edge_indices]


def _learn_binnings(
    training: TrainingSet,
    folds: int | None,
    train_sizes: np.ndarray,
    bins: Collection[int],
) -> dict[tuple[int, int], Binning]:
    """Compute the same bin edges as MLlib for each held-out fold and number of bins.

    ``train_sizes`` holds the number of rows outside each fold, by partition.
    """
    spark = training.spark
    totals = train_sizes.sum(axis=1).tolist()
    if not all(totals):
        raise ValueError("there are no records to train on")
    fractions = [min(1.0, _BORDER_ROWS / size) for size in totals]

    def sample_fold(fold: int) -> list[np.ndarray]:
        return draws.sample_for_bin_edges(
            spark, train_sizes[fold], fractions[fold], training.seed
        )

    sample_indices = map_concurrently(
        spark, sample_fold, range(len(train_sizes)), len(train_sizes)
    )
    select_rows = functools.partial(
        _select_sampled_rows, folds=folds, places=sample_indices
    )
    samples = training.blocks.mapInArrow(
        select_rows, "fold bigint, content binary"
    ).collect()
    template = Binning.of(training.encoder.terms, {})
    binnings = {}
    for fold, (size, fraction) in enumerate(zip(totals, fractions)):
        values = np.frombuffer(
            b"".join(content for row_fold, content in samples if row_fold == fold)
        )
        for num_bins in bins:
            bin_edges = {
                feature_idx: _compute_bin_edges(
                    values[n :: len(template.borders)],
                    fraction * size,
                    min(num_bins, size),
                )
                for n, feature_idx in enumerate(template.borders)
            }
            binnings[fold, num_bins] = Binning(template.categories, bin_edges)
    return binnings


def _build_chunk_batch(
    fields: Sequence[int], sequence_no: int, contents: Sequence[np.ndarray]
) -> pa.RecordBatch:
    columns = {
        "part": np.full(len(fields), TaskContext.get().partitionId(), np.int32),
        "field": np.array(fields, np.int32),
        "number": np.full(len(fields), sequence_no, np.int32),
    }
    return pa.record_batch(
        columns | {"content": [content.tobytes() for content in contents]}
    )


def _encode(
    batches: Batches,
    folds: int | None,
    finest: Binning,
    classes: int,
    types: Sequence[np.dtype],
) -> Batches:
    for block_idx, block in enumerate(packing.unpack_blocks(batches)):
        bins = *block.categories, *map(
            np.searchsorted, finest.borders.values(), block.numbers
        )
        codes = [
            (bin_ids * classes + block.labels).astype(dtype)
            for bin_ids, dtype in zip(bins, types)
        ]
        yield _build_chunk_batch(
            range(_FOLDS, len(codes)), block_idx, [_assign_folds(block, folds), *codes]
        )


def _count_bootstrap_draws(batches: Batches, length: int) -> Batches:
    counts = np.zeros(length, np.uint8)
    for batch in filter(len, batches):
        indices = batch["place"].to_numpy()
        counts[indices[0] : indices[-1] + 1] += np.bincount(
            indices - indices[0]
        ).astype(np.uint8)
    for start in range(0, length, _CHUNK_BYTES):
        yield _build_chunk_batch(
            [_DRAWS], start, [counts[start : start + _CHUNK_BYTES]]
        )


def _build_bootstrap_chunks(
    spark: SparkSession, partitions: int, length: int, seed: int
) -> DataFrame:
    count_draws = functools.partial(_count_bootstrap_draws, length=length)
    return draws.draw_bootstrap_samples(spark, partitions, length, seed).mapInArrow(
        count_draws, _CHUNK_SCHEMA
    )


@dataclass(frozen=True)
class Bootstrap:
    """Persisted bootstrap counts, reusable by any forest with this ``seed`` that needs no more.

    A partition's counts depend only on its partition ID and the seed, not on the examples.
    """

    pieces: DataFrame
    partitions: int
    length: int
    seed: int

    @classmethod
    def store(
        cls, spark: SparkSession, partitions: int, length: int, seed: int, path: str
    ) -> "Bootstrap":
        chunks_df = write_table(
            _build_bootstrap_chunks(spark, partitions, length, seed), path
        )
        return cls(chunks_df, partitions, length, seed)

    def covers(self, partitions: int, length: int, seed: int) -> bool:
        return (
            partitions <= self.partitions
            and length <= self.length
            and seed == self.seed
        )

    def first(self, partitions: int, length: int) -> DataFrame:
        return self.pieces.filter((col("part") < partitions) & (col("number") < length))


@contextmanager
def binned_store(
    training: TrainingSet,
    folds: int | None,
    bins: Collection[int],
    most_trees: int = 0,
    bootstrap: Bootstrap | None = None,
) -> Iterator[BinnedStore]:
    """Bin and cache the examples for trees that each hold out one of the ``folds``.

    Without folds, the trees of fold 0 train on all examples. The store also holds bootstrap counts
    for forests of up to ``most_trees`` trees, reusing ``bootstrap`` if it covers them.
    """
    spark = training.spark
    classes = max(len(training.classes), 2)
    fold_sizes = packing.fold_sizes(training.blocks, training.partitions, folds or 1).T
    train_sizes = fold_sizes.sum(axis=0) - fold_sizes if folds else fold_sizes
    binnings = _learn_binnings(training, folds, train_sizes, bins)
    finest = Binning.finest(list(binnings.values()))
    types = [
        np.min_scalar_type(num_bins * classes)
        for num_bins in np.bincount(finest.slots.features)
    ]
    encode = functools.partial(
        _encode, folds=folds, finest=finest, classes=classes, types=types
    )
    chunks_df = training.blocks.mapInArrow(encode, _CHUNK_SCHEMA)
    if length := int(train_sizes.max()) * most_trees:
        if bootstrap and bootstrap.covers(training.partitions, length, training.seed):
            bootstrap_df = bootstrap.first(training.partitions, length)
        else:
            bootstrap_df = _build_bootstrap_chunks(
                spark, training.partitions, length, training.seed
            )
        chunks_df = chunks_df.union(bootstrap_df)
    # Partition IDs on the right side of a union continue from those on the left, hence the modulo.
    partitioned_df = (
        chunks_df.withColumn("part", col("part") % training.partitions)
        .repartitionById(training.partitions, "part")
        .sortWithinPartitions("part", "field", "number")
    )
    codings = {
        key: Coding.of(binning, finest, classes) for key, binning in binnings.items()
    }
    with cached(partitioned_df) as cached_df:
        yield BinnedStore(cached_df, types, codings)
