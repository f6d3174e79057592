"""Cluster near-duplicate documents with a MinHash LSH forest, verifying edges on full shingle sets.

Each tree in the forest is one sort order of signatures. A region is a run of signatures with a
common prefix, and its depth is the length of that prefix. The depth adapts to each region:

1. Documents with identical shingle sets are deduplicated to the one with the smallest ID.
2. Each document is compared with the neighbours that share its longest prefixes. Dense regions are
   therefore searched at greater depth, and a cluster of any size needs only a few edges per member.
3. A minimum-depth region is complete if all its members are now connected. In the others, exact
   filters on set size and the rarest shingles find the remaining candidates; see ``candidates``.

Candidates are never capped, so an edge is missed only if its documents share no region in any tree.
See Bawa, Condie and Ganesan, "LSH forest" (2005).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from flowguard.llm import candidates
from flowguard.llm.chunks import (
    Chunks,
    Columns,
    rows_to_columns,
    map_chunks,
    map_partitions,
    rows_of,
    iter_sorted_groups,
)
from flowguard.llm.components import EDGE_SCHEMA, connected_components
from flowguard.llm.corpus import (
    MaterializeFn,
    deduplicate_by_id,
    scratch,
    store,
    select_doc_texts,
)
from flowguard.llm.sequences import (
    generate_hash_seeds,
    find_group_starts,
    hash_windows,
    hash_words,
)
from flowguard.operators.lookup import salted_join

MAX_DEPTH = 8
# Probability of missing a pair whose similarity is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-5
SHINGLES_PER_STRIPE = 100_000

_MAX_TREES = 64
_NUM_NEIGHBOURS = 2
_KEY_BYTES = 2 * (1 + MAX_DEPTH)
_HASH_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class _Forest:
    width: int
    similarity: Fraction
    min_depth: int
    trees: int

    @classmethod
    def planned(cls, width: int, similarity: float) -> "_Forest":
        """Pick the largest depth, up to 5, that meets the false negative rate in ``_MAX_TREES``."""
        for min_depth in range(5, 0, -1):
            miss_rate_per_tree = max(1 - similarity**min_depth, FALSE_NEGATIVE_RATE)
            n_trees = math.ceil(
                math.log(FALSE_NEGATIVE_RATE) / math.log(miss_rate_per_tree)
            )
            if n_trees <= _MAX_TREES:
                break
        return cls(width, Fraction(str(similarity)), min_depth, n_trees)

    def shingles(self, text: bytes) -> np.ndarray:
        hashes = hash_words(text.lower().split())
        shingles = np.sort(hash_windows(hashes, max(1, min(self.width, len(hashes)))))
        return shingles[find_group_starts(shingles)]

    def reaches(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_size * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )

    def sketch(self, chunk: pa.RecordBatch) -> Columns:
        """Compute each shingle set's size, digest and sort keys (tree index, then MinHashes)."""
        multipliers = (
            generate_hash_seeds("minhash", self.trees * MAX_DEPTH).astype(np.uint32)[
                :, None
            ]
            | 1
        )
        keys = np.empty((self.trees, 1 + MAX_DEPTH), np.uint16)
        keys[:, 0] = np.arange(self.trees)
        results = []
        for doc_id, text in rows_of(chunk):
            shingles = self.shingles(text)
            if not len(shingles):
                results.append((doc_id, 0, None, None))
                continue
            values = (shingles >> 32).astype(np.uint32) | 1
            minhashes = np.minimum.reduce(
                [
                    (multipliers * values[start : start + _HASH_BATCH_SIZE]).min(axis=1)
                    for start in range(0, len(values), _HASH_BATCH_SIZE)
                ]
            )
            keys[:, 1:] = minhashes.reshape(self.trees, MAX_DEPTH) >> 1
            results.append(
                (doc_id, len(shingles), xxh3_128_digest(shingles), keys.tobytes())
            )
        return rows_to_columns(results)

    def walk(self, chunk: pa.RecordBatch) -> Columns:
        """Return the sorted keys in non-singleton regions, each with its preceding neighbour.

        The first and last keys are always emitted, as their regions may continue in other chunks.
        """
        keys = np.frombuffer(b"".join(chunk["key"].to_pylist()), np.uint16)
        keys = keys.reshape(chunk.num_rows, -1)
        common_prefix_lengths = np.logical_and.accumulate(
            keys[1:] == keys[:-1], axis=1
        ).sum(axis=1)
        depths = np.concatenate([[0], common_prefix_lengths - 1])
        in_prev_region = depths >= self.min_depth
        output_mask = in_prev_region | np.append(in_prev_region[1:], True)
        output_mask[0] = True
        sizes = chunk["n_shingles"].to_numpy()
        prev_sizes = np.roll(sizes, 1)
        passes_size_filter = self.reaches(
            np.minimum(sizes, prev_sizes), np.maximum(sizes, prev_sizes)
        )
        is_candidate = in_prev_region & passes_size_filter
        neighbours = pa.array(
            np.roll(chunk["doc_id"].to_numpy(), 1), mask=~is_candidate
        )
        return (
            *chunk.filter(output_mask).columns,
            neighbours.filter(output_mask),
            depths[output_mask],
        )

    def list_shingles(self, chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], [
            self.shingles(t).tobytes() for t in chunk["text"].to_pylist()
        ]

    def _links_in_tile(self, tile: list[tuple]) -> Iterator[tuple[int, int]]:
        """Yield enough edges to merge all components in which a probe is similar to a target.

        Probes are sorted first and compared only with later rows, so no pair is compared twice.
        """
        sorted_rows = sorted(tile, key=lambda row: not row[2])
        _, components, is_probe, is_target, sets = rows_to_columns(sorted_rows)
        if not any(is_target):
            return
        components = np.array(components)
        offsets = np.cumsum([0, *(len(shingles) // 8 for shingles in sets)])
        sizes = np.diff(offsets)
        unique_shingles, shingle_ids = np.unique(
            np.frombuffer(b"".join(sets), np.uint64), return_inverse=True
        )
        in_probe = np.zeros(len(unique_shingles), bool)
        for probe in np.flatnonzero(is_probe):
            probe_component = components[probe]
            first_target = max(probe + 1, is_target.index(True))
            if not (
                in_other_component := components[first_target:] != probe_component
            ).any():
                continue
            probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingle_ids] = True
            is_shared = in_probe[shingle_ids[offsets[first_target] :]]
            starts = offsets[first_target:-1] - offsets[first_target]
            in_probe[probe_shingle_ids] = False
            n_shared = np.add.reduceat(is_shared, starts, dtype=np.int64)
            is_match = in_other_component & self.reaches(
                n_shared, sizes[first_target:] + sizes[probe] - n_shared
            )
            for target_component in set(components[first_target:][is_match].tolist()):
                components[components == target_component] = probe_component
                yield int(probe_component), target_component

    def confirm(self, chunks: Chunks) -> Iterator[Columns]:
        edges = []
        for tile in iter_sorted_groups(chunks):
            edges += self._links_in_tile(tile)
            if len(edges) >= 100_000:
                yield rows_to_columns(edges)
                edges = []
        yield rows_to_columns(edges)


def _sort_forest_regions(distinct_docs: DataFrame, forest: _Forest) -> DataFrame:
    """Sort all trees at once, range-partitioned so that dense regions span multiple tasks."""
    offsets = explode(sequence(lit(1), length("keys"), lit(_KEY_BYTES))).alias("offset")
    key = col("keys").substr(col("offset"), lit(_KEY_BYTES)).alias("key")
    leaves = distinct_docs.select("*", offsets).select(key, "doc_id", "n_shingles")
    with_neighbours = map_chunks(
        leaves.repartitionByRange("key", "doc_id").sortWithinPartitions(
            "key", "doc_id"
        ),
        forest.walk,
        "key binary, doc_id bigint, n_shingles bigint, neighbour bigint, depth int",
    )
    region = xxhash64(substring("key", 1, 2 * (1 + forest.min_depth)))
    return with_neighbours.withColumn("region", region).drop("key")


def _build_neighbour_tiles(regions: DataFrame) -> DataFrame:
    """Pair each document with the lower-ID neighbours sharing its longest prefixes in any tree."""
    pairs = regions.filter("neighbour IS NOT NULL").selectExpr(
        "greatest(doc_id, neighbour) AS later",
        "least(doc_id, neighbour) AS earlier",
        "depth",
    )
    depth_window = Window.partitionBy("later").orderBy(desc("depth"), "earlier")
    top_pairs = (
        pairs.groupBy("later", "earlier")
        .agg(F.max("depth").alias("depth"))
        .withColumn("place", row_number().over(depth_window))
        .filter(col("place") <= _NUM_NEIGHBOURS)
    )
    return top_pairs.selectExpr(
        "xxhash64(later, earlier) AS tile",
        "stack(2, later, true, earlier, false) AS (doc_id, is_probe)",
    ).withColumns({"component_id": col("doc_id"), "is_target": ~col("is_probe")})


def _confirmed_links(tiles: DataFrame, sets: DataFrame, forest: _Forest) -> DataFrame:
    columns = "tile", "component_id", "is_probe", "is_target", "shingles"
    partitioned = tiles.join(sets, "doc_id").select(*columns).repartition("tile")
    return map_partitions(
        partitioned.sortWithinPartitions("tile"), forest.confirm, EDGE_SCHEMA
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _cluster_distinct_docs(
    corpus: DataFrame,
    distinct_docs: DataFrame,
    forest: _Forest,
    stripe_shingles: int,
    materialize: MaterializeFn,
) -> DataFrame:
    regions = materialize(_sort_forest_regions(distinct_docs, forest))
    candidate_docs = corpus.join(
        regions.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sets = materialize(
        map_chunks(
            candidate_docs, forest.list_shingles, "doc_id bigint, shingles binary"
        )
    )
    neighbour_edges = _confirmed_links(_build_neighbour_tiles(regions), sets, forest)
    components = connected_components(neighbour_edges, materialize)

    members = _with_component_id(regions, components).withColumnRenamed(
        "region", "bucket"
    )
    tiles = candidates.build_candidate_tiles(
        members, sets, forest.similarity, stripe_shingles, materialize
    )
    return connected_components(
        components.union(_confirmed_links(tiles, sets, forest)), materialize
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    stripe_shingles: int = SHINGLES_PER_STRIPE,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is a 64-bit hash of
    ``width`` consecutive words. A shorter text forms a single shingle, and a text with no words
    matches nothing. ``stripe_shingles`` controls the tile size and does not affect the result.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the connected
    component) and ``kept`` (whether that ID is the document's own). Null, empty and duplicate rows
    follow the package conventions.
    """
    if width < 1 or not 0.1 <= similarity <= 1:
        raise ValueError("width must be positive, and similarity between 0.1 and 1")
    corpus = select_doc_texts(docs)
    forest = _Forest.planned(width, similarity)
    with scratch(docs.sparkSession, "lsh-forest") as materialize:
        schema = "doc_id bigint, n_shingles bigint, digest binary, keys binary"
        sketches = materialize(map_chunks(corpus, forest.sketch, schema))
        representative = F.min(struct("doc_id", "n_shingles", "keys")).alias("first")
        digest_groups = (
            sketches.filter("n_shingles > 0").groupBy("digest").agg(representative)
        )
        distinct_docs = materialize(digest_groups.select("digest", "first.*"))
        components = _cluster_distinct_docs(
            corpus, distinct_docs, forest, stripe_shingles, materialize
        )

        components_by_digest = _with_component_id(distinct_docs, components).select(
            "digest", "component_id"
        )
        component_id = coalesce("component_id", "doc_id")
        groups = salted_join(
            sketches, components_by_digest, "digest", by="doc_id", how="left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
        return store(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, width, similarity).filter("NOT kept")
    # Duplicates grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
