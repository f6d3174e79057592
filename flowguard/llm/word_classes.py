"""Exchange clustering for a vocabulary of any size, with neighbour counts stored in a Spark table.

Words have integer IDs and are sharded by ID modulo the shard count. Each sweep recomputes all
neighbour counts and evaluates every class for every word. The leading (lowest-ID) words are
reassigned sequentially, because each of them shifts the class totals. The remaining words are then
reassigned in parallel, per shard, against those totals, so the result does not depend on the
sharding. The driver holds one byte per word for its class assignment. See Uszkoreit and Brants,
"Distributed word clustering" (2008).
"""

import functools
import itertools
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from flowguard.llm import exchange
from flowguard.llm.chunks import (
    Chunks,
    Columns,
    batches,
    broadcast,
    rows_to_columns,
    map_chunks,
    map_partitions,
    rows_of,
)
from flowguard.llm.corpus import scratch

SHARD_WORDS = 1 << 14

_COUNT_BATCH_BYTES = 6 << 20
_CELLS_SCHEMA = "shard int, size int, cells binary"


def _compress_counts(cell_indices: np.ndarray, counts: np.ndarray) -> tuple[int, bytes]:
    """Delta-encode ascending cell indices and compress them together with their counts.

    Bytes are grouped into planes, because small deltas and counts leave entire planes zero.
    """
    values = np.concatenate([np.diff(cell_indices, prepend=0), counts])
    values = values.astype(np.min_scalar_type(values.max()))
    byte_planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(cell_indices), bytes([values.itemsize]) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_counts(size: int, content: bytes) -> tuple[np.ndarray, np.ndarray]:
    itemsize = content[0]
    byte_planes = np.frombuffer(
        pa.decompress(content[1:], 2 * size * itemsize, "zstd"), np.uint8
    )
    values = np.zeros(2 * size, np.int64)
    for byte_idx, plane in enumerate(byte_planes.reshape(itemsize, -1)):
        values |= plane.astype(np.int64) << 8 * byte_idx
    return np.cumsum(values[:size]), values[size:]


@dataclass(frozen=True)
class _Sweep:
    """The distributed steps of one sweep. Word ``w`` is row ``w // shards`` of its shard."""

    classes: Broadcast
    n_classes: int
    leading: int
    shards: int
    shard_words: int

    def _neighbours(self, blocks: Iterator[tuple]) -> np.ndarray:
        neighbour_counts = np.zeros(self.shard_words * 2 * self.n_classes, np.int64)
        for _, size, content in blocks:
            cell_indices, counts = _decompress_counts(size, content)
            neighbour_counts[cell_indices] += counts
        return neighbour_counts.reshape(self.shard_words, -1)

    def count(self, chunks: Chunks) -> Iterator[Columns]:
        """Count the classes of each word's right and left neighbours, grouped by shard.

        Every text ends with an end token, which also serves as the left context of the next text.
        """
        texts = (text for chunk in chunks for text in chunk["units"].to_pylist())
        width = 2 * self.n_classes
        cells_per_shard = self.shard_words * width
        key_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(self.shards * cells_per_shard)
        )
        shard_offsets = (np.arange(self.shards + 1) * cells_per_shard).astype(key_dtype)
        for batch in batches(texts, len, _COUNT_BATCH_BYTES):
            word_ids = np.frombuffer(b"".join(batch), np.uint32)
            row_indices = word_ids // self.shards
            classes = self.classes.value[word_ids]
            row_offsets = (word_ids - row_indices * self.shards).astype(
                key_dtype
            ) * cells_per_shard + row_indices * width
            keys = [
                row_offsets + np.roll(classes, -1),
                row_offsets + np.roll(classes, 1) + self.n_classes,
            ]
            cell_indices, counts = np.unique(np.concatenate(keys), return_counts=True)
            bounds = itertools.pairwise(np.searchsorted(cell_indices, shard_offsets))
            yield rows_to_columns(
                (
                    shard,
                    *_compress_counts(
                        (cell_indices[start:end] - shard_offsets[shard]).astype(
                            np.int64
                        ),
                        counts[start:end],
                    ),
                )
                for shard, (start, end) in enumerate(bounds)
                if start < end
            )

    def _own_classes(self, shard: int) -> tuple[np.ndarray, int]:
        """Return the classes of a shard's words and the number of leading words in the shard."""
        n_leading = len(range(shard, self.leading, self.shards))
        return self.classes.value[shard :: self.shards], n_leading

    def add(self, chunks: Chunks) -> Iterator[Columns]:
        """Merge each shard's partial counts and attach a summary.

        The summary holds the leading words' rows, then the per-class totals of the remaining words.
        """
        rows = itertools.chain.from_iterable(map(rows_of, chunks))
        for shard, blocks in itertools.groupby(rows, operator.itemgetter(0)):
            classes, n_leading = self._own_classes(shard)
            neighbour_counts = self._neighbours(blocks)[: len(classes)]
            tail_totals = exchange.sum_by_class(
                neighbour_counts[n_leading:], classes[n_leading:]
            )
            summary = np.concatenate(
                [neighbour_counts[:n_leading], tail_totals]
            ).tobytes()
            cell_indices = np.flatnonzero(neighbour_counts)
            yield rows_to_columns(
                [
                    (
                        shard,
                        *_compress_counts(
                            cell_indices, neighbour_counts.ravel()[cell_indices]
                        ),
                        summary,
                    )
                ]
            )

    def summarise(self, counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Collect the leading words' neighbour counts and the remaining words' per-class totals."""
        width = 2 * self.n_classes
        leading_counts, tail_totals = (
            np.zeros((n, width), np.int64) for n in (self.leading, self.n_classes)
        )
        for shard, content in counts_df.select("shard", "summary").collect():
            summary = np.frombuffer(content, np.int64).reshape(-1, width)
            leading_counts[shard :: self.shards] = summary[: -self.n_classes]
            tail_totals += summary[-self.n_classes :]
        return leading_counts, tail_totals

    def move(self, chunk: pa.RecordBatch, totals: np.ndarray) -> Columns:
        assignments = []
        for row in rows_of(chunk):
            classes, n_leading = self._own_classes(row[0])
            neighbour_counts = self._neighbours([row])[n_leading : len(classes)]
            best_classes = exchange.find_best_classes(
                neighbour_counts, classes[n_leading:], totals
            )
            assignments.append(
                (
                    row[0] + n_leading * self.shards,
                    best_classes.astype(classes.dtype).tobytes(),
                )
            )
        return rows_to_columns(assignments)


def cluster_words(
    texts_df: DataFrame, vocab_size: int, n_leading: int, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-likelihood class assignment found and its class bigram counts.

    The ``units`` column of ``texts_df`` holds each text's word IDs, four bytes each. The first
    ``n_leading`` IDs in the vocabulary are the leading words.
    """
    spark = texts_df.sparkSession
    shards = math.ceil(vocab_size / SHARD_WORDS)
    classes = np.full(vocab_size, exchange.END_ID, np.min_scalar_type(n_classes - 1))
    classes[1:] = np.resize(
        np.arange(1, n_classes, dtype=classes.dtype), vocab_size - 1
    )
    # Set the partition count explicitly: the counts are small but expensive to process.
    n_partitions = min(
        shards, max(2 * spark.sparkContext.defaultParallelism, shards // 16)
    )
    trials = []
    for sweep_idx in range(sweeps + 1):
        classes_bc = broadcast(spark, classes)
        new_classes = classes.copy()
        sweep = _Sweep(
            classes_bc, n_classes, n_leading, shards, math.ceil(vocab_size / shards)
        )
        with scratch(spark, "neighbours") as materialize:
            partial_df = map_partitions(texts_df, sweep.count, _CELLS_SCHEMA)
            partial_df = partial_df.repartition(
                n_partitions, "shard"
            ).sortWithinPartitions("shard")
            counts_df = materialize(
                map_partitions(
                    partial_df, sweep.add, f"{_CELLS_SCHEMA}, summary binary"
                )
            )
            leading_counts, tail_totals = sweep.summarise(counts_df)
            totals = (
                exchange.sum_by_class(leading_counts, classes[:n_leading]) + tail_totals
            )
            trials.append((classes, totals[:, :n_classes].astype(np.float64)))
            if sweep_idx < sweeps:
                new_classes[:n_leading] = exchange.run_exchange_sweep(
                    leading_counts, classes[:n_leading], tail_totals
                )
                totals = (
                    exchange.sum_by_class(leading_counts, new_classes[:n_leading])
                    + tail_totals
                )
                reassign = functools.partial(sweep.move, totals=totals)
                assignments_df = map_chunks(
                    counts_df.drop("summary"), reassign, "start bigint, best binary"
                )
                for start, best_classes in assignments_df.collect():
                    new_classes[start::shards] = np.frombuffer(
                        best_classes, classes.dtype
                    )
        classes_bc.destroy()
        if (new_classes == classes).all():
            break
        classes = new_classes
    return max(trials, key=lambda trial: exchange.log_likelihood(trial[1]))
