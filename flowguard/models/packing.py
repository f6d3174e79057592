"""Partition and sort examples into compressed array blocks for fits that share data passes.

Building, shuffling and caching an MLlib vector per example costs more than those fits do. Blocks
keep the same values, partitioning and row order, but let Spark move thousands of rows at once.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    transform,
)

from flowguard.operators.encoding import FeatureEncoder

BLOCK_ROWS = 50_000

_MAX_BUFFERED_BATCHES = 8
_SHUFFLE_CHUNK_SCHEMA = "part int, stretch int, size int, content binary"
_BLOCK_SCHEMA = (
    "part int, draws binary, categoricals int, numbers int, content binary, hash bigint"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """Consecutive examples of a partition. ``categories`` and ``numbers`` have shape (field, row).

    Each category is encoded as its index in the field's vocabulary.
    """

    part: int
    draws: np.ndarray
    labels: np.ndarray
    categories: np.ndarray
    numbers: np.ndarray


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _compress_matrix(matrix: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(matrix).data.cast("B"), "lz4", asbytes=True)


def _decompress_matrix(content: bytes, height: int, width: int) -> np.ndarray:
    buffer = pa.decompress(content, 8 * height * width, "lz4")
    return np.frombuffer(buffer, np.int64).reshape(height, width)


def _batch_to_matrix(
    batch: pa.RecordBatch, vocabulary: Sequence[pa.Array]
) -> np.ndarray:
    """Encode each row as int64 values: shuffle key, label, category indices and raw float bits."""
    _, shuffle_keys, labels, *fields = batch.columns
    matrix = np.empty((batch.num_columns - 1, len(batch)), np.int64)
    matrix[0], matrix[1] = shuffle_keys.to_numpy(), labels.to_numpy()
    for encoded, field, categories in itertools.zip_longest(
        matrix[2:], fields, vocabulary
    ):
        if categories is None:
            # Adding zero normalizes -0.0 to 0.0, matching what an MLlib vector holds.
            np.add(
                field.to_numpy(zero_copy_only=False), 0.0, out=encoded.view(np.float64)
            )
        else:
            encoded[:] = pc.index_in(field, categories).fill_null(0).to_numpy()
    return np.ascontiguousarray(matrix.T)


def _partition_rows(
    batches: Batches, vocabulary: Mapping[str, Sequence[str]], stretches: int
) -> Batches:
    """Group rows into compressed chunks by target partition and shuffle key range.

    ``stretches`` is the number of equal-width key ranges per partition.
    """
    vocab_arrays = [
        pa.array(categories, pa.string()) for categories in vocabulary.values()
    ]
    for buffered in itertools.batched(filter(len, batches), _MAX_BUFFERED_BATCHES):
        matrix = np.concatenate(
            [_batch_to_matrix(batch, vocab_arrays) for batch in buffered]
        )
        partition_ids = np.concatenate(
            [batch["part"].to_numpy() for batch in buffered]
        ).astype(np.int64)
        bucket_ids = partition_ids * stretches + (
            ((matrix[:, 0] >> 32) + (1 << 31)) * stretches >> 32
        )
        order = np.argsort(bucket_ids, kind="stable")
        buckets, starts, sizes = np.unique(
            bucket_ids[order], return_index=True, return_counts=True
        )
        contents = [
            _compress_matrix(matrix.take(indices, axis=0))
            for indices in np.split(order, starts[1:])
        ]
        metadata = (
            column.astype(np.int32)
            for column in (*np.divmod(buckets, stretches), sizes)
        )
        yield pa.record_batch(
            [*metadata, pa.array(contents)], ["part", "stretch", "size", "content"]
        )


def _hash_examples(matrix: np.ndarray) -> int:
    """Hash a (field, row) matrix. Summed hashes do not depend on row order or block boundaries."""
    hashes = np.zeros(matrix.shape[1], np.uint64)
    for field in matrix.view(np.uint64):
        hashes ^= field
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return int(hashes.sum().view(np.int64))


def _build_blocks(batches: Batches, categoricals: int, numbers: int) -> Batches:
    width = 2 + categoricals + numbers
    for (partition_id, _), chunks in itertools.groupby(
        iter_rows(batches), lambda chunk: chunk[:2]
    ):
        rows = np.concatenate(
            [_decompress_matrix(content, size, width) for *_, size, content in chunks]
        )
        order = np.argsort(rows[:, 0], kind="stable")
        for indices in np.array_split(order, math.ceil(len(order) / BLOCK_ROWS)):
            matrix = np.ascontiguousarray(rows.take(indices, axis=0).T)
            block = {
                "part": np.int32(partition_id),
                "draws": matrix[0].tobytes(),
                "categoricals": np.int32(categoricals),
                "numbers": np.int32(numbers),
                "content": _compress_matrix(matrix[1:]),
                "hash": _hash_examples(matrix),
            }
            yield pa.record_batch({name: [value] for name, value in block.items()})


def pack(
    records: DataFrame,
    shuffle_key: Column,
    label: Column,
    encoder: FeatureEncoder,
    size: int,
    partitions: int,
) -> DataFrame:
    """Pack ``size`` records into blocks, hash-partitioned and sorted by ``shuffle_key``.

    Each record lands in the same partition as it would with ``repartition`` on that key.
    """
    vocabulary = encoder.getOrDefault(encoder.vocabulary)
    numeric_cols = encoder.getOrDefault(encoder.numbers)
    # The lambda stops codegen from turning this wide projection into a method too large to compile.
    partition_id = transform(
        array(shuffle_key), lambda key: pmod(F.hash(key), lit(partitions))
    )[0]
    projected_df = records.select(
        partition_id.alias("part"),
        shuffle_key.alias("draw"),
        label,
        *(
            make_valid_utf8(name).alias(f"text_{n}")
            for n, name in enumerate(vocabulary)
        ),
        *(
            expr(f"double(`{name}`) AS number_{n}")
            for n, name in enumerate(numeric_cols)
        ),
    )
    num_ranges = math.ceil(size / partitions / BLOCK_ROWS)
    partition_rows = functools.partial(
        _partition_rows, vocabulary=vocabulary, stretches=num_ranges
    )
    build_blocks = functools.partial(
        _build_blocks, categoricals=len(vocabulary), numbers=len(numeric_cols)
    )
    return (
        projected_df.mapInArrow(partition_rows, _SHUFFLE_CHUNK_SCHEMA)
        .repartitionById(partitions, "part")
        .sortWithinPartitions("stretch")
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
    )


def unpack_blocks(batches: Batches) -> Iterator[Block]:
    for (
        partition_id,
        shuffle_keys,
        num_categorical,
        num_numeric,
        content,
        _,
    ) in iter_rows(batches):
        shuffle_keys = np.frombuffer(shuffle_keys, np.int64)
        matrix = _decompress_matrix(
            content, 1 + num_categorical + num_numeric, len(shuffle_keys)
        )
        categories, float_bits = np.split(matrix[1:], [num_categorical])
        yield Block(
            partition_id,
            shuffle_keys,
            matrix[0],
            categories,
            float_bits.view(np.float64),
        )


def _count_folds(batches: Batches, folds: int) -> Batches:
    for partition_id, shuffle_keys in iter_rows(batches):
        sizes = np.bincount(
            np.frombuffer(shuffle_keys, np.int64) % folds, minlength=folds
        )
        yield pa.record_batch(
            {"cell": partition_id * folds + np.arange(folds), "size": sizes}
        )


def fold_sizes(blocks_df: DataFrame, partitions: int, folds: int) -> np.ndarray:
    """Count the examples by partition and fold."""
    count_folds = functools.partial(_count_folds, folds=folds)
    counts_df = blocks_df.select("part", "draws").mapInArrow(
        count_folds, "cell bigint, size bigint"
    )
    sizes = np.zeros(partitions * folds, np.int64)
    for cell, size in counts_df.groupBy("cell").sum("size").collect():
        sizes[cell] = size
    return sizes.reshape(partitions, folds)


def content_hash(blocks_df: DataFrame) -> int:
    return int(blocks_df.select(F.sum(col("hash").cast("decimal(38)"))).first()[0]) % (
        1 << 64
    )
