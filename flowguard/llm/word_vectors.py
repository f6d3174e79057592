"""Build random-indexing vectors for every word in a corpus and sum-pool them per text.

A word's index vector has a single 1 and a single -1, at positions derived from its hash. Its
context vector is the sum of its neighbours' index vectors over the whole corpus, scaled to a fixed
norm and quantized to int8. Vector sums are therefore integers and do not depend on partitioning.
See Sahlgren, "An introduction to random indexing" (2005).

The vectors are stored in a table, range-sharded by 64-bit word hash. Vectors of the most frequent
words are also broadcast. Lookups for all other words are deduplicated per chunk of texts and sent
as one request per shard, so no word becomes a hot key. Rare words have sparse vectors, so vectors
are stored and shuffled in compressed blocks.
"""

import functools
import itertools
import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from flowguard.llm.chunks import (
    Chunks,
    Columns,
    batches,
    broadcast,
    rows_to_columns,
    map_partitions,
    rows_of,
)
from flowguard.llm.corpus import MaterializeFn, store
from flowguard.llm.sequences import find_group_starts, hash_words

DIMENSIONS = 64
# L2 norm of a context vector.
VECTOR_NORM = 127
MAX_BROADCAST_WORDS = 100_000
# Bytes of input text per shard, which bounds the number of words in a shard.
SHARD_TEXT_BYTES = 8 << 20

_TOKEN_BATCH_SIZE = 1_500_000
_WORD_BATCH_SIZE = 100_000
_VECTOR_BLOCK_SCHEMA = "shard int, words binary, vectors binary"
_PARTIAL_SUMS_SCHEMA = (
    "chunk bigint, words binary, keys array<binary>, "
    "owners binary, counts binary, sums binary, described binary"
)
_LOOKUP_REQUEST_SCHEMA = "shard int, words binary, chunk bigint"
_LOOKUP_RESPONSE_SCHEMA = "chunk bigint, shard int, vectors binary"

# Maps a text and its sorted word hashes to the features that do not require vectors.
TextStatsFn = Callable[[bytes, np.ndarray], np.ndarray]
# Maps the keys, vector sums and other features of a batch of texts to output columns.
FinalizeFn = Callable[[list[bytes], np.ndarray, np.ndarray], Columns]


@dataclass(frozen=True)
class WordVectors:
    """Word vectors. ``table`` holds each shard's sorted ``words``, ``vectors`` and ``counts``."""

    table: DataFrame
    shards: int
    frequent_words: np.ndarray
    frequent_vectors: np.ndarray


def get_index_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the 1 and the -1 in each index vector."""
    low_bits = (hashes & 0xFFFFFF).astype(np.int32)
    positive_idx = low_bits % DIMENSIONS
    return (
        positive_idx,
        (positive_idx + 1 + low_bits // DIMENSIONS % (DIMENSIONS - 1)) % DIMENSIONS,
    )


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers as int8, appending the few values that overflow as int64."""
    numbers = numbers.ravel()
    int8_values = numbers.astype(np.int8)
    is_overflow = (int8_values != numbers) | (int8_values == -128)
    int8_values[is_overflow] = -128
    payload = int8_values.tobytes() + numbers[is_overflow].astype(np.int64).tobytes()
    header = np.array([len(int8_values), len(payload)], np.uint32)
    return header.tobytes() + pa.compress(payload, "zstd", asbytes=True)


def _decompress_ints(compressed: bytes, width: int = DIMENSIONS) -> np.ndarray:
    count, payload_size = np.frombuffer(compressed, np.uint32, 2).tolist()
    payload = pa.decompress(compressed[8:], payload_size, "zstd", asbytes=True)
    numbers = np.frombuffer(payload, np.int8, count)
    if count < payload_size:
        numbers = numbers.astype(np.int64)
        numbers[numbers == -128] = np.frombuffer(payload[count:], np.int64)
    return numbers.reshape(-1, width)


def _iter_shard_slices(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the ID of each non-empty shard and its slice of the sorted hashes."""
    shard_ids = (hashes >> 32) * shards >> 32
    for start, end in itertools.pairwise(
        [*find_group_starts(shard_ids).tolist(), len(hashes)]
    ):
        yield int(shard_ids[start]), slice(start, end)


def _group_by_first_column(chunks: Chunks) -> Iterator[tuple[int, Iterator[tuple]]]:
    rows = itertools.chain.from_iterable(map(rows_of, chunks))
    return itertools.groupby(rows, operator.itemgetter(0))


def _lookup_sorted(
    vocab: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted vocabulary, and their indices in it."""
    indices = np.searchsorted(vocab, queries)
    is_found = indices < len(vocab)
    is_found[is_found] = vocab[indices[is_found]] == queries[is_found]
    return is_found, indices[is_found]


def _sum_neighbour_vectors(chunks: Chunks, shards: int) -> Iterator[Columns]:
    """Yield partial sums of each word's neighbour index vectors, with the word count appended."""
    texts = (
        hash_words(text.split())
        for chunk in chunks
        for text in chunk["text"].to_pylist()
    )
    for batch in batches(filter(len, texts), len, _TOKEN_BATCH_SIZE):
        tokens = np.concatenate(batch)
        words, word_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        sums = np.zeros((len(words), DIMENSIONS + 1), np.int32)
        sums[:, -1] = counts
        left_idx = np.delete(
            np.arange(len(tokens)), np.cumsum(list(map(len, batch))) - 1
        )
        for target_idx, neighbour_idx in (
            (left_idx, left_idx + 1),
            (left_idx + 1, left_idx),
        ):
            for positions, sign in zip(
                get_index_positions(tokens[neighbour_idx]), np.int32([1, -1])
            ):
                np.add.at(
                    sums.ravel(),
                    word_ids[target_idx] * (DIMENSIONS + 1) + positions,
                    sign,
                )
        yield rows_to_columns(
            (shard, words[shard_slice].tobytes(), _compress_ints(sums[shard_slice]))
            for shard, shard_slice in _iter_shard_slices(words, shards)
        )


def _merge_shards(chunks: Chunks) -> Iterator[Columns]:
    for shard, blocks in _group_by_first_column(chunks):
        words = np.zeros(0, np.uint64)
        sums = np.zeros((0, DIMENSIONS + 1), np.int64)
        for batch in batches(
            blocks, lambda block: len(block[1]) // 8, _WORD_BATCH_SIZE
        ):
            word_arrays = [np.frombuffer(block[1], np.uint64) for block in batch]
            merged_words = np.sort(np.concatenate([words, *word_arrays]))
            merged_words = merged_words[find_group_starts(merged_words)]
            merged_sums = np.zeros((len(merged_words), DIMENSIONS + 1), np.int64)
            merged_sums[np.searchsorted(merged_words, words)] = sums
            for block_words, (*_, compressed) in zip(word_arrays, batch):
                merged_sums[
                    np.searchsorted(merged_words, block_words)
                ] += _decompress_ints(compressed, DIMENSIONS + 1)
            words, sums = merged_words, merged_sums
        vectors = sums[:, :-1].astype(np.float64)
        vectors *= (
            VECTOR_NORM
            / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1)[:, None]
        )
        quantized = _compress_ints(np.rint(vectors).astype(np.int8))
        yield [shard], [words.tobytes()], [quantized], [_compress_ints(sums[:, -1])]


def _select_most_frequent(chunks: Chunks, limit: int, shards: int) -> Iterator[Columns]:
    """Select each shard's most frequent words, up to an equal share of ``limit``.

    A per-shard quota is sufficient because hashing distributes frequent words evenly.
    """
    for shard, words, vectors, counts in itertools.chain.from_iterable(
        map(rows_of, chunks)
    ):
        quota = len(range(shard, limit, shards))
        top_idx = np.sort(np.argsort(_decompress_ints(counts, 1).ravel())[::-1][:quota])
        selected = (
            np.frombuffer(words, np.uint64)[top_idx],
            _decompress_ints(vectors)[top_idx],
        )
        yield [shard], *([array.tobytes()] for array in selected)


def fit_word_vectors(
    texts_df: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> WordVectors:
    """Fit a vector for each word in the binary ``text`` column, tokenized on ASCII whitespace.

    ``broadcast_words`` limits how many vectors are broadcast and does not affect the pooled sums.
    """
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total_bytes / SHARD_TEXT_BYTES))
    partial_df = map_partitions(
        texts_df,
        functools.partial(_sum_neighbour_vectors, shards=shards),
        _VECTOR_BLOCK_SCHEMA,
    )
    sharded_df = partial_df.repartitionById(shards, "shard").sortWithinPartitions(
        "shard"
    )
    merged_df = map_partitions(
        sharded_df, _merge_shards, f"{_VECTOR_BLOCK_SCHEMA}, counts binary"
    )
    vectors_df = store(merged_df, "word-vectors")

    select_frequent = functools.partial(
        _select_most_frequent, limit=broadcast_words, shards=shards
    )
    frequent_df = map_partitions(
        vectors_df.filter(col("shard") < broadcast_words),
        select_frequent,
        _VECTOR_BLOCK_SCHEMA,
    )
    rows = sorted(frequent_df.collect())
    words = np.frombuffer(b"".join(row.words for row in rows), np.uint64)
    vectors = np.frombuffer(b"".join(row.vectors for row in rows), np.int8)
    return WordVectors(vectors_df, shards, words, vectors.reshape(-1, DIMENSIONS))


def _compute_partial_sums(
    chunks: Chunks, frequent: Broadcast, describe: TextStatsFn
) -> Iterator[Columns]:
    """For each chunk, sum the frequent words' vectors and build an inverted index of rare words."""
    vocab, vectors = frequent.value
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        sums, text_stats, rare_hashes = (
            np.zeros((chunk.num_rows, DIMENSIONS), np.int64),
            [],
            [],
        )
        for text_sum, text in zip(sums, chunk["text"].to_pylist()):
            hashes = np.sort(hash_words(text.split()))
            is_frequent, indices = _lookup_sorted(vocab, hashes)
            text_sum += vectors[indices].sum(axis=0)
            text_stats.append(describe(text, hashes))
            rare_hashes.append(hashes[~is_frequent])
        tokens = np.concatenate(rare_hashes)
        order = np.argsort(tokens)
        starts = find_group_starts(tokens[order])
        text_ids = np.repeat(
            np.arange(chunk.num_rows, dtype=np.int32), list(map(len, rare_hashes))
        )[order]
        yield (
            [chunk_id],
            [tokens[order[starts]].tobytes()],
            [chunk["key"].to_pylist()],
            [pa.compress(text_ids.tobytes(), "zstd", asbytes=True)],
            *(
                [_compress_ints(array)]
                for array in (np.diff(starts, append=len(tokens)), sums)
            ),
            [_compress_ints(np.array(text_stats))],
        )


def _build_lookup_requests(chunks: Chunks, shards: int) -> Iterator[Columns]:
    for chunk_id, word_bytes in itertools.chain.from_iterable(map(rows_of, chunks)):
        words = np.frombuffer(word_bytes, np.uint64)
        shard_slices = _iter_shard_slices(words, shards)
        yield rows_to_columns(
            (shard, words[shard_slice].tobytes(), chunk_id)
            for shard, shard_slice in shard_slices
        )


def _resolve_lookup_requests(chunks: Chunks) -> Iterator[Columns]:
    """Look up the requested vectors, returning a zero vector for out-of-vocabulary words.

    Each shard's vector row must precede its lookup requests.
    """
    for shard, rows in _group_by_first_column(chunks):
        vocab = np.zeros(0, np.uint64)
        vectors = np.zeros((0, DIMENSIONS), np.int8)
        for batch in batches(rows, lambda row: len(row[1]) // 8, _WORD_BATCH_SIZE):
            responses = []
            for _, word_bytes, compressed_vectors, chunk_id in batch:
                words = np.frombuffer(word_bytes, np.uint64)
                if chunk_id is None:
                    vocab = words
                    vectors = _decompress_ints(compressed_vectors)
                    continue
                response_vectors = np.zeros((len(words), DIMENSIONS), np.int8)
                is_found, indices = _lookup_sorted(vocab, words)
                response_vectors[is_found] = vectors[indices]
                responses.append((chunk_id, shard, _compress_ints(response_vectors)))
            yield rows_to_columns(responses)


def _finalize_sums(chunks: Chunks, finish: FinalizeFn) -> Iterator[Columns]:
    """Add the rare words' vectors to each chunk's partial sums and apply ``finish``.

    Each chunk's partial-sums row must precede its lookup responses, which must be in word order.
    """
    for _, rows in _group_by_first_column(chunks):
        _, keys, text_ids, counts, sums, text_stats, *_ = next(rows)
        counts = _decompress_ints(counts, 1).ravel()
        sums = _decompress_ints(sums).astype(np.int64)
        if len(counts):
            vectors = np.concatenate([_decompress_ints(row[-1]) for row in rows])
            text_ids = np.frombuffer(
                pa.decompress(text_ids, 4 * int(counts.sum()), "zstd"), np.int32
            )
            word_ids = np.repeat(np.arange(len(counts)), counts)[np.argsort(text_ids)]
            end_offsets = np.bincount(text_ids, minlength=len(keys)).cumsum()
            for text_sum, text_word_ids in zip(sums, np.split(word_ids, end_offsets)):
                text_sum += vectors[text_word_ids].sum(axis=0)
        yield finish(
            keys,
            sums,
            _decompress_ints(text_stats, 1).reshape(len(keys), -1).astype(np.int64),
        )


def pool_word_vectors(
    texts_df: DataFrame,
    vectors: WordVectors,
    describe: TextStatsFn,
    finish: FinalizeFn,
    schema: str,
    materialize: MaterializeFn,
    waves: int = 1,
) -> DataFrame:
    """Sum the word vectors of each text. ``texts_df`` has binary ``key`` and ``text`` columns.

    ``describe`` returns a fixed number of integer features per text, and ``finish`` converts the
    sums and features into rows matching ``schema``. Rare words are looked up in ``waves`` passes,
    each of which releases its shuffle files before the next starts. The result is persisted with
    ``materialize``.
    """
    frequent = broadcast(
        texts_df.sparkSession, (vectors.frequent_words, vectors.frequent_vectors)
    )
    compute_partial = functools.partial(
        _compute_partial_sums, frequent=frequent, describe=describe
    )
    partial_df = materialize(
        map_partitions(texts_df, compute_partial, _PARTIAL_SUMS_SCHEMA)
    )
    frequent.unpersist()

    def run_wave(wave: int) -> DataFrame:
        wave_df = partial_df.filter(pmod(xxhash64("chunk"), lit(waves)) == wave)
        build_requests = functools.partial(
            _build_lookup_requests, shards=vectors.shards
        )
        requests_df = map_partitions(
            wave_df.select("chunk", "words"), build_requests, _LOOKUP_REQUEST_SCHEMA
        )
        by_shard_df = vectors.table.drop("counts").unionByName(
            requests_df, allowMissingColumns=True
        )
        by_shard_df = by_shard_df.repartition("shard").sortWithinPartitions(
            "shard", "chunk"
        )
        responses_df = map_partitions(
            by_shard_df, _resolve_lookup_requests, _LOOKUP_RESPONSE_SCHEMA
        )
        by_chunk_df = wave_df.drop("words").unionByName(
            responses_df, allowMissingColumns=True
        )
        by_chunk_df = by_chunk_df.repartition("chunk").sortWithinPartitions(
            "chunk", "shard"
        )
        finalize = functools.partial(_finalize_sums, finish=finish)
        return materialize(map_partitions(by_chunk_df, finalize, schema))

    return functools.reduce(DataFrame.union, map(run_wave, range(waves)))
