"""Class-based bigram language model (Brown et al., 1992) for perplexity filtering.

A token's probability is P(class | previous class) * P(token | class). Word counts are exact, and
each repeated word is clustered individually. Singleton words are clustered in buckets by suffix,
which lets the model assign a class to out-of-vocabulary words. In this module, a "unit" is either
an individual word or a suffix bucket.

Counts of frequent words are broadcast. The vocabulary grows with the corpus, so the remaining words
are looked up with a join. Because those words are rare, the join has no hot keys.
"""

import functools
import itertools
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from flowguard.llm.chunks import (
    Chunks,
    Columns,
    broadcast,
    rows_to_columns,
    iter_numpy_lists,
    map_chunks,
    map_partitions,
    rows_of,
)
from flowguard.llm.corpus import scratch, store, select_doc_texts
from flowguard.llm.exchange import END_ID
from flowguard.llm.word_classes import cluster_words

MAX_BROADCAST_WORDS = 200_000
MIN_COUNT = 2
NUM_TOP_WORDS = 4_000
NUM_SUFFIX_BUCKETS = 512
# Pseudo-count, in tokens, of the overall class distribution added to each class's transitions.
SMOOTHING = 10.0

_END_TOKEN = b""
# Unit IDs are assigned in order: the end token, the suffix buckets, then individual words.
_FIRST_WORD_ID = 1 + NUM_SUFFIX_BUCKETS
_BYTES_PER_SLOT = 64
_WORD_COUNT_BATCH_SIZE = 500_000


def _tokenize(text: bytes) -> list[bytes]:
    return [*text.lower().split(), _END_TOKEN]


def _suffix_bucket(word: bytes) -> int:
    return 1 + zlib.crc32(word[-2:]) % NUM_SUFFIX_BUCKETS


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their unit IDs: the end token first, then by descending count."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    next_unit: int

    @classmethod
    def of(cls, counts: dict[bytes, int], min_count: int) -> "Lexicon":
        words = [
            _END_TOKEN,
            *sorted(counts.keys() - {_END_TOKEN}, key=lambda w: (-counts[w], w)),
        ]
        n_word_units = sum(counts[word] >= min_count for word in words[1:])
        units = [
            END_ID,
            *range(_FIRST_WORD_ID, _FIRST_WORD_ID + n_word_units),
            *map(_suffix_bucket, words[1 + n_word_units :]),
        ]
        return cls(
            {word: index for index, word in enumerate(words)},
            np.array([counts.get(word, 0) for word in words]),
            np.array(units, np.uint32),
            _FIRST_WORD_ID + n_word_units,
        )

    def read(
        self, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Encode a text as (unit IDs, frequent token counts, rare word positions, rare words).

        Rare words are assigned their suffix bucket as a placeholder until they are looked up.
        """
        tokens = _tokenize(text)
        indices = np.fromiter(
            map(self.numbers.get, tokens, itertools.repeat(-1)), np.int64
        )
        units = self.units[indices]
        rare_positions = np.flatnonzero(indices < 0)
        rare_words = [tokens[position] for position in rare_positions.tolist()]
        units[rare_positions] = list(map(_suffix_bucket, rare_words))
        return (
            units,
            self.counts[indices[indices >= 0]],
            rare_positions.astype(np.uint32),
            rare_words,
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds each ``word`` and its ``count``, and ``classes`` maps unit IDs to classes.
    ``rare_words`` holds the words outside the lexicon; a ``unit`` of -1 means the suffix bucket.

    ``log_steps[a, b]`` is the log10 probability that a singleton word of class ``b`` follows class
    ``a``. For a more frequent word, the probability is multiplied by the word's count.
    """

    vocabulary: DataFrame
    rare_words: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    log_steps: np.ndarray
    tokens: int
    distinct_tokens: int


def _count_words(chunks: Chunks) -> Iterator[Columns]:
    counts = Counter()
    for chunk in chunks:
        for text in chunk["text"].to_pylist():
            counts.update(_tokenize(text))
        if len(counts) > _WORD_COUNT_BATCH_SIZE:
            yield list(counts), list(counts.values())
            counts.clear()
    yield list(counts), list(counts.values())


def _build_frequent_word_filter(
    vocabulary: DataFrame, limit: int
) -> tuple[Column, int, int]:
    """Return a filter for the top words that fit ``limit`` slots, the token count and vocab size.

    Long words occupy multiple slots, so words are ranked by count per slot.
    """
    slots_expr = f"greatest(ceil(length(word) / {_BYTES_PER_SLOT}), 1)"
    count_per_slot = expr(f"count DIV {slots_expr}")
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct values.
    histogram_df = vocabulary.groupBy(count_per_slot).agg(
        F.sum(expr(slots_expr)), F.sum("count"), count("*")
    )
    histogram = sorted(histogram_df.collect(), reverse=True)
    cumulative_slots = itertools.accumulate(row[1] for row in histogram)
    cutoff = next(
        (row[0] for row, total in zip(histogram, cumulative_slots) if total > limit), 0
    )
    is_frequent = (count_per_slot > cutoff) | (length("word") == 0)
    return (
        is_frequent,
        sum(row[2] for row in histogram),
        sum(row[3] for row in histogram),
    )


def _assign_unit_ids(words: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Assign ``unit`` IDs by frequency rank from ``start_id``, and also return the next free ID."""
    ranked = words.orderBy(desc("count"), "word")
    stored = store(ranked.withColumn("id", monotonically_increasing_id()), "rare-words")
    # The generated ID has the partition ID in its upper bits and the row index in its lower 33.
    partition_id = shiftright("id", 33).cast("int")
    row_index = col("id") % (1 << 33)
    row_counts = dict(stored.groupBy(partition_id).count().collect())
    partition_sizes = (
        row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
    )
    offsets = list(itertools.accumulate(partition_sizes, initial=start_id))
    unit = lit(np.array(offsets, np.int64))[partition_id] + row_index
    return stored.select("word", "count", unit.alias("unit")), offsets[-1]


def _lookup_rare_words(df: DataFrame, words: DataFrame, *value_cols: str) -> DataFrame:
    """Replace ``rare`` with ``found``: each matched word's index in ``rare`` and its values."""
    matches = df.selectExpr("doc_id", "posexplode(rare) AS (position, word)").join(
        words, "word"
    )
    grouped = (
        matches.select("doc_id", "position", *value_cols)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    doc_matches = grouped.agg(
        flatten(collect_list(array("position", *value_cols))).alias("found")
    )
    return df.drop("rare").join(doc_matches, "doc_id", "left")


def _encode_units(chunk: pa.RecordBatch, lexicon: Broadcast) -> Columns:
    results = []
    for doc_id, text in rows_of(chunk):
        units, _, rare_positions, rare_words = lexicon.value.read(text)
        results.append((doc_id, units.tobytes(), rare_positions.tobytes(), rare_words))
    return rows_to_columns(results)


def _fill_rare_units(chunk: pa.RecordBatch) -> Columns:
    results = []
    for row, matches in zip(
        rows_of(chunk.select(["units", "places"])), iter_numpy_lists(chunk["found"])
    ):
        units, rare_positions = (
            np.frombuffer(buffer, np.uint32).copy() for buffer in row
        )
        units[rare_positions[matches[::2]]] = matches[1::2]
        results.append(units.tobytes())
    return [results]


def _compute_transition_log_probs(
    transitions: np.ndarray, unseen_classes: np.ndarray
) -> np.ndarray:
    """Compute smoothed log10 probabilities, adding one unknown singleton word per suffix bucket."""
    class_counts = transitions.sum(axis=0) + np.bincount(
        unseen_classes, minlength=len(transitions)
    )
    class_counts[END_ID] = max(class_counts[END_ID], 1)
    smoothed = transitions + SMOOTHING * class_counts / class_counts.sum()
    probs = smoothed / smoothed.sum(axis=1, keepdims=True) / np.maximum(class_counts, 1)
    return np.log10(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)


def train(
    docs: DataFrame,
    n_classes: int = 48,
    sweeps: int = 5,
    min_count: int = MIN_COUNT,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    n_top_words: int = NUM_TOP_WORDS,
) -> ClassModel:
    """Count the tokens in all documents and cluster them into ``n_classes`` classes.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Every word
    seen at least ``min_count`` times is clustered individually, with no cap on vocabulary size.
    The ``n_top_words`` most frequent words are reassigned sequentially and the rest in parallel.
    Null, empty and duplicate rows follow the package conventions. Empty input gives a uniform model.
    """
    if n_classes < 2:
        raise ValueError("there must be two classes at least")
    spark = docs.sparkSession
    corpus = select_doc_texts(docs)
    partial_counts = map_partitions(
        corpus.select("text"), _count_words, "word binary, count bigint"
    )
    vocabulary = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    is_frequent, n_tokens, n_distinct_tokens = _build_frequent_word_filter(
        vocabulary, broadcast_words
    )
    frequent_words = vocabulary.filter(is_frequent).toArrow()
    counts = dict(
        zip(frequent_words["word"].to_pylist(), frequent_words["count"].to_pylist())
    )
    lexicon = Lexicon.of(counts, min_count)
    rare_df = vocabulary.filter(~is_frequent)
    meets_min_count = col("count") >= min_count
    indexed_words, n_units = _assign_unit_ids(
        rare_df.filter(meets_min_count), lexicon.next_unit
    )
    if n_units > 1 << 32:
        raise ValueError("the words to cluster must be few enough to number in 32 bits")
    rare_words = indexed_words.union(
        rare_df.filter(~meets_min_count).withColumn("unit", lit(-1))
    )

    lexicon_bc = broadcast(spark, lexicon)
    schema = "doc_id bigint, units binary, places binary, rare array<binary>"
    with scratch(spark, "units") as materialize:
        with scratch(spark, "partial-units") as materialize_partial:
            encode_fn = functools.partial(_encode_units, lexicon=lexicon_bc)
            partial_units = materialize_partial(map_chunks(corpus, encode_fn, schema))
            partial_units = _lookup_rare_words(partial_units, indexed_words, "unit")
            units = materialize(
                map_chunks(partial_units, _fill_rare_units, "units binary")
            )
        n_top_units = min(n_units, _FIRST_WORD_ID + n_top_words)
        classes, transitions = cluster_words(
            units, n_units, n_top_units, n_classes, sweeps
        )
    lexicon_bc.unpersist()
    log_probs = _compute_transition_log_probs(transitions, classes[1:_FIRST_WORD_ID])
    return ClassModel(
        vocabulary, rare_words, lexicon, classes, log_probs, n_tokens, n_distinct_tokens
    )


def _score_frequent_words(chunk: pa.RecordBatch, model: Broadcast) -> Columns:
    """Compute each text's class sequence and partial scores, before the rare word lookup."""
    lexicon, classes = model.value
    results = []
    for doc_id, text in rows_of(chunk):
        units, counts, rare_positions, rare_words = lexicon.read(text)
        unigram_stats = np.count_nonzero(counts), np.log10(counts + 1).sum()
        log_count_sum = np.log10(np.maximum(counts, 1)).sum()
        results.append(
            (
                doc_id,
                *unigram_stats,
                log_count_sum,
                classes[units].tobytes(),
                rare_positions.tobytes(),
                rare_words,
            )
        )
    return rows_to_columns(results)


def _finalize_scores(chunk: pa.RecordBatch, model: Broadcast) -> Columns:
    classes, log_probs = model.value
    results = []
    for row, matches in zip(
        rows_of(chunk.drop_columns("found")), iter_numpy_lists(chunk["found"])
    ):
        doc_id, n_known, unigram_score, log_count_sum, class_ids, rare_positions = row
        class_ids = np.frombuffer(class_ids, classes.dtype).copy()
        rare_positions = np.frombuffer(rare_positions, np.uint32)
        rare_indices, units, counts = matches.reshape(-1, 3)[matches[::3].argsort()].T
        class_ids[rare_positions[rare_indices[units >= 0]]] = classes[units[units >= 0]]
        transition_score = (
            log_probs[END_ID, class_ids[0]]
            + log_probs[class_ids[:-1], class_ids[1:]].sum()
        )
        scores = (
            unigram_score + np.log10(counts + 1).sum(),
            transition_score + log_count_sum + np.log10(counts).sum(),
        )
        results.append((doc_id, len(class_ids), n_known + len(counts), *scores))
    return rows_to_columns(results)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each document's total log10 probability (``score``) and per-token ``perplexity``.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``
    (a unigram baseline with add-one smoothing). An empty text consists of only the end token. Null
    and duplicate rows follow the package conventions.
    """
    spark = docs.sparkSession
    lexicon_bc = broadcast(spark, (model.lexicon, model.classes))
    transitions_bc = broadcast(spark, (model.classes, model.log_steps))
    partial_schema = (
        "doc_id bigint, n_known bigint, base_score double, score double, "
        "path binary, places binary, rare array<binary>"
    )
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    with scratch(spark, "scores") as materialize:
        score_frequent_fn = functools.partial(_score_frequent_words, model=lexicon_bc)
        partial_scores = materialize(
            map_chunks(select_doc_texts(docs), score_frequent_fn, partial_schema)
        )
        partial_scores = _lookup_rare_words(
            partial_scores, model.rare_words, "unit", "count"
        )
        finalize_fn = functools.partial(_finalize_scores, model=transitions_bc)
        scores = store(
            map_chunks(partial_scores, finalize_fn, schema), "language-model-scores"
        )
    lexicon_bc.unpersist()
    transitions_bc.unpersist()
    log_normalizer = np.log10(model.tokens + model.distinct_tokens + 1)
    return scores.withColumns(
        {
            "base_score": col("base_score") - col("n_tokens") * float(log_normalizer),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )
