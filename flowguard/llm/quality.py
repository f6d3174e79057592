"""Score document quality using random-indexing word vectors.

Each word has a context vector that ``word_vectors`` learns from the whole corpus. Its word shape,
the casing and punctuation pattern of its last three bytes, also has an index vector. Both vectors
are mean-pooled over a document's words and fed to a small calibrated neural network.
"""

import functools
import string
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    md5,
    unhex,
)

from flowguard.llm import word_vectors
from flowguard.llm.chunks import Columns
from flowguard.llm.corpus import (
    pack_documents,
    scratch,
    store,
    text_bytes,
    unpack_documents,
)
from flowguard.llm.network import Network, fit_network
from flowguard.llm.sequences import find_group_starts
from flowguard.llm.word_vectors import (
    MAX_BROADCAST_WORDS,
    DIMENSIONS,
    VECTOR_NORM,
    WordVectors,
)

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3
# Scoring looks up rare-word vectors in this many passes to reduce peak scratch space.
NUM_PASSES = 4

_NUM_FEATURES = 2 * DIMENSIONS + 3
_WORD_SHAPE_TABLE = bytes.maketrans(
    (
        string.ascii_lowercase
        + string.ascii_uppercase
        + string.digits
        + string.whitespace
    ).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b" " * len(string.whitespace) + b"a" * 128,
)


def _hash_word_shapes(text: bytes) -> np.ndarray:
    shapes = np.frombuffer(b"  " + text.translate(_WORD_SHAPE_TABLE) + b" ", np.uint8)
    is_space = shapes == ord(" ")
    word_ends = np.flatnonzero(is_space[1:] > is_space[:-1])
    suffixes = shapes[word_ends[:, None] - np.arange(3)] @ np.array(
        [1 << 16, 1 << 8, 1]
    )
    return suffixes * 0x9E3779B1 >> 20


def _sum_index_vectors(hashes: np.ndarray) -> np.ndarray:
    positive, negative = word_vectors.get_index_positions(hashes)
    return np.bincount(positive, minlength=DIMENSIONS) - np.bincount(
        negative, minlength=DIMENSIONS
    )


def _compute_text_stats(text: bytes, hashes: np.ndarray) -> np.ndarray:
    """Return the summed word-shape vectors followed by three word statistics.

    These are the word count, the distinct word count and the squared norm of the summed word
    index vectors.
    """
    stats = (
        len(hashes),
        len(find_group_starts(hashes)),
        np.square(_sum_index_vectors(hashes)).sum(),
    )
    return np.append(_sum_index_vectors(_hash_word_shapes(text)), stats)


def _features(sums: np.ndarray, described: np.ndarray) -> np.ndarray:
    """Build features from the mean context and word-shape vectors, word repetition and length.

    Index vectors of different words cancel out, so a mean with a large norm indicates repetition.
    """
    num_words, num_distinct = np.maximum(described[:, -3:-1], 1).T
    means = np.hstack([sums / VECTOR_NORM, described[:, :-3]]) / num_words[:, None]
    repetition = np.sqrt(described[:, -1]) / num_words
    return np.column_stack(
        [means, repetition, np.log(num_words / num_distinct) / 2, np.log(num_words) / 8]
    )


def _build_feature_rows(
    keys: list[bytes], sums: np.ndarray, described: np.ndarray
) -> Columns:
    return keys, [
        row.astype(np.float32).tobytes() for row in _features(sums, described)
    ]


def _score_rows(network: Network, keys: list[bytes], *pooled: np.ndarray) -> Columns:
    return keys, network.probabilities(_features(*pooled))


def _row_key() -> Column:
    """Build a join key from both id and text, so that duplicate texts do not create a hot key."""
    id_and_text = concat(concat_ws("", "doc_id", lit(":")).cast("binary"), text_bytes())
    return unhex(md5(id_and_text))


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on the labelled ones.

    ``labels`` has columns ``doc_id`` and ``label``: 1 for good and 0 for bad; other values are
    ignored. Duplicate labels count once, and a document with both labels is an example of each
    class. The network is trained on at most ``max_examples`` documents, sampled by id hash.
    """
    vectors = word_vectors.fit_word_vectors(docs.select(text_bytes()), broadcast_words)
    labelled = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    # An example's key is its sampling hash with the label appended as the last byte.
    key = expr("unhex(concat(lpad(hex(xxhash64(doc_id)), 16, '0'), '0', label)) AS key")
    sampled_keys = broadcast(
        labelled.select("doc_id", key).orderBy("key").limit(max_examples)
    )
    sample = docs.select("doc_id", text_bytes()).join(sampled_keys, "doc_id")
    with scratch(docs.sparkSession, "quality-examples") as materialize:
        schema = "key binary, features binary"
        pooled = word_vectors.pool_word_vectors(
            sample,
            vectors,
            _compute_text_stats,
            _build_feature_rows,
            schema,
            materialize,
        )
        # Duplicate ids can fan out in the join, so apply the limit again.
        examples = (
            pooled.orderBy("key", "features").limit(max_examples).toArrow().to_pydict()
        )
    features = np.frombuffer(b"".join(examples["features"]), np.float32).reshape(
        -1, _NUM_FEATURES
    )
    targets = np.array([key[-1] for key in examples["key"]], np.int64)
    return QualityModel(vectors, fit_network(features.astype(np.float64), targets))


def score(docs: DataFrame, model: QualityModel, waves: int = NUM_PASSES) -> DataFrame:
    """Add ``score``, the calibrated probability that a document is good, based only on its text.

    Rows are scored independently, and out-of-vocabulary words contribute nothing to the mean. All
    texts without words, including nulls, get the same score. ``waves`` is the number of vector
    lookup passes and does not affect the result.
    """
    texts = docs.select(_row_key().alias("key"), text_bytes())
    score_fn = functools.partial(_score_rows, model.network)
    with scratch(docs.sparkSession, "quality") as materialize:
        schema = "key binary, score double"
        pooled = word_vectors.pool_word_vectors(
            texts,
            model.vectors,
            _compute_text_stats,
            score_fn,
            schema,
            materialize,
            waves,
        )
        scores = store(
            pooled.groupBy("key").agg(F.min("score").alias("score")), "quality-scores"
        )
    # Scores grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    # The join key is a separate column so that the text is not shuffled unless read downstream.
    unscored = docs.drop("score")
    join_key = f"key_{uuid.uuid4().hex}"
    keyed_scores = scores.withColumnRenamed("key", join_key).hint("shuffle_hash")
    return (
        unscored.withColumn(join_key, _row_key())
        .join(keyed_scores, join_key, "left")
        .drop(join_key)
    )


def filter_by_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return unpack_documents(
        score(pack_documents(docs), model).filter(col("score") >= min_score)
    )
