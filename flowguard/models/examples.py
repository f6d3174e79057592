"""Encode and cache labelled records once for reuse across model fits."""

import functools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    exists,
    expr,
    lit,
    pmod,
    xxhash64,
)

from flowguard.functions.literals import string_array_literal
from flowguard.functions.records import class_name, lookup_attack_family, is_attack
from flowguard.layout import CONNECTION_LAYOUT, Layout
from flowguard.models import packing
from flowguard.operators.counting import category_counts
from flowguard.operators.encoding import (
    MAX_VOCABULARY,
    FeatureEncoder,
    nominal_metadata,
    values_by_column,
)
from flowguard.schema import ATTACK, DEFAULT_TAXONOMY, NORMAL
from flowguard.sources.workspace import cached, checkpoint, collect_bounded

DEFAULT_SEED = 17
# Class indices are fixed so that 1 always means attack, regardless of class frequency.
BINARY_CLASSES = (NORMAL, ATTACK)

# A fit runs hundreds of short jobs. Smaller partitions only add scheduling overhead, and larger
# ones make the binned rows cached by a tree learner too big for one task.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 500_000
DEFAULT_PARTITIONS = 16
MAX_CONCURRENT_FITS = 16

_CONTENT_KEY = ("_content", "_copy")
_COPIES_PER_ROW = 10_000


@dataclass(frozen=True)
class Target:
    """The prediction target: normal vs. attack, or the attack family if a taxonomy is given."""

    taxonomy: Mapping[str, str] | None = None

    @classmethod
    def named(
        cls, name: str, taxonomy: Mapping[str, str] = DEFAULT_TAXONOMY
    ) -> "Target":
        """Return the binary target for 'binary' and the attack-family target for any other name."""
        return cls(None if name == "binary" else taxonomy)

    @property
    def is_binary(self) -> bool:
        return self.taxonomy is None

    def with_actual(
        self, records: DataFrame, layout: Layout = CONNECTION_LAYOUT
    ) -> DataFrame:
        """Add the true class as ``actual``, which is null for a label without a family."""
        if self.is_binary:
            return records.withColumn("actual", class_name(is_attack(layout)))
        return records.withColumn(
            "actual", lookup_attack_family(self.taxonomy, layout.label)
        )


BINARY_TARGET = Target()


def class_label(classes: Sequence[str]) -> Column:
    """Return the index of the ``actual`` class as an MLlib label column."""
    index = array_position(string_array_literal(classes), col("actual")) - 1
    return index.cast("double").alias(
        "label", metadata=nominal_metadata(max(len(classes), 2))
    )


class _LazyCachedTable:
    """A DataFrame that is built on first access and stays cached until ``stack`` closes."""

    def __init__(self, stack: ExitStack, build: Callable[[], DataFrame]) -> None:
        self._table = functools.cache(lambda: stack.enter_context(cached(build())))
        self._lock = Lock()

    def __call__(self) -> DataFrame:
        with self._lock:
            return self._table()


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training examples, with the fitted encoder and class list."""

    spark: SparkSession
    encoder: FeatureEncoder
    target: Target
    classes: tuple[str, ...]
    size: int
    partitions: int
    seed: int
    _examples: _LazyCachedTable
    _blocks: _LazyCachedTable

    @property
    def examples(self) -> DataFrame:
        """The key, ``actual``, ``features``, ``label`` and ``draw`` of each example.

        ``draw`` is a seeded hash of the key, used as a deterministic pseudo-random number.
        """
        return self._examples()

    @property
    def blocks(self) -> DataFrame:
        """The examples packed for ``packing.unpack_blocks``, in the same partitions and order."""
        return self._blocks()

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits that keeps the cores busy.

        Each fit caches its own copy of the rows.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return max(2, min(MAX_CONCURRENT_FITS, 2 * cores // self.partitions))

    @functools.cached_property
    def content_hash(self) -> int:
        """A fingerprint of the examples and their fold assignments."""
        return packing.content_hash(self.blocks)

    def fold(self, folds: int) -> Column:
        """Return each example's fold, derived from its key rather than its label or row order."""
        return pmod("draw", lit(folds)).cast("int")


def default_partitions(num_rows: int) -> int:
    """Return the count closest to ``DEFAULT_PARTITIONS`` that meets the partition size limits."""
    min_partitions = math.ceil(num_rows / MAX_PARTITION_ROWS)
    return max(
        min_partitions,
        min(DEFAULT_PARTITIONS, math.ceil(num_rows / MIN_PARTITION_ROWS)),
    )


def _with_content_key(
    labelled: DataFrame, fields: Sequence[str], num_tasks: int
) -> DataFrame:
    """Add a surrogate key made of a content hash and a sequence number among duplicates.

    Duplicates are counted and then exploded again in chunks to avoid skew, so that a very frequent
    record is not numbered by a single task. ``num_tasks`` is set explicitly because the shuffle
    size of the chunks does not reflect how many rows they expand to.
    """
    counts_df = labelled.groupBy(*fields, "actual").agg(count("*").alias("_copies"))
    starts = expr(f"explode(sequence(1L, _copies, {_COPIES_PER_ROW}L))")
    copy_no = expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_ROW - 1}, _copies)))"
    )
    chunks_df = counts_df.withColumn("_first", starts).repartition(
        num_tasks, *fields, "_first"
    )
    return chunks_df.withColumn("_content", xxhash64(*fields)).withColumn(
        "_copy", copy_no
    )


@contextmanager
def training_set(
    records: DataFrame,
    key: Sequence[str] | None = None,
    target: Target = BINARY_TARGET,
    features: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
    max_vocabulary: int = MAX_VOCABULARY,
    layout: Layout = CONNECTION_LAYOUT,
) -> Iterator[TrainingSet]:
    """Encode complete records and keep them cached until the context exits.

    The first pass collects the vocabulary and classes, and the second encodes. Records without a
    class are dropped. Examples are partitioned and sorted by the hash of their ``key`` and then
    checkpointed, so a fit does not depend on the input partitioning, and recovering from a lost
    executor needs only a read rather than re-encoding. Without a ``key``, records are keyed by
    content, so record ids, file names and file paths do not affect the fit either. Feature vectors
    and packed blocks are each built lazily on first use.

    Tree learners sample per partition, so ``partitions`` affects the fitted model just as ``seed``
    does. Its default depends only on the record count, never on the cluster.
    """
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be positive")
    # The lambda stops codegen from inlining every field check into one method too large to compile.
    has_class = exists(array("actual"), lambda actual: actual.isNotNull())
    labelled = target.with_actual(records, layout).filter(has_class)
    features = features or layout.features
    columns = [*(name for name in layout.categorical if name in features), "actual"]
    counts = collect_bounded(
        category_counts(labelled, columns), max_vocabulary, "the vocabulary"
    )
    size = sum(row.records for row in counts if row.column_name == "actual")
    if not size:
        raise ValueError("there are no records to train on")

    vocabulary = values_by_column(counts, columns)
    observed_classes = tuple(vocabulary.pop("actual"))
    classes = BINARY_CLASSES if target.is_binary else observed_classes
    encoder = FeatureEncoder(vocabulary, features, layout)
    partitions = partitions or default_partitions(size)
    if key is None:
        key = _CONTENT_KEY
        labelled = _with_content_key(labelled, layout.names, default_partitions(size))
    key_hash = xxhash64(*key, lit(seed))
    examples = (
        encoder.transform(labelled)
        .select(*key, "actual", "features", class_label(classes))
        .withColumn("draw", key_hash)
        .repartition(partitions, "draw")
        .sortWithinPartitions("draw")
    )

    def build_blocks() -> DataFrame:
        return packing.pack(
            labelled, key_hash, class_label(classes), encoder, size, partitions
        )

    with ExitStack() as stack:
        tables = _LazyCachedTable(
            stack, lambda: checkpoint(examples)
        ), _LazyCachedTable(stack, build_blocks)
        spark = records.sparkSession
        yield TrainingSet(
            spark, encoder, target, classes, size, partitions, seed, *tables
        )
