"""Calibrate model scores into probabilities with exact isotonic regression.

The fit assigns each distinct score a probability that is non-decreasing in the score and minimizes
the squared error. Scores are range-partitioned, and each task runs the pool adjacent violators
algorithm (PAVA) on its partition. Pooling in any order reaches the same optimum, so the pools are
merged repeatedly over fewer partitions until one partition remains. Few pools are left by then: an
increasing sequence of fractions whose denominators sum to ``n`` has at most about ``n ** (2 / 3)``
elements. Counts are integers, so there is no rounding error.
"""

import json
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    try_divide,
    when,
)

from flowguard.operators.counting import ROWS_PER_RANGE
from flowguard.operators.metrics import score_counts
from flowguard.sources.workspace import (
    collect_bounded,
    create_local_dataframe,
    scratch_folder,
    write_table,
)

POOL_SCHEMA = "low double, high double, records bigint, attacks bigint"
# Bounded because the pools are embedded in the query plan as a literal.
MAX_POOLS = 500_000

# Scores are clamped to this magnitude so that the difference between any two is finite.
_MAX_SCORE_MAGNITUDE = sys.float_info.max / 2


class Pool(NamedTuple):
    """The training records with scores from ``low`` to ``high``, which share one probability."""

    low: float
    high: float
    records: int
    attacks: int

    @property
    def probability(self) -> float:
        return self.attacks / self.records


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


@dataclass(frozen=True)
class Calibration:
    """A piecewise-linear mapping from score to probability, defined by ascending ``pools``.

    It is constant within each pool and beyond the outermost pools, and interpolated between pools.
    """

    pools: Sequence[Pool]

    def transform(self, scored_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column, which is null if ``score`` is null or no pools exist."""
        if not self.pools:
            return scored_df.withColumn("probability", lit(None).cast("double"))
        rows = [
            [
                pool.low,
                pool.high,
                next_pool.low,
                pool.probability,
                next_pool.probability,
            ]
            for pool, next_pool in zip(self.pools, [*self.pools[1:], self.pools[-1]])
        ]
        lookup_table = from_json(lit(json.dumps(rows)), "array<array<double>>")
        score = _clamp(col("score"), -_MAX_SCORE_MAGNITUDE, _MAX_SCORE_MAGNITUDE)

        def search_step(index: Column, stride: Column) -> Column:
            """Run one binary search step to find the last pool starting at or below the score."""
            return when(
                get(lookup_table, index + stride)[0] <= score, index + stride
            ).otherwise(index)

        strides = array(
            *(lit(1 << bit) for bit in reversed(range(len(rows).bit_length())))
        )
        high, next_low, pool_prob, next_prob = (col("_pool")[i] for i in range(1, 5))
        weight = coalesce(
            _clamp(try_divide(score - high, next_low - high), 0, 1), lit(0)
        )
        probability = when(
            score.isNotNull(), pool_prob + weight * (next_prob - pool_prob)
        )
        matched_df = scored_df.withColumn(
            "_pool", lookup_table[aggregate(strides, lit(0), search_step)]
        )
        return matched_df.withColumn("probability", probability).drop("_pool")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pools as a Parquet table. ``path`` must not already exist."""
        create_local_dataframe(spark, self.pools, POOL_SCHEMA).hint(
            "rebalance"
        ).write.parquet(path)


def _collect_calibration(pools_df: DataFrame) -> Calibration:
    return Calibration(
        sorted(Pool(*row) for row in collect_bounded(pools_df, MAX_POOLS, "the pools"))
    )


def read_calibration(spark: SparkSession, path: str) -> Calibration:
    return _collect_calibration(spark.read.schema(POOL_SCHEMA).parquet(path))


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each sorted row with the preceding pools until attack rates are strictly increasing."""
    pools: list[Pool] = []
    for batch in batches:
        for low, high, records, attacks in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            while pools and pools[-1].attacks * records >= attacks * pools[-1].records:
                low, _, prev_records, prev_attacks = pools.pop()
                records = records + prev_records
                attacks = attacks + prev_attacks
            pools.append(Pool(low, high, records, attacks))
    if pools:
        yield pa.record_batch(dict(zip(Pool._fields, map(list, zip(*pools)))))


def fit_calibration(
    scored_df: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> Calibration:
    """Fit a calibration from the ``score`` and ``actual`` columns, ignoring null scores.

    ``rows_per_range`` sets the partition size and does not affect the result.
    """
    non_null_df = scored_df.filter("score IS NOT NULL")
    counts_df = score_counts(
        non_null_df.withColumn(
            "score", _clamp(col("score"), -_MAX_SCORE_MAGNITUDE, _MAX_SCORE_MAGNITUDE)
        )
    )
    initial_pools_df = counts_df.selectExpr(
        "score AS low", "score AS high", "attacks + normals", "attacks"
    )
    with scratch_folder(scored_df.sparkSession, "pools") as scratch_dir:
        pools_df, n_partitions = (
            write_table(initial_pools_df.toDF(*Pool._fields), f"{scratch_dir}/scores"),
            sys.maxsize,
        )
        while n_partitions > 1:
            n_partitions = max(
                1, min(n_partitions // 2, math.ceil(pools_df.count() / rows_per_range))
            )
            sorted_df = pools_df.repartitionByRange(
                n_partitions, "low"
            ).sortWithinPartitions("low")
            merged_df = sorted_df.mapInArrow(_pool_adjacent_violators, POOL_SCHEMA)
            pools_df = write_table(merged_df, f"{scratch_dir}/{n_partitions}")
        return _collect_calibration(pools_df)
