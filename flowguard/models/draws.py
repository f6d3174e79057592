"""Reproduce the seeded random sampling of MLlib's tree training with Spark's own samplers.

This makes a model identical whether it is fitted alone or in shared passes. PySpark's samplers use
different random number generators, so the JVM samplers are called directly.
"""

import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def sample_for_bin_edges(
    spark: SparkSession, partition_sizes: np.ndarray, fraction: float, seed: int
) -> list[np.ndarray]:
    """Return, for each partition, the indices of the rows sampled to compute bin edges."""
    if fraction >= 1:
        return [np.arange(size) for size in partition_sizes]
    max_size = int(partition_sizes.max())
    range_jdf = spark.range(
        0, len(partition_sizes) * max_size, 1, len(partition_sizes)
    )._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_ds = spark._jsparkSession.createDataset(
        range_jdf.javaRDD().sample(False, fraction, sample_seed).rdd(),
        range_jdf.encoder(),
    )
    partition_ids, row_indices = np.divmod(
        DataFrame(sampled_ds.toDF(), spark).toArrow()[0].to_numpy(), max_size
    )
    return [
        row_indices[(partition_ids == partition_id) & (row_indices < size)]
        for partition_id, size in enumerate(partition_sizes)
    ]


def draw_bootstrap_samples(
    spark: SparkSession, n_partitions: int, length: int, seed: int
) -> DataFrame:
    """Sample the indices below ``length`` with replacement in each partition.

    The ``place`` column lists the indices in order, repeated once per draw. A forest assigns
    consecutive indices to the rows of each partition, one per tree for each row.
    """
    jvm_spark = spark._jvm.org.apache.spark
    int_encoder = jvm_spark.sql.Encoders.INT()
    range_df = spark.range(0, n_partitions * length, 1, n_partitions)
    keyed_df = range_df.selectExpr("0 AS key", f"int(id % {length}) AS place")
    pairs_rdd = getattr(keyed_df._jdf, "as")(
        jvm_spark.sql.Encoders.tuple(int_encoder, int_encoder)
    ).javaRDD()
    sampled_rdd = jvm_spark.api.java.JavaPairRDD.fromJavaRDD(pairs_rdd).sampleByKey(
        True, {0: 1.0}, seed + 1
    )
    sampled_ds = spark._jsparkSession.createDataset(
        sampled_rdd.values().rdd(), int_encoder
    )
    return DataFrame(sampled_ds.toDF(), spark).toDF("place")


class NodeFeatureSampler:
    """Sample ``size`` out of ``features`` features for each node, in MLlib's processing order."""

    def __init__(
        self, spark: SparkSession, features: int, size: int, seed: int
    ) -> None:
        jvm = spark._jvm
        self._new_map = jvm.scala.collection.mutable.HashMap
        self._spell = jvm.java.util.Arrays
        self._sample = (
            jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
        )
        self._as_numbers = jvm.scala.reflect.ManifestFactory.Int()
        self._features = jvm.PythonUtils.toSeq(list(range(features)))
        self._size = size
        self._seeds = jvm.java.util.Random(seed)
        self._subsets: list[list[int]] = []
        self._orders: dict[frozenset[int], list[int]] = {}

    def subset(self, node_idx: int) -> list[int]:
        """Return the feature subset of the ``node_idx``-th node processed in a forest."""
        while len(self._subsets) <= node_idx:
            feature_iter = self._features.iterator()
            seed = self._seeds.nextLong()
            sampled = self._sample(
                feature_iter, self._size, seed, self._as_numbers
            )._1()
            self._subsets.append(json.loads(self._spell.toString(sampled)))
        return self._subsets[node_idx]

    def tree_order(self, trees: Iterable[int]) -> list[int]:
        """Return the order in which MLlib enqueues the next level of these trees."""
        if (trees := frozenset(trees)) not in self._orders:
            scala_map = self._new_map()
            for tree_id in trees:
                scala_map.update(tree_id, tree_id)
            self._orders[trees] = json.loads(
                scala_map.toMap(None).keys().mkString("[", ",", "]")
            )
        return self._orders[trees]
