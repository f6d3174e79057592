"""Fixed-size mergeable sketches, for approximate aggregates without sorting or shuffling values.

Every task emits one sketch per group. With few groups, a single task would have to merge the
sketches of the whole cluster, so aggregation runs in two stages: first by ``merge_group``, then
a final merge.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_zip,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from flowguard.functions.literals import number_literal

# Size of a KLL quantile sketch; its rank error is below 0.1% of the row count.
QUANTILE_SKETCH_SIZE = 4_000
# Base-2 logarithm of the size of an HLL sketch; its standard error is 0.4%.
DISTINCT_SKETCH_BITS = 16
MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return an extra grouping key that is constant within a partition."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate doubles into a KLL quantile sketch."""
    return kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)


def merged_quantile_sketch(sketch: Column | str) -> Column:
    """Merge KLL quantile sketches into one."""
    return kll_merge_agg_double(sketch, QUANTILE_SKETCH_SIZE)


def sketch_values(sketch: Column | str, ranks: Sequence[float]) -> Column:
    """Return an array of approximate quantiles at the given ranks, each between 0 and 1."""
    ranks_array = expr(f"array({', '.join(map(number_literal, ranks))})")
    return kll_sketch_get_quantile_double(sketch, ranks_array)


def sketch_percentiles(
    sketch: Column | str, percents: Sequence[int], value: str
) -> Column:
    """Explode a sketch into one row per percentile: ``pct`` and its estimate, named ``value``."""
    quantiles = sketch_values(sketch, [percent / 100 for percent in percents])
    return inline(arrays_zip(array(*map(lit, percents)), quantiles)).alias("pct", value)
