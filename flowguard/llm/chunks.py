"""Run NumPy code over a DataFrame in Arrow chunks of bounded size."""

import itertools
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Kept small because text processing uses tens of bytes of memory per input byte.
CHUNK_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_VALUES_PER_SLICE = 1 << 14

Chunks = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]


class _PickleByValue:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with cloudpickle, so its classes need not be installed on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def _prepare_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    """Set the session's Arrow batch size limit if unset, and convert the DDL schema to Arrow."""
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns or [[]] * len(schema), schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def rows_of(chunk: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in chunk.columns))


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    return list(zip(*rows))


def iter_numpy_lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each list as a NumPy array, without boxing its elements. Nulls yield empty arrays."""
    values = column.values.to_numpy()
    offsets = column.offsets.to_numpy()
    return (values[start:end] for start, end in itertools.pairwise(offsets))


def iter_sorted_groups(chunks: Chunks) -> Iterator[list[tuple]]:
    """Yield rows grouped by the first column. The partition must be sorted by that column."""
    rows = itertools.chain.from_iterable(map(rows_of, chunks))
    return (list(group) for _, group in itertools.groupby(rows, operator.itemgetter(0)))


def batches(
    items: Iterable, size_fn: Callable[[object], int], limit: int
) -> Iterator[list]:
    """Batch consecutive items up to a total size of ``limit``. Larger items get their own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def map_partitions(
    df: DataFrame, func: Callable[[Chunks], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, mapping its non-empty chunks to batches of columns."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(chunks: Chunks) -> Chunks:
        for columns in func(chunk for chunk in chunks if chunk.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk. The returned columns may have any number of rows."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add columns computed by ``func``, one value per row. Only ``input_cols`` leave the JVM."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    @arrow_udf(f"struct<{schema}>")
    def compute(*arrays: pa.Array) -> pa.Array:
        chunk = pa.RecordBatch.from_arrays(
            list(arrays), list(map(str, range(len(arrays))))
        )
        return _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    passthrough_cols = (
        name for name in df.columns if name.lower() not in arrow_schema.names
    )
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in passthrough_cols)
    # The generator blocks predicate pushdown, so downstream filters cannot re-evaluate the UDF.
    return df.select(*quoted_cols, inline(array(compute(*input_cols))))


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the integer arrays of fixed ``shape`` that ``count_fn`` returns for each chunk.

    Each task emits its partial sum in slices and a second stage merges them, so the driver
    collects a single array regardless of the number of tasks.
    """
    schema = "start bigint, counts binary"

    def sum_chunks(chunks: Chunks) -> Iterator[Columns]:
        total = sum(
            count_fn(chunk).ravel().astype(np.int64, copy=False) for chunk in chunks
        )
        if isinstance(total, np.ndarray):
            starts = range(0, total.size, _VALUES_PER_SLICE)
            yield starts, [
                total[start : start + _VALUES_PER_SLICE].tobytes() for start in starts
            ]

    def merge_slices(chunks: Chunks) -> Iterator[Columns]:
        totals = {}
        for start, counts in itertools.chain.from_iterable(map(rows_of, chunks)):
            totals[start] = totals.get(start, 0) + np.frombuffer(counts, np.int64)
        yield list(totals), [counts.tobytes() for counts in totals.values()]

    partial_sums_df = map_partitions(df, sum_chunks, schema).repartition("start")
    result = np.zeros(int(np.prod(shape)), np.int64)
    for start, counts in map_partitions(
        partial_sums_df, merge_slices, schema
    ).collect():
        result[start : start + _VALUES_PER_SLICE] = np.frombuffer(counts, np.int64)
    return result.reshape(shape)
