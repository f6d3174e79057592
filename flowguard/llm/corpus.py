"""Normalize input documents and materialize derived DataFrames."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    make_valid_utf8,
    struct,
    to_json,
)

from flowguard.sources.files import delete_owned_folder
from flowguard.sources.workspace import new_scratch_path, write_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MaterializeFn = Callable[[DataFrame], DataFrame]


def text_bytes(name: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    text = coalesce(col(name).cast("string"), lit(""))
    return make_valid_utf8(text).cast("binary").alias(name)


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, dropping null IDs and keeping the row with the greatest text.

    Ties are broken by the other columns serialized as JSON. IDs are checked first, so the text is
    only shuffled when there are duplicates.
    """
    valid_df = docs_df.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    tiebreaker = to_json(struct("*").withField("text", lit("")))
    dedup_window = Window.partitionBy("doc_id").orderBy(
        desc_nulls_last("text"), tiebreaker.desc()
    )
    row_number = F.row_number().over(dedup_window).alias("n")
    ranked_df = valid_df.select(struct("*").alias("row"), row_number)
    return ranked_df.filter("n = 1").select("row.*")


def select_doc_texts(docs_df: DataFrame) -> DataFrame:
    """Return deduplicated documents as ``doc_id`` and UTF-8 encoded ``text``."""
    texts_df = docs_df.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return deduplicate_by_id(texts_df).select("doc_id", text_bytes())


def pack_documents(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in ``row`` to avoid name collisions."""
    row_struct = struct("*").withField("text", lit(""))
    return docs_df.select("doc_id", "text", row_struct.alias("row"))


def unpack_documents(packed_df: DataFrame, text: str = "text") -> DataFrame:
    """Restore the columns nested by ``pack_documents``, using the given column as the text."""
    return packed_df.select(
        col("row").withField("text", col(text)).alias("row")
    ).select("row.*")


def _write(df: DataFrame, path: str, **options: int | str) -> DataFrame:
    """Write a DataFrame and clean up its shuffle files immediately so they do not accumulate."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, path, **options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, purpose: str, **options: int | str) -> DataFrame:
    """Materialize a DataFrame in the shared directory, for results that outlive their operator."""
    return _write(df, new_scratch_path(df.sparkSession, purpose), **options)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames in a temporary directory, deleted on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield lambda df: _write(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        delete_owned_folder(spark, scratch_dir)
