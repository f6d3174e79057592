"""Skew-tolerant joins against lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

SALT = "_salt"
NUM_SALTS = 256
MAX_BROADCAST_BYTES = 10_000_000

JoinKey = str | Sequence[str]


def _columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_salt(df: DataFrame, *by: Column | str) -> DataFrame:
    """Add a salt in ``[0, NUM_SALTS)``, hashed from ``by`` so that retries are deterministic."""
    return df.withColumn(SALT, pmod(F.hash(*by), lit(NUM_SALTS)))


def replicate_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, key: JoinKey
) -> DataFrame:
    """Replicate each ``lookup_df`` row once per salt that occurs with its key in ``salted_df``.

    Key and salt pairs are deduplicated before the shuffle, so only frequent keys are replicated.
    """
    return (
        salted_df.select(*_columns(key), SALT).distinct().join(lookup_df, _columns(key))
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: JoinKey, by: str, how: str
) -> DataFrame:
    """Run an 'inner' or 'left' join on ``key``, salting by column ``by`` to spread hot keys."""
    salted_df = with_salt(df, by)
    return salted_df.join(
        replicate_by_salt(salted_df, lookup_df, key), [*_columns(key), SALT], how
    ).drop(SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    size_bytes: int,
    key: JoinKey,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``lookup_df`` if its measured size allows, otherwise use ``salted_join``."""
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), _columns(key), how)
    return salted_join(df, lookup_df, key, by, how)
