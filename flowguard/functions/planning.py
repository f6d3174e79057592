"""Optimizer and codegen workarounds for expensive or very large expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exists, explode, lit, when


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    After a plain ``withColumn``, predicate pushdown duplicates the expression into any filter on
    the column. Such filters cannot be pushed past a generator, so exploding a single-element array
    acts as a barrier.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def with_column_no_codegen(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like ``with_column_no_pushdown``, but also exclude the expression from whole-stage codegen.

    Use this for expressions with hundreds of branches, such as a random forest. Whole-stage codegen
    would emit a single method, and the JVM interprets methods over 8,000 bytes instead of
    JIT-compiling them, which is several times slower. A projection that contains a lambda is
    generated separately and split into many small methods, hence the always-true guard.
    """
    always_true = exists(array(lit(True)), lambda element: element)
    return with_column_no_pushdown(df, name, when(always_true, expression))
