"""Convert Python values to Spark SQL literals.

Large expressions, such as an entire random forest, are built as a single SQL string because
every ``Column`` operation is a round trip to the JVM.
"""

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, map_from_arrays

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_. -]*")


def text_literal(value: str) -> str:
    """Return a SQL string literal that is safe under any escaping and substitution settings."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number_literal(value: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Return a literal ``array<string>`` column. ``values`` may be empty."""
    return expr(f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)")


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Return a literal ``map<string, string>`` column. ``entries`` may be empty."""
    return map_from_arrays(
        string_array_literal(entries.keys()), string_array_literal(entries.values())
    )
