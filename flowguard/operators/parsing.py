"""Parse raw lines into typed records and report a rejection reason for invalid lines.

Lines are split on every separator, with no quote handling or trimming. Fields that are not in the
layout are ignored. Numbers may be padded with spaces, but must be finite.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, get, lit, split, when

from flowguard.functions.literals import string_array_literal
from flowguard.functions.planning import with_column_no_pushdown
from flowguard.functions.records import is_finite_sql
from flowguard.layout import CONNECTION_LAYOUT, Layout
from flowguard.sources.lines import get_metadata_columns
from flowguard.sources.workspace import cached

BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

_IS_BAD = f"({is_finite_sql('n')}) IS NOT TRUE"

FAULT_SCHEMA = "reason string, field_count int, bad_field string"
FAULT_COLUMNS = ("reason", "field_count", "bad_field")

# The partition column written by ``route_lines``, and its two values.
ROUTE = "route"
RECORDS = "records"
QUARANTINE = "quarantine"


class ParsedLines(NamedTuple):
    """Valid records with their parsed fields, and rejects with their error details and raw text."""

    records: DataFrame
    rejects: DataFrame


def parse_lines(
    lines: DataFrame, labelled: bool | Column, layout: Layout = CONNECTION_LAYOUT
) -> DataFrame:
    """Add the layout's fields and the ``FAULT_COLUMNS`` to every line, valid or not.

    ``labelled`` specifies whether the label field is required. ``reason`` is null for a valid
    line. When the reason is ``BAD_NUMBER``, ``bad_field`` names the first invalid numeric field.
    """
    numeric_cols = layout.numbers
    raw_exprs = {
        field.name: f"get(_parts, {field.position - 1})" for field in layout.fields
    }
    numbers = F.expr(
        f"try_cast(array({', '.join(map(raw_exprs.get, numeric_cols))}) AS array<double>)"
    )
    split_df = lines.withColumn("_parts", split("line", re.escape(layout.separator)))
    typed_df = with_column_no_pushdown(split_df, "_numbers", numbers)
    field_exprs = raw_exprs | {
        name: f"_numbers[{i}]" for i, name in enumerate(numeric_cols)
    }

    field_count = coalesce(array_size("_parts"), lit(0))
    min_fields = when(lit(labelled), layout.width(True)).otherwise(layout.width(False))
    # array_contains returns null if there is a null and no match. NaN sorts above all doubles.
    all_finite = F.expr(
        "NOT array_contains(_numbers, double('-inf')) AND array_max(_numbers) < double('inf')"
        if numeric_cols
        else "true"
    )
    reason = (
        when((field_count >= min_fields) & all_finite, None)
        .when(F.expr("line IS NULL OR trim(line) = ''"), BLANK)
        .when(field_count < min_fields, TOO_FEW_FIELDS)
        .otherwise(BAD_NUMBER)
    )
    first_bad_pos = F.expr(f"array_position(transform(_numbers, n -> {_IS_BAD}), true)")
    error_cols = {
        "field_count": field_count,
        "bad_field": when(
            col("reason") == BAD_NUMBER,
            get(string_array_literal(numeric_cols), first_bad_pos - 1),
        ),
    }
    validated_df = typed_df.withColumn("reason", reason).withColumns(error_cols)
    select_exprs = (f"{expr} AS `{name}`" for name, expr in field_exprs.items())
    return validated_df.selectExpr("* EXCEPT (_parts, _numbers)", *select_exprs)


def is_valid() -> Column:
    """Return a predicate that is true for valid rows of ``parse_lines``."""
    return col("reason").isNull()


def valid_records(
    lines: DataFrame, labelled: bool | Column, layout: Layout = CONNECTION_LAYOUT
) -> DataFrame:
    """Return the metadata columns and parsed fields of every valid line."""
    valid_df = parse_lines(lines, labelled, layout).filter(is_valid())
    return valid_df.select(*get_metadata_columns(lines), *layout.names)


def rejected_lines(lines: DataFrame, labelled: bool | Column) -> DataFrame:
    """Return the metadata columns, error details and raw text of every invalid line."""
    rejected_df = parse_lines(lines, labelled).filter(~is_valid())
    return rejected_df.select(*get_metadata_columns(lines), *FAULT_COLUMNS, "line")


def _select_routing_columns(
    parsed_df: DataFrame, metadata_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    rejected_text = when(~is_valid(), col("line")).alias("line")
    return parsed_df.select(*metadata_cols, *columns, *FAULT_COLUMNS, rejected_text)


def _split_by_validity(
    df: DataFrame, valid: Column, metadata_cols: Sequence[str], columns: Sequence[str]
) -> ParsedLines:
    return ParsedLines(
        df.filter(valid).select(*metadata_cols, *columns),
        df.filter(~valid).select(*metadata_cols, *FAULT_COLUMNS, "line"),
    )


def route_lines(
    parsed_df: DataFrame,
    metadata_cols: Sequence[str],
    columns: Sequence[str],
    path: str,
) -> ParsedLines:
    """Write parsed lines to the ``<path>/route=records`` or ``<path>/route=quarantine`` partition.

    A single write parses each line once, with no caching or shuffle. Any existing table at the
    path is overwritten. Returns both partitions, read back from storage.
    """
    route = when(is_valid(), RECORDS).otherwise(QUARANTINE)
    routed_df = _select_routing_columns(parsed_df, metadata_cols, columns).withColumn(
        ROUTE, route
    )
    writer = routed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=ROUTE)
    stored_df = routed_df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return _split_by_validity(stored_df, col(ROUTE) == RECORDS, metadata_cols, columns)


def split_lines(
    lines: DataFrame, path: str, layout: Layout = CONNECTION_LAYOUT
) -> ParsedLines:
    """Parse labelled lines and write them with ``route_lines``, keeping all fields."""
    return route_lines(
        parse_lines(lines, True, layout),
        get_metadata_columns(lines),
        layout.names,
        path,
    )


@contextmanager
def sift_lines(
    lines: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    wanted: Column,
    columns: Sequence[str],
    layout: Layout = CONNECTION_LAYOUT,
) -> Iterator[ParsedLines]:
    """Parse lines in a single pass, without requiring labels, and yield the records and rejects.

    ``enrich`` adds columns, such as a score, and must handle the null fields of invalid lines.
    Only records matching ``wanted`` are kept, with their metadata columns and ``columns``, so a
    detector caches its alerts rather than all of the traffic.
    """
    filtered_df = enrich(parse_lines(lines, False, layout)).filter(~is_valid() | wanted)
    with cached(
        _select_routing_columns(filtered_df, get_metadata_columns(lines), columns)
    ) as cached_df:
        # Populate the cache first, or concurrent writers would each parse the lines again.
        cached_df.count()
        yield _split_by_validity(
            cached_df, is_valid(), get_metadata_columns(lines), columns
        )
