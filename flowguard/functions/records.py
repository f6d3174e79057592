"""Column expressions over the fields of a connection record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, format_string, try_element_at, when

from flowguard.functions.literals import string_map_literal
from flowguard.layout import CONNECTION_LAYOUT, Layout
from flowguard.schema import ATTACK, CATEGORICAL, FEATURES, LABEL, NORMAL

# An alert message is the header followed by one line per categorical field.
ALERT_HEADER = "ALARM! ALARM! ALARM!\nAttack on network:"
ALERT_LINE_TEMPLATE = " \n {name}: %s"

# Boundaries for bucketing durations and byte counts by order of magnitude.
SIZE_BUCKET_SPLITS = (1, 10, 100, 1_000, 10_000, 100_000, 1_000_000)


def is_finite_sql(col_name: str) -> str:
    """Return a SQL predicate that tests for a finite value. Spark orders NaN above infinity."""
    return f"abs(`{col_name}`) < double('inf')"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if({is_finite_sql(col_name)}, `{col_name}`, NULL)")


def is_complete(
    features: Sequence[str] = FEATURES, categorical_cols: Sequence[str] = CATEGORICAL
) -> Column:
    """Return true if no feature is null, NaN or infinite; otherwise false or null."""
    checks = [
        f"`{name}` IS NOT NULL" if name in categorical_cols else is_finite_sql(name)
        for name in features
    ]
    return expr(" AND ".join(checks))


def is_attack(layout: Layout = CONNECTION_LAYOUT) -> Column:
    """Return true unless the label exactly matches the normal label. Null counts as an attack."""
    return ~col(layout.label).eqNullSafe(layout.normal)


def is_flagged(prediction_col: str = "predicted") -> Column:
    """Return true if the prediction is not 'normal'. Works for binary and attack-family models."""
    return col(prediction_col) != NORMAL


def class_name(attack_flag: Column) -> Column:
    """Map true to 'attack' and false to 'normal', preserving nulls."""
    return when(attack_flag, ATTACK).when(~attack_flag, NORMAL)


def lookup_attack_family(taxonomy: Mapping[str, str], label_col: str = LABEL) -> Column:
    """Look up the label's attack family by exact match, or null if it is not in the taxonomy."""
    return try_element_at(string_map_literal(taxonomy), col(label_col))


def size_bucket(col_name: str) -> Column:
    """Return the bucket index, 0 to 7: the count of ``SIZE_BUCKET_SPLITS`` at or below a value."""
    return expr(
        " + ".join(f"double(`{col_name}` >= {split})" for split in SIZE_BUCKET_SPLITS)
    )


def format_alert_message(
    template: str | None = None, layout: Layout = CONNECTION_LAYOUT
) -> Column:
    """Format a record's alert message. ``template`` takes one ``%s`` per categorical field."""
    lines = (ALERT_LINE_TEMPLATE.format(name=name) for name in layout.categorical)
    return format_string(template or ALERT_HEADER + "".join(lines), *layout.categorical)
