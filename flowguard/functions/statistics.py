"""Statistical expressions. Counts are cast to double, as their products can overflow a long."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, reflect, try_divide, when

# Part of Apache Commons Math, which ships with every Spark distribution.
_GAMMA_CLASS_NAME = "org.apache.commons.math3.special.Gamma"


def real(col: Column | str) -> Column:
    """Cast a column, given as a ``Column`` or by name, to double."""
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def total(col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(col), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(real(numerator), real(denominator))


def f1_score(
    true_positives: Column | str, support: Column | str, predicted_count: Column | str
) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if there are no true positives."""
    return coalesce(
        safe_divide(2 * real(true_positives), real(support) + real(predicted_count)),
        lit(0.0),
    )


def gini_decrease(
    left_count: Column,
    left_positives: Column,
    right_count: Column,
    right_positives: Column,
) -> Column:
    """Return a split's decrease in weighted Gini impurity, ``2 n p (1 - p)`` summed over children.

    This form avoids floating-point cancellation: it is exactly 0 if both children have the same
    positive rate.
    """
    rate_diff = safe_divide(left_positives, left_count) - safe_divide(
        right_positives, right_count
    )
    weight = safe_divide(
        2 * real(left_count) * real(right_count), left_count + right_count
    )
    return coalesce(weight * rate_diff * rate_diff, lit(0.0))


def chi_square_p_value(statistic: Column | str, dof: Column | str) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 with no degrees of freedom."""
    p_value = reflect(
        lit(_GAMMA_CLASS_NAME),
        lit("regularizedGammaQ"),
        real(dof) / 2,
        real(statistic) / 2,
    )
    return when(real(dof) > 0, p_value.cast("double")).otherwise(1.0)
