"""Exactly rounded ratios, conditional sums and chi-square p-values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    java_method,
    lit,
    nullifzero,
    when,
    zeroifnull,
)


def scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``scale * numerator / denominator`` rounded half up to an integer.

    Uses integer arithmetic so that exact halves always round correctly. The result is null if
    ``denominator`` is 0.
    """
    return call_function(
        "div", 2 * scale * numerator + denominator, nullifzero(2 * denominator)
    )


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return ``numerator / denominator`` rounded half up to ``decimals`` decimal places."""
    return scaled_ratio(numerator, denominator, 10**decimals) / 10**decimals


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(count_col))))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value, or 1 if there are no degrees of freedom."""
    # Use the regularised upper incomplete gamma function from Commons Math, bundled with Spark.
    p_value = java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        dof / 2.0,
        statistic / 2.0,
    )
    return when(dof > 0, p_value.cast("double")).otherwise(1.0)
