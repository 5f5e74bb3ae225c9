"""Cleaning, rounding and aggregation of numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from herdlake.functions.text import quote_identifier

# Differences below this are floating-point error caused by summation order.
TOLERANCE = 1e-9


def nan_to_null(column: str) -> Column:
    return F.expr(f"nanvl({quote_identifier(column)}, NULL)")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null and NaN return null rather than a bound."""
    exceeds_high = (value > high) & ~F.isnan(value)
    return F.when(value < low, low).when(value <= high, value).when(exceeds_high, high)


def round_to_bigint(column: str) -> Column:
    """Round to the nearest bigint, with ties away from zero. Return null on 64-bit overflow.

    Uses only doubles, whereas Spark's ``round`` converts every value via string and BigDecimal.
    """
    x = quote_identifier(column)
    rounded = f"IF(abs({x} - rint({x})) = 0.5D, {x} + signum({x}) / 2, rint({x}))"
    return F.expr(
        f"CAST(IF({x} >= -pow(2, 63) AND {x} < pow(2, 63), {rounded}, NULL) AS BIGINT)"
    )


def round_half_up(value: Column, digits: int) -> Column:
    """Round with ties away from zero, treating values within ``TOLERANCE`` of a tie as ties."""
    return F.round(value + F.signum(value) * TOLERANCE, digits)


def decimal_sum(column: str) -> Column:
    """Sum a count column as a decimal to avoid bigint overflow."""
    return F.sum(F.col(column).cast("decimal(19)"))


def mean_where(measure: str, column: str, code: str) -> Column:
    """Average ``measure`` over rows where ``column`` equals ``code``, like one cell of a pivot."""
    return F.avg(F.when(F.col(column) == code, F.col(measure)))


def stable_mean(percent: Column) -> Column:
    """Average a percentage in decimal arithmetic so the result is independent of row order.

    Use when ranking or comparing means, where floating-point error in ``avg`` could break ties.
    """
    return F.avg(percent.cast("decimal(18, 14)")).cast("double")


def has_variance(value: Column) -> Column:
    """Return whether the values in a group differ by more than floating-point error."""
    low, high = F.min(value), F.max(value)
    return high - low > F.greatest(F.abs(low), F.abs(high)) * 1e-13


def pearson_correlation(x: str, y: str) -> Column:
    """Compute the correlation over rows with both values non-null; null if either is constant.

    The built-in ``corr`` raises on a constant column, or returns a spurious value when that
    column's partial aggregates do not cancel exactly.
    """
    both_present = F.col(x).isNotNull() & F.col(y).isNotNull()
    is_defined = has_variance(F.when(both_present, F.col(x))) & has_variance(
        F.when(both_present, F.col(y))
    )
    denominator = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    return F.when(
        is_defined, clamp(F.try_divide(F.regr_sxy(y, x), denominator), -1.0, 1.0)
    )
