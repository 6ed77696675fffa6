"""Rounding, division and money arithmetic that never fail on zero, null or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_sql(double_expr: str, precision: int, scale: int) -> str:
    """Build SQL that rounds a double's shortest decimal representation half away from zero; null on overflow.

    This matches Spark's cast, which converts every value to a string first. Only values near a rounding tie
    need that conversion. The rest use an arithmetic path that is exact up to 12 digits and several times faster.
    """
    decimal_type = f"decimal({precision},{scale})"
    scaled = f"{double_expr} * 1e{scale}"
    use_fast_path = f"abs({scaled} - rint({scaled})) < 0.499D AND abs({scaled}) < 9e{min(precision, 12) - 1}"
    fast_path_sql = (
        f"CAST(CAST(rint({scaled}) AS bigint) AS decimal(12,0)) * 1e-{scale}BD"
    )
    return f"if({use_fast_path}, CAST({fast_path_sql} AS {decimal_type}), try_cast({double_expr} AS {decimal_type}))"


def safe_divide(
    numerator: Column, denominator: Column, places: int | None = 6
) -> Column:
    """Divide as doubles, rounding unless ``places`` is None. Return null for a null or zero denominator."""
    quotient = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return quotient if places is None else F.round(quotient, places)


def exact_divide(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide amounts, prices or rates as decimals, rounding the exact quotient half away from zero.

    Spark first rounds a decimal quotient to the scale of its result type. Widening the numerator raises
    that scale to 21, which prevents double-rounding errors with a 12-digit denominator.
    """
    return F.round(F.try_divide(numerator.cast("decimal(19,8)"), denominator), places)


def cents_to_dollars(cents: Column) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return (cents.cast("decimal(19,0)") / 100).cast("decimal(19,2)")


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation of two non-null columns; null if either is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance,
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)),
    )


def exact_mean(column: str) -> Column:
    """Return an aggregate for a decimal column's mean as a double, avoiding the limited scale of ``avg``."""
    return safe_divide(F.sum(column), F.count(column), places=None)
