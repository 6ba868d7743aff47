"""Exact money sums, explicit rounding and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are cents; summing them as decimals keeps totals exact.
MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c: Column | str) -> Column:
    """A price as an exact decimal of cents, NULL read as 0."""
    return F.coalesce(_col(c).cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a double half up by one explicit formula: ``floor(x * 10^p + 0.5) / 10^p``."""
    scale = 10.0 ** places
    return (F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
