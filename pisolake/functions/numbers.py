"""Column expressions that convert doubles to whole euros and rounded percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, rint, signum, when

_BIGINT_LIMIT = 2.0**63


def truncate_to_bigint(amount: Column) -> Column:
    """Truncate a double toward zero, returning null if it is non-finite or overflows a bigint."""
    # The cast alone would clamp exactly 2**63 to the maximum bigint.
    return nullif(amount, lit(_BIGINT_LIMIT)).try_cast("bigint")


def percent_half_even(fraction: Column) -> Column:
    """Convert a fraction to a one-decimal percentage, rounding half to even."""
    return _normalize_negative_zero(rint(fraction * 100 * 10) / 10)


def percent_half_away(fraction: Column) -> Column:
    """Convert a fraction to a one-decimal percentage, rounding half away from zero.

    `round` uses the same rounding mode, but converts every value to a decimal via a string.
    """
    tenths = fraction * 100 * 10
    nearest = rint(tenths)
    is_tie = F.abs(tenths - nearest) == 0.5
    rounded = when(is_tie, tenths + signum(tenths) / 2).otherwise(nearest)
    return _normalize_negative_zero(rounded / 10)


def _normalize_negative_zero(value: Column) -> Column:
    return value + 0.0
