"""Column expressions for totals, ratios and scores."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

_GUARD_DIGITS = 6


def round_total(total: Column, scale: int = 2) -> Column:
    """Round a sum of doubles half away from zero, independent of summation order.

    Floating-point error can put a sum that should end in exactly half a cent just above or below it,
    depending on partitioning. Rounding with guard digits first makes the result deterministic.
    """
    return F.round(F.round(total, scale + _GUARD_DIGITS), scale)


def null_to_zero(value: Column) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def linear_score(weights: Mapping[str, float], intercept: float = 0) -> Column:
    """Return ``intercept`` plus the weighted sum of the named columns, or null if any of them is null."""
    return sum((col(name) * weight for name, weight in weights.items()), lit(intercept))
