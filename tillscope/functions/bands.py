"""Column expressions that bin numeric values into labeled bands."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def label_edges(upper_bounds: Sequence[int]) -> dict[str, int]:
    """Map range labels to ascending upper bounds: ``(100, 300)`` gives the labels ``0-100`` and ``101-300``."""
    lower_bounds = [0, *(upper + 1 for upper in upper_bounds)]
    return {
        f"{lower}-{upper}": upper for lower, upper in zip(lower_bounds, upper_bounds)
    }


def band_by_upper_edge(
    value: Column, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose upper bound is at least the value. Larger values and nulls get ``default``."""
    return _first_match(
        ((value <= upper, label) for label, upper in upper_bounds.items()), default
    )


def band_by_inclusive_range(
    value: Column, ranges: Mapping[str, tuple[int, int]], default: str | None = None
) -> Column:
    """Return the first label whose inclusive range contains the value. Other values and nulls get ``default``.

    A range whose start is greater than its end wraps around, e.g. the hours ``(23, 5)`` span midnight.
    """

    def in_range(start: int, end: int) -> Column:
        return (
            value.between(start, end)
            if start <= end
            else (value >= start) | (value <= end)
        )

    return _first_match(
        ((in_range(*bounds), label) for label, bounds in ranges.items()), default
    )


def tier_by_threshold(value: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the label of the highest threshold that the value strictly exceeds, or null if there is none."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return _first_match(
        ((value > thresholds[label], label) for label in sorted_labels), None
    )


def count_thresholds_exceeded(value: Column, thresholds: Iterable[float]) -> Column:
    """Count the thresholds that the value strictly exceeds. Return 0 for null."""
    return sum(
        (when(value > threshold, 1).otherwise(0) for threshold in thresholds), lit(0)
    )


def _first_match(cases: Iterable[tuple[Column, str]], default: str | None) -> Column:
    return coalesce(
        *(when(condition, label) for condition, label in cases),
        lit(default).cast("string"),
    )
