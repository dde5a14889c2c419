"""The bands that payment reports and fraud models group by."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillscope.functions.bands import (
    band_by_inclusive_range,
    band_by_upper_edge,
    label_edges,
)

# Bands used in published reports: customer age in years, account age in days, amount, and hour of day.
AGE_BANDS = {"0-18": (0, 18), "19-35": (19, 35), "36-51": (36, 51), "52-100": (52, 100)}
ACCOUNT_AGE_EDGES = (100, 300)
AMOUNT_EDGES = (100, 500, 1000)
NIGHT_SLOT = "23-5"
TIME_SLOTS = {NIGHT_SLOT: (23, 5), "6-10": (6, 10), "11-17": (11, 17)}
EVENING_SLOT = "18-22"


def account_band(edges: Sequence[int] = ACCOUNT_AGE_EDGES) -> Column:
    """Bucket account age into ``0-100``, ``101-300`` or ``301+``. Negatives map to the first, nulls to the last."""
    return band_by_upper_edge(
        col("account_age_days"), label_edges(edges), f"{edges[-1] + 1}+"
    )


def amount_band(edges: Sequence[int] = AMOUNT_EDGES) -> Column:
    """Bucket amounts into bands from ``0-100`` to ``1000up``. Negatives map to the first, nulls to the last."""
    return band_by_upper_edge(
        col("transaction_amount"), label_edges(edges), f"{edges[-1]}up"
    )


def time_slot() -> Column:
    """Bucket the transaction hour by time of day. Hours outside 0 to 23 map to night, nulls to evening."""
    return band_by_inclusive_range(col("transaction_hour"), TIME_SLOTS, EVENING_SLOT)
