"""Flag and drop the first data row of an export and its duplicates.

The sales reports treat the first data row as a second header line and exclude every copy of it.
"""

import functools
import operator

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, col, lit

from tillscope.functions.parsing import blank_to_null

FIRST_ROW_COPY = "is_first_row_copy"


def first_numbered_row(raw_df: DataFrame) -> Row | None:
    """Return the row with the lowest ``line_no``, or None if the DataFrame is empty."""
    return raw_df.orderBy(asc_nulls_last("line_no")).first()


def mark_row_copies(raw_df: DataFrame, first_row: Row | None) -> DataFrame:
    """Add an ``is_first_row_copy`` flag for rows that match ``first_row`` on every column except ``line_no``.

    Rows are compared before casting, so ``2.0`` does not match ``2``. Nulls and empty strings compare equal.
    """
    if first_row is None:
        return raw_df.withColumn(FIRST_ROW_COPY, lit(False))
    match_conditions = (
        blank_to_null(col(f"`{name}`")).eqNullSafe(value or None)
        for name, value in first_row.asDict().items()
        if name != "line_no"
    )
    return raw_df.withColumn(
        FIRST_ROW_COPY, functools.reduce(operator.and_, match_conditions)
    )


def mark_first_row_copies(raw_df: DataFrame) -> DataFrame:
    """Flag the row with the lowest ``line_no`` and its duplicates."""
    return mark_row_copies(raw_df, first_numbered_row(raw_df))


def without_first_row_copies(marked: DataFrame) -> DataFrame:
    """Drop the flagged rows and the flag column."""
    return marked.filter(~col(FIRST_ROW_COPY)).drop(FIRST_ROW_COPY)
