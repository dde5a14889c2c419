"""Global and per-group top-k selection, with ties broken by name."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    nullif,
    row_number,
)


def descending_order(value_col: str, name_col: str) -> list[Column]:
    """Return a sort order by value descending, then name ascending by code point, with nulls last in both."""
    return [desc_nulls_last(value_col), asc_nulls_last(name_col)]


def label_order(column: str, labels: Iterable[str]) -> Column:
    """Return a sort order by position in ``labels``. Unlisted values sort last."""
    return nullif(
        array_position(lit(list(labels)), col(column)), lit(0)
    ).asc_nulls_last()


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Return the first ``k`` rows. Each task keeps a local top ``k``, which avoids a global sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a skewed group costs no more than
    a small one.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_k_per_group(df, keys, 1, order, "_rank").drop("_rank")


def mode_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the mode of ``column`` per group, with its ``count``. Null counts as a value but ranks last in ties."""
    return first_per_key(
        df.groupBy(*keys, column).count(), keys, descending_order("count", column)
    )
