"""Global and running totals that avoid shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, try_divide

from tillscope.functions.arithmetic import null_to_zero
from tillscope.sources.scratch import materialize


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column as a scalar subquery, usable in expressions on any DataFrame."""
    return df.agg(F.sum(column)).scalar()


def share_of_total(df: DataFrame, column: str) -> Column:
    """Return each row's fraction of the column's sum, or null if that sum is 0."""
    return try_divide(col(column), grand_total(df, column))


def running_totals(
    df: DataFrame, order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>``, the sum up to and including each row, and ``total_<column>``.

    An unpartitioned window would sort the whole table in one task. Instead, the rows are range-partitioned
    by the sort order, and each partition's running sum is offset by the totals of the preceding
    partitions. ``order`` must have no ties, and the columns must not contain nulls.
    """
    # Range bounds are randomly sampled, so materialize the partitioned rows before using them twice.
    observation = Observation()
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(
        partitioned.observe(
            observation, (null_to_zero(F.max("_range")) + 1).alias("count")
        )
    )

    # One row per shuffle partition regardless of table size, so it is safe to sort in one task and broadcast.
    range_sums = partitioned.groupBy("_range").agg(
        *(F.sum(c).alias(c) for c in columns)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_sums.select(
        "_range",
        *(
            null_to_zero(F.sum(c).over(preceding_window)).alias(f"running_{c}")
            for c in columns
        ),
        *(F.sum(c).over(full_window).alias(f"total_{c}") for c in columns),
    )

    # Assign one range per task; hash partitioning would give some tasks several ranges and leave others empty.
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.repartitionById(observation.get["count"], "_range")
        .join(broadcast(offsets), "_range")
        .withColumns(
            {
                f"running_{c}": col(f"running_{c}") + F.sum(c).over(running_window)
                for c in columns
            }
        )
        .drop("_range")
    )


def with_global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, as ``rank_col``. ``order`` must have no ties."""
    ranked = running_totals(df.withColumn("row", lit(1)), order, ["row"])
    return ranked.select(*df.columns, col("running_row").alias(rank_col))
