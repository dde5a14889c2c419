"""Approximate frequent values (heavy hitters), computed in one pass without shuffling the input rows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    spark_partition_id,
)

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count, regardless of row order.
_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 256


def frequent_values(
    df: DataFrame, columns: Mapping[str, Column], share: float, error: float
) -> DataFrame:
    """Find the values that account for at least ``share`` of the non-null rows in each named column.

    Returns ``column_name``, ``value``, ``estimated_rows`` and the exact ``total_rows``. Estimates never
    undercount, and overcount by at most ``error`` times the total, so no value that reaches ``share`` is
    missed, and none below ``share - error`` is returned. All columns must have the same type.
    """
    if not 0 < 2 * error <= share <= 1:
        raise ValueError("The error must be positive and at most half of the share.")
    num_counters = lit(math.ceil(_ERROR_FACTOR / error))
    max_candidates = lit(math.ceil(1 / (share - error)))

    unpivoted = (
        df.select(*(expr.alias(name) for name, expr in columns.items()))
        .unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
    )
    # Merge sketches in two stages so that no single task has to merge one from every input partition.
    partial_sketches = unpivoted.groupBy(
        "column_name", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    ).agg(
        call_function("approx_top_k_accumulate", col("value"), num_counters).alias(
            "sketch"
        ),
        count("*").alias("total_rows"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    )
    candidates = merged_sketches.select(
        "column_name", estimates.alias("value", "estimated_rows"), "total_rows"
    )
    return candidates.filter(col("estimated_rows") / col("total_rows") >= share)
