"""Join helpers for nullable and skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillscope.operators.frequent import frequent_values

HOT_KEY_ROWS_SETTING = "spark.tillscope.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_HOT_KEY_SHARE = 0.001
_SALT_BUCKETS = 1024
_BROADCAST_KEY_BYTES = 64 << 20
_BYTES_PER_KEY_ROW = 48


def null_safe_semi_join(
    df: DataFrame, materialized_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join key occurs in ``materialized_df``, using null-safe equality.

    The size of the lookup keys is estimated first. Up to 64 MB they are broadcast, so ``df`` is filtered without
    a shuffle. Above that threshold, both sides are shuffled.
    """
    lookup_keys = materialized_df.select(
        *(col(key).alias(f"_wanted_{key}") for key in keys)
    )
    key_text = concat_ws(
        "", *(col(name).cast("string") for name in lookup_keys.columns)
    )
    if (
        lookup_keys.agg(F.sum(octet_length(key_text) + _BYTES_PER_KEY_ROW)).first()[0]
        or 0
    ) <= _BROADCAST_KEY_BYTES:
        lookup_keys = broadcast(lookup_keys)
    return df.join(
        lookup_keys,
        [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys],
        "left_semi",
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose join key does not occur in ``other``, using null-safe equality."""
    other_keys = other.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return df.join(
        other_keys,
        [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys],
        "left_anti",
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> list[int]:
    """Return the hashes of skewed keys, for use with :func:`salted_join`.

    A key is hot if it accounts for at least 0.1% of all rows, which bounds the result size, and has at least
    ``spark.tillscope.hotKeyRows`` rows. Detection takes one scan, which is skipped if
    ``row_count`` is given and is below that threshold.
    """
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if row_count is not None and row_count < min_rows:
        return []
    frequent_keys = frequent_values(
        df, {"key": xxhash64(*keys)}, _HOT_KEY_SHARE, _HOT_KEY_SHARE / 2
    )
    return [
        row.value
        for row in frequent_keys.filter(col("estimated_rows") >= min_rows).collect()
    ]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup with one row per key, salting hot keys to spread them across tasks.

    Rows with a hot key are salted with a hash of their content, so the salt is deterministic across task retries,
    and the matching lookup row is replicated to every salt bucket. Other keys are joined as usual. The result
    matches an unsalted join regardless of which keys are in ``hot_keys``.
    """
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    num_buckets = (
        when(xxhash64(*keys).isin(list(hot_keys)), _SALT_BUCKETS)
        .otherwise(1)
        .cast("long")
    )
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), num_buckets))
    # Align the key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    ``df`` is scanned up to three times, so it should be materialized. Rows with null keys get null aggregates.
    """
    group_totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return salted_join(
        df, group_totals, keys, find_hot_keys(df, keys, row_count), "left"
    )
