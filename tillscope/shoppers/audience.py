"""Approximate audience sizes using fixed-size sketches, which avoid shuffling the full event log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.frequent import frequent_values
from tillscope.shoppers.reports import top_brands_by_purchases

# Sketches of size 2 ** 14 have a standard error of 0.8% and are nearly exact at low cardinalities.
SKETCH_BITS = 14


def daily_user_sketches(actions: DataFrame) -> DataFrame:
    """Aggregate actions to one row per day with ``action_count`` and HyperLogLog sketches ``users`` and ``buyers``."""
    user_id = col("user_id")
    return (
        drop_unparsed_rows(actions.dropna(subset="user_id"), "event_day")
        .groupBy("event_day")
        .agg(
            count("*").alias("action_count"),
            hll_sketch_agg(user_id, SKETCH_BITS).alias("users"),
            hll_sketch_agg(when(col("is_purchase"), user_id), SKETCH_BITS).alias(
                "buyers"
            ),
        )
    )


def active_users_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily active users, daily buyers and rolling 7-day active users from :func:`daily_user_sketches`."""
    is_window_end = col("event_day") == col("week_end")
    return (
        sketches.withColumn(
            "week_end", explode(array(*(date_add("event_day", n) for n in range(7))))
        )
        .groupBy("week_end")
        .agg(
            F.max(when(is_window_end, col("action_count"))).alias("action_count"),
            F.max(when(is_window_end, hll_sketch_estimate("users"))).alias(
                "active_users"
            ),
            F.max(when(is_window_end, hll_sketch_estimate("buyers"))).alias("buyers"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users_7d"),
        )
        .dropna(subset="action_count")
        .withColumnRenamed("week_end", "event_day")
    )


def active_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users and buyers in an inclusive date range from :func:`daily_user_sketches`."""
    return sketches.filter(col("event_day").between(start_date, end_date)).agg(
        hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
    )


def heavy_hitters(
    actions: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id", "brand"),
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column, such as guest accounts and crawlers."""
    frequent_items = frequent_values(
        actions, {name: col(name) for name in columns}, min_share, max_error
    )
    return frequent_items.withColumnRenamed("value", "heavy_value")


def brand_audience_overlap(actions: DataFrame, k: int = 20) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the ``k`` best-selling brands."""
    top_brands = top_brands_by_purchases(actions, k).select("brand")
    # Aggregation leaves at most k rows, one sketch per brand, so the unpartitioned window and self-join are cheap.
    brand_sketches = (
        actions.join(broadcast(top_brands), "brand", "left_semi")
        .groupBy("brand")
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        .withColumn("place", row_number().over(Window.orderBy("brand")))
    )
    left = brand_sketches.toDF("brand_a", "users_a", "place")
    right = (
        brand_sketches.toDF("brand_b", "users_b", "place")
        .filter(col("place") > 1)
        .withColumn("place", explode(sequence(lit(1), col("place") - 1)))
    )
    union_size = theta_sketch_estimate(theta_union("users_a", "users_b", SKETCH_BITS))
    overlap_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return left.join(right, "place").select(
        "brand_a",
        "brand_b",
        union_size.alias("either_users"),
        least(overlap_size, union_size).alias("both_users"),
    )
