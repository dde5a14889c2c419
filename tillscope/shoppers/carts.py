"""Cart abandonment, cart-to-purchase matching and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, size, when

from tillscope.functions.arithmetic import null_to_zero, round_total
from tillscope.functions.clock import DAY, from_seconds
from tillscope.operators.itemsets import frequent_itemsets
from tillscope.operators.timeline import assign_time_frames
from tillscope.shoppers.journeys import with_action_seconds
from tillscope.sources.scratch import Scratch, materialize

CART_KEY = ["user_id", "product_id"]


def brand_cart_abandonment(actions: DataFrame) -> DataFrame:
    """Count purchased, removed and abandoned cart items per brand, and sum the abandoned value.

    An item is a (session, product) pair. It takes the minimum brand and maximum price of its add-to-cart events.
    """

    def when_carted(column: str) -> Column:
        return when(col("is_cart"), col(column))

    cart_items = (
        actions.filter(col("is_cart") | col("is_purchase") | col("is_removal"))
        .dropna(subset=["user_session", "product_id"])
        .groupBy("user_session", "product_id")
        .agg(
            F.min(when_carted("brand")).alias("brand"),
            F.max(when_carted("price")).alias("value"),
            *(
                bool_or(flag).alias(flag)
                for flag in ("is_cart", "is_purchase", "is_removal")
            ),
        )
        .filter("is_cart")
    )
    is_purchased = col("is_purchase")
    is_removed = col("is_removal")
    is_abandoned = ~is_purchased & ~is_removed
    return cart_items.groupBy("brand").agg(
        count("*").alias("items"),
        count_if(is_purchased).alias("bought"),
        count_if(is_removed & ~is_purchased).alias("removed"),
        count_if(is_abandoned).alias("abandoned"),
        null_to_zero(round_total(F.sum(when(is_abandoned, col("value"))))).alias(
            "abandoned_value"
        ),
    )


def cart_events(actions: DataFrame) -> DataFrame:
    """Select the user, product, ``second`` and ``is_purchase`` columns of add-to-cart and purchase events."""
    events = with_action_seconds(
        actions.filter(col("is_cart") | col("is_purchase")), *CART_KEY
    )
    return events.select(*CART_KEY, "second", "is_purchase")


def frame_cart_events(events: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Assign :func:`cart_events` to time frames.

    Each add-to-cart event shares a frame with the purchases made up to ``window_seconds`` later.
    """
    return assign_time_frames(
        events, window_seconds, when(col("is_purchase"), -window_seconds).otherwise(0)
    )


def match_carts(framed_events: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Match each add-to-cart event to the user's first purchase of that product 0 to ``window_seconds`` later.

    The events must be deduplicated. A running minimum in descending time order finds the next purchase without
    joining cart events to purchases.
    """
    latest_first_window = Window.partitionBy(*CART_KEY, "frame").orderBy(desc("second"))
    next_purchase_time = F.min(when(col("is_purchase"), col("second"))).over(
        latest_first_window
    )
    return (
        framed_events.withColumn("seconds_to_buy", next_purchase_time - col("second"))
        .filter(~col("is_purchase") & (col("seconds_to_buy") <= window_seconds))
        .select(
            *CART_KEY,
            from_seconds(col("second")).alias("cart_ts"),
            from_seconds(col("second") + col("seconds_to_buy")).alias("purchase_ts"),
            "seconds_to_buy",
        )
    )


def frequent_brand_sets(
    actions: DataFrame, support_denominator: int = 5000, min_baskets: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or more brands purchased in the same session.

    The minimum support is ``1 / support_denominator``. ``lift`` is the ratio of the observed support to the support
    expected if brands were purchased independently.
    """
    basket_items = (
        actions.filter("is_purchase")
        .select("user_session", "brand")
        .dropna()
        .toDF("basket", "item")
    )
    with Scratch(actions.sparkSession) as scratch:
        itemsets = frequent_itemsets(
            basket_items, scratch, support_denominator, min_baskets
        ).withColumnRenamed("items", "brands")
        return materialize(
            itemsets.select(
                "brands", size("brands").alias("set_size"), "baskets", "support", "lift"
            )
        )
