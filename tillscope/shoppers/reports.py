"""Published reports on shopper behaviour. Events are not deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillscope.functions.arithmetic import round_total
from tillscope.functions.parsing import written_hour
from tillscope.operators.ranking import descending_order, top_k

SALE_DAY = date(2019, 11, 12)
SALE_WEEK_START = date(2019, 11, 11)
SALE_WEEK_END = date(2019, 11, 17)
CART_REMOVAL = "remove_from_cart"


def top_brands_by_purchases(actions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` brands by purchase ``count``."""
    counts = (
        actions.filter("is_purchase").dropna(subset="brand").groupBy("brand").count()
    )
    return top_k(counts, k, descending_order("count", "brand"))


def hourly_revenue(actions: DataFrame, day: date = SALE_DAY) -> DataFrame:
    """Return ``revenue`` for each ``event_hour`` of ``day`` that has purchases.

    Day and hour come from the raw event time string. Purchases without an hour are grouped under null.
    """
    return (
        actions.filter(col("is_purchase") & col("event_time").contains(day.isoformat()))
        .groupBy(written_hour(col("event_time")).alias("event_hour"))
        .agg(round_total(F.sum("paid")).alias("revenue"))
        .orderBy("event_hour")
    )


def daily_arpu(
    actions: DataFrame,
    first_day: date = SALE_WEEK_START,
    last_day: date = SALE_WEEK_END,
) -> DataFrame:
    """Return purchases as a share of each day's actions, with one row per day and purchase event type.

    The dashboards call this share ``arpu``, although it involves neither prices nor users. For actual
    revenue per user, see :func:`tillscope.shoppers.revenue.daily_revenue_per_user`.
    """
    counts = (
        actions.filter(col("event_day").between(first_day, last_day))
        .groupBy("event_day", "event_type", "is_purchase")
        .count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("event_day"))
    return (
        counts.withColumn("arpu", F.round(share, 5))
        .filter("is_purchase")
        .select(col("event_day").alias("ymd_time"), "arpu")
    )


def conversion_counts(actions: DataFrame, exclude: str = CART_REMOVAL) -> DataFrame:
    """Count events by type, skipping types that contain the substring ``exclude``."""
    return (
        actions.filter(~col("event_type").contains(exclude))
        .groupBy("event_type")
        .count()
    )
