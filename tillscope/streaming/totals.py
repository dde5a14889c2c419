"""Streaming aggregations. Spark keeps running totals as state; each micro-batch writes the updated rows."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.arithmetic import null_to_zero, round_total
from tillscope.operators.ranking import descending_order, top_k_per_group
from tillscope.payments.fraud import fraud_counts
from tillscope.sales.geography import with_province
from tillscope.sales.prices import line_revenue
from tillscope.shoppers.rfm import ANCHOR_DAY, score_buyers, user_totals
from tillscope.sources.typed import typed_actions, typed_order_lines, typed_payments
from tillscope.streaming.live import StreamingJobStore

_FILES_PER_BATCH = 4


def track_hourly_revenue(
    raw_actions: DataFrame, live: StreamingJobStore
) -> StreamingQuery:
    """Maintain purchase counts and revenue over one-hour tumbling windows."""
    hourly_totals = (
        typed_actions(raw_actions)
        .filter("is_purchase")
        .groupBy(window("event_ts", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("purchases"), round_total(F.sum("price")).alias("revenue")
        )
    )
    return live.start(hourly_totals, _compact_upsert(live, ["hour_start"]))


def track_rfm_scores(
    raw_actions: DataFrame, live: StreamingJobStore, as_of: date = ANCHOR_DAY
) -> StreamingQuery:
    """Maintain each buyer's recency, frequency, spend and RFM score."""
    scores = score_buyers(user_totals(typed_actions(raw_actions)), as_of)
    return live.start(scores, live.table(["user_id"]).upsert)


def track_top_brands(
    raw_actions: DataFrame, live: StreamingJobStore, k: int = 5
) -> StreamingQuery:
    """Maintain a daily leaderboard of the top ``k`` brands by purchase count."""
    purchase_counts = (
        typed_actions(raw_actions)
        .filter("is_purchase")
        .dropna(subset=["event_day", "brand"])
        .groupBy("event_day", "brand")
        .agg(count("*").alias("purchases"))
    )
    leaderboard = live.table()

    def update_leaderboard(batch_df: DataFrame) -> None:
        # Counts never decrease, so the new top k must come from the previous top k or the updated brands.
        candidates = (
            batch_df.unionByName(leaderboard.read().drop("brand_rank"))
            if leaderboard.exists()
            else batch_df
        )
        latest_df = candidates.groupBy("event_day", "brand").agg(
            F.max("purchases").alias("purchases")
        )
        top_brands = top_k_per_group(
            latest_df,
            ["event_day"],
            k,
            descending_order("purchases", "brand"),
            "brand_rank",
        )
        leaderboard.replace(
            top_brands.select("event_day", "brand_rank", "brand", "purchases")
        )

    return live.start(purchase_counts, update_leaderboard)


def track_fraud_rate(
    raw_payments: DataFrame,
    live: StreamingJobStore,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain the fraud rate per payment method over sliding windows of wall-clock transaction time."""
    fraud_rates = (
        typed_payments(raw_payments)
        .groupBy(
            window("transaction_date", length, slide)["start"].alias("window_start"),
            "payment_method",
        )
        .agg(*fraud_counts())
        .withColumn("fraud_rate", col("frauds") / col("payment_count"))
    )
    return live.start(
        fraud_rates, _compact_upsert(live, ["window_start", "payment_method"])
    )


def track_province_sales(
    raw_order_lines: DataFrame, live: StreamingJobStore, cities: DataFrame
) -> StreamingQuery:
    """Maintain line counts, units and revenue by day and province. Unknown days or provinces are grouped as null."""
    sales = (
        with_province(typed_order_lines(raw_order_lines), cities)
        .groupBy("order_day", "province")
        .agg(
            count("*").alias("line_count"),
            null_to_zero(F.sum("units")).alias("units"),
            null_to_zero(round_total(F.sum(line_revenue()))).alias("revenue"),
        )
    )
    return live.start(sales, _compact_upsert(live, ["order_day", "province"]))


def _compact_upsert(
    live: StreamingJobStore, keys: list[str]
) -> Callable[[DataFrame], None]:
    """Return an upsert callback that repartitions small results to avoid one tiny file per state partition."""
    table = live.table(keys)
    return lambda batch_df: table.upsert(batch_df.repartition(_FILES_PER_BATCH, *keys))
