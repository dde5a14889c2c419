"""Price and revenue metrics by brand and SKU. Order lines are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, percentile_approx, year

from tillscope.functions.arithmetic import round_total
from tillscope.functions.clock import month_start
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.ranking import descending_order
from tillscope.operators.totals import running_totals
from tillscope.sales.reports import priced_lines


def line_revenue() -> Column:
    """Return integer units times the discounted unit price, or null if either failed to parse."""
    return col("units") * col("unit_price")


def brand_price_range(lines: DataFrame) -> DataFrame:
    """Return the minimum and maximum discounted unit price per brand, excluding free gifts."""
    return (
        priced_lines(lines)
        .groupBy("brandname")
        .agg(
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            count("*").alias("priced_lines"),
        )
    )


def brand_median_price(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the approximate median unit price per brand.

    The result is one of the brand's observed prices, with a relative rank error of at most ``1 / accuracy``.
    """
    return (
        priced_lines(lines)
        .groupBy("brandname")
        .agg(
            count("*").alias("priced_lines"),
            percentile_approx("unit_price", 0.5, accuracy).alias("median_price"),
        )
    )


def brand_weighted_price(lines: DataFrame) -> DataFrame:
    """Compute the volume-weighted price, paid-to-list price ratio and previous month's price per brand and month."""
    valid_lines = drop_unparsed_rows(
        priced_lines(lines), "units", "list_price", "order_day"
    )
    sales = valid_lines.filter((col("units") > 0) & (col("list_price") > 0))
    revenue = F.sum(line_revenue())
    monthly_prices = sales.groupBy(
        "brandname", month_start(col("order_day")).alias("month_start")
    ).agg(
        F.sum("units").alias("units"),
        (revenue / F.sum("units")).alias("weighted_price"),
        (revenue / F.sum(col("units") * col("list_price"))).alias("paid_ratio"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("brandname").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_prices.withColumn(
        "previous_price", F.max("weighted_price").over(previous_month_window)
    )


def article_revenue_pareto(lines: DataFrame) -> DataFrame:
    """Rank SKUs with positive revenue and compute their individual and cumulative revenue shares."""
    sku_revenue = (
        lines.dropna(subset="item_sku_id")
        .groupBy("item_sku_id")
        .agg(
            round_total(F.sum(line_revenue())).alias("revenue"),
            lit(1).alias("articles"),
        )
        .filter(col("revenue") > 0)
    )
    return running_totals(
        sku_revenue, descending_order("revenue", "item_sku_id"), ["revenue", "articles"]
    ).select(
        "item_sku_id",
        "revenue",
        col("running_articles").alias("revenue_rank"),
        (col("revenue") / col("total_revenue")).alias("share"),
        (col("running_revenue") / col("total_revenue")).alias("cumulative_share"),
    )
