"""Order-level metrics and return rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from tillscope.functions.arithmetic import null_to_zero, round_total
from tillscope.sales.prices import line_revenue


def daily_order_value(lines: DataFrame) -> DataFrame:
    """Compute daily order count, revenue, average lines per order and average order value.

    Each order is attributed to the earliest date among its lines. Orders with no valid date are grouped under null.
    """
    orders = (
        lines.dropna(subset="sale_ord_id")
        .groupBy("sale_ord_id")
        .agg(
            F.min("order_day").alias("order_day"),
            count("*").alias("lines"),
            F.sum(line_revenue()).alias("value"),
        )
    )
    daily_totals = orders.groupBy("order_day").agg(
        count("*").alias("orders"),
        avg("lines").alias("lines_per_order"),
        null_to_zero(round_total(F.sum("value"))).alias("revenue"),
    )
    return daily_totals.withColumn("order_value", col("revenue") / col("orders"))


def brand_return_rates(lines: DataFrame) -> DataFrame:
    """Compute units sold, units returned, refund amount and return rate per brand.

    A return is a line with negative units. Other sales metrics are net of returns, which masks high return rates.
    """
    units = col("units")
    brand_totals = lines.groupBy("brandname").agg(
        null_to_zero(F.sum(when(units > 0, units))).alias("sold_units"),
        null_to_zero(-F.sum(when(units < 0, units))).alias("returned_units"),
        null_to_zero(round_total(F.sum(when(units < 0, -line_revenue())))).alias(
            "refunded"
        ),
    )
    return brand_totals.withColumn(
        "return_rate", try_divide("returned_units", "sold_units")
    )
