"""Anomaly detection for daily brand sales, accounting for weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    struct,
    try_element_at,
    weekday,
)

from tillscope.operators.filters import drop_unparsed_rows
from tillscope.sources.scratch import Scratch


def unusual_sales_days(
    lines: DataFrame, scratch: Scratch, threshold: float = 5.0
) -> DataFrame:
    """Return days whose ``units`` differ from the brand's weekday median by more than ``threshold`` times ``spread``.

    ``usual_units`` is the median over all trading days on that weekday, and ``spread`` is the median absolute deviation
    (MAD). Both are robust to the outliers being detected. ``spread`` is floored at 1 when computing ``score``. A brand
    with no order lines on a trading day gets 0 units, which can also be flagged. The result is valid until ``scratch``
    is closed.
    """
    daily_sales = scratch.store(
        drop_unparsed_rows(lines, "order_day", "units")
        .groupBy("brandname", "order_day")
        .agg(F.sum("units").alias("units"))
    )
    # Densify to one row per brand and trading day, regardless of the number of order lines.
    trading_days = daily_sales.agg(collect_set("order_day")).scalar()
    dense_sales = (
        daily_sales.groupBy("brandname")
        .agg(map_from_entries(collect_list(struct("order_day", "units"))).alias("sold"))
        .withColumn("trading_days", trading_days)
        .withColumn("order_day", explode("trading_days"))
        .select(
            "brandname",
            "order_day",
            coalesce(try_element_at("sold", "order_day"), lit(0)).alias("units"),
        )
    )
    weekday_window = Window.partitionBy("brandname", weekday("order_day"))
    deviation = col("units") - col("usual_units")
    return (
        dense_sales.withColumn("usual_units", median("units").over(weekday_window))
        .withColumn("spread", median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .filter(F.abs("score") > threshold)
    )
