"""Recipes that each demonstrate one DataFrame operation on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, row_number

from tillscope.functions.bands import label_edges
from tillscope.operators.first_row import (
    mark_first_row_copies,
    without_first_row_copies,
)
from tillscope.operators.ranking import (
    label_order,
    descending_order,
    mode_by,
    top_k,
    top_k_per_group,
)
from tillscope.operators.totals import share_of_total
from tillscope.payments.bands import AMOUNT_EDGES, amount_band
from tillscope.payments.fraud import fraud_counts
from tillscope.sales.prices import line_revenue
from tillscope.sales.views import LINES_OF_UNKNOWN_PROVINCES, run_sql
from tillscope.shoppers.reports import CART_REMOVAL, SALE_WEEK_END, SALE_WEEK_START
from tillscope.sources.exports import ORDER_LINES
from tillscope.sources.tables import (
    read_actions,
    read_cities,
    read_order_lines,
    read_payments,
    read_raw,
)
from tillscope.sources.typed import typed_order_lines


def order_line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the brand and unit price of each order line."""
    return read_order_lines(spark, data_dir).select(
        "line_no", "brandname", "unit_price"
    )


def order_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each order line."""
    return (
        read_order_lines(spark, data_dir)
        .select("line_no", "units", "unit_price")
        .withColumn("revenue", line_revenue())
    )


def order_line_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order line's city and province IDs, renamed to match the city dimension."""
    column_mapping = {
        "user_site_city_id": "dim_city_id",
        "user_site_province_id": "dim_province_id",
    }
    return (
        read_order_lines(spark, data_dir)
        .select("line_no", *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def branded_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions with a non-null brand."""
    return (
        read_actions(spark, data_dir)
        .dropna(subset="brand")
        .select("user_id", "event_type", "brand")
    )


def purchase_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions whose event type contains ``purchase``."""
    return (
        read_actions(spark, data_dir)
        .filter("is_purchase")
        .select("user_id", "event_type", "price")
    )


def actions_without_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions whose event type is non-null and does not contain ``remove_from_cart``."""
    is_removal = col("event_type").contains(CART_REMOVAL)
    return (
        read_actions(spark, data_dir)
        .filter(~is_removal)
        .select("user_id", "event_type", "product_id")
    )


def large_or_nightly_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero fraudulent payments that exceed 1,000 or were made between 23:00 and 05:59."""
    amount = col("transaction_amount")
    hour = col("transaction_hour")
    condition = (
        (col("is_fraudulent") == 1)
        & (amount != 0)
        & ((amount > 1000) | (hour >= 23) | (hour <= 5))
    )
    return (
        read_payments(spark, data_dir).filter(condition).select("line_no", amount, hour)
    )


def sale_week_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions within the sale week, including its start and end dates."""
    in_sale_week = col("event_day").between(SALE_WEEK_START, SALE_WEEK_END)
    return (
        read_actions(spark, data_dir)
        .filter(in_sale_week)
        .select("user_id", "event_type", "event_day")
    )


def complete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a non-null amount, method, category and fraud label."""
    columns = (
        "line_no",
        "transaction_amount",
        "payment_method",
        "product_category",
        "is_fraudulent",
    )
    return read_payments(spark, data_dir).select(*columns).dropna()


def reported_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines, excluding the first row and its duplicates."""
    filtered_lines = without_first_row_copies(
        mark_first_row_copies(read_raw(spark, data_dir, ORDER_LINES))
    )
    return typed_order_lines(filtered_lines).select("line_no", "brandname", "units")


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line number and row count of each duplicated transaction."""
    transactions = (
        read_payments(spark, data_dir)
        .dropna(subset="transaction_id")
        .groupBy("transaction_id")
    )
    counts = transactions.agg(
        F.min("line_no").alias("first_line_no"), count("*").alias("row_count")
    )
    return counts.filter(col("row_count") > 1).drop("transaction_id")


def daily_sales_and_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join daily units sold with daily payment and fraud counts."""
    sales = (
        read_order_lines(spark, data_dir)
        .groupBy(col("order_day").alias("day"))
        .agg(F.sum("units").alias("units"))
    )
    payments = (
        read_payments(spark, data_dir)
        .groupBy(col("payment_day").alias("day"))
        .agg(*fraud_counts())
    )
    return sales.join(payments, "day")


def province_units_per_city_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join province unit totals to the city dimension. Each total fans out to every city row in the province."""
    province_units = (
        read_order_lines(spark, data_dir)
        .groupBy("user_site_province_id")
        .agg(F.sum("units").alias("province_units"))
    )
    joined = read_cities(spark, data_dir).join(
        province_units, col("dim_province_id") == col("user_site_province_id")
    )
    return joined.select(
        "line_no", "dim_city_name", "dim_province_name", "province_units"
    )


def payment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all payments."""
    return read_payments(spark, data_dir).agg(count("*").alias("payment_count"))


def actions_by_day_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by day and event type."""
    return read_actions(spark, data_dir).groupBy("event_day", "event_type").count()


def units_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum integer units and fractional quantities by brand."""
    sums = F.sum("units").alias("units"), F.sum("quantity").alias("quantity")
    return read_order_lines(spark, data_dir).groupBy("brandname").agg(*sums)


def mean_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean payment amount per product category."""
    return (
        read_payments(spark, data_dir)
        .groupBy("product_category")
        .agg(avg("transaction_amount").alias("mean_amount"))
    )


def frauds_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraudulent payments per method in a single pass."""
    return read_payments(spark, data_dir).groupBy("payment_method").agg(*fraud_counts())


def total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units across all brands."""
    return units_by_brand(spark, data_dir).agg(F.sum("units").alias("units"))


def payment_method_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's percentage of the total payment count."""
    counts = read_payments(spark, data_dir).groupBy("payment_method").count()
    return counts.withColumn("percentage", share_of_total(counts, "count") * 100)


def last_day_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last activity date of each user."""
    users = read_actions(spark, data_dir).dropna(subset="user_id").groupBy("user_id")
    return users.agg(F.max("event_day").alias("last_day"))


def usual_method_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent payment method per product category."""
    return mode_by(
        read_payments(spark, data_dir), ["product_category"], "payment_method"
    )


def method_ranks_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by descending payment count within each product category."""
    counts = (
        read_payments(spark, data_dir)
        .groupBy("product_category", "payment_method")
        .count()
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        *descending_order("count", "payment_method")
    )
    return counts.withColumn("method_rank", row_number().over(rank_window))


def payments_by_falling_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort payments by descending amount, with nulls last."""
    amounts = read_payments(spark, data_dir).select("line_no", "transaction_amount")
    return amounts.orderBy(*descending_order("transaction_amount", "line_no"))


def largest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest payments."""
    amounts = read_payments(spark, data_dir).select("line_no", "transaction_amount")
    return top_k(amounts, 5, descending_order("transaction_amount", "line_no"))


def payments_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per amount band, in ascending band order."""
    counts = (
        read_payments(spark, data_dir)
        .groupBy(amount_band().alias("amount_band"))
        .count()
    )
    return counts.orderBy(label_order("amount_band", label_edges(AMOUNT_EDGES)))


def largest_payments_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest payments per payment method."""
    amounts = read_payments(spark, data_dir).select(
        "payment_method", "line_no", "transaction_amount"
    )
    return top_k_per_group(
        amounts,
        ["payment_method"],
        5,
        descending_order("transaction_amount", "line_no"),
        "amount_rank",
    )


def median_amount_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median amount per payment method. The result is always an observed amount."""
    median = percentile_approx("transaction_amount", 0.5).alias("median_amount")
    return read_payments(spark, data_dir).groupBy("payment_method").agg(median)


def amount_range_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum amount per payment method."""
    bounds = F.min("transaction_amount").alias("min_amount"), F.max(
        "transaction_amount"
    ).alias("max_amount")
    return read_payments(spark, data_dir).groupBy("payment_method").agg(*bounds)


def lines_of_unknown_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per province ID missing from the city dimension, using SQL on the sales views."""
    return run_sql(
        read_order_lines(spark, data_dir),
        read_cities(spark, data_dir),
        LINES_OF_UNKNOWN_PROVINCES,
    )
