"""Recipes that each demonstrate one column function on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, try_divide

from tillscope.functions.arithmetic import linear_score
from tillscope.functions.bands import band_by_inclusive_range, tier_by_threshold
from tillscope.functions.formatting import (
    exact_percentage,
    format_fixed,
    format_percent,
)
from tillscope.functions.parsing import parse_day, written_hour
from tillscope.payments.bands import AGE_BANDS, account_band, amount_band, time_slot
from tillscope.shoppers.rfm import ANCHOR_DAY, VALUE_TIERS, rfm_scores, user_totals
from tillscope.sources.exports import PAYMENTS
from tillscope.sources.tables import (
    read_actions,
    read_order_lines,
    read_payments,
    read_raw,
)
from tillscope.sources.typed import PAYMENT_IDS, PAYMENT_INTEGERS, masked_payments


def typed_payment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric and timestamp columns of each payment, with null for unparseable values."""
    return read_payments(spark, data_dir).select(
        "line_no", "transaction_amount", "transaction_date", *PAYMENT_INTEGERS
    )


def masked_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked transaction and customer IDs of each payment."""
    return masked_payments(read_payments(spark, data_dir)).select(
        "line_no", *PAYMENT_IDS
    )


def actions_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by hour of day, using the hour as recorded in the log."""
    return (
        read_actions(spark, data_dir)
        .groupBy(written_hour(col("event_time")).alias("event_hour"))
        .count()
    )


def payment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the calendar date of each payment."""
    day = parse_day(col("transaction_date"))
    return read_raw(spark, data_dir, PAYMENTS).select(
        "line_no", day.alias("payment_day")
    )


def idle_days_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each user's last action to the anchor date (negative if the action is later)."""
    users = user_totals(read_actions(spark, data_dir))
    return users.select(
        "user_id", datediff(lit(ANCHOR_DAY), "last_day").alias("idle_days")
    )


def discount_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's per-unit discount as a weighted sum of its list price and unit price."""
    discount = linear_score({"list_price": 1, "unit_price": -1})
    return read_order_lines(spark, data_dir).select(
        "line_no", discount.alias("discount")
    )


def paid_ratio_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's ratio of unit price to list price, or null if the list price is zero."""
    ratio = try_divide("unit_price", "list_price")
    return read_order_lines(spark, data_dir).select(
        "line_no", ratio.alias("paid_ratio")
    )


def amounts_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each payment amount to two decimal places, with ties rounded away from zero."""
    return read_payments(spark, data_dir).select(
        "line_no", F.round("transaction_amount", 2).alias("amount")
    )


def amounts_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each payment amount as a string with two decimal places."""
    return read_payments(spark, data_dir).select(
        "line_no", format_fixed(col("transaction_amount")).alias("amount")
    )


def fraud_percent_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per payment method as a percentage string, such as ``6.250%``."""
    percent = format_percent(exact_percentage(count_if("is_fraud"), count("*")))
    return (
        read_payments(spark, data_dir)
        .groupBy("payment_method")
        .agg(percent.alias("fraud_percent"))
    )


def payment_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment an amount band and an account age band."""
    bands = amount_band().alias("amount_band"), account_band().alias("account_band")
    return read_payments(spark, data_dir).select("line_no", *bands)


def payment_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment a customer age band, defaulting to ``unknown``."""
    band = band_by_inclusive_range(col("customer_age"), AGE_BANDS, "unknown")
    return read_payments(spark, data_dir).select("line_no", band.alias("age_band"))


def payment_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment a time-of-day slot."""
    return read_payments(spark, data_dir).select(
        "line_no", time_slot().alias("time_slot")
    )


def buyer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each buyer with an RFM value tier."""
    tier = tier_by_threshold(col("t"), VALUE_TIERS)
    return rfm_scores(read_actions(spark, data_dir)).select(
        "user_id", tier.alias("tier")
    )
