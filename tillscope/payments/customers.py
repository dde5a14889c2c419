"""Customer-level payment analyses: risk profiles, velocity features and burst detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, when

from tillscope.functions.arithmetic import round_total
from tillscope.functions.clock import DAY, MINUTE, from_seconds, to_seconds
from tillscope.functions.masking import MASK_LENGTH, mask
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.operators.timeline import (
    assign_time_frames,
    trailing_distinct_count,
    trailing_sums,
    with_previous,
)
from tillscope.payments.fraud import fraud_counts
from tillscope.sources.scratch import materialize
from tillscope.sources.typed import PAYMENT_IDS

BURST_SPAN = 10 * MINUTE
BURST_SIZE = 3


def customer_risk_profile(payments: DataFrame) -> DataFrame:
    """Summarize each customer's payments, frauds and most frequent payment method, with the id masked.

    Masked ids can collide, so the unique key is ``first_line_no``, the line of the customer's first record.
    """
    by_method = (
        payments.dropna(subset="customer_id")
        .groupBy("customer_id", "payment_method")
        .agg(
            F.min("line_no").alias("first_line_no"),
            *fraud_counts(),
            F.sum("transaction_amount").alias("total_amount"),
            F.max("transaction_date").alias("last_payment"),
            F.min(when(col("is_fraud"), col("transaction_date"))).alias("first_fraud"),
        )
    )
    method_sort_key = struct(
        -col("payment_count"), isnull("payment_method"), "payment_method"
    )
    return (
        by_method.groupBy("customer_id")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            mask(col("customer_id")).alias("customer_mask"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("frauds").alias("frauds"),
            round_total(F.sum("total_amount"), 3).alias("total_amount"),
            F.max("last_payment").alias("last_payment"),
            F.min("first_fraud").alias("first_fraud"),
            min_by("payment_method", method_sort_key).alias("usual_method"),
        )
        .drop("customer_id")
    )


def payment_velocity(payments: DataFrame) -> DataFrame:
    """For each payment, compute the customer's trailing 24-hour count and amount, and time since the last payment.

    Only strictly earlier payments are included, so rules built on these features have no look-ahead leakage.
    """
    keys = ["customer_id", "second"]
    events = materialize(
        _with_epoch_seconds(payments).select(*keys, "line_no", "transaction_amount")
    )
    per_second = events.groupBy(*keys).agg(
        count("*").alias("payments"), F.sum("transaction_amount").alias("amount")
    )
    trailing_24h = trailing_sums(
        per_second, ["customer_id"], DAY, ["payments", "amount"]
    )
    features = with_previous(trailing_24h, ["customer_id"], "second").select(
        *keys,
        col("trailing_payments").alias("payments_24h"),
        round_total(col("trailing_amount"), 3).alias("amount_24h"),
        (col("second") - col("previous_second")).alias("seconds_since_last"),
    )
    lines = events.select(*keys, "line_no")
    return salted_join(
        lines, features, keys, find_hot_keys(lines, keys, lines.count())
    ).drop(*keys)


def burst_events(payments: DataFrame) -> DataFrame:
    """Select the customer id, transaction id and ``second`` of each payment for burst detection."""
    return (
        _with_epoch_seconds(payments)
        .select("customer_id", "transaction_id", "second")
        .dropna(subset="transaction_id")
    )


def frame_burst_events(events: DataFrame, span: int = BURST_SPAN) -> DataFrame:
    """Assign :func:`burst_events` to overlapping frames that cover the ``span`` seconds before each event."""
    return assign_time_frames(events, span, span)


def find_bursts(
    framed_events: DataFrame, span: int = BURST_SPAN, min_size: int = BURST_SIZE
) -> DataFrame:
    """Find the times at which a customer has made at least ``min_size`` distinct payments within ``span`` seconds."""
    return (
        trailing_distinct_count(framed_events, ["customer_id"], span, "transaction_id")
        .filter(col("distinct_count") >= min_size)
        .select("customer_id", from_seconds(col("second")), "distinct_count")
        .toDF("customer_id", "alert_ts", "burst_size")
    )


def mask_collisions(payments: DataFrame, length: int = MASK_LENGTH) -> DataFrame:
    """Find masks shared by more than one transaction id or customer id, without exposing the raw ids."""
    ids = payments.unpivot([], list(PAYMENT_IDS), "id_column", "id").dropna(subset="id")
    return (
        ids.groupBy("id_column", "id")
        .count()
        .groupBy("id_column", mask(col("id"), length).alias("mask"))
        .agg(count("*").alias("distinct_ids"), F.sum("count").alias("row_count"))
        .filter(col("distinct_ids") > 1)
    )


def _with_epoch_seconds(payments: DataFrame) -> DataFrame:
    valid_payments = drop_unparsed_rows(
        payments.dropna(subset="customer_id"), "transaction_date"
    )
    return valid_payments.withColumn("second", to_seconds(col("transaction_date")))
