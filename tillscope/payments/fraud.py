"""Fraud rates by segment, over time, by amount, and before and after corrections."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    grouping_id,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillscope.functions.arithmetic import null_to_zero
from tillscope.functions.clock import month_start
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.totals import running_totals
from tillscope.payments.bands import account_band

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def fraud_counts() -> list[Column]:
    """Return the aggregate expressions for ``payment_count`` and ``frauds``."""
    return [count("*").alias("payment_count"), count_if("is_fraud").alias("frauds")]


def fraud_rate_cube(payments: DataFrame) -> DataFrame:
    """Compute fraud counts, rates and amounts by category, method and account age, with all subtotals.

    ``rolled_up`` is the grouping id (bit values 4, 2 and 1), which distinguishes subtotals from null values.
    """
    dimensions = ["product_category", "payment_method", "account_band"]
    # The cube expands each input row into eight, so pre-aggregate to the finest grain first.
    pre_aggregated = (
        payments.withColumn("account_band", account_band())
        .groupBy(*dimensions)
        .agg(
            *fraud_counts(),
            F.sum(when(col("is_fraud"), col("transaction_amount"))).alias(
                "fraud_amount"
            ),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("frauds").alias("frauds"),
        (F.sum("frauds") / F.sum("payment_count")).alias("fraud_rate"),
        null_to_zero(F.sum("fraud_amount")).alias("fraud_amount"),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "payment_count",
        "frauds",
        "fraud_rate",
        "fraud_amount",
    )


def daily_fraud_trend(payments: DataFrame) -> DataFrame:
    """Count payments and frauds per category and day, and over a rolling 7-calendar-day window ending that day."""
    daily_counts = (
        drop_unparsed_rows(payments, "payment_day")
        .groupBy("product_category", "payment_day")
        .agg(*fraud_counts())
    )
    window_7d = (
        Window.partitionBy("product_category")
        .orderBy(unix_date("payment_day"))
        .rangeBetween(-6, 0)
    )
    total = F.sum("payment_count").over(window_7d)
    frauds = F.sum("frauds").over(window_7d)
    return daily_counts.withColumns(
        {"payments_7d": total, "frauds_7d": frauds, "fraud_rate_7d": frauds / total}
    )


def amount_threshold_curve(payments: DataFrame) -> DataFrame:
    """Compute the counts, precision and recall from flagging labelled payments at or above each distinct amount."""
    counts_by_amount = (
        drop_unparsed_rows(
            payments.filter(col("is_fraudulent").isin(0, 1)), "transaction_amount"
        )
        .groupBy(col("transaction_amount").alias("threshold"))
        .agg(*fraud_counts())
    )
    flagged = col("running_payment_count")
    true_positives = col("running_frauds")
    return running_totals(
        counts_by_amount, [desc("threshold")], ["payment_count", "frauds"]
    ).select(
        "threshold",
        flagged.alias("flagged"),
        true_positives.alias("caught"),
        (true_positives / flagged).alias("hit_rate"),
        try_divide(true_positives, "total_frauds").alias("catch_rate"),
    )


def amount_quantiles(
    payments: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate amount quantiles by category and fraud flag.

    Each quantile is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx(
        "transaction_amount", list(quantiles.values()), accuracy
    )
    return (
        drop_unparsed_rows(payments, "transaction_amount")
        .groupBy("product_category", col("is_fraud").alias("fraud"))
        .agg(
            count("*").alias("payment_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def fraud_rate_restatement(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the fraud rate by month and account age band, before and after a batch of corrections.

    Each snapshot keeps only the latest record per transaction; a correction can move a transaction
    to another month or band. Both snapshots come from a single shuffle on transaction id.
    """

    def select_versions(df: DataFrame, is_update: bool) -> DataFrame:
        attributes = struct(
            month_start(col("payment_day")).alias("month_start"),
            account_band().alias("account_band"),
            "is_fraud",
        )
        return df.select(
            "transaction_id",
            lit(is_update).alias("is_update"),
            "line_no",
            attributes.alias("facts"),
        )

    before = max_by("facts", when(~col("is_update"), col("line_no")))
    after = max_by("facts", struct("is_update", "line_no"))
    snapshots = (
        select_versions(payments, False)
        .union(select_versions(updates, True))
        .dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(create_map(lit("before"), before, lit("after"), after).alias("sides"))
        .select(explode("sides").alias("side", "facts"))
        .dropna(subset="facts")
        .select("side", "facts.*")
    )

    def build_metrics(snapshot: str) -> list[Column]:
        in_snapshot = col("side") == snapshot
        total = count_if(in_snapshot)
        frauds = count_if(in_snapshot & col("is_fraud"))
        rate = try_divide(frauds, total)
        return [
            total.alias(f"payments_{snapshot}"),
            frauds.alias(f"frauds_{snapshot}"),
            rate.alias(f"rate_{snapshot}"),
        ]

    return snapshots.groupBy("month_start", "account_band").agg(
        *build_metrics("before"), *build_metrics("after")
    )
