"""Unsupervised payment anomaly detection, to surface fraud patterns that have not been labelled yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillscope.functions.arithmetic import null_to_zero
from tillscope.functions.masking import mask
from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.operators.ranking import descending_order
from tillscope.operators.totals import with_global_rank
from tillscope.payments.bands import NIGHT_SLOT, time_slot
from tillscope.sources.scratch import Scratch

# Weight of the population prior, as a pseudo-count of payments, when smoothing per-customer statistics.
_PRIOR_PAYMENTS = 3
_SCORE_DIGITS = 6


def payment_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Compute an anomaly score, rank and ``main_reason`` for every payment.

    The score sums five negative log-likelihood components: an unusual amount for the category, an unusual
    amount for the customer, a non-positive amount, a rare time of day for the customer, and a new IP address
    for the customer. Customer baselines are leave-one-out, so an outlier cannot mask itself by shifting its
    own baseline. Missing values contribute zero. Rank 1 is the most anomalous.
    """
    with Scratch(payments.sparkSession) as scratch:
        components = _anomaly_score_components()
        largest = greatest(
            *(
                struct(col(name).alias("size"), lit(name).alias("reason"))
                for name in components
            )
        )
        scored = (
            _with_baseline_stats(payments, scratch)
            .withColumns(
                {
                    name: null_to_zero(component)
                    for name, component in components.items()
                }
            )
            .select(
                "line_no",
                mask(col("customer_id")).alias("customer_mask"),
                "product_category",
                "transaction_amount",
                F.round(sum(map(col, components)), _SCORE_DIGITS).alias(
                    "anomaly_score"
                ),
                when(largest["size"] > 0, largest["reason"]).alias("main_reason"),
            )
        )
        return with_global_rank(
            scored, descending_order("anomaly_score", "line_no"), "anomaly_rank"
        )


def _with_baseline_stats(payments: DataFrame, scratch: Scratch) -> DataFrame:
    """Join each payment with aggregates for its category, its customer, and its (customer, IP address) pair."""
    amount = col("transaction_amount")
    features = payments.select(
        "line_no",
        "customer_id",
        "ip_address",
        "product_category",
        amount,
        coalesce("product_category", lit("")).alias("peers"),
        when(amount > 0, log1p(amount)).alias("size"),
        when(col("transaction_hour").isNotNull(), time_slot() == NIGHT_SLOT)
        .cast("int")
        .alias("night"),
    )
    features, row_count = scratch.store_and_count(features)

    def join_stats(df: DataFrame, stats: DataFrame, *join_keys: str) -> DataFrame:
        return salted_join(
            df, stats, join_keys, find_hot_keys(features, join_keys, row_count), "left"
        )

    category_stats = features.groupBy("peers").agg(
        avg("size").alias("usual_size"),
        stddev_pop("size").alias("spread"),
        avg((amount <= 0).cast("int")).alias("refund_share"),
        avg("night").alias("night_share"),
    )
    z = try_divide(col("size") - col("usual_size"), "spread")
    standardised = join_stats(
        features, scratch.store(category_stats), "peers"
    ).withColumn("z", z)

    has_ip = col("ip_address").isNotNull()
    aggregations = {
        "amounts": count("z"),
        "z_sum": F.sum("z"),
        "z_squares": F.sum(col("z") ** 2),
        "timed": count("night"),
        "nights": F.sum("night"),
        "located": when(has_ip, count("*")),
        "one_off_ips": when(has_ip, count("*") == 1).cast("int"),
    }
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    ip_stats = scratch.store(
        standardised.groupBy("customer_id", "ip_address").agg(*agg_exprs)
    )
    customer_stats = ip_stats.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in aggregations)
    )
    ip_flags = ip_stats.select(
        "customer_id", "ip_address", col("one_off_ips").alias("one_off_ip")
    )
    return join_stats(
        join_stats(standardised, ip_flags, "customer_id", "ip_address"),
        customer_stats,
        "customer_id",
    )


def _anomaly_score_components() -> dict[str, Column]:
    def leave_one_out_mean(
        sum_col: str, value: Column, count_col: str, prior: Column | float
    ) -> Column:
        """Return the mean over the customer's other payments, smoothed towards a prior."""
        return (col(sum_col) - value + _PRIOR_PAYMENTS * prior) / (
            col(count_col) - 1 + _PRIOR_PAYMENTS
        )

    z = col("z")
    is_night = col("night")
    is_one_off_ip = col("one_off_ip")
    z_mean = leave_one_out_mean("z_sum", z, "amounts", 0)
    z_variance = leave_one_out_mean("z_squares", z**2, "amounts", 1) - z_mean**2
    night_prob = leave_one_out_mean("nights", is_night, "timed", col("night_share"))
    new_ip_prob = leave_one_out_mean("one_off_ips", is_one_off_ip, "located", 0.5)
    return {
        "amount_for_category": z**2 / 2,
        "amount_for_customer": when(
            col("amounts") > 1, try_divide((z - z_mean) ** 2, 2 * z_variance)
        ),
        "refund_or_zero": when(col("transaction_amount") <= 0, -log("refund_share")),
        "time_of_day": -log(when(is_night == 1, night_prob).otherwise(1 - night_prob)),
        "new_ip_address": when(
            (is_one_off_ip == 1) & (col("located") > 1), -log(new_ip_prob)
        ),
    }
