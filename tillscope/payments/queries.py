"""Entry points that run the payment analyses on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.payments import customers, fraud, links
from tillscope.plans import catalog
from tillscope.plans.publication import write_report
from tillscope.sources.exports import PAYMENTS
from tillscope.sources.scratch import make_unique_path
from tillscope.sources.sinks import FolderSink, Sink
from tillscope.sources.tables import read_payment_updates, read_payments
from tillscope.sources.typed import masked_payments


def transactions_by_age_band(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Publish the number and percentage of payments in each customer age band."""
    return _publish_and_read(spark, data_dir, catalog.AGE_BANDS, sink)


def fraud_rate_by_account_age(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Publish the payment count, fraud count and fraud percentage of each account age band."""
    return _publish_and_read(spark, data_dir, catalog.ACCOUNT_AGE_FRAUD, sink)


def top_fraud_amounts_by_category(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Publish the five largest fraudulent amounts of each product category."""
    return _publish_and_read(spark, data_dir, catalog.TOP_FRAUD_AMOUNTS, sink)


def top_payment_method_by_amount(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Publish the most used payment method of each amount band."""
    return _publish_and_read(spark, data_dir, catalog.TOP_PAYMENT_METHODS, sink)


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud metrics by category, payment method and account age, with all subtotals."""
    return fraud.fraud_rate_cube(read_payments(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fraud counts and the rolling 7-day fraud rate per category."""
    return fraud.daily_fraud_trend(read_payments(spark, data_dir))


def fraud_amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments flagged and frauds detected at each amount threshold."""
    return fraud.amount_threshold_curve(read_payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts by category and fraud flag."""
    return fraud.amount_quantiles(read_payments(spark, data_dir))


def fraud_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fraud rates by account age, before and after late-arriving corrections."""
    return fraud.fraud_rate_restatement(
        read_payments(spark, data_dir), read_payment_updates(spark, data_dir)
    )


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's payments, frauds and most frequent payment method, with the id masked."""
    return customers.customer_risk_profile(read_payments(spark, data_dir))


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's velocity features over the 24 hours before each payment."""
    return customers.payment_velocity(read_payments(spark, data_dir))


def mask_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masks shared by distinct transaction or customer ids."""
    return customers.mask_collisions(read_payments(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by shared addresses, with each group's fraud count."""
    return links.linked_customer_groups(read_payments(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-address hops from each customer to the nearest customer with known fraud."""
    return links.fraud_link_distance(read_payments(spark, data_dir))


def _publish_and_read(
    spark: SparkSession, data_dir: str, report: catalog.Report, sink: Sink | None
) -> DataFrame:
    """Create the report's table, in a new folder unless a sink is given, and read it back."""
    sink = sink or FolderSink(spark, make_unique_path(spark, "reports"))
    write_report(
        report, {PAYMENTS: masked_payments(read_payments(spark, data_dir))}, sink
    )
    return report.read(sink)
