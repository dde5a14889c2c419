"""Link analysis of customers who share an IP or shipping address, a common sign of fraud rings.

Customers are linked through the address rather than pairwise, so an address shared by a million
customers produces only a million rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillscope.functions.masking import fingerprint
from tillscope.operators.components import connected_components
from tillscope.operators.distances import nearest_sources
from tillscope.operators.joins import with_group_totals
from tillscope.payments.fraud import fraud_counts
from tillscope.sources.scratch import Scratch, materialize

LINKING_COLUMNS = ["ip_address", "shipping_address"]


def linked_customer_groups(payments: DataFrame) -> DataFrame:
    """Return each customer's connected component in the shared-address graph, with its payment and fraud counts.

    The group id is the component's minimum customer id. An unlinked customer forms a singleton group.
    """
    with Scratch(payments.sparkSession) as scratch:
        edges = _shared_addresses(payments, scratch).select(
            "customer_id", "first_customer"
        )
        components = connected_components(edges, scratch).toDF(
            "customer_id", "component"
        )
        labelled = (
            _aggregate_by_customer(payments)
            .join(components, "customer_id", "left")
            .withColumn("component", coalesce("component", "customer_id"))
        )
        members, member_count = scratch.store_and_count(labelled)
        aggregates = {
            "group_id": F.min("customer_id"),
            "group_size": count("*"),
            "group_payments": F.sum("payment_count"),
            "group_frauds": F.sum("frauds"),
        }
        grouped = with_group_totals(members, ["component"], aggregates, member_count)
        return materialize(grouped.select("customer_id", *aggregates))


def fraud_link_distance(payments: DataFrame) -> DataFrame:
    """Return the hop count from each customer to the nearest customer with known fraud, or null if unreachable."""
    with Scratch(payments.sparkSession) as scratch:
        customers = scratch.store(_aggregate_by_customer(payments))
        # Collapse parallel edges between two customers who share several addresses, so chains of pairs do not branch.
        pair_key = fingerprint(lit("pair"), col("first_customer"), col("last_customer"))
        link_key = when(col("customers") == 2, pair_key).otherwise(col("address"))
        distances = nearest_sources(
            _shared_addresses(payments, scratch)
            .select("customer_id", link_key)
            .toDF("member", "group")
            .distinct(),
            customers.filter(col("frauds") > 0).select("customer_id").toDF("member"),
            scratch,
        ).select(
            col("member").alias("customer_id"),
            "hops",
            col("source").alias("nearest_source"),
        )
        return materialize(
            customers.select("customer_id").join(distances, "customer_id", "left")
        )


def _aggregate_by_customer(payments: DataFrame) -> DataFrame:
    return (
        payments.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(*fraud_counts())
    )


def _shared_addresses(payments: DataFrame, scratch: Scratch) -> DataFrame:
    """Return customer-address pairs for shared addresses, with each address's minimum and maximum customer id.

    Addresses can be thousands of characters long, so only their fingerprints are shuffled.
    """
    customer_addresses = (
        payments.unpivot("customer_id", LINKING_COLUMNS, "kind", "text")
        .dropna()
        .select("customer_id", fingerprint(col("kind"), col("text")).alias("address"))
        .distinct()
    )
    customer_addresses, row_count = scratch.store_and_count(customer_addresses)
    aggregates = {
        "first_customer": F.min("customer_id"),
        "last_customer": F.max("customer_id"),
        "customers": count("*"),
    }
    return with_group_totals(
        customer_addresses, ["address"], aggregates, row_count
    ).filter(col("customers") > 1)
