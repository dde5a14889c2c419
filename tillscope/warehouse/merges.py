"""Incrementally merge named deliveries into stored tables without reprocessing earlier deliveries.

A delivery's rows and name are committed atomically, so merges are idempotent and an interrupted merge
leaves the table unchanged. Only stored rows matching the delivery's keys are shuffled, and only changed
rows are written. Each job returns the table's contents after the merge.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from tillscope.functions.arithmetic import round_total
from tillscope.functions.parsing import blank_to_null
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.ranking import first_per_key
from tillscope.shoppers.rfm import user_totals
from tillscope.sources.scratch import Scratch
from tillscope.sources.stored import StoredTable
from tillscope.sources.typed import typed_payments
from tillscope.warehouse.quality import require_unique


def merge_user_totals(actions: DataFrame, delivery: str, table_path: str) -> DataFrame:
    """Merge typed actions into each user's ``last_day``, ``purchases``, ``spend`` and number of ``deliveries``.

    Spend is stored unrounded and returned rounded to the cent. Late-arriving rows never move ``last_day`` back.
    """
    table = StoredTable(actions.sparkSession, table_path, key=["user_id"])
    incoming_df = user_totals(actions).withColumn("deliveries", lit(1))
    combiners = {
        "last_day": greatest,
        "purchases": add,
        "spend": add,
        "deliveries": add,
    }
    merge_totals(table, table.upsert, incoming_df, ["user_id"], delivery, combiners)
    return table.read().withColumn("spend", round_total(col("spend")))


def refresh_daily_summary(
    actions: DataFrame, delivery: str, table_path: str
) -> DataFrame:
    """Merge typed actions into a summary partitioned by ``event_day``, overwriting only affected partitions.

    In the result, ``added_rows`` and ``status`` (``new``, ``rewritten`` or ``kept``) describe this
    delivery's effect on each day, provided no later delivery has updated that day.
    """
    table = StoredTable(actions.sparkSession, table_path, partition_by="event_day")
    incoming_df = (
        drop_unparsed_rows(actions, "event_day")
        .groupBy("event_day")
        .agg(
            count("*").alias("action_count"),
            count_if("is_purchase").alias("purchases"),
            F.sum("paid").alias("revenue"),
            count("*").alias("added_rows"),
            lit(delivery).alias("last_delivery"),
        )
    )
    combiners = {"action_count": add, "purchases": add, "revenue": add}
    merge_totals(
        table, table.replace_partitions, incoming_df, ["event_day"], delivery, combiners
    )

    added_rows = when(col("last_delivery") == delivery, col("added_rows")).otherwise(0)
    status = (
        when(added_rows == 0, "kept")
        .when(added_rows == col("action_count"), "new")
        .otherwise("rewritten")
    )
    columns = {
        "revenue": round_total(col("revenue")),
        "added_rows": added_rows,
        "status": status,
    }
    return table.read().withColumns(columns).drop("last_delivery")


def merge_payments(
    raw_df: DataFrame, delivery: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert raw payments into a typed table, validating that transaction IDs are unique.

    The delivery's last row for each ID overwrites the entire stored row, including with nulls.
    ``merge_action`` is ``kept`` for rows from the initial load, and ``updated`` or ``inserted`` for later
    deliveries. Rows without a transaction ID are appended to the quarantine table.
    """
    table = StoredTable(raw_df.sparkSession, table_path, key=["transaction_id"])
    quarantine = StoredTable(raw_df.sparkSession, quarantine_path)
    if table.has_applied(delivery):
        return table.read()
    with Scratch(raw_df.sparkSession) as scratch:
        raw_df = scratch.store(raw_df)
        if not quarantine.has_applied(delivery):
            quarantine.append(
                raw_df.filter(blank_to_null(col("transaction_id")).isNull()), delivery
            )
        payments = typed_payments(raw_df).dropna(subset="transaction_id")
        latest_df = first_per_key(payments, ["transaction_id"], [desc("line_no")])
        if table.exists():
            existing_df = table.read_matching(payments).select(
                "transaction_id", lit("updated").alias("merge_action")
            )
            merged_df = latest_df.join(existing_df, "transaction_id", "left").fillna(
                {"merge_action": "inserted"}
            )
        else:
            merged_df = latest_df.withColumn("merge_action", lit("kept"))
        # Each layer supersedes older rows with the same keys, so checking uniqueness per layer is sufficient.
        table.upsert(
            merged_df,
            delivery,
            lambda layer_df: require_unique(layer_df, "transaction_id"),
        )
    return table.read()


def merge_totals(
    table: StoredTable,
    write: Callable[[DataFrame, str], None],
    incoming_df: DataFrame,
    keys: list[str],
    delivery: str,
    combiners: Mapping[str, Callable[[Column, Column], Column]],
) -> None:
    """Merge a delivery's totals (one row per key) with the stored totals for the same keys."""
    if table.has_applied(delivery):
        return
    with Scratch(table.spark) as scratch:
        if table.exists():
            incoming_df = scratch.store(incoming_df)
            existing_df = table.read_matching(incoming_df, keys).select(
                *keys, struct(*combiners).alias("stored")
            )
            merged_cols = {
                name: combine(col(name), col(f"stored.{name}"))
                for name, combine in combiners.items()
            }
            incoming_df = (
                incoming_df.join(existing_df, keys, "left")
                .withColumns(merged_cols)
                .drop("stored")
            )
        write(incoming_df, delivery)


def add(left: Column, right: Column) -> Column:
    """Add two columns with SQL ``sum`` semantics: the result is null only if both inputs are null."""
    return coalesce(left + right, left, right)
