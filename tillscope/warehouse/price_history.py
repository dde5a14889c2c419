"""Product price history, with validity periods that are corrected when late data arrives.

Two tables share one base path. ``sightings`` counts observations per product, day and price, and accepts
deliveries in any order. ``periods`` has one row per product, recomputed whenever a delivery affects that product.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    sort_array,
    struct,
)

from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.ranking import first_per_key
from tillscope.sources.scratch import Scratch
from tillscope.sources.stored import StoredTable
from tillscope.warehouse.merges import merge_totals, add

_OBSERVATION_KEY = ["product_id", "event_day", "price"]


def update_price_history(
    actions: DataFrame, delivery: str, table_path: str
) -> DataFrame:
    """Merge typed actions into the price history and return the updated history.

    Idempotent: replaying a delivery completes an interrupted update and is otherwise a no-op.
    """
    spark = actions.sparkSession
    observations = StoredTable(spark, f"{table_path}/sightings", _OBSERVATION_KEY)
    periods = StoredTable(spark, f"{table_path}/periods", ["product_id"])
    if not periods.has_applied(delivery):
        with Scratch(spark) as scratch:
            valid_df = drop_unparsed_rows(
                actions.dropna(subset="product_id"), "event_day", "price"
            ).filter("price > 0")
            incoming_df = scratch.store(valid_df.groupBy(*_OBSERVATION_KEY).count())
            merge_totals(
                observations,
                observations.upsert,
                incoming_df,
                _OBSERVATION_KEY,
                delivery,
                {"count": add},
            )
            affected_df = observations.read_matching(
                incoming_df.select("product_id").distinct(), ["product_id"]
            )
            periods.upsert(_build_price_periods(affected_df), delivery)
    return read_price_history(spark, table_path)


def read_price_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Return one row per period: ``product_id``, ``valid_from``, ``valid_to``, ``price`` and ``observed_days``.

    The daily price is the most frequently observed one, with ties going to the lowest. A period ends when the daily
    price changes; days without observations do not end it. A product's latest period has a null ``valid_to``.
    """
    return (
        StoredTable(spark, f"{table_path}/periods")
        .read()
        .select("product_id", inline("periods"))
    )


def _build_price_periods(observations: DataFrame) -> DataFrame:
    daily_prices = first_per_key(
        observations, ["product_id", "event_day"], [desc("count"), asc("price")]
    )
    # Each window partition has at most one row per day, regardless of how often the product was viewed.
    by_day, by_period = (
        Window.partitionBy("product_id").orderBy(column)
        for column in ("event_day", "period")
    )
    period_struct = struct("valid_from", "valid_to", "price", "observed_days")
    return (
        daily_prices.withColumn(
            "period", count_if(col("price") != lag("price").over(by_day)).over(by_day)
        )
        .groupBy("product_id", "period", "price")
        .agg(F.min("event_day").alias("valid_from"), count("*").alias("observed_days"))
        .withColumn("valid_to", lead("valid_from").over(by_period))
        .groupBy("product_id")
        .agg(sort_array(collect_list(period_struct)).alias("periods"))
    )
