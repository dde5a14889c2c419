"""Star-schema sales mart: one fact per order line, plus article and city dimensions with stable surrogate keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnull, struct, when

from tillscope.functions.masking import fingerprint
from tillscope.functions.parsing import blank_to_null
from tillscope.operators.joins import find_hot_keys, salted_join, with_group_totals
from tillscope.operators.ranking import first_per_key
from tillscope.operators.totals import with_global_rank
from tillscope.sales.geography import city_lookup
from tillscope.sources.delimited import read_numbered_export
from tillscope.sources.exports import CITIES, ORDER_LINES
from tillscope.sources.scratch import Scratch
from tillscope.sources.stored import StoredTable
from tillscope.sources.typed import typed_cities, typed_order_lines
from tillscope.warehouse.loads import repeats_header
from tillscope.warehouse.quality import require_referential_integrity, require_row_count

UNKNOWN_KEY = 0

_MEASURES = ("line_no", "order_day", "units", "unit_price")


class SalesMart(NamedTuple):
    """The sales mart tables. ``quarantine`` holds the rejected raw lines, each with its ``reason``."""

    facts: DataFrame
    articles: DataFrame
    cities: DataFrame
    quarantine: DataFrame

    def joined(self) -> DataFrame:
        """Join the fact table to the article and city dimensions."""
        joined_df = self.facts
        fact_count = self.facts.count()
        for key, dim_df in (("article_key", self.articles), ("city_key", self.cities)):
            joined_df = salted_join(
                joined_df, dim_df, [key], find_hot_keys(self.facts, [key], fact_count)
            )
        return joined_df.select(
            *_MEASURES, *self.articles.columns, *self.cities.columns
        )


def build_sales_mart(
    spark: SparkSession, order_lines: str, cities: str, mart_path: str
) -> SalesMart:
    """Build the sales mart from all order lines to date. Reruns overwrite the facts and preserve surrogate keys.

    Repeated headers and duplicates (lines identical to an earlier one except for ``line_no``) are quarantined. Each
    article takes the most frequent brand among its facts. A fact with no matching article or city references that
    dimension's unknown member. Facts are committed only if each matches exactly one row per dimension, and the fact
    and quarantine row counts add up to the input row count.
    """
    names = ("facts", "articles", "cities", "quarantine")
    facts, article_dim, city_dim, quarantine = tables = [
        StoredTable(spark, f"{mart_path}/{name}") for name in names
    ]
    with Scratch(spark) as scratch:
        cities_df = typed_cities(read_numbered_export(spark, cities, CITIES, scratch))
        lines, line_count = _with_quarantine_reason(
            read_numbered_export(spark, order_lines, ORDER_LINES, scratch), scratch
        )
        quarantine.replace(lines.filter("reason IS NOT NULL"))
        sales = typed_order_lines(lines.filter("reason IS NULL")).withColumn(
            "dim_city_id", col("user_site_city_id")
        )
        _upsert_dimension(
            article_dim, _build_article_dimension(sales), "article_key", scratch
        )
        city_members = city_lookup(cities_df).select(
            "dim_city_id", "dim_city_name", "dim_province_name"
        )
        _upsert_dimension(city_dim, city_members, "city_key", scratch)

        fact_df = sales.select(*_MEASURES, "item_sku_id", "dim_city_id")
        for dim, id_col, key in (
            (article_dim, "item_sku_id", "article_key"),
            (city_dim, "dim_city_id", "city_key"),
        ):
            # Valid IDs are never empty, so nulls can be filled with "" and salted like any other hot key.
            hot_keys = find_hot_keys(sales.fillna({id_col: ""}), [id_col], line_count)
            fact_df = salted_join(
                fact_df.fillna({id_col: ""}),
                dim.read().select(id_col, key),
                [id_col],
                hot_keys,
                "left",
            )
            fact_df = fact_df.fillna({key: UNKNOWN_KEY}).drop(id_col)

        def validate_facts(written_df: DataFrame) -> None:
            require_referential_integrity(written_df, article_dim.read(), "article_key")
            require_referential_integrity(written_df, city_dim.read(), "city_key")
            require_row_count(written_df, line_count - quarantine.read().count())

        facts.replace(fact_df, check=validate_facts)
    return SalesMart(*(table.read() for table in tables))


def _with_quarantine_reason(
    raw_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    row_hash = fingerprint(
        *(
            blank_to_null(col(f"`{name}`"))
            for name in raw_df.columns
            if name != "line_no"
        )
    )
    lines, line_count = scratch.store_and_count(
        raw_df.select(struct("*").alias("line"), row_hash.alias("text"))
    )
    lines = with_group_totals(
        lines, ["text"], {"first_sent": F.min("line.line_no")}, line_count
    )
    reason = when(repeats_header(), "header").when(
        col("line_no") > col("first_sent"), "redelivered"
    )
    flagged_df = (
        lines.select("line.*", "first_sent")
        .withColumn("reason", reason)
        .drop("first_sent")
    )
    return scratch.store(flagged_df), line_count


def _build_article_dimension(sales: DataFrame) -> DataFrame:
    counts = (
        sales.dropna(subset="item_sku_id").groupBy("item_sku_id", "brandname").count()
    )
    top_brands = first_per_key(
        counts, ["item_sku_id"], [isnull("brandname"), desc("count"), asc("brandname")]
    )
    return top_brands.select("item_sku_id", col("brandname").alias("article_brand"))


def _upsert_dimension(
    dim: StoredTable, members: DataFrame, surrogate_key: str, scratch: Scratch
) -> None:
    """Upsert dimension members, preserving existing surrogate keys and assigning the next keys to new members.

    The first column of ``members`` is the natural key. Members missing from the input are retained, so existing
    facts stay valid until they are replaced and surrogate keys are never reused.
    """
    members, natural_key = scratch.store(members), members.columns[0]
    unknown_member = dim.spark.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(surrogate_key)
    existing_df = (
        dim.read()
        if dim.exists()
        else unknown_member.unionByName(members.limit(0), allowMissingColumns=True)
    )
    new_df = with_global_rank(
        members.join(existing_df, natural_key, "left_anti"),
        [col(natural_key)],
        surrogate_key,
    )
    dim.replace(
        existing_df.join(members, natural_key, "left_anti")
        .unionByName(
            members.join(existing_df.select(natural_key, surrogate_key), natural_key)
        )
        .unionByName(
            new_df.withColumn(
                surrogate_key,
                col(surrogate_key) + existing_df.agg(F.max(surrogate_key)).scalar(),
            )
        )
        .select(surrogate_key, *members.columns)
    )
