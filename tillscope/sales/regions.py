"""Regional sales metrics that count each order line exactly once.

Order lines are pre-aggregated by province or city ID before joining the city dimension. This keeps the joins small
and avoids skew: even a province with a third of all sales is reduced to one row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, try_divide, when

from tillscope.functions.arithmetic import null_to_zero, round_total
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.first_row import FIRST_ROW_COPY, without_first_row_copies
from tillscope.operators.ranking import descending_order, top_k, top_k_per_group
from tillscope.operators.totals import grand_total
from tillscope.sales.geography import city_lookup, with_province
from tillscope.sales.prices import line_revenue


def province_sales(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute line count, units, revenue, unit share and rank per province.

    Unmatched lines are grouped under a null province, which is not ranked.
    """
    totals_by_id = lines.groupBy("user_site_province_id").agg(
        count("*").alias("line_count"),
        F.sum("units").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )
    province_totals = (
        with_province(totals_by_id, cities)
        .groupBy("province")
        .agg(
            F.sum("line_count").alias("line_count"),
            null_to_zero(F.sum("units")).alias("units"),
            null_to_zero(round_total(F.sum("revenue"))).alias("revenue"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per province name.
    is_unmatched = col("province").isNull()
    window = Window.orderBy(is_unmatched, desc("units"))
    total_units = F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return province_totals.withColumns(
        {
            "unit_share": try_divide("units", total_units),
            "province_rank": when(~is_unmatched, rank().over(window)),
        }
    )


def top_brands_by_province(
    lines: DataFrame, cities: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` best-selling brands per province, with their provincial and national unit shares."""
    units = F.sum("units").alias("units")
    totals_by_id = (
        drop_unparsed_rows(lines.dropna(subset="brandname"), "units")
        .groupBy("user_site_province_id", "brandname")
        .agg(units)
    )
    sales = (
        with_province(totals_by_id, cities)
        .dropna(subset="province")
        .groupBy("province", "brandname")
        .agg(units)
    )
    brand_units = F.sum("units").over(Window.partitionBy("brandname"))
    province_units = F.sum("units").over(Window.partitionBy("province"))
    national_shares = sales.withColumn(
        "national_share", try_divide(brand_units, grand_total(sales, "units"))
    )
    shares = national_shares.withColumn(
        "local_share", try_divide("units", province_units)
    )
    top_brands = top_k_per_group(
        shares, ["province"], k, descending_order("units", "brandname"), "brand_rank"
    )
    return top_brands.select(
        "province", "brand_rank", "brandname", "units", "local_share", "national_share"
    )


def top_cities(lines: DataFrame, cities: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities by units sold. Cities with the same name are distinguished by ID."""
    totals_by_id = (
        lines.groupBy(col("user_site_city_id").alias("dim_city_id"))
        .agg(F.sum("units").alias("units"))
        .dropna(subset="units")
    )
    city_names = city_lookup(cities).select(
        "dim_city_id", "dim_city_name", "dim_province_name"
    )
    return top_k(
        city_names.join(totals_by_id, "dim_city_id"),
        k,
        descending_order("units", "dim_city_id"),
    )


def units_reconciliation(
    marked_lines: DataFrame, marked_cities: DataFrame
) -> DataFrame:
    """Reconcile raw units with the published province ranking, per province ID.

    Both inputs must have their first-row duplicates marked; see :mod:`tillscope.operators.first_row`.
    """
    totals_by_id = marked_lines.groupBy("user_site_province_id").agg(
        null_to_zero(F.sum("units")).alias("raw_units"),
        null_to_zero(F.sum(when(col(FIRST_ROW_COPY), col("units")))).alias(
            "dropped_units"
        ),
    )
    city_counts = (
        without_first_row_copies(marked_cities)
        .groupBy(col("dim_province_id").alias("user_site_province_id"))
        .agg(count("*").alias("city_rows"))
    )
    retained_units = col("raw_units") - col("dropped_units")
    city_rows = null_to_zero(col("city_rows"))
    return totals_by_id.join(city_counts, "user_site_province_id", "left").withColumns(
        {
            "city_rows": city_rows,
            "unmatched_units": when(city_rows == 0, retained_units).otherwise(0),
            "reported_units": retained_units * city_rows,
        }
    )
