"""Entry points that run the sales analyses on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.first_row import mark_first_row_copies
from tillscope.sales import orders, prices, regions, views
from tillscope.sources.exports import CITIES, ORDER_LINES
from tillscope.sources.tables import read_cities, read_order_lines, read_raw
from tillscope.sources.typed import typed_cities, typed_order_lines


def brand_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum unit price per brand."""
    return prices.brand_price_range(read_order_lines(spark, data_dir))


def brand_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median unit price per brand."""
    return prices.brand_median_price(read_order_lines(spark, data_dir))


def brand_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted price and paid-to-list price ratio per brand and month."""
    return prices.brand_weighted_price(read_order_lines(spark, data_dir))


def sku_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by revenue and compute their cumulative revenue share."""
    return prices.article_revenue_pareto(read_order_lines(spark, data_dir))


def daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count, revenue, average lines per order and average order value."""
    return orders.daily_order_value(read_order_lines(spark, data_dir))


def brand_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, units returned, refund amount and return rate per brand."""
    return orders.brand_return_rates(read_order_lines(spark, data_dir))


def province_sales_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by units sold, counting each order line exactly once."""
    return regions.province_sales(
        read_order_lines(spark, data_dir), read_cities(spark, data_dir)
    )


def top_brands_every_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling brands per province, with their local and national shares."""
    return regions.top_brands_by_province(
        read_order_lines(spark, data_dir), read_cities(spark, data_dir)
    )


def top_cities_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by units sold."""
    return regions.top_cities(
        read_order_lines(spark, data_dir), read_cities(spark, data_dir)
    )


def province_units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw units with the published province ranking, per province ID."""
    lines = typed_order_lines(
        mark_first_row_copies(read_raw(spark, data_dir, ORDER_LINES))
    )
    cities = typed_cities(mark_first_row_copies(read_raw(spark, data_dir, CITIES)))
    return regions.units_reconciliation(lines, cities)


def city_level_sales_sql(
    spark: SparkSession, data_dir: str, statement: str = views.SALES_BY_CITY_LEVEL
) -> DataFrame:
    """Run ``statement`` against the sales views. The default aggregates orders, units and revenue by city tier."""
    return views.run_sql(
        read_order_lines(spark, data_dir), read_cities(spark, data_dir), statement
    )
