"""Entry points that run the shopper analyses on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.shoppers import audience, carts, journeys, revenue
from tillscope.sources.scratch import make_unique_path
from tillscope.sources.stored import StoredTable
from tillscope.sources.tables import read_actions


def daily_revenue_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active, new and paying users, with revenue per user and per buyer."""
    return revenue.daily_revenue_per_user(read_actions(spark, data_dir))


def weekly_buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat-purchase retention for weekly cohorts of first-time buyers."""
    return revenue.weekly_buyer_retention(read_actions(spark, data_dir))


def arpu_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchase rate on each day of the sale week with the same weekday a week later."""
    return revenue.purchase_rate_against_next_week(read_actions(spark, data_dir))


def sale_day_hourly_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly revenue on the two sale days with the previous week."""
    return revenue.sale_hourly_lift(read_actions(spark, data_dir))


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, add-to-cart events, purchases and revenue at every level of the category tree."""
    return revenue.category_tree_sales(read_actions(spark, data_dir))


def latest_action_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest action."""
    return journeys.latest_action_per_user(read_actions(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after more than 30 minutes of inactivity."""
    return journeys.user_visits(read_actions(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the view, add-to-cart, purchase funnel, per brand and site-wide."""
    return journeys.conversion_funnel(read_actions(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over browsing paths."""
    return journeys.product_browse_rank(read_actions(spark, data_dir))


def brand_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchased, removed and abandoned cart items per brand."""
    return carts.brand_cart_abandonment(read_actions(spark, data_dir))


def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of brands frequently purchased in the same session."""
    return carts.frequent_brand_sets(read_actions(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Store daily user sketches and use them to estimate daily and rolling 7-day active users."""
    sketch_table = StoredTable(
        spark, sketch_path or make_unique_path(spark, "user-sketches")
    )
    sketch_table.replace(audience.daily_user_sketches(read_actions(spark, data_dir)))
    return audience.active_users_by_day(sketch_table.read())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users, products and brands in the event log."""
    return audience.heavy_hitters(read_actions(spark, data_dir))


def approx_brand_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of the 20 best-selling brands."""
    return audience.brand_audience_overlap(read_actions(spark, data_dir))
