"""Temporary views and Spark SQL queries for sales analysis."""

from pyspark.sql import DataFrame

# Deduplicate the city dimension before the join so that each order line is counted once.
# Revenue is rounded in two steps; see tillscope.functions.arithmetic.round_total for the reason.
SALES_BY_CITY_LEVEL = """
SELECT city_level,
       count(*) AS line_count,
       count(DISTINCT sale_ord_id) AS order_count,
       sum(units) AS units,
       round(round(sum(units * unit_price), 8), 2) AS revenue
FROM sales
LEFT JOIN (SELECT dim_city_id, min_by(city_level, line_no) AS city_level FROM city GROUP BY dim_city_id)
  ON user_site_city_id = dim_city_id
GROUP BY city_level
"""

LINES_OF_UNKNOWN_PROVINCES = """
SELECT *
FROM (SELECT user_site_province_id, count(*) AS line_count FROM sales GROUP BY user_site_province_id)
LEFT ANTI JOIN province ON user_site_province_id = dim_province_id
"""


def register_views(lines: DataFrame, cities: DataFrame) -> None:
    """Create or replace temporary views: ``sales`` for order lines, and ``city`` and ``province`` for cities."""
    lines.createOrReplaceTempView("sales")
    cities.createOrReplaceTempView("city")
    cities.createOrReplaceTempView("province")


def run_sql(lines: DataFrame, cities: DataFrame, statement: str) -> DataFrame:
    """Register the views and run a Spark SQL statement against them."""
    register_views(lines, cities)
    return lines.sparkSession.sql(statement)
