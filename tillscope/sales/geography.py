"""Lookup tables built from the city dimension, which contains repeated provinces and duplicate rows.

Conflicts are resolved by keeping the first row in file order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, struct, when

from tillscope.operators.ranking import first_per_key


def city_lookup(cities: DataFrame) -> DataFrame:
    """Deduplicate cities to one row per non-null ``dim_city_id``."""
    return first_per_key(
        cities.dropna(subset="dim_city_id"), ["dim_city_id"], [asc("line_no")]
    )


def province_lookup(cities: DataFrame) -> DataFrame:
    """Return one row per ``dim_province_id`` with its name and counts of rows, distinct cities and distinct spellings.

    ``city_rows`` is the fan-out factor when sales are joined to the city dimension on province ID.
    """
    return (
        cities.dropna(subset="dim_province_id")
        .groupBy("dim_province_id")
        .agg(
            _first_non_null_province_name().alias("dim_province_name"),
            count("*").alias("city_rows"),
            count_distinct("dim_city_id").alias("city_count"),
            count_distinct("dim_province_name").alias("spellings"),
        )
    )


def with_province(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the ``province`` name for ``user_site_province_id``, or null. Every row is kept exactly once."""
    province_id = col("dim_province_id").alias("user_site_province_id")
    province_names = cities.groupBy(province_id).agg(
        _first_non_null_province_name().alias("province")
    )
    return df.join(province_names, "user_site_province_id", "left")


def _first_non_null_province_name() -> Column:
    name = col("dim_province_name")
    return F.min(when(name.isNotNull(), struct("line_no", name)))["dim_province_name"]
