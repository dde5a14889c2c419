"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode


def drop_unparsed_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the parsed ``columns`` is null.

    Predicate pushdown moves a plain filter below the projection that parses a column, so every value is parsed
    twice. Spark cannot push the filter through ``explode``, so exploding a single-element array prevents this.
    """
    for column in columns:
        df = df.withColumn(column, explode(array(column))).filter(
            col(column).isNotNull()
        )
    return df
