"""Standardise spelling variants that reports would otherwise count as separate brands."""

import re
import unicodedata
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, udf

from tillscope.functions.parsing import blank_to_null
from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.sources.scratch import Scratch
from tillscope.sources.stored import StoredTable

BRAND_COLUMNS = {"actions": "brand", "order_lines": "brandname"}


def unify_brand_spellings(
    tables: Mapping[str, DataFrame], output_path: str
) -> DataFrame:
    """Write a lookup from brand spellings to standard names, and each table with a ``standard_name`` column added.

    ``tables`` is keyed like :data:`BRAND_COLUMNS`, and each table is standardised independently. Spellings belong to
    the same brand if they differ only in case, whitespace, character width or accent encoding. The standard name is
    the most frequent spelling, with ties going to the first in sort order. Returns the lookup.
    """
    spark = next(iter(tables.values())).sparkSession
    brand_cols = {
        name: blank_to_null(col(BRAND_COLUMNS[name])).alias("spelling")
        for name in tables
    }
    spelling_dfs = (
        df.select(lit(name).alias("table_name"), brand_cols[name])
        for name, df in tables.items()
    )
    lookup_table = StoredTable(spark, f"{output_path}/brand_spellings")
    with Scratch(spark) as scratch:
        lookup_table.replace(
            _build_standard_name_lookup(
                reduce(DataFrame.union, spelling_dfs).dropna(), scratch
            )
        )

    for name, df in tables.items():
        # Valid spellings are never empty, so null brands can be filled with "" and salted like any other hot key.
        keyed_df = df.select(
            struct("*").alias("row"),
            coalesce(brand_cols[name], lit("")).alias("spelling"),
        )
        lookup_df = (
            lookup_table.read()
            .filter(col("table_name") == name)
            .select("spelling", "standard_name")
        )
        joined_df = salted_join(
            keyed_df,
            lookup_df,
            ["spelling"],
            find_hot_keys(keyed_df, ["spelling"]),
            "left",
        )
        StoredTable(spark, f"{output_path}/{name}").replace(
            joined_df.select("row.*", "standard_name")
        )
    return lookup_table.read()


def _build_standard_name_lookup(spellings_df: DataFrame, scratch: Scratch) -> DataFrame:
    # Spark has no built-in Unicode normalisation. The UDF runs only once per distinct spelling.
    @udf("string", useArrow=True)
    def normalize_spelling(spelling: str) -> str:
        return re.sub(
            r"[ \t\r\n]+", " ", unicodedata.normalize("NFKC", spelling).lower()
        ).strip(" ")

    counts = spellings_df.groupBy("table_name", "spelling").agg(
        count("*").alias("row_count")
    )
    normalized_df = scratch.store(
        counts.withColumn("folded", normalize_spelling("spelling"))
    )
    brands = normalized_df.groupBy("table_name", "folded").agg(
        min_by("spelling", struct(-col("row_count"), "spelling")).alias(
            "standard_name"
        ),
        F.sum("row_count").alias("brand_rows"),
    )
    lookup_df = normalized_df.join(brands, ["table_name", "folded"])
    return lookup_df.select(
        "table_name", "spelling", "standard_name", "row_count", "brand_rows"
    )
