"""Entry points for running input validation and data cleaning on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.exports import ACTIONS, ORDER_LINES, PAYMENTS
from tillscope.sources.scratch import make_unique_path
from tillscope.sources.tables import read_actions, read_raw
from tillscope.warehouse import quality, spellings


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and unparseable raw values that reports would silently convert to null."""
    exports = ACTIONS, PAYMENTS, ORDER_LINES
    return quality.profile_inputs(
        {export.name: read_raw(spark, data_dir, export) for export in exports}
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows in each daily delivery and the earlier days they affect."""
    return quality.delivery_lateness(read_actions(spark, data_dir))


def unify_brand_spellings(
    spark: SparkSession, data_dir: str, tables_path: str | None = None
) -> DataFrame:
    """Return the standard name for each brand spelling, and write the actions and order lines with those names."""
    tables = {
        export.name: read_raw(spark, data_dir, export)
        for export in (ACTIONS, ORDER_LINES)
    }
    return spellings.unify_brand_spellings(
        tables, tables_path or make_unique_path(spark, "unified")
    )
