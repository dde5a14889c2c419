"""Raw exports stored as Parquet, in a data folder with one ``<export name>.parquet`` table per export."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.delimited import read_numbered_export
from tillscope.sources.exports import (
    ACTIONS,
    CITIES,
    ORDER_LINES,
    PAYMENT_UPDATES,
    PAYMENTS,
    Export,
)
from tillscope.sources.scratch import Scratch
from tillscope.sources.typed import (
    typed_actions,
    typed_cities,
    typed_order_lines,
    typed_payments,
)


def import_export(
    spark: SparkSession, input_path: str, data_dir: str, export: Export
) -> None:
    """Ingest an export's text files into ``data_dir`` as a new raw table."""
    with Scratch(spark) as scratch:
        read_numbered_export(spark, input_path, export, scratch).write.parquet(
            _path(data_dir, export)
        )


def read_raw(spark: SparkSession, data_dir: str, export: Export) -> DataFrame:
    """Read an export's raw table, leaving its values as unparsed strings. Missing columns are null."""
    return spark.read.schema(export.schema).parquet(_path(data_dir, export))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed shopper events from ``data_dir``."""
    return typed_actions(read_raw(spark, data_dir, ACTIONS))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed payments from ``data_dir``. IDs are not masked."""
    return typed_payments(read_raw(spark, data_dir, PAYMENTS))


def read_payment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed incremental batch of corrected and new payments from ``data_dir``."""
    return typed_payments(read_raw(spark, data_dir, PAYMENT_UPDATES))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed order lines from ``data_dir``."""
    return typed_order_lines(read_raw(spark, data_dir, ORDER_LINES))


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city dimension table from ``data_dir``."""
    return typed_cities(read_raw(spark, data_dir, CITIES))


def _path(data_dir: str, export: Export) -> str:
    return f"{data_dir}/{export.name}.parquet"
