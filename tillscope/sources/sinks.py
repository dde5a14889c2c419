"""Report sinks backed by a SQL database or a folder of Parquet tables."""

from collections.abc import Iterator, Mapping
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.scratch import Scratch
from tillscope.sources.stored import (
    StoredTable,
    conform_to_schema,
    require_known_columns,
)

# SQLSTATE codes for "no such table" in MySQL, PostgreSQL and Derby, and for Derby's "no such schema".
_MISSING_TABLE_STATES = {"42S02", "42P01", "42X05", "42Y07"}


class TableExistsError(RuntimeError):
    """Raised when creating a result table that already exists."""


class Sink(Protocol):
    """An interface for reading and writing named result tables."""

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    def create(self, table: str, df: DataFrame) -> None:
        """Create and populate a table. If it exists, raise :class:`TableExistsError` and leave it unchanged."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's rows, preserving its definition. Creates the table if it does not exist."""

    def read(self, table: str) -> DataFrame:
        """Read the table. Row order is not guaranteed."""


class FolderSink:
    """A sink that stores result tables as Parquet in a folder. Writes are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def exists(self, table: str) -> bool:
        return self._table(table).exists()

    def create(self, table: str, df: DataFrame) -> None:
        target = self._table(table)
        if target.exists():
            raise TableExistsError(f"Result table {table} already exists.")
        target.replace(df)

    def replace(self, table: str, df: DataFrame) -> None:
        target = self._table(table)
        target.replace(
            conform_to_schema(df, target.read().schema) if target.exists() else df
        )

    def read(self, table: str) -> DataFrame:
        return self._table(table).read()

    def _table(self, table: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}/{table}")


class JdbcSink:
    """A sink backed by a SQL database. ``properties`` holds credentials and other Spark JDBC options."""

    _MAX_CONNECTIONS = 8
    _ATTEMPTS = 3

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._url = url
        self._properties = {
            "numPartitions": str(self._MAX_CONNECTIONS),
            **(properties or {}),
        }

    def exists(self, table: str) -> bool:
        try:
            self.read(table)
        except (Py4JJavaError, CapturedException) as error:
            if _MISSING_TABLE_STATES.isdisjoint(_sql_states(error)):
                raise
            return False
        return True

    def create(self, table: str, df: DataFrame) -> None:
        if self.exists(table):
            raise TableExistsError(f"Result table {table} already exists.")
        self._fill(table, df, "errorifexists")

    def replace(self, table: str, df: DataFrame) -> None:
        if self.exists(table):
            require_known_columns(df, self.read(table).schema)
        self._fill(table, df, "overwrite")

    def read(self, table: str) -> DataFrame:
        return self._spark.read.jdbc(self._url, table, properties=self._properties)

    def _fill(self, table: str, df: DataFrame, mode: str) -> None:
        """Materialize ``df`` before modifying the table, then write it, retrying on a row count mismatch.

        If an executor is lost just after a task commits its transaction, Spark reruns the task and
        inserts duplicate rows.
        """
        with Scratch(self._spark) as scratch:
            df, expected_count = scratch.store_and_count(df)
            for attempt in range(self._ATTEMPTS):
                self._insert(table, df, "overwrite" if attempt else mode)
                if self.read(table).count() == expected_count:
                    return
        raise RuntimeError(
            f"Result table {table} does not hold the {expected_count} rows written to it."
        )

    def _insert(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.option("truncate", True).jdbc(self._url, table, mode, self._properties)


def open_sink(
    spark: SparkSession, location: str, credentials: Mapping[str, str] | None = None
) -> Sink:
    """Return a :class:`JdbcSink` for a ``jdbc:`` URL, or a :class:`FolderSink` for any other path or URI."""
    return (
        JdbcSink(spark, location, credentials)
        if location.startswith("jdbc:")
        else FolderSink(spark, location)
    )


def _sql_states(error: Py4JJavaError | CapturedException) -> Iterator[str]:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if "getSQLState" in dir(cause):
            yield cause.getSQLState()
        cause = cause.getCause()
