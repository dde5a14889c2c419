"""Test helpers for building small DataFrames and comparing results."""

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from tillscope.sources.exports import Export
from tillscope.specification import with_typed_tables

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def make_raw_df(spark: SparkSession, export: Export, columns: str, *rows) -> DataFrame:
    """Build a raw DataFrame with the given columns populated and the rest null. ``line_no`` starts at 1."""
    records = [
        {"line_no": line_no, **dict(zip(columns.split(), row, strict=True))}
        for line_no, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        [tuple(map(record.get, export.columns)) for record in records], export.schema
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, tolerating floating-point error caused by summation order."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else list(map(tuple, r))
        for r in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} should be {wanted}"
    assert len(actual) == len(expected)


def get_file_mtimes(directory) -> dict[str, int]:
    """Return the modification time of every file under a local directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(raise_error("made-up failure").isNull())


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` from files and ``shuffled`` by the block's Spark jobs, populated on exit."""
    sc = spark.sparkContext
    row_counts = Counter()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # Long sessions evict skipped stages early. Those did no work, but every stage that ran must be counted.
        retained_stages = {
            stage_id: store.lastStageAttempt(stage_id)
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        num_completed = sum(
            metrics.status().name() == "COMPLETE"
            for metrics in retained_stages.values()
        )
        assert num_completed >= store.job(job.jobId).numCompletedStages()
        stages |= retained_stages
    for metrics in stages.values():
        row_counts.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the raw and typed tables in a data directory."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_typed_tables(statement)).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match the DuckDB result, including row order if the query sorts its output."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows(
            actual_df,
            expected.fetchall(),
            ordered=bool(re.search("^ORDER BY", sql, re.MULTILINE)),
        )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
