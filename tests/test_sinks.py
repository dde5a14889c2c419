"""Test the folder and JDBC sinks. The JDBC tests use an embedded, in-memory Derby database."""

import uuid

import pytest

from tests.support import assert_rows, make_failing_df
from tillscope.sources.sinks import FolderSink, JdbcSink, TableExistsError, open_sink


def make_derby_url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=[FolderSink, JdbcSink])
def sink(request, spark, tmp_path):
    instance = open_sink(
        spark, make_derby_url() if request.param is JdbcSink else str(tmp_path)
    )
    assert isinstance(instance, request.param)
    return instance


@pytest.fixture
def brands(spark):
    return spark.createDataFrame([("山东", 2), (None, 1)], "brand string, units bigint")


def test_create_fails_if_table_exists(sink, brands):
    assert not sink.exists("brands")
    sink.create("brands", brands)
    with pytest.raises(TableExistsError):
        sink.create("brands", brands.limit(1))
    assert_rows(sink.read("brands"), brands)


def test_replace_preserves_schema(spark, sink, brands):
    sink.replace("brands", brands.selectExpr("*", "'by hand' AS note"))
    sink.replace(
        "brands", spark.createDataFrame([(7, "acme")], "units int, brand string")
    )
    assert sink.read("brands").dtypes == [
        ("brand", "string"),
        ("units", "bigint"),
        ("note", "string"),
    ]
    assert_rows(sink.read("brands"), [("acme", 7, None)])


def test_creates_table_from_empty_dataframe(sink, brands):
    sink.create("brands", brands.limit(0))
    assert sink.read("brands").dtypes == brands.dtypes
    assert sink.read("brands").isEmpty()


def test_failed_computation_preserves_existing_rows(sink, brands):
    sink.create("brands", brands)
    with pytest.raises(Exception, match="made-up failure"):
        sink.replace("brands", make_failing_df(brands))
    assert_rows(sink.read("brands"), brands)


def test_schema_mismatch_preserves_existing_rows(sink, brands):
    sink.create("brands", brands)
    with pytest.raises(ValueError, match="quantity"):
        sink.replace("brands", brands.withColumnRenamed("units", "quantity"))
    assert_rows(sink.read("brands"), brands)


def test_removes_duplicates_inserted_by_task_retry(spark, brands):
    class RetryingSink(JdbcSink):
        def _insert(self, table, df, mode):
            super()._insert(
                table, df.union(df) if mode == "errorifexists" else df, mode
            )

    sink = RetryingSink(spark, make_derby_url())
    sink.create("brands", brands)
    assert_rows(sink.read("brands"), brands)


def test_exists_raises_when_database_is_unreachable(spark):
    with pytest.raises(Exception, match="not found"):
        JdbcSink(spark, "jdbc:derby:memory:absent").exists("brands")
