"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives the
optimiser accurate size statistics, so later joins broadcast it only when it is actually small.
"""

import functools
import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillscope.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _local_temp_root().name


@functools.cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillscope-", ignore_cleanup_errors=True)


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint folder."""
    return f"{shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. As with a checkpoint, the files are not cleaned up."""
    return _write_and_read(df, make_unique_path(df.sparkSession, "table"))


class Scratch:
    """A context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, shared_root(spark), "scratch")
        self.path = self._folder.path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back."""
        return _write_and_read(df, f"{self.path}/{uuid.uuid4().hex}")

    def store_and_measure(
        self, df: DataFrame, metric: Column
    ) -> tuple[DataFrame, object]:
        """Materialize ``df`` with :meth:`store` and compute an aggregate metric in the same pass."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, metric.alias("measure")))
        return stored_df, observation.get["measure"]

    def store_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` with :meth:`store` and count its rows in the same pass."""
        return self.store_and_measure(df, count("*"))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
