"""Shared infrastructure for streaming jobs: file sources, checkpoints and result tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillscope.sources.delimited import reader_options
from tillscope.sources.exports import Export
from tillscope.sources.stored import StoredTable

# State can grow to one row per user or event, so keep it on disk and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_export_stream(
    spark: SparkSession,
    path: str,
    export: Export,
    as_text: bool = False,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream raw rows from files arriving in a directory, in Parquet or the export's text format.

    Uses the export's schema. A text file whose header does not match the schema fails the stream.
    """
    reader = spark.readStream.schema(export.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if as_text:
        return reader.options(**reader_options(spark, path, export.text_format)).csv(
            path
        )
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamingJobStore:
    """The directory that holds a streaming job's checkpoint and output tables.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped; otherwise it processes
    the available files and exits. A job restarted on the same directory resumes from the checkpoint.
    State is stored in RocksDB unless the session configures another state store provider.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    def read(self) -> DataFrame:
        """Read the current result. Safe to call while the job is running."""
        return self.table().read()

    def table(self, key: Sequence[str] = ()) -> StoredTable:
        """Return the result table."""
        return StoredTable(self.spark, f"{self.path}/result", key)

    def read_log(self, schema_ddl: str) -> DataFrame:
        """Read the columns declared in ``schema_ddl`` from the event log written by :meth:`start_log`."""
        schema = StructType.fromDDL(schema_ddl)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/events")
            .select(*schema.names)
        )

    def start(
        self, df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

        A micro-batch is replayed if the job stops before it is checkpointed, so ``write_batch`` must be
        idempotent.
        """
        return self._run(
            df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: write_batch(batch_df)
            )
        )

    def start_log(self, df: DataFrame, partition_by: str) -> StreamingQuery:
        """Append each new row exactly once to the Parquet table ``events``."""
        return self._run(
            df.writeStream.partitionBy(partition_by),
            path=f"{self.path}/events",
            format="parquet",
        )

    def _run(self, writer: DataStreamWriter, **sink_options: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config at startup, so the caller's config can be restored afterwards.
        defaults = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if self.spark.conf.get(name, None) is None
        }
        try:
            for name, value in defaults.items():
                self.spark.conf.set(name, value)
            return writer.trigger(**trigger).start(
                **sink_options, checkpointLocation=f"{self.path}/progress"
            )
        finally:
            for name in defaults:
                self.spark.conf.unset(name)
