"""Compute a set of reports from raw files and write each to its result table."""

import logging
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.first_row import without_first_row_copies
from tillscope.plans.catalog import Report, WriteMode
from tillscope.plans.inputs import Input, InputPaths, open_inputs
from tillscope.plans.journal import Journal
from tillscope.sources.exports import Export
from tillscope.sources.scratch import Scratch
from tillscope.sources.sinks import Sink, TableExistsError

logger = logging.getLogger(__name__)


class Publication(NamedTuple):
    """The result of a run: the reports written and the record count of each input shared by several reports."""

    written: list[str]
    records_read: dict[str, int]


def publish(
    spark: SparkSession,
    reports: Iterable[Report],
    paths: InputPaths,
    sink: Sink,
    *,
    drop_first_row: bool = True,
    journal: Journal | None = None,
    concurrency: int = 4,
) -> Publication:
    """Publish reports, up to ``concurrency`` at a time.

    Nothing is written if a header lacks a required column or a table to be created already exists.
    With a ``journal``, completed reports are skipped and partially written ones are rerun.
    """
    pending = [
        report
        for report in reports
        if not (journal and journal.finished_in_run(report.name))
    ]
    modes = {report.name: _write_mode(report, sink, journal) for report in pending}
    inputs = open_inputs(spark, paths, pending)

    with Scratch(spark) as scratch:
        run = journal.begin_run() if journal and pending else None
        tables, records_read = _prepare_inputs(
            spark, inputs, drop_first_row, scratch, concurrency
        )

        def publish_report(report: Report) -> None:
            if journal:
                journal.mark_started(report.name)
            write_report(report, tables, sink, modes[report.name])
            if journal:
                journal.mark_finished(report.name, run)

        _run_concurrently(spark, publish_report, pending, concurrency)
    return Publication([report.name for report in pending], records_read)


def write_report(
    report: Report,
    tables: Mapping[Export, DataFrame],
    sink: Sink,
    mode: WriteMode | None = None,
) -> None:
    """Compute one report from typed tables and write it. ``mode`` defaults to the report's write mode."""
    input_dfs = [tables[export] for export in report.needs]
    result_df = report.build(
        *(
            map(without_first_row_copies, input_dfs)
            if report.drops_first_row
            else input_dfs
        )
    )
    if (mode or report.mode) is WriteMode.CREATE:
        sink.create(report.table, result_df)
    else:
        sink.replace(report.table, result_df)
    logger.info("Published %s to %s.", report.name, report.table)


def _write_mode(report: Report, sink: Sink, journal: Journal | None) -> WriteMode:
    """Resolve the write mode. A CREATE report may only overwrite a table left incomplete by an earlier run."""
    if report.mode is WriteMode.REPLACE or (
        journal and journal.was_started(report.name)
    ):
        return WriteMode.REPLACE
    if sink.exists(report.table):
        raise TableExistsError(f"Result table {report.table} already exists.")
    return WriteMode.CREATE


def _prepare_inputs(
    spark: SparkSession,
    inputs: Sequence[Input],
    drop_first_row: bool,
    scratch: Scratch,
    concurrency: int,
) -> tuple[dict[Export, DataFrame], dict[str, int]]:
    """Load inputs as typed tables. Shared inputs are parsed and counted once, and staged as column-pruned Parquet."""
    tables, records_read = {}, {}

    def prepare_input(source: Input) -> None:
        df = source.typed(drop_first_row)
        name = source.export.name
        if len(source.reports) > 1:
            df, records_read[name] = scratch.store_and_count(df)
            logger.info("Read %d records of %s.", records_read[name], name)
        tables[source.export] = df

    _run_concurrently(spark, prepare_input, inputs, concurrency)
    return tables, records_read


def _run_concurrently(
    spark: SparkSession, func: Callable, items: Sequence, concurrency: int
) -> None:
    """Run independent Spark jobs concurrently, so executors are not idle during a job's small final stages."""
    if min(concurrency, len(items)) <= 1:
        for item in items:
            func(item)
        return
    # Wrap each call separately so that threads do not share Spark local properties.
    calls = [partial(inheritable_thread_target(spark)(func), item) for item in items]
    with ThreadPoolExecutor(concurrency) as pool:
        list(pool.map(operator.call, calls))
