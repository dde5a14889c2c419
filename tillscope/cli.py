"""Command-line interface. Run with ``python -m tillscope <group> <job> ...`` or through ``spark-submit``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillscope.plans import jobs
from tillscope.plans.inputs import HOUR_COLUMN, InputPaths
from tillscope.queries import QUERIES
from tillscope.sales.views import run_sql
from tillscope.sources.delimited import (
    MissingColumnsError,
    read_export,
    read_numbered_export,
)
from tillscope.sources.exports import (
    ACTIONS,
    CITIES,
    EXPORTS,
    ORDER_LINES,
    PAYMENTS,
    Export,
)
from tillscope.sources.scratch import Scratch
from tillscope.sources.sinks import Sink, TableExistsError, open_sink
from tillscope.sources.tables import import_export, read_cities, read_order_lines
from tillscope.sources.typed import typed_actions, typed_cities
from tillscope.streaming import events, totals
from tillscope.streaming.live import StreamingJobStore, read_export_stream
from tillscope.warehouse import loads, mart, merges, price_history
from tillscope.warehouse.quality import DataCheckError

# Read credentials from environment variables to keep them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {"user": "TILLSCOPE_DB_USER", "password": "TILLSCOPE_DB_PASSWORD"}

_EXPORTS_BY_NAME = {export.name: export for export in EXPORTS}

# Extra argparse settings per option. Options not listed here are parsed as plain strings.
_OPTIONS = {
    "export": {"choices": list(_EXPORTS_BY_NAME)},
    "k": {"type": int, "help": "how many rows to keep"},
    "limit": {"type": float, "help": "the score beyond which a day is unusual"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day up to which recency is counted",
    },
    "day": {"type": date.fromisoformat},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "tiers": {
        "type": json.loads,
        "help": 'labels and the scores they must exceed, as JSON: {"gold": 300}',
    },
    "concurrency": {"type": int, "help": "how many reports to compute at a time"},
    "files_per_batch": {"type": int},
    "interval": {
        "help": "time between batches, such as '1 minute'; without it the job ends when it has caught up"
    },
    "drop_first_row": {
        "action": argparse.BooleanOptionalAction,
        "help": "leave out the first data row and its copies",
    },
    "once_per_line": {
        "action": "store_true",
        "help": "count a line once, not once per city of its province",
    },
    "with_time_slots": {
        "action": "store_true",
        "help": "publish frauds by time of day too",
    },
    "sink": {"help": "a jdbc: URL, or a folder"},
    "journal_path": {
        "help": "a folder that records progress, so that the same command can finish a broken run"
    },
    "delivery": {
        "help": "a name for this delivery; a name that was merged before is ignored"
    },
    "model_path": {"help": "a new folder to save the model in"},
    "output_path": {
        "help": "a new Parquet folder for the result; without it the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    job_name = options.pop("job_name")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)

    spark = spark or SparkSession.builder.appName(job_name).getOrCreate()
    if options.get("sink") is not None:
        credentials = {
            key: os.environ[var]
            for key, var in CREDENTIAL_ENV_VARS.items()
            if var in os.environ
        }
        options["sink"] = open_sink(spark, options["sink"], credentials)
    try:
        job(spark, **options)
    except (
        AnalysisException,
        DataCheckError,
        MissingColumnsError,
        TableExistsError,
    ) as error:
        raise SystemExit(f"{job_name}: {error}") from error


def _publish_all(
    spark: SparkSession,
    actions: str,
    payments: str,
    order_lines: str,
    cities: str,
    sink: Sink,
    hour_column: str = HOUR_COLUMN,
    with_time_slots: bool = False,
    drop_first_row: bool = True,
    journal_path: str | None = None,
    concurrency: int = 4,
) -> None:
    """Publish the thirteen standard reports."""
    jobs.publish_all(
        spark,
        InputPaths(actions, payments, order_lines, cities, hour_column),
        sink,
        with_time_slots=with_time_slots,
        drop_first_row=drop_first_row,
        journal_path=journal_path,
        concurrency=concurrency,
    )


def _import_raw_files(
    spark: SparkSession, export: str, input_path: str, data_dir: str
) -> None:
    """Import raw text files into a data directory for querying."""
    import_export(spark, input_path, data_dir, _EXPORTS_BY_NAME[export])


def _merge_actions(
    merge: Callable, spark: SparkSession, actions: str, delivery: str, table_path: str
) -> None:
    merge(typed_actions(read_export(spark, actions, ACTIONS)), delivery, table_path)


def _merge_payments(
    spark: SparkSession,
    payments: str,
    delivery: str,
    table_path: str,
    quarantine_path: str,
) -> None:
    """Upsert new and corrected payments into a table with one row per transaction."""
    raw_payments = read_export(
        spark, payments, PAYMENTS, needed=(*PAYMENTS.required, "line_no")
    )
    merges.merge_payments(raw_payments, delivery, table_path, quarantine_path)


def _run_stream(
    start: Callable,
    export: Export,
    spark: SparkSession,
    inbox: str,
    live_path: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> None:
    raw_stream = read_export_stream(
        spark, inbox, export, as_text=True, files_per_batch=files_per_batch
    )
    start(raw_stream, StreamingJobStore(spark, live_path, interval)).awaitTermination()


def _stream_province_sales(
    spark: SparkSession,
    inbox: str,
    cities: str,
    live_path: str,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> None:
    """Incrementally aggregate order line counts, units and revenue by day and province."""
    with Scratch(spark) as scratch:
        city_lookup = typed_cities(
            scratch.store(read_numbered_export(spark, cities, CITIES, scratch))
        )
        start = partial(totals.track_province_sales, cities=city_lookup)
        _run_stream(
            start, ORDER_LINES, spark, inbox, live_path, interval, files_per_batch
        )


def _run_query(
    query: Callable,
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    **options,
) -> None:
    result = query(spark, data_dir, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _run_sql(
    spark: SparkSession, data_dir: str, statement: str, output_path: str | None = None
) -> None:
    """Run a Spark SQL statement against the sales, city and province views."""
    lines = read_order_lines(spark, data_dir)
    cities = read_cities(spark, data_dir)
    _run_query(
        lambda *_: run_sql(lines, cities, statement), spark, data_dir, output_path
    )


_COMMANDS: dict[str, tuple[str, dict[str, Callable]]] = {
    "publish": (
        "compute reports from raw files and write them to result tables",
        {
            "all": _publish_all,
            "top-brands": jobs.publish_top_brands,
            "rfm-segments": jobs.publish_rfm_segments,
            "hourly-revenue": jobs.publish_hourly_revenue,
            "daily-arpu": jobs.publish_daily_arpu,
            "conversion-counts": jobs.publish_conversion_counts,
            "fraud-reports": jobs.publish_fraud_reports,
            "fraud-time-slots": jobs.publish_fraud_time_slots,
            "brand-average-price": jobs.publish_brand_average_price,
            "brand-sales-share": jobs.publish_brand_sales_share,
            "top-brands-in-province": jobs.publish_top_brands_in_province,
            "province-ranking": jobs.publish_province_ranking,
            "also-viewed": jobs.publish_also_viewed,
            "sales-anomalies": jobs.publish_sales_anomalies,
        },
    ),
    "load": (
        "convert raw files into Parquet tables",
        {
            "raw": _import_raw_files,
            "actions": loads.load_actions,
            "payments": loads.load_masked_payments,
            "order-lines": loads.load_order_lines,
            "cities": loads.load_cities,
            "sales-mart": mart.build_sales_mart,
        },
    ),
    "merge": (
        "merge one delivery of raw files into a stored table",
        {
            "user-totals": partial(_merge_actions, merges.merge_user_totals),
            "daily-summary": partial(_merge_actions, merges.refresh_daily_summary),
            "price-history": partial(
                _merge_actions, price_history.update_price_history
            ),
            "payments": _merge_payments,
        },
    ),
    "stream": (
        "keep a result current as raw files arrive in a folder",
        {
            "hourly-revenue": partial(
                _run_stream, totals.track_hourly_revenue, ACTIONS
            ),
            "top-brands": partial(_run_stream, totals.track_top_brands, ACTIONS),
            "rfm-scores": partial(_run_stream, totals.track_rfm_scores, ACTIONS),
            "distinct-actions": partial(
                _run_stream, events.store_distinct_actions, ACTIONS
            ),
            "cart-conversions": partial(
                _run_stream, events.track_cart_conversions, ACTIONS
            ),
            "fraud-rate": partial(_run_stream, totals.track_fraud_rate, PAYMENTS),
            "payment-bursts": partial(
                _run_stream, events.track_payment_bursts, PAYMENTS
            ),
            "province-sales": _stream_province_sales,
        },
    ),
    "query": (
        "run an analysis on a folder of raw tables kept as Parquet",
        {"sql": _run_sql}
        | {
            name.replace("_", "-"): partial(_run_query, query)
            for name, query in QUERIES.items()
        },
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Analytics for online shops, on Spark."
    )
    group_parsers = parser.add_subparsers(required=True, metavar="GROUP")
    for group, (help_text, commands) in _COMMANDS.items():
        job_parsers = group_parsers.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="JOB"
        )
        for name, job in commands.items():
            summary = inspect.getdoc(
                job.args[0] if isinstance(job, partial) else job
            ).splitlines()[0]
            _add_options(
                job_parsers.add_parser(
                    name, help=summary.replace("%", "%%"), description=summary
                ),
                job,
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after the SparkSession. Those without a default are required."""
    parser.set_defaults(job=job, job_name=parser.prog)
    _, *parameters = inspect.signature(job).parameters.values()
    if parameters[-1].kind is inspect.Parameter.VAR_KEYWORD:
        # **options is forwarded to the query, so expose the query's parameters after spark and data_dir.
        _, _, *query_parameters = inspect.signature(job.args[0]).parameters.values()
        parameters[-1:] = query_parameters
    for parameter in parameters:
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **kwargs,
            **_OPTIONS.get(parameter.name, {}),
        )
