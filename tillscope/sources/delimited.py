"""Read and write delimited text with a header, at any path or file system URI that Spark supports."""

from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    monotonically_increasing_id,
)

from tillscope.operators.totals import running_totals
from tillscope.sources.exports import METADATA_COLUMN_TYPES, Export, TextFormat
from tillscope.sources.files import escape_glob
from tillscope.sources.scratch import Scratch

_BUILT_IN_ENCODINGS = {
    "US-ASCII",
    "ISO-8859-1",
    "UTF-8",
    "UTF-16",
    "UTF-16BE",
    "UTF-16LE",
    "UTF-32",
}
_ABSENT_METADATA_KEY = "absent_from_input"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that the job requires."""


def reader_options(
    spark: SparkSession, path: str, text_format: TextFormat
) -> dict[str, str | bool]:
    """Return Spark's CSV reader options for the files at ``path``.

    When it auto-detects line endings, the parser also rewrites line breaks inside quoted fields. To avoid this,
    multiline formats take ``lineSep`` from one file's header. Files with a different line ending fail the header check.
    """
    options = _csv_options(spark, text_format)
    if text_format.multiline:
        header = (
            spark.read.text(path, lineSep="\n")
            .filter("_metadata.file_block_start = 0")
            .first()
        )
        options["lineSep"] = "\r\n" if header and header.value.endswith("\r") else "\n"
    return options


def _csv_options(spark: SparkSession, text_format: TextFormat) -> dict[str, str | bool]:
    """Return Spark's CSV options for a text format.

    Spark rejects charsets such as GBK unless ``spark.sql.legacy.javaCharsets`` is enabled, and checks
    the setting again at execution time. For those charsets, this enables it and leaves it enabled.
    """
    if text_format.encoding.upper() not in _BUILT_IN_ENCODINGS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return {
        "header": True,
        "sep": text_format.separator,
        "encoding": text_format.encoding,
        "multiLine": text_format.multiline,
        "escape": text_format.escape,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Fail if headers differ between files instead of loading values into the wrong columns.
        "enforceSchema": False,
    }


def read_delimited(
    spark: SparkSession, path: str, text_format: TextFormat
) -> DataFrame:
    """Read a file or folder as string columns, taking the column names from the header."""
    return spark.read.options(**reader_options(spark, path, text_format)).csv(path)


def write_delimited(
    df: DataFrame, path: str, text_format: TextFormat, records_per_file: int = 500_000
) -> None:
    """Write ``df`` to a new folder so that its values round-trip through :func:`read_delimited`.

    Records per file are capped because Spark reads each multiline file in a single task.
    """
    df.write.options(
        **_csv_options(df.sparkSession, text_format), maxRecordsPerFile=records_per_file
    ).csv(path)


def read_export(
    spark: SparkSession,
    path: str,
    export: Export,
    needed: Collection[str] | None = None,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the text files of an export as its raw table; see :func:`bind_columns`."""
    return bind_columns(
        read_delimited(spark, path, export.text_format), export, needed, header_names
    )


def first_data_row(raw_df: DataFrame, export: Export) -> Row | None:
    """Return the first record of a :func:`read_export` result, or None if it is empty.

    This is the record with the lowest ``line_no``. If the input has no line numbers, it is the first
    record of the first non-empty file in name order.
    """
    if _has_line_numbers(raw_df):
        # Parse only line_no across the whole input, then parse full rows only in the split with the minimum.
        split_cols = col("_metadata.file_path"), col("_metadata.file_block_start")
        min_row = (
            raw_df.select("line_no", *split_cols)
            .orderBy(asc_nulls_last("line_no"))
            .first()
        )
        if min_row is None:
            return None
        line_no, path, offset = min_row
        return raw_df.filter(
            (split_cols[0] == path)
            & (split_cols[1] == offset)
            & col("line_no").eqNullSafe(line_no)
        ).first()
    files = (escape_glob(unquote(uri)) for uri in sorted(raw_df.inputFiles()))
    first_rows = (
        read_export(raw_df.sparkSession, file, export, needed=()).first()
        for file in files
    )
    return next((row for row in first_rows if row is not None), None)


def read_numbered_export(
    spark: SparkSession, path: str, export: Export, scratch: Scratch
) -> DataFrame:
    """Read an export, generating a missing ``line_no`` from 1 in order of file name and position in the file.

    Line numbers are derived from cumulative row counts per input split, which avoids sorting the records.
    """
    raw_df = read_export(spark, path, export)
    if "line_no" not in export.columns or _has_line_numbers(raw_df):
        return raw_df
    split_cols = {
        "_file": col("_metadata.file_path"),
        "_offset": col("_metadata.file_block_start"),
    }
    indexed_df = scratch.store(
        raw_df.withColumns({**split_cols, "line_no": monotonically_increasing_id()})
    )
    split_stats = indexed_df.groupBy(*split_cols).agg(
        count("*").alias("records"), F.max("line_no").alias("last_id")
    )
    shift = (col("running_records") - col("last_id")).alias("_shift")
    shifts = running_totals(
        split_stats, list(map(col, split_cols)), ["records"]
    ).select(*split_cols, shift)
    numbered_df = indexed_df.join(shifts, list(split_cols)).withColumn(
        "line_no", col("line_no") + col("_shift")
    )
    return numbered_df.drop(*split_cols, "_shift")


def bind_columns(
    df: DataFrame,
    export: Export,
    needed: Collection[str] | None = None,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Map input columns to an export's columns by name, ignoring order and case.

    Fails fast if any ``needed`` column is missing; ``needed`` defaults to the export's required columns.
    Other missing columns are added as nulls, and extra input columns are kept.
    ``header_names`` maps export column names to input names, e.g. ``{"transaction_hour": "trans_hour"}``.
    """
    expected = {column: column for column in export.columns} | dict(header_names or {})
    input_cols = {name.lower(): name for name in df.columns}
    matched = {
        column: input_cols[name.lower()]
        for column, name in expected.items()
        if name.lower() in input_cols
    }

    missing = sorted(
        {
            expected[c]
            for c in (export.required if needed is None else needed)
            if c not in matched
        }
    )
    if missing:
        raise MissingColumnsError(
            f"The {export.name} input lacks {missing}; its columns are {df.columns}."
        )

    renames = {name: column for column, name in matched.items() if name != column}
    conflicting_cols = [
        input_cols[c]
        for c in renames.values()
        if c in input_cols and input_cols[c] not in renames
    ]
    null_cols = {
        column: lit(None).cast("string")
        for column in export.columns
        if column not in matched
    }
    metadata_cols = {
        c: col(c).try_cast(dtype)
        for c, dtype in METADATA_COLUMN_TYPES.items()
        if c in export.columns
    }
    bound_df = (
        df.drop(*conflicting_cols)
        .withColumnsRenamed(renames)
        .withColumns(null_cols)
        .withColumns(metadata_cols)
    )
    return (
        bound_df.withMetadata("line_no", {_ABSENT_METADATA_KEY: True})
        if "line_no" in null_cols
        else bound_df
    )


def _has_line_numbers(raw_df: DataFrame) -> bool:
    return _ABSENT_METADATA_KEY not in raw_df.schema["line_no"].metadata
