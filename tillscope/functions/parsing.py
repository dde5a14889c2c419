"""Lenient parsers for the string columns of raw exports.

Unparseable values become null and never fail a job, whether or not the session is in ANSI mode.
Each parser also validates the format with a regex, because Spark's casts alone are too permissive:
they accept ``NaN`` and ``1d`` as numbers, and a bare year as a date.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, substring, substring_index, when

_NUMERIC_CHARS_PATTERN = r"^[0-9.+\-eE ]++\z"
_INTEGER_PATTERN = r"^[+-]?\d++\.?\d*+\z"
_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"(?:[ T]|\z)"
_TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + r"(?:[ T]\d\d:\d\d:\d\d|\z)"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is significant and is never trimmed."""
    return when(text != "", text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing a sign, fraction, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMERIC_CHARS_PATTERN) & (F.abs(value) < math.inf), value)


def parse_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer. Fractions are truncated (``2.7`` gives 2); exponents (``1e2``) give null."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def parse_day(text: Column) -> Column:
    """Parse a leading ``yyyy-M-d`` date, which must be followed by a space, ``T`` or the end of the string."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a date and ``HH:mm:ss`` as TIMESTAMP_NTZ, ignoring any time zone suffix. A bare date gives midnight."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def written_hour(text: Column) -> Column:
    """Extract the hour (characters 12 and 13) from a ``yyyy-MM-dd HH:...`` string as an integer."""
    return parse_integer(substring(text, 12, 2))
