"""Data quality checks for profiling inputs and validating outputs."""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillscope.functions.parsing import (
    blank_to_null,
    parse_day,
    parse_integer,
    parse_number,
    parse_time,
)
from tillscope.sources.typed import PAYMENT_INTEGERS

# The raw columns that reports parse, mapped to their parsers and grouped by table.
COLUMN_PARSERS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "actions": {"event_time": parse_day, "price": parse_number},
    "payments": {
        "transaction_amount": parse_number,
        "transaction_date": parse_time,
        **dict.fromkeys(PAYMENT_INTEGERS, parse_integer),
    },
    "order_lines": {"sale_qtty": parse_integer, "after_prefr_unit_price": parse_number},
}


class DataCheckError(RuntimeError):
    """Raised when written rows fail a data quality check. The write is not committed."""


def profile_inputs(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing, unparseable and valid values in each parsed column, in one scan per table."""
    return functools.reduce(
        DataFrame.unionByName,
        (_profile_table(name, df) for name, df in raw_tables.items()),
    )


def delivery_lateness(actions: DataFrame) -> DataFrame:
    """Return the late row count and maximum lateness for each daily delivery of typed actions.

    ``days_reopened`` is the number of earlier days whose summaries the delivery invalidates.
    """
    row_count = col("count")
    days_late = datediff("load_date", "event_day")
    return (
        actions.groupBy("load_date", "event_day")
        .count()
        .groupBy("load_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("event_day"), row_count).otherwise(0)).alias(
                "undated_rows"
            ),
            F.sum(when(days_late > 0, row_count).otherwise(0)).alias("late_rows"),
            count_if(days_late > 0).alias("days_reopened"),
            greatest(F.max(days_late), lit(0)).alias("most_days_late"),
        )
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise :class:`DataCheckError` if ``key`` has duplicate values."""
    if not df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        raise DataCheckError(f"Some {key} comes more than once.")


def require_referential_integrity(df: DataFrame, dim_df: DataFrame, key: str) -> None:
    """Raise :class:`DataCheckError` unless every row's ``key`` matches exactly one dimension row."""
    require_unique(dim_df, key)
    if not df.select(key).distinct().join(dim_df, key, "left_anti").isEmpty():
        raise DataCheckError(f"Some {key} is not in its dimension.")


def require_row_count(df: DataFrame, expected_count: int) -> None:
    """Raise :class:`DataCheckError` unless there are exactly ``expected_count`` rows."""
    actual_count = df.count()
    if actual_count != expected_count:
        raise DataCheckError(
            f"{expected_count} records were read, but {actual_count} were written."
        )


def _profile_table(table_name: str, raw_df: DataFrame) -> DataFrame:
    def profile_column(name: str, parser: Callable[[Column], Column]) -> Column:
        total = count("*")
        non_blank = count(blank_to_null(col(name)))
        parsed = count(parser(col(name)))
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            total.alias("row_count"),
            (total - non_blank).alias("missing"),
            (non_blank - parsed).alias("unreadable"),
            parsed.alias("readable"),
        )

    column_profiles = array(
        *(
            profile_column(name, parser)
            for name, parser in COLUMN_PARSERS[table_name].items()
        )
    )
    return raw_df.agg(column_profiles.alias("columns")).select(inline("columns"))
