"""Top-down forecast of daily demand per province.

Province-level data is too sparse to show a pattern, so weekly seasonality and trend are estimated from the
national order line count, which is robust to bulk orders. Each province contributes only its level:
the median of its daily units after removing seasonality and trend. The forecast therefore targets the
median day, which keeps the absolute error low.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from tillscope.functions.arithmetic import null_to_zero
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.sources.scratch import Scratch, materialize

HISTORY_START = date(2024, 1, 1)
FORECAST_START = date(2024, 3, 18)

# Cap on a day's relative deviation from its weekday median, so that promotions do not skew the trend.
_MAX_RELATIVE_CHANGE = 0.5


class Forecast(NamedTuple):
    """Forecast rows, with the total absolute error of the forecast and of a per-province historical mean baseline."""

    rows: DataFrame
    error: float
    baseline_error: float


def forecast_province_demand(
    order_lines: DataFrame,
    cities: DataFrame,
    history_start: date = HISTORY_START,
    forecast_start: date = FORECAST_START,
    horizon_days: int = 14,
) -> Forecast:
    """Forecast daily units per known province for ``horizon_days`` days, using only data before ``forecast_start``."""
    province_window = Window.partitionBy("province_id")
    level = median(try_divide(_historical_value("units"), "index")).over(
        province_window
    )
    with Scratch(order_lines.sparkSession) as scratch:
        daily = scratch.store(
            _daily_sales(
                order_lines,
                cities,
                history_start,
                forecast_start,
                forecast_start + timedelta(horizon_days - 1),
            )
        )
        predictions = daily.join(_forecast_national_index(daily), "day").select(
            "province_id",
            col("day").alias("forecast_day"),
            col("units").alias("actual_units"),
            greatest(level * col("index"), lit(0.0)).alias("forecast_units"),
            avg(_historical_value("units")).over(province_window).alias("mean_units"),
        )
        forecast = materialize(
            predictions.filter(col("forecast_day") >= forecast_start)
        )

    def total_absolute_error(prediction_col: str) -> Column:
        return null_to_zero(F.sum(F.abs(col(prediction_col) - col("actual_units"))))

    errors = forecast.agg(
        total_absolute_error("forecast_units"), total_absolute_error("mean_units")
    ).first()
    return Forecast(forecast.drop("mean_units"), *errors)


def _daily_sales(
    order_lines: DataFrame,
    cities: DataFrame,
    start: date,
    forecast_start: date,
    end: date,
) -> DataFrame:
    """Return daily line counts and units for known provinces with sales history, zero-filling days without sales."""
    provinces = (
        drop_unparsed_rows(
            order_lines.filter(col("order_day").between(start, end)), "units"
        )
        .groupBy(col("user_site_province_id").alias("province_id"), "order_day")
        .agg(
            struct(count("*").alias("lines"), F.sum("units").alias("units")).alias(
                "sales"
            )
        )
        .groupBy("province_id")
        .agg(
            F.min("order_day").alias("first_sale"),
            map_from_entries(collect_list(struct("order_day", "sales"))).alias(
                "sales_by_day"
            ),
        )
        .filter(col("first_sale") < forecast_start)
        .join(cities, col("province_id") == col("dim_province_id"), "left_semi")
    )
    sales = try_element_at("sales_by_day", "day")
    return provinces.withColumn("day", explode(sequence(lit(start), lit(end)))).select(
        "province_id",
        "day",
        (col("day") < forecast_start).alias("is_history"),
        null_to_zero(sales["lines"]).alias("lines"),
        null_to_zero(sales["units"]).alias("units"),
    )


def _forecast_national_index(daily: DataFrame) -> DataFrame:
    """Return each day's expected national line count as a multiple of the historical mean.

    The window functions process only one row per day.
    """
    national = (
        daily.groupBy("day")
        .agg(F.sum(_historical_value("lines")).alias("lines"))
        .withColumn("typical", median("lines").over(Window.partitionBy(weekday("day"))))
    )
    deviation = try_divide("lines", "typical") - 1
    clipped = signum(deviation) * least(F.abs(deviation), lit(_MAX_RELATIVE_CHANGE))
    full_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time = unix_date("day")
    trend = (
        regr_intercept(clipped, time).over(full_window)
        + regr_slope(clipped, time).over(full_window) * time
    )
    index = try_divide(
        col("typical") * (1 + null_to_zero(trend)), avg("lines").over(full_window)
    )
    return national.select("day", index.alias("index"))


def _historical_value(column: str) -> Column:
    return when(col("is_history"), col(column))
