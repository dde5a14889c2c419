"""Revenue and purchase metrics over time: per user, per cohort, and sale periods against a baseline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    first,
    hour,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from tillscope.functions.arithmetic import null_to_zero, round_total
from tillscope.functions.clock import week_start
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.shoppers.reports import SALE_WEEK_START

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def daily_revenue_per_user(actions: DataFrame) -> DataFrame:
    """Return exact daily counts of active, new and paying users, with revenue per active user and per buyer."""
    user_days = (
        drop_unparsed_rows(actions.dropna(subset="user_id"), "event_day")
        .groupBy("user_id", "event_day")
        .agg(bool_or("is_purchase").alias("bought"), F.sum("paid").alias("spend"))
        .withColumn(
            "is_new",
            col("event_day") == F.min("event_day").over(Window.partitionBy("user_id")),
        )
    )
    daily_totals = user_days.groupBy("event_day").agg(
        count("*").alias("active_users"),
        count_if("is_new").alias("new_users"),
        count_if("bought").alias("buyers"),
        null_to_zero(round_total(F.sum("spend"))).alias("revenue"),
    )
    return daily_totals.withColumns(
        {
            "revenue_per_user": col("revenue") / col("active_users"),
            "revenue_per_buyer": try_divide("revenue", "buyers"),
        }
    )


def weekly_buyer_retention(actions: DataFrame) -> DataFrame:
    """Return weekly buyer retention and revenue, with cohorts defined by the week of first purchase."""
    user_weeks = (
        drop_unparsed_rows(
            actions.filter("is_purchase").dropna(subset="user_id"), "event_day"
        )
        .groupBy("user_id", week_start(col("event_day")).alias("week"))
        .agg(F.sum("price").alias("spend"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (datediff("week", "cohort_week") / _DAYS_PER_WEEK).cast("int")
    return (
        user_weeks.groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("buyers"), round_total(F.sum("spend")).alias("revenue"))
        .withColumn(
            "cohort_size",
            first("buyers").over(
                Window.partitionBy("cohort_week").orderBy("week_offset")
            ),
        )
        .withColumn("retention", col("buyers") / col("cohort_size"))
        .select(
            "cohort_week",
            "week_offset",
            "buyers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def purchase_rate_against_next_week(
    actions: DataFrame, first_day: date = SALE_WEEK_START
) -> DataFrame:
    """Compare the purchase rate (purchases / actions) on each of seven days with the rate a week later.

    Days with no actions are included with a null rate.
    """
    offset = col("offset")
    rates = (
        actions.filter(
            col("event_day").between(
                first_day, first_day + timedelta(2 * _DAYS_PER_WEEK - 1)
            )
        )
        .groupBy(datediff("event_day", lit(first_day)).alias("offset"))
        .agg((count_if("is_purchase") / count("*")).alias("rate"))
    )
    day_spine = actions.sparkSession.range(_DAYS_PER_WEEK, numPartitions=1).select(
        col("id").cast("int").alias("offset")
    )
    return (
        rates.unionByName(day_spine, allowMissingColumns=True)
        .groupBy(date_add(lit(first_day), offset % _DAYS_PER_WEEK).alias("sale_day"))
        .agg(
            F.max(when(offset < _DAYS_PER_WEEK, col("rate"))).alias("sale_rate"),
            F.max(when(offset >= _DAYS_PER_WEEK, col("rate"))).alias("next_rate"),
        )
        .withColumn("rate_ratio", try_divide("next_rate", "sale_rate"))
    )


def sale_hourly_lift(
    actions: DataFrame, first_day: date = SALE_WEEK_START, days: int = 2
) -> DataFrame:
    """Compare revenue in each hour of a sale with the previous week's mean for the same hour of day."""
    day = col("event_day")
    last_day = first_day + timedelta(days - 1)
    # Baseline purchases get a null sale_day, so they aggregate to one row per hour of day.
    purchases = (
        actions.filter(
            col("is_purchase")
            & day.between(first_day - timedelta(_DAYS_PER_WEEK), last_day)
        )
        .dropna(subset="event_ts")
        .select(
            when(day >= first_day, day).alias("sale_day"),
            hour("event_ts").alias("event_hour"),
            "price",
        )
    )
    hour_offset = col("id").cast("int")
    hour_spine = actions.sparkSession.range(
        days * _HOURS_PER_DAY, numPartitions=1
    ).select(
        date_add(lit(first_day), (hour_offset / _HOURS_PER_DAY).cast("int")),
        hour_offset % _HOURS_PER_DAY,
        lit(0.0),
    )
    hourly_totals = (
        purchases.union(hour_spine)
        .groupBy("sale_day", "event_hour")
        .agg(F.sum("price").alias("total"))
    )

    baseline_total = F.sum(when(col("sale_day").isNull(), col("total"))).over(
        Window.partitionBy("event_hour")
    )
    running_total = F.sum("total").over(
        Window.partitionBy("sale_day").orderBy("event_hour")
    )
    return (
        hourly_totals.select(
            "sale_day",
            "event_hour",
            round_total(col("total")).alias("revenue"),
            round_total(running_total).alias("running_revenue"),
            (null_to_zero(round_total(baseline_total)) / _DAYS_PER_WEEK).alias(
                "usual_revenue"
            ),
        )
        .dropna(subset="sale_day")
        .withColumn("lift", try_divide("revenue", "usual_revenue"))
    )


def category_tree_sales(actions: DataFrame) -> DataFrame:
    """Roll up views, carts, purchases and revenue to every level of the category hierarchy.

    Categories are dotted paths such as ``home.kitchen``. Uncategorised actions are grouped under null at depth 1.
    """
    metric_flags = {"views": "is_view", "carts": "is_cart", "purchases": "is_purchase"}
    # Pre-aggregate by full path so that only the totals, not individual actions, are exploded to ancestors.
    path_totals = actions.groupBy("category_code").agg(
        *(count_if(flag).alias(name) for name, flag in metric_flags.items()),
        F.sum("paid").alias("revenue")
    )
    depths = sequence(
        lit(1), 1 + null_to_zero(regexp_count("category_code", lit(r"\.")))
    )
    return (
        path_totals.withColumn("depth", explode(depths))
        .groupBy(
            expr("substring_index(category_code, '.', depth)").alias("category"),
            "depth",
        )
        .agg(
            *(F.sum(name).alias(name) for name in metric_flags),
            null_to_zero(round_total(F.sum("revenue"))).alias("revenue")
        )
    )
