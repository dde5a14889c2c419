"""User journey analyses: sessionization, conversion funnels and browsing paths."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from tillscope.functions.arithmetic import null_to_zero, round_total
from tillscope.functions.clock import HOUR, MINUTE, from_seconds, to_seconds
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.operators.pagerank import pagerank
from tillscope.operators.timeline import assign_time_frames, sessionize, with_previous
from tillscope.sources.scratch import Scratch, materialize

VISIT_GAP = 30 * MINUTE


def with_action_seconds(actions: DataFrame, *required_cols: str) -> DataFrame:
    """Drop actions with a null in ``event_ts`` or ``required_cols``, and add the time in seconds as ``second``."""
    return drop_unparsed_rows(
        actions.dropna(subset=required_cols), "event_ts"
    ).withColumn("second", to_seconds(col("event_ts")))


def latest_action_per_user(actions: DataFrame) -> DataFrame:
    """Return each user's latest action, breaking ties on the remaining columns for a deterministic result."""
    action = struct("event_ts", "event_type", "product_id", "brand", "price")
    return (
        drop_unparsed_rows(actions.dropna(subset="user_id"), "event_ts")
        .groupBy("user_id")
        .agg(F.max(action).alias("latest"))
        .select("user_id", "latest.*")
    )


def user_visits(actions: DataFrame, gap_seconds: int = VISIT_GAP) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after more than ``gap_seconds`` of inactivity."""
    metrics = {
        "action_count": lit(1),
        "purchases": col("is_purchase").cast("int"),
        "revenue": col("paid"),
    }
    return sessionize(
        with_action_seconds(actions, "user_id"), ["user_id"], gap_seconds, metrics
    ).select(
        "user_id",
        from_seconds(col("first_second")).alias("visit_start"),
        from_seconds(col("last_second")).alias("visit_end"),
        "action_count",
        null_to_zero(col("purchases")).alias("purchases"),
        null_to_zero(round_total(col("revenue"))).alias("revenue"),
    )


def conversion_funnel(actions: DataFrame) -> DataFrame:
    """Count users at each step of the ordered view, add-to-cart, purchase funnel per brand.

    The row with a null brand holds the site-wide funnel. Steps in the same second are treated as in order.
    """

    def event_time_if(flag: str) -> Column:
        return when(col(flag), col("second"))

    events = with_action_seconds(actions, "user_id").filter(
        col("is_view") | col("is_cart") | col("is_purchase")
    )
    brand_rollup_keys = array_distinct(array("brand", lit(None)))
    # Pre-aggregate by hour to limit skew from very active users. Each row holds at most 3,600 cart timestamps.
    hourly_activity = (
        assign_time_frames(events, HOUR)
        .withColumn("brand", explode(brand_rollup_keys))
        .groupBy("brand", "user_id", "frame")
        .agg(
            F.min(event_time_if("is_view")).alias("first_view"),
            collect_set(event_time_if("is_cart")).alias("carts"),
            F.max(event_time_if("is_purchase")).alias("last_purchase"),
        )
    )
    first_cart_after_view = array_min(
        F.filter("carts", lambda cart_time: cart_time >= col("first_view"))
    )
    viewers = (
        hourly_activity.withColumn(
            "first_view",
            F.min("first_view").over(Window.partitionBy("brand", "user_id")),
        )
        .dropna(subset="first_view")
        .groupBy("brand", "user_id")
        .agg(
            F.min(first_cart_after_view).alias("first_cart"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    site_wide_placeholder = actions.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias("brand")
    )
    return (
        viewers.unionByName(site_wide_placeholder, allowMissingColumns=True)
        .groupBy("brand")
        .agg(
            count("user_id").alias("viewers"),
            count("first_cart").alias("carters"),
            count_if(col("last_purchase") >= col("first_cart")).alias("buyers"),
        )
        .withColumn("conversion", try_divide("buyers", "viewers"))
    )


def product_browse_rank(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Score products by PageRank over transitions between consecutive product views within a session."""
    views = with_action_seconds(actions.filter("is_view"), "user_session", "product_id")
    distinct_views = views.select("user_session", "second", "product_id").distinct()
    transitions = with_previous(
        assign_time_frames(distinct_views, MINUTE), ["user_session"], "product_id"
    )
    # A session's first view, or a consecutive view of the same product, has a null source and only adds a vertex.
    source = nullif("previous_product_id", "product_id").alias("source")
    edges = transitions.groupBy(source, col("product_id").alias("target")).agg(
        count("*").alias("weight")
    )
    with Scratch(actions.sparkSession) as scratch:
        return materialize(
            pagerank(edges, scratch, damping, tolerance).toDF("product_id", "score")
        )
