"""Stateful streaming jobs that compare new events with earlier ones, with no limit on lateness.

Earlier events are kept in Spark's on-disk state store. Fine-grained keys let each micro-batch read only the state
it affects: one fingerprint per event, or the events for one key in one short time frame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline, struct
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.masking import fingerprint
from tillscope.functions.parsing import blank_to_null, parse_day
from tillscope.payments.customers import burst_events, find_bursts, frame_burst_events
from tillscope.shoppers.carts import (
    CART_KEY,
    cart_events,
    frame_cart_events,
    match_carts,
)
from tillscope.shoppers.reports import conversion_counts
from tillscope.sources.typed import typed_actions, typed_payments
from tillscope.streaming.live import StreamingJobStore


def store_distinct_actions(
    raw_actions: DataFrame, live: StreamingJobStore
) -> StreamingQuery:
    """Deduplicate shopper events and write each one exactly once.

    Rows are duplicates if their raw values match in every column except ``load_date``. The retained row comes
    from the first micro-batch that contained the event.
    """
    dedup_columns = {
        name: blank_to_null(col(name))
        for name in raw_actions.columns
        if name != "load_date"
    }
    keyed_df = raw_actions.withColumns(
        {**dedup_columns, "event_key": fingerprint(*dedup_columns.values())}
    )
    events = keyed_df.dropDuplicates(["event_key"]).withColumn(
        "event_day", parse_day(col("event_time"))
    )
    return live.start_log(events, "event_day")


def distinct_conversion_counts(live: StreamingJobStore) -> DataFrame:
    """Return ``event_count`` per event type in the :func:`store_distinct_actions` output, excluding cart removals."""
    return conversion_counts(live.read_log("event_type string")).withColumnRenamed(
        "count", "event_count"
    )


def track_cart_conversions(
    raw_actions: DataFrame, live: StreamingJobStore
) -> StreamingQuery:
    """Maintain a table of cart additions that the user purchased within a day, regardless of arrival order."""
    match_table = live.table([*CART_KEY, "cart_ts"])
    framed_df = frame_cart_events(cart_events(typed_actions(raw_actions)))
    return _track_frames(
        framed_df,
        CART_KEY,
        live,
        lambda events: match_table.upsert(match_carts(events)),
    )


def track_payment_bursts(
    raw_payments: DataFrame, live: StreamingJobStore
) -> StreamingQuery:
    """Maintain a table of alerts for customers with three or more distinct payments within ten minutes.

    A late-arriving payment can create or update alerts for timestamps that were already processed.
    """
    alert_table = live.table(["customer_id", "alert_ts"])
    framed_df = frame_burst_events(burst_events(typed_payments(raw_payments)))
    return _track_frames(
        framed_df,
        ["customer_id"],
        live,
        lambda events: alert_table.upsert(find_bursts(events)),
    )


def _track_frames(
    framed_df: DataFrame,
    keys: Sequence[str],
    live: StreamingJobStore,
    write_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Call ``write_batch`` with all distinct events seen so far for each key and frame a micro-batch updates."""
    event_struct = struct(*framed_df.drop(*keys, "frame").columns)
    frames = framed_df.groupBy(*keys, "frame").agg(
        collect_set(event_struct).alias("events")
    )
    return live.start(
        frames,
        lambda batch_df: write_batch(batch_df.select(*keys, "frame", inline("events"))),
    )
