"""Skew-resistant operators on time-ordered events: sessionization, lag and sliding windows.

A window partitioned by key sends all of a key's events to one task, which fails when a guest account or a
reseller produces a third of the log. These operators split each key's timeline into fixed-length time
buckets (*frames*) and partition their windows by key and frame. Only a summary row, or copies of the
events that affect the adjacent frame, cross a frame boundary.

Event time is stored in a bigint column ``second``; see :func:`tillscope.functions.clock.to_seconds`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last,
    lit,
    row_number,
    struct,
    when,
)

from tillscope.functions.arithmetic import null_to_zero
from tillscope.functions.clock import time_slot_index


def assign_time_frames(
    events: DataFrame, frame_seconds: int, overlap: Column | int | None = None
) -> DataFrame:
    """Add ``frame``, the index of the time bucket of length ``frame_seconds`` that contains the event.

    If shifting an event by ``overlap`` seconds (backwards, if negative) puts it in another frame, it is
    replicated into that frame and flagged with ``is_copy``. The overlap must not exceed ``frame_seconds``.
    """
    event_frame = time_slot_index(col("second"), frame_seconds)
    if overlap is None:
        return events.withColumn("frame", event_frame)
    frames = array_distinct(
        array(event_frame, time_slot_index(col("second") + overlap, frame_seconds))
    )
    return events.withColumn("frame", explode(frames)).withColumn(
        "is_copy", col("frame") != event_frame
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], gap: int, sums: Mapping[str, Column]
) -> DataFrame:
    """Split each key's events into sessions after more than ``gap`` seconds of inactivity.

    Returns the keys, ``first_second``, ``last_second`` and the named sums for each session. A frame of
    ``gap + 1`` seconds cannot span two sessions, so each is pre-aggregated to one row before any shuffle.
    """
    frames = (
        assign_time_frames(events, gap + 1)
        .groupBy(*keys, "frame")
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("frame")
    is_new_session = col("first_second") - lag("last_second").over(key_window) > gap
    return (
        frames.withColumn("_session", count_if(is_new_session).over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_session")
    )


def with_previous(events: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ``previous_<column>``, the value from the key's previous event, with unbounded lookback.

    Events must have frames assigned, without copies. Events in the same second are ordered by ``column``.
    """
    frame_window = Window.partitionBy(*keys, "frame").orderBy("second", column)
    full_frame_window = frame_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = events.withColumns(
        {
            "_opens_frame": row_number().over(frame_window) == 1,
            "_before": lag(column).over(frame_window),
            "_closing": last(column).over(full_frame_window),
        }
    )
    # Only the first event of each frame goes to a key-wide partition, to look up the previous frame's last value.
    is_first_in_frame = col("_opens_frame")
    boundary_window = Window.partitionBy(
        *keys, when(~is_first_in_frame, col("frame"))
    ).orderBy("frame")
    previous = when(is_first_in_frame, lag("_closing").over(boundary_window)).otherwise(
        col("_before")
    )
    return lagged.select(*events.columns, previous.alias(f"previous_{column}"))


def trailing_sums(
    df: DataFrame, keys: Sequence[str], span: int, columns: Sequence[str]
) -> DataFrame:
    """Add ``trailing_<column>``, the sum over the key's rows from 1 to ``span`` seconds earlier.

    ``df`` has one row per key and second, and is returned with frames of length ``span``. Spark would
    recompute a sliding window for every row. With frames as long as the span, the window is a suffix of
    the previous frame plus a prefix of the current frame, and both are running sums.
    """
    is_copy = col("is_copy")
    # Position each copy at the last second whose window still includes it.
    framed = assign_time_frames(df, span, span).withColumn(
        "_at", col("second") + when(is_copy, span).otherwise(0)
    )
    frame_window = Window.partitionBy(*keys, "frame")
    prefix_window = frame_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = frame_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def trailing_sum(value: Column) -> Column:
        prefix_sum = F.sum(when(~is_copy, value)).over(prefix_window)
        suffix_sum = F.sum(when(is_copy, value)).over(suffix_window)
        return null_to_zero(prefix_sum) + null_to_zero(suffix_sum)

    summed = framed.withColumns(
        {f"trailing_{name}": trailing_sum(col(name)) for name in columns}
    )
    return summed.filter(~is_copy).drop("is_copy", "_at")


def trailing_distinct_count(
    events: DataFrame, keys: Sequence[str], span: int, column: str
) -> DataFrame:
    """Compute ``distinct_count`` over the last ``span`` seconds for each key and ``second`` with an event.

    Both window bounds are inclusive. Events must be deduplicated and framed with an overlap of ``span``.
    Deltas are summed instead of collecting sets: +1 when a value enters the window and -1 when it expires.
    If a value repeats within the window, its +1 is deferred until the previous occurrence expires.
    """
    second = col("second")
    previous_second = lag("second").over(
        Window.partitionBy(*keys, "frame", column).orderBy("second")
    )

    def make_delta(timestamp: Column, delta: int, emit: Column) -> Column:
        return struct(
            timestamp.alias("second"), lit(delta).alias("step"), emit.alias("report")
        )

    deltas = array(
        make_delta(col("_enters"), 1, lit(False)),
        make_delta(second + span + 1, -1, lit(False)),
        make_delta(second, 0, ~col("is_copy")),
    )
    return (
        events.withColumn("_enters", greatest(second, previous_second + span + 1))
        .select(*keys, "frame", inline(deltas))
        .groupBy(*keys, "frame", "second")
        .agg(F.sum("step").alias("step"), bool_or("report").alias("report"))
        .withColumn(
            "distinct_count",
            F.sum("step").over(Window.partitionBy(*keys, "frame").orderBy("second")),
        )
        .filter("report")
        .select(*keys, "second", "distinct_count")
    )
