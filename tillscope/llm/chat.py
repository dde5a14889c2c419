"""Format conversations for fine-tuning with vectorized, column-wise byte copies.

No per-turn strings are built. For each batch of turns, the cumulative sum of the segment lengths gives every
segment's offset in one preallocated Arrow buffer. Markers, roles and texts are then scattered into that buffer,
and the same sums give the offsets of the output rows and of the loss mask.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, struct

from tillscope.llm.arrays import (
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
)
from tillscope.llm.batches import Batches, rebatch_by_group, group_offsets
from tillscope.llm.chat_template import BRACKET_TEMPLATE, ChatTemplate
from tillscope.llm.corpus import MEGABYTE, text_or_empty
from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.operators.totals import running_totals, with_global_rank
from tillscope.sources.scratch import materialize

_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"
_SCATTER_CHUNK_BYTES = 1 << 18


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 4096,
) -> DataFrame:
    """Format rows of an integer ``conv_id``, ``turn``, ``role`` and ``text`` as one string per conversation.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``: the ``start`` and exclusive ``end``
    character offsets of each text whose role is in ``loss_roles``. A conversation with more than ``part_turns``
    turns is split into parts, numbered from 0 and formatted by different tasks. Concatenating the parts in order
    gives the full text.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and rows with a null id form one conversation. Other columns
    are ignored.
    """
    normalized = turns.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        col("turn").cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    order_by = [asc_nulls_last("turn"), col("role"), col("text")]
    partitioned = (
        _assign_parts(normalized, order_by, part_turns)
        .repartition("conversation", "part")
        .sortWithinPartitions("conversation", "part", *order_by)
        .select(col("conversation.id").alias("conv_id"), "part", "role", "text")
    )
    return partitioned.mapInArrow(
        partial(_format_parts, template, list(loss_roles)), _FORMATTED_SCHEMA
    )


def _assign_parts(
    turns: DataFrame, order_by: list[Column], part_turns: int
) -> DataFrame:
    """Add a ``part`` column. Only long conversations need ranking, which uses a parallel range-partitioned sort."""
    long_conversations = materialize(
        turns.groupBy("conversation").count().filter(col("count") > part_turns)
    )
    if long_conversations.isEmpty():
        return turns.withColumn("part", lit(0).cast("long"))
    offsets = running_totals(long_conversations, [col("conversation")], ["count"])
    offsets = offsets.select(
        "conversation", (col("running_count") - col("count")).alias("start")
    )
    joined = salted_join(
        turns, offsets, ["conversation"], find_hot_keys(turns, ["conversation"]), "left"
    )
    ranked = with_global_rank(
        joined.filter("start IS NOT NULL"), [col("conversation"), *order_by], "rank"
    )
    with_parts = ranked.select(
        *turns.columns, expr(f"(rank - 1 - start) div {part_turns}").alias("part")
    )
    return with_parts.union(
        joined.filter("start IS NULL").select(*turns.columns, lit(0))
    )


def _format_parts(
    template: ChatTemplate, loss_roles: list[str], batches: Batches
) -> Batches:
    for batch in rebatch_by_group(batches, ["conv_id", "part"], 4 * MEGABYTE):
        roles = template.escape(batch["role"])
        texts = template.escape(batch["text"])
        turn_start, role_end, turn_end = (
            pa.array([marker]) for marker in template.markers
        )
        segments = [turn_start, roles, role_end, texts, turn_end]
        part_offsets = group_offsets(batch, ["conv_id", "part"])

        char_offsets = _segment_offsets(segments, pc.utf8_length, batch.num_rows)
        part_start = np.repeat(
            char_offsets[part_offsets[:-1] * len(segments)], np.diff(part_offsets)
        )
        is_loss_role = pc.is_in(
            batch["role"], pa.array(loss_roles, pa.string())
        ).to_numpy(zero_copy_only=False)
        bounds = [
            (char_offsets[boundary :: len(segments)] - part_start)[is_loss_role]
            for boundary in (3, 4)
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(part_offsets[:-1]),
                "part": batch["part"].take(part_offsets[:-1]),
                "n_turns": np.diff(part_offsets),
                "formatted": _concat_segments(segments, part_offsets),
                "loss_spans": list_array(
                    spans, lengths_to_offsets(is_loss_role)[part_offsets]
                ),
            }
        )


def _segment_offsets(
    segments: list[pa.Array], length_fn: Callable, num_turns: int
) -> np.ndarray:
    """Return the offsets of all segments in turn order. A single-row column is broadcast to every turn."""
    lengths = np.column_stack(
        [
            np.broadcast_to(length_fn(column).to_numpy(), num_turns)
            for column in segments
        ]
    )
    return lengths_to_offsets(lengths.ravel())


def _concat_segments(segments: list[pa.Array], part_offsets: np.ndarray) -> pa.Array:
    byte_offsets = _segment_offsets(segments, pc.binary_length, part_offsets[-1])
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for position, column in enumerate(segments):
        data, offsets = get_bytes_and_offsets(column)
        dest_offsets = byte_offsets[position : -1 : len(segments)]
        if len(column) < len(dest_offsets):
            output[dest_offsets[:, None] + np.arange(len(data))] = data
            continue
        for start, end in iter_row_slices(offsets, _SCATTER_CHUNK_BYTES):
            source = data[offsets[start] : offsets[end]]
            if end - start == 1:
                output[dest_offsets[start] : dest_offsets[start] + len(source)] = source
            else:
                output[
                    concat_ranges(
                        dest_offsets[start:end], np.diff(offsets[start : end + 1])
                    )
                ] = source
    row_offsets = pa.array(
        byte_offsets[part_offsets * len(segments)], pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.string(), len(part_offsets) - 1, [None, row_offsets, buffer]
    )
