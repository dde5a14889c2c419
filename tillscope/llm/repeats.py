"""Exact substring deduplication across documents, using a partitioned suffix array.

A suffix array over the whole corpus is too large for one machine, so suffixes are bucketed by their anchor. All
suffixes that begin with the same ``min_length`` bytes share a bucket, which makes the result exact.

1. Pack the texts into blocks of a few megabytes.
2. Shuffle and count the four-byte anchor hashes. An anchor that occurs once cannot belong to a repeat,
   so most text is pruned here.
3. Shuffle the remaining text by bucket and order it with deep-shallow sorting. Within each group of equal
   windows in the suffix array, all but those with the minimum ``doc_id`` are repeats.
4. Join the repeats back to their blocks and merge them into spans.

Passages are deduplicated within each block before the shuffle, so only the earliest document sends the text. A
bucket that is still skewed, because one phrase occurs in many contexts, is repartitioned by individual window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    monotonically_increasing_id,
    struct,
    when,
)

from tillscope.llm.anchors import AnchoredText, WindowRuns
from tillscope.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    compress,
    decompress,
    list_array,
    lengths_to_offsets,
    encode_varints,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    iter_row_slices,
    decode_varints,
)
from tillscope.llm.batches import Batches, rebatch_by_size
from tillscope.llm.corpus import (
    KEY_TYPE,
    MEGABYTE,
    Workspace,
    document_key,
    shard_count,
    text_or_empty,
)
from tillscope.llm.suffix_sort import sort_suffixes
from tillscope.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_BLOCKS_SCHEMA = f"block long, keys array<{KEY_TYPE}>, offsets array<long>, data binary"
_ANCHOR_COUNTS_SCHEMA = "shard int, block long, hashes binary, counts binary"
_SHARED_ANCHORS_SCHEMA = "shard int, block long, shared binary, crowded binary"
_FRAGMENTS_SCHEMA = "shard int, block long, starts binary, windows binary, owners binary, hashes binary, data binary"
_REPEATS_SCHEMA = "block long, starts binary, windows binary"

_SUFFIXES_PER_SORT = 1 << 17
_MAX_DOC_ID = np.iinfo(np.int64).max


def find_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 * MEGABYTE,
    crowded_runs: int = 16_384,
) -> DataFrame:
    """Add a ``repeats`` column with the spans of each text that duplicate substrings of an earlier document.

    Texts are compared as UTF-8 bytes. A byte is a duplicate if it lies in a substring of ``min_length`` bytes that
    also occurs in a document with a smaller ``doc_id``. Spans are maximal and sorted, with a ``start`` and an
    exclusive ``end``. ``block_bytes`` and ``crowded_runs`` bound per-task memory and never change the result.

    Every row is returned. Null, empty and short texts have no spans, and repeats within one document are ignored.
    Rows with the same id are not deduplicated against each other, and null ids sort last. An existing
    ``repeats`` column is replaced.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1.")
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        texts = docs.select(
            monotonically_increasing_id(), document_key(), text_or_empty()
        ).toDF("row", "key", "text")
        blocks, total_bytes = workspace.store_and_measure(
            texts.mapInArrow(partial(_pack_blocks, block_bytes), _BLOCKS_SCHEMA),
            F.sum(element_at("offsets", -1)),
        )
        shards = shard_count(spark, total_bytes or 0, 2 * block_bytes)
        shared_anchors = workspace.store(
            blocks.mapInArrow(
                partial(_count_anchors, min_length, shards), _ANCHOR_COUNTS_SCHEMA
            )
            .repartitionById(shards, "shard")
            .mapInArrow(
                partial(_find_shared_anchors, crowded_runs), _SHARED_ANCHORS_SCHEMA
            )
        )
        repeats = (
            blocks.join(_group_responses_by_block(shared_anchors), "block", "left")
            .mapInArrow(
                partial(_route_fragments_to_shards, min_length, shards),
                _FRAGMENTS_SCHEMA,
            )
            .repartitionById(shards, "shard")
            .mapInArrow(partial(_sort_shard, min_length), _REPEATS_SCHEMA)
        )
        spans = materialize(
            blocks.drop("data")
            .join(_group_responses_by_block(repeats), "block")
            .mapInArrow(
                partial(_merge_spans, min_length),
                f"key {KEY_TYPE}, spans {_SPANS_TYPE}",
            )
            .dropDuplicates(["key"])
        )
    keyed_docs = docs.drop("repeats").select(
        struct("*").alias("row"), document_key().alias("key")
    )
    return keyed_docs.join(spans, "key", "left").select(
        "row.*", coalesce("spans", array().cast(_SPANS_TYPE)).alias("repeats")
    )


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, leaving other columns unchanged.

    Partially covered characters are dropped entirely, so the text stays valid UTF-8. A null text stays null.
    """
    repeats_df = find_repeats(
        docs.select("doc_id", "text", struct("*").alias("row")), min_length
    )
    deduplicated_text = arrow_udf(_remove_span_characters, "string")(
        text_or_empty(), "repeats"
    )
    row = col("row").withField("text", when(col("text").isNotNull(), deduplicated_text))
    return repeats_df.select(row.alias("row")).select("row.*")


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from a non-null text and return the remaining bytes."""
    return arrow_udf(_remove_span_bytes, "binary")(text, spans)


def _remove_span_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(chunks) for chunks in _iter_slices_outside_spans(texts, spans)],
        pa.binary(),
    )


def _remove_span_characters(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = (
        "".join(chunk.decode(errors="ignore") for chunk in chunks)
        for chunks in _iter_slices_outside_spans(texts, spans)
    )
    return pa.array(cleaned_texts, pa.string(), size=len(texts))


def _iter_slices_outside_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes]]:
    for text, text_spans in zip(texts, spans, strict=True):
        data = text.as_buffer().to_pybytes()
        boundaries = [
            0,
            *(
                offset
                for span in text_spans.as_py()
                for offset in (span["start"], span["end"])
            ),
            len(data),
        ]
        yield [
            data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]


def _group_responses_by_block(responses: DataFrame) -> DataFrame:
    """Collect the shard responses into one row per block. They are smaller than the block itself."""
    return responses.groupBy("block").agg(
        collect_list(struct(*responses.drop("block").columns)).alias("replies")
    )


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, block_bytes):
        data, offsets = get_bytes_and_offsets(batch["text"])
        yield pa.record_batch(
            {
                "block": batch["row"][:1],
                "keys": list_array(batch["key"], [0, batch.num_rows]),
                "offsets": list_array(offsets, [0, len(offsets)]),
                "data": compress(binary_array(data, [0, len(data)])),
            }
        )


def _unpack_blocks(
    length: int, shards: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, AnchoredText]]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1)
            data, _ = get_bytes_and_offsets(decompress(block["data"]))
            doc_ids = (
                block["keys"]
                .flatten()
                .field("doc_id")
                .fill_null(_MAX_DOC_ID)
                .to_numpy()
            )
            yield block, AnchoredText(
                data, block["offsets"].flatten().to_numpy(), doc_ids, length, shards
            )


def _build_message_headers(
    block: pa.RecordBatch, buckets: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return the header columns and offsets for one message per shard. ``buckets`` must be sorted by shard."""
    offsets = run_offsets(buckets >> 32)
    shard_ids = (buckets[offsets[:-1]] >> 32).astype(np.int32)
    return {
        "shard": shard_ids,
        "block": pa.repeat(block["block"][0], len(shard_ids)),
    }, offsets


def _unpack_hashes(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(rows)
    return data.view(np.uint32), offsets // 4


def _count_anchors(length: int, shards: int, batches: Batches) -> Batches:
    for block, text in _unpack_blocks(length, shards, batches):
        buckets, counts = np.unique(text.runs().buckets, return_counts=True)
        headers, offsets = _build_message_headers(block, buckets)
        hashes = binary_array(buckets.astype(np.uint32), offsets)
        yield pa.record_batch(
            {**headers, "hashes": hashes, "counts": encode_varints(counts, offsets)}
        )


def _find_shared_anchors(crowded_runs: int, batches: Batches) -> Batches:
    """Find each block's anchors that occur more than once in the corpus, and the hot ones above ``crowded_runs``."""
    if not (batches := list(batches)):
        return
    messages = pa.concat_batches(batches)
    hashes, offsets = _unpack_hashes(messages["hashes"])
    _, anchor_idx = np.unique(hashes, return_inverse=True)
    totals = np.bincount(anchor_idx, decode_varints(messages["counts"])[0])[anchor_idx]
    response = messages.select(["shard", "block"])
    for name, mask in (("shared", totals > 1), ("crowded", totals > crowded_runs)):
        response = response.append_column(
            name, binary_array(hashes[mask], lengths_to_offsets(mask)[offsets])
        )
    yield response.filter(pc.greater(pc.binary_length(response["shared"]), 0))


def _get_response_buckets(block: pa.RecordBatch, name: str) -> np.ndarray:
    responses = block["replies"].flatten()
    hashes, offsets = _unpack_hashes(responses.field(name))
    return (
        np.repeat(
            responses.field("shard").to_numpy().astype(np.int64), np.diff(offsets)
        )
        << 32
        | hashes
    )


def _route_fragments_to_shards(length: int, shards: int, batches: Batches) -> Batches:
    """Route runs with shared anchors to their shards. Duplicates found within the block are sent without text."""
    for block, text in _unpack_blocks(length, shards, batches):
        runs = text.runs()
        is_shared = pc.is_in(
            runs.buckets, pa.array(_get_response_buckets(block, "shared"))
        )
        runs, duplicate_runs = _split_duplicate_runs(
            text, runs.take(np.flatnonzero(is_shared))
        )
        runs, duplicate_windows = _split_duplicate_runs(
            text, text.scatter(runs, _get_response_buckets(block, "crowded"))
        )

        runs = runs.take(np.argsort(runs.buckets >> 32, kind="stable"))
        headers, offsets = _build_message_headers(block, runs.buckets)
        yield pa.record_batch(
            {
                **headers,
                "starts": encode_varints(runs.starts, offsets),
                "windows": encode_varints(runs.windows, offsets),
                "owners": encode_varints(runs.owners, offsets),
                "hashes": binary_array(runs.buckets.astype(np.uint32), offsets),
                "data": compress(_concat_rows(text.fragments(runs), offsets)),
            }
        )
        for duplicates in (duplicate_runs, duplicate_windows):
            duplicates = duplicates.take(
                np.argsort(duplicates.buckets >> 32, kind="stable")
            )
            headers, offsets = _build_message_headers(block, duplicates.buckets)
            # Any shard can forward known duplicates, so salt the shard id by block to avoid skew from common passages.
            headers["shard"] = (
                headers["shard"] + hash((block["block"][0].as_py(),)) % shards
            ) % shards
            positions = {
                name: encode_varints(getattr(duplicates, name), offsets)
                for name in ("starts", "windows")
            }
            null_columns = dict.fromkeys(
                ("owners", "hashes", "data"), pa.nulls(len(offsets) - 1, pa.binary())
            )
            yield pa.record_batch({**headers, **positions, **null_columns})


def _concat_rows(rows: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, row_offsets = get_bytes_and_offsets(rows)
    return binary_array(data, row_offsets[offsets])


def _deduplicate_fragments(
    fragments: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, the minimum doc id of each, and the dictionary index of each input fragment."""
    encoded = fragments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, min_doc_ids, codes


def _split_duplicate_runs(
    text: AnchoredText, runs: WindowRuns
) -> tuple[WindowRuns, WindowRuns]:
    """Split runs into those not seen in an earlier document of the block and those that duplicate one."""
    _, min_doc_ids, codes = _deduplicate_fragments(text.fragments(runs), runs.owners)
    is_duplicate = runs.owners > min_doc_ids[codes]
    return runs.take(~is_duplicate), runs.take(is_duplicate)


def _sort_shard(length: int, batches: Batches) -> Batches:
    """Sort a shard's suffixes in chunks of whole buckets and yield the runs of repeated windows for each block."""
    buffered = []
    for batch in batches:
        yield batch.filter(batch["data"].is_null()).select(
            ["block", "starts", "windows"]
        )
        buffered.append(batch.filter(batch["data"].is_valid()))
    if not any(batch.num_rows for batch in buffered):
        return
    messages = pa.concat_batches(buffered)
    starts, windows, doc_ids = (
        decode_varints(messages[name])[0] for name in ("starts", "windows", "owners")
    )
    hashes, offsets = _unpack_hashes(messages["hashes"])
    fragments = binary_array(
        get_bytes_and_offsets(decompress(messages["data"]))[0],
        lengths_to_offsets(windows + length - 1),
    )

    bucket_order = np.argsort(hashes)
    bucket_offsets = run_offsets(hashes[bucket_order])
    repeats = []
    for first, end in iter_row_slices(
        lengths_to_offsets(windows[bucket_order])[bucket_offsets], _SUFFIXES_PER_SORT
    ):
        chunk_idx = bucket_order[bucket_offsets[first] : bucket_offsets[end]]
        min_doc_ids = _min_doc_id_per_window(
            fragments.take(chunk_idx), hashes[chunk_idx], doc_ids[chunk_idx], length
        )
        run_idx = np.repeat(chunk_idx, windows[chunk_idx])
        is_duplicate = min_doc_ids < doc_ids[run_idx]
        boundaries = run_offsets(run_idx, is_duplicate)
        matches = np.flatnonzero(is_duplicate[boundaries[:-1]])
        window_starts = concat_ranges(starts[chunk_idx], windows[chunk_idx])
        repeats.append(
            np.stack(
                [
                    run_idx[boundaries[matches]],
                    window_starts[boundaries[matches]],
                    np.diff(boundaries)[matches],
                ]
            )
        )

    repeats = np.concatenate(repeats, axis=1)
    run_idx, starts, windows = repeats[:, np.argsort(repeats[0])]
    message_idx = lengths_to_row_indices(np.diff(offsets))[run_idx]
    offsets = run_offsets(message_idx)
    yield pa.record_batch(
        {
            "block": messages["block"].take(message_idx[offsets[:-1]]),
            "starts": encode_varints(starts, offsets),
            "windows": encode_varints(windows, offsets),
        }
    )


def _min_doc_id_per_window(
    fragments: pa.Array, buckets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the minimum doc id among identical windows, for each window. ``fragments`` must be sorted by bucket."""
    distinct_fragments, fragment_min_ids, codes = _deduplicate_fragments(
        fragments, doc_ids
    )
    data, offsets = get_bytes_and_offsets(distinct_fragments)
    windows = np.diff(offsets) - length + 1
    window_offsets = lengths_to_offsets(windows)
    fragment_buckets = np.empty(len(distinct_fragments), buckets.dtype)
    fragment_buckets[codes] = buckets
    bucket_sizes = np.diff(window_offsets[run_offsets(fragment_buckets)])

    suffix_array, group_offsets = sort_suffixes(
        data, concat_ranges(offsets[:-1], windows), bucket_sizes, length
    )
    window_min_ids = np.repeat(fragment_min_ids, windows)
    group_min_ids = np.minimum.reduceat(
        window_min_ids[suffix_array], group_offsets[:-1]
    )
    window_min_ids[suffix_array] = np.repeat(group_min_ids, np.diff(group_offsets))
    return window_min_ids[concat_ranges(window_offsets[codes], windows[codes])]


def _merge_spans(length: int, batches: Batches) -> Batches:
    for batch in batches:
        for keys, offsets, responses in zip(
            batch["keys"], batch["offsets"], batch["replies"], strict=True
        ):
            offsets = offsets.values.to_numpy()
            starts, windows = (
                decode_varints(responses.values.field(name))[0]
                for name in ("starts", "windows")
            )
            order = np.argsort(starts)
            starts = starts[order]
            ends = np.maximum.accumulate(starts + windows[order] + length - 1)
            doc_idx = np.searchsorted(offsets, starts, "right") - 1
            span_offsets = run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
            doc_idx = doc_idx[span_offsets[:-1]]
            bounds = [
                starts[span_offsets[:-1]] - offsets[doc_idx],
                ends[span_offsets[1:] - 1] - offsets[doc_idx],
            ]
            doc_offsets = run_offsets(doc_idx)
            spans = list_array(
                pa.StructArray.from_arrays(bounds, ["start", "end"]), doc_offsets
            )
            yield pa.record_batch(
                {"key": keys.values.take(doc_idx[doc_offsets[:-1]]), "spans": spans}
            )
