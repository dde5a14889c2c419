"""Score toxicity with a classifier trained on confirmed toxic texts and the corpus, with no negative labels.

A text's terms are its words, lowercased and stripped of punctuation, and their five-character stems. Spark computes
document frequencies over the deduplicated corpus. Terms significantly more frequent in confirmed texts become the
feature terms (``cues``). Positive-unlabelled (PU) learning then fits weights for those terms and the text length.
"""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    log,
    size,
    try_divide,
    when,
    xxhash64,
)

from tillscope.llm import pu_learning
from tillscope.llm.arrays import (
    compress,
    decompress,
    hash_strings,
    get_list_lengths,
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
    iter_row_slices,
    split_words,
)
from tillscope.llm.batches import Batches, rebatch_by_size
from tillscope.llm.corpus import MEGABYTE, Workspace, select_texts
from tillscope.llm.pu_learning import SparseRows, DistributedRows

_TERM_BITS = 24
# Sentinel term outside the hash range. It is emitted for every text, so its counts are the document totals.
_DOC_COUNT_TERM = 1 << _TERM_BITS
_STEM_LENGTH = 5
_BATCH_BYTES = 4 * MEGABYTE
_CELLS_PER_TASK = 1 << 21
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_WEIGHT_DECAY = 0.005
_TYPICAL_WORDS = 300


class ToxicityModel(NamedTuple):
    """Sorted feature term hashes and model weights: one per term, then the text length weight and the intercept."""

    cues: np.ndarray
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame, confirmed: DataFrame, prior: float, max_confirmed: int = 100_000
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``confirmed`` as positives and all documents as unlabelled data.

    ``prior`` is the fraction of toxic texts in the corpus. At most ``max_confirmed`` ids are sampled by hash and
    broadcast. Every feature term gets a weight; the 24-bit term hash bounds their number. The weights are fitted on
    at most ``max_confirmed`` confirmed rows and on all unlabelled rows, whose loss Spark aggregates at every step.

    Feature selection deduplicates texts, treating a text as confirmed if any copy is. Fitting counts every copy.
    Null texts are treated as empty, and null or unknown ids in ``confirmed`` are ignored.
    With no confirmed documents, or a prior of 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must be between 0 and 1.")
    texts = select_texts(docs)
    sample_key = xxhash64("doc_id")
    with Workspace(docs.sparkSession) as workspace:
        ids = (
            confirmed.select(col("doc_id").cast("long"))
            .distinct()
            .join(texts, "doc_id", "left_semi")
        )
        ids = workspace.store(
            ids.orderBy(sample_key)
            .limit(max_confirmed)
            .withColumn("confirmed", lit(True))
        )
        labelled = texts.join(broadcast(ids), "doc_id", "left").fillna(
            {"confirmed": False}
        )
        n_docs, n_confirmed = labelled.agg(F.count("*"), count_if("confirmed")).first()
        clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
        intercept = np.log(clipped_prior / (1 - clipped_prior))
        if not n_confirmed or prior in (0, 1):
            return ToxicityModel(np.zeros(0, np.int64), np.array([0.0, intercept]))

        cues = _select_feature_terms(labelled, prior, workspace)
        features = workspace.store(
            labelled.mapInArrow(
                partial(_extract_feature_batches, cues),
                "doc_id long, confirmed boolean, columns array<int>, values array<float>",
            )
        )
        positive_sample = (
            features.filter("confirmed")
            .orderBy(sample_key, "columns", "values")
            .limit(max_confirmed)
        )
        positives = _to_sparse_rows(positive_sample.toArrow())
        initial_weights = np.concatenate([np.ones(len(cues)), [0.0, intercept]])
        weight_decay = _WEIGHT_DECAY * prior / positives.count
        with _cache_distributed_rows(features, n_docs, workspace) as unlabelled:
            return ToxicityModel(
                cues,
                pu_learning.fit(
                    positives, unlabelled, prior, initial_weights, weight_decay
                ),
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1, computed from each document's full text alone.

    Returns one row per input row, including rows with null or duplicate ids. A null or empty text is scored as
    having no feature terms. Other columns are ignored.
    """
    return select_texts(docs).mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )


def _select_feature_terms(
    labelled: DataFrame, prior: float, workspace: Workspace
) -> np.ndarray:
    """Return the sorted hashes of terms that are significantly more frequent in confirmed texts.

    Texts are deduplicated first; otherwise the ordinary words of a repeated text would be selected as features.
    """
    docs = col("docs")
    confirmed = col("confirmed")
    term_counts = workspace.store(
        labelled.mapInArrow(_compress_texts, "packed binary, confirmed boolean")
        .groupBy("packed")
        .agg(F.max("confirmed").alias("confirmed"))
        .mapInArrow(_count_terms, "term int, docs int, confirmed int")
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"), F.sum("confirmed").alias("confirmed"))
        .filter(confirmed > 0)
    )
    confirmed_rate = (
        term_counts.filter(col("term") == _DOC_COUNT_TERM)
        .select(confirmed / docs)
        .first()[0]
    )

    def g_component(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, docs * rate))
        ).otherwise(0.0)

    g_statistic = g_component(confirmed, confirmed_rate) + g_component(
        docs - confirmed, 1 - confirmed_rate
    )
    # The estimated toxic rate among texts containing the term must close at least a third of the gap from prior to 1.
    toxic_rate = prior * confirmed / docs / confirmed_rate
    cues = term_counts.filter(
        (toxic_rate >= prior + (1 - prior) / 3)
        & (g_statistic >= _CHI_SQUARED_THRESHOLD)
    )
    return np.sort(cues.select("term").toArrow()["term"].to_numpy()).astype(int)


def _compress_texts(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        yield pa.record_batch(
            {"packed": compress(batch["text"]), "confirmed": batch["confirmed"]}
        )


def _decompress_texts(batches: Batches) -> Batches:
    """Decompress texts in chunks based on uncompressed size, since repetitive texts expand substantially."""
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        sizes = [
            zstandard.frame_content_size(row.as_buffer()) for row in batch["packed"]
        ]
        for start, end in iter_row_slices(lengths_to_offsets(sizes), _BATCH_BYTES):
            chunk = batch[start:end]
            texts = decompress(chunk["packed"]).view(pa.string())
            yield pa.record_batch({"text": texts, "confirmed": chunk["confirmed"]})


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the word count per text, the dictionary code per word, and the word and stem hashes per code."""
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    normalized = pc.utf8_lower(encoded.dictionary)
    has_punctuation = pc.invert(pc.utf8_is_alnum(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(has_punctuation), r"[^\pL\pM\pN]+", ""
    )
    normalized = pc.replace_with_mask(normalized, has_punctuation, stripped)
    forms = (normalized, pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH))
    hashes = (
        (hash_strings(form) >> np.uint64(65 - _TERM_BITS)).astype(np.int64)
        for form in forms
    )
    return (
        get_list_lengths(words),
        encoded.indices.to_numpy(),
        [2 * terms + kind for kind, terms in enumerate(hashes)],
    )


def _count_terms(batches: Batches) -> Batches:
    """Compute each term's total and confirmed document frequency, pre-aggregated per task before the shuffle."""
    terms, docs, confirmed = np.zeros((3, 0), np.int32)
    for batch in rebatch_by_size(_decompress_texts(batches), _BATCH_BYTES):
        lengths, codes, term_hashes = _extract_terms(batch["text"])
        postings = [
            hashes[codes] << 32 | lengths_to_row_indices(lengths)
            for hashes in term_hashes
        ]
        postings = np.sort(
            np.concatenate([*postings, _DOC_COUNT_TERM << 32 | np.arange(len(lengths))])
        )
        postings = postings[run_offsets(postings)[:-1]]
        offsets = run_offsets(postings >> 32)
        is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)[
            postings & 0xFFFFFFFF
        ]
        terms, inverse = np.unique(
            np.append(terms, postings[offsets[:-1]] >> 32), return_inverse=True
        )
        docs = np.bincount(inverse, np.append(docs, np.diff(offsets)))
        confirmed = np.bincount(
            inverse,
            np.append(
                confirmed, np.add.reduceat(is_confirmed, offsets[:-1], dtype=int)
            ),
        )
    yield pa.record_batch(
        [c.astype(np.int32) for c in (terms, docs, confirmed)],
        ["term", "docs", "confirmed"],
    )


def _extract_features(cues: np.ndarray, texts: pa.Array) -> SparseRows:
    """Build a sparse feature row per text: log-scaled term frequencies, log-scaled length and a constant bias."""
    lengths, codes, term_hashes = _extract_terms(texts)
    text_indices = lengths_to_row_indices(lengths)
    n_features = len(cues) + 2
    flat_indices = [
        np.arange(len(lengths)) * n_features + column
        for column in (n_features - 2, n_features - 1)
    ]
    for hashes in term_hashes:
        feature_indices = (
            pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()[codes]
        )
        matches = np.flatnonzero(feature_indices >= 0)
        flat_indices.append(
            text_indices[matches] * n_features + feature_indices[matches]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, n_features)
    values = np.where(
        columns == n_features - 2,
        np.log1p(lengths[rows] / _TYPICAL_WORDS),
        np.log2(1 + counts),
    )
    return SparseRows(
        len(lengths), rows, columns.astype(np.int32), values.astype(np.float32)
    )


def _extract_feature_batches(cues: np.ndarray, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        features = _extract_features(cues, batch["text"])
        offsets = run_offsets(features.rows)
        feature_batch = batch.select(["doc_id", "confirmed"])
        feature_batch = feature_batch.append_column(
            "columns", list_array(features.columns, offsets)
        )
        yield feature_batch.append_column(
            "values", list_array(features.values, offsets)
        )


def _to_sparse_rows(described: pa.Table) -> SparseRows:
    columns, values = (
        described[name].combine_chunks() for name in ("columns", "values")
    )
    rows = lengths_to_row_indices(get_list_lengths(columns))
    return SparseRows(
        len(described), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )


@contextmanager
def _cache_distributed_rows(
    described: DataFrame, count: int, workspace: Workspace
) -> Iterator[DistributedRows]:
    """Cache distinct feature rows and their counts as an RDD to avoid planning and parsing at each training step."""
    deduplicated = described.groupBy("columns", "values").agg(
        F.count("*").alias("copies")
    )
    deduplicated, n_cells = workspace.store_and_measure(
        deduplicated, F.sum(size("columns"))
    )
    # Sort so that floating-point rounding in each task's sums does not depend on shuffle order.
    partitioned = deduplicated.coalesce(
        -(-n_cells // _CELLS_PER_TASK)
    ).sortWithinPartitions("columns", "values")
    blocks = partitioned.mapInArrow(_pack_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    try:
        yield DistributedRows(count, blocks.persist(StorageLevel.MEMORY_AND_DISK))
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Batches) -> Batches:
    """Serialize blocks as plain tuples and arrays so executors can unpickle them without importing this package."""
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        block = (
            tuple(_to_sparse_rows(pa.Table.from_batches([batch]))),
            batch["copies"].to_numpy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _score_batches(model: ToxicityModel, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        scores = _extract_features(model.cues, batch["text"]).scores(model.weights)
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
