"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Exact duplicates are aggregated into one text with a count, so a million duplicates cost no more than two.
2. Texts whose MinHash signatures match in a band share an LSH bucket. A large bucket is split into tiles of
   bounded size, which cover all its pairs and are distributed across tasks.
3. In each tile, Bayesian pruning drops unlikely candidate pairs. A pair is evaluated only in its first matching band.
4. Texts are fetched only for the remaining candidates, and their shingle sets are intersected exactly.

Pairs are never materialized as rows. A tile emits each member's link count and one edge of a spanning forest.
The shared buckets and candidate texts grow with the corpus, so they always use sort-merge joins.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillscope.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    iter_row_slices,
)
from tillscope.llm.batches import (
    Batches,
    rebatch_by_group,
    rebatch_by_size,
    group_offsets,
)
from tillscope.llm.corpus import (
    KEY_TYPE,
    MEGABYTE,
    Workspace,
    document_key,
    text_or_empty,
)
from tillscope.llm.minhash import (
    NUM_HASHES,
    CandidateFilter,
    Shingles,
    compute_signatures,
)
from tillscope.operators.components import connected_components
from tillscope.operators.joins import find_hot_keys, salted_join, with_group_totals
from tillscope.sources.scratch import materialize

_TILE_KEYS = ["bucket", "band", "low_part", "high_part"]
_PART_BYTES = 2 * MEGABYTE
_PAIRS_PER_CHUNK = 1 << 17
_MATRIX_CELLS = 1 << 21
_FOREST_FANOUT = 4


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = 1e-6,
    part_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` for every row.

    Two rows are linked if their sets of lowercased ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. A cluster is a connected component of the links, and its ``class_id`` is its minimum ``doc_id``.
    Every link is verified. A false negative occurs only if LSH banding misses the pair or its posterior falls below
    ``tolerance``: a few per million at the threshold, and practically none above. ``part_size`` does not affect
    the result.

    A text with fewer than ``width`` words is a single shingle, so null, empty and blank texts are duplicates of one
    another. Repeated rows also count as duplicates. Null ids sort first. Other columns are ignored.
    """
    clusters = _cluster_documents(docs, threshold, width, tolerance, part_size)
    return clusters.select(
        "key.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tolerance: float = 1e-6,
    part_size: int = 512,
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` from each :func:`jaccard_join` cluster, preserving all columns."""
    clusters = _cluster_documents(docs, threshold, width, tolerance, part_size)
    leader_keys = clusters.filter(col("key") == col("leader")).select("key").distinct()
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.dropDuplicates(["key"]).join(leader_keys, "key").select("row.*")


def _cluster_documents(
    docs: DataFrame, threshold: float, width: int, tolerance: float, part_size: int
) -> DataFrame:
    """Return each row's ``key``, the key of its cluster representative (``leader``), and its ``n_links``."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1."
        )
    screen = CandidateFilter.for_threshold(threshold, tolerance)
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        signatures, row_count = workspace.store_and_count(
            texts.mapInArrow(
                partial(_compute_signature_batches, width),
                f"key {KEY_TYPE}, content binary, signature binary, bytes long",
            )
        )
        min_exprs = (F.min(name).alias(name) for name in ("key", "signature", "bytes"))
        distinct_docs = workspace.store(
            signatures.groupBy("content").agg(*min_exprs, count("*").alias("copies"))
        )

        members = _assign_tiles(distinct_docs, screen, part_size, workspace)
        candidates = workspace.store(
            _repartition_by_tile(members).mapInArrow(
                partial(_prune_tiles, screen), members.schema
            )
        )
        candidate_texts = texts.join(
            candidates.select("key").hint("merge"), "key", "left_semi"
        ).dropDuplicates(["key"])
        links, link_count = workspace.store_and_count(
            _repartition_by_tile(candidates.join(candidate_texts, "key")).mapInArrow(
                partial(_verify_tiles, screen, threshold, width),
                f"key {KEY_TYPE}, parent {KEY_TYPE}, links long",
            )
        )

        components = workspace.store(
            connected_components(links.select("key", "parent"), workspace)
        )
        leaders = with_group_totals(
            components, ["component"], {"leader": F.min("node")}, link_count
        )
        linked_docs = links.groupBy("key").agg(F.sum("links").alias("links"))
        linked_docs = linked_docs.join(
            leaders.select(col("node").alias("key"), "leader"), "key"
        )
        content_clusters = distinct_docs.join(linked_docs, "key", "left").select(
            "content",
            coalesce("leader", "key").alias("leader"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        digests = signatures.select("key", "content")
        clusters = salted_join(
            digests,
            content_clusters,
            ["content"],
            find_hot_keys(digests, ["content"], row_count),
        )
        return materialize(clusters.drop("content"))


def _assign_tiles(
    distinct_docs: DataFrame,
    screen: CandidateFilter,
    part_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Split each bucket into parts and replicate each text to every tile (pair of parts) that includes its part."""
    band_bytes = 2 * screen.band_width
    buckets = transform(
        sequence(lit(0), lit(screen.bands - 1)),
        lambda band: xxhash64(
            band, substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    entries = distinct_docs.select(
        "key", "bytes", posexplode(buckets).alias("band", "bucket")
    )
    size = count("*")
    num_parts = least(
        size, ceil(greatest(size / part_size, F.sum("bytes") / _PART_BYTES))
    )
    shared_buckets, max_bucket_size = workspace.store_and_measure(
        entries.groupBy("bucket")
        .agg(size.alias("size"), num_parts.alias("parts"))
        .filter("size > 1"),
        F.max("size"),
    )
    hot_buckets = find_hot_keys(entries, ["bucket"], max_bucket_size or 0)
    return (
        salted_join(
            entries.drop("bytes"),
            shared_buckets.drop("size").hint("merge"),
            ["bucket"],
            hot_buckets,
        )
        .join(distinct_docs.select("key", "signature", "copies"), "key")
        .withColumn("part", pmod(xxhash64("key"), col("parts")))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
        )
        .select(*_TILE_KEYS, "part", "key", "copies", "signature")
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "part")


def _compute_signature_batches(width: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, 2 * MEGABYTE):
        shingles = Shingles(batch["text"], width)
        hashes, offsets = shingles.hashes(), shingles.offsets
        yield pa.record_batch(
            {
                "key": batch["key"],
                "content": [
                    xxhash.xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(hashes, offsets[1:-1])
                ],
                "signature": binary_array(
                    compute_signatures(hashes, offsets),
                    NUM_HASHES * np.arange(len(offsets)),
                ),
                "bytes": np.diff(get_bytes_and_offsets(batch["text"])[1]),
            }
        )


def _iter_candidate_pairs(
    screen: CandidateFilter, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that first collide in these tiles and pass pruning, ordered by left row."""
    signatures = (
        get_bytes_and_offsets(tiles["signature"])[0]
        .view(np.uint16)
        .reshape(-1, NUM_HASHES)
    )
    band_keys = screen.band_keys(signatures)
    band = tiles["band"].to_numpy()
    tile_offsets = group_offsets(tiles, _TILE_KEYS)
    part_offsets = group_offsets(tiles, [*_TILE_KEYS, "part"])
    row_indices = np.arange(tiles.num_rows)
    is_diagonal = tiles["low_part"].to_numpy() == tiles["high_part"].to_numpy()
    right_starts = np.where(
        is_diagonal, row_indices + 1, np.repeat(part_offsets[1:], np.diff(part_offsets))
    )
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - right_starts

    for start, end in iter_row_slices(
        lengths_to_offsets(pair_counts), _PAIRS_PER_CHUNK
    ):
        left = np.repeat(row_indices[start:end], pair_counts[start:end])
        right = concat_ranges(right_starts[start:end], pair_counts[start:end])
        for band_index, keys in enumerate(band_keys):
            unseen_pairs = np.flatnonzero(
                (band[left] <= band_index) | (keys[left] != keys[right])
            )
            left = left[unseen_pairs]
            right = right[unseen_pairs]
        yield screen.prune(signatures, left, right)


def _prune_tiles(screen: CandidateFilter, batches: Batches) -> Batches:
    for tiles in rebatch_by_group(batches, _TILE_KEYS, 4 * MEGABYTE):
        is_candidate = np.zeros(tiles.num_rows, bool)
        for left, right in _iter_candidate_pairs(screen, tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.filter(is_candidate)


def _verify_tiles(
    screen: CandidateFilter, threshold: float, width: int, batches: Batches
) -> Batches:
    for tiles in rebatch_by_group(batches, _TILE_KEYS, MEGABYTE):
        left, right = map(
            np.concatenate, zip(*_iter_candidate_pairs(screen, tiles), strict=True)
        )
        shingles = Shingles(tiles["text"], width)
        shingle_ids = shingles.numbers()
        tile_offsets = group_offsets(tiles, _TILE_KEYS)
        pair_offsets = np.searchsorted(left, tile_offsets)
        is_similar = np.zeros(len(left), bool)
        for tile, start in enumerate(tile_offsets[:-1]):
            overlaps = _count_shared_shingles(
                shingle_ids, shingles.offsets[start : tile_offsets[tile + 1] + 1]
            )
            pairs = slice(pair_offsets[tile], pair_offsets[tile + 1])
            a, b = left[pairs] - start, right[pairs] - start
            is_similar[pairs] = (
                overlaps[a, b] / (overlaps[a, a] + overlaps[b, b] - overlaps[a, b])
                >= threshold
            )

        src = np.append(left[is_similar], right[is_similar])
        dst = np.append(right[is_similar], left[is_similar])
        link_counts = np.bincount(
            src, tiles["copies"].to_numpy()[dst], tiles.num_rows
        ).astype(np.int64)
        parents = tiles["key"].take(_spanning_forest(src, dst, tiles.num_rows))
        yield pa.record_batch(
            {"key": tiles["key"], "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)


def _count_shared_shingles(shingle_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts in a tile. The diagonal holds the size of each set."""
    num_docs = len(offsets) - 1
    _, shingle_indices = np.unique(
        shingle_ids[offsets[0] : offsets[-1]], return_inverse=True
    )
    flat_indices = np.sort(
        shingle_indices * num_docs + lengths_to_row_indices(np.diff(offsets))
    )
    shingle_indices, doc_indices = np.divmod(
        flat_indices[run_offsets(flat_indices)[:-1]], num_docs
    )
    set_sizes = np.bincount(doc_indices, minlength=num_docs)

    doc_freqs = np.bincount(shingle_indices)
    doc_indices = doc_indices[doc_freqs[shingle_indices] > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    row_offsets = lengths_to_offsets(doc_freqs)
    chunk_size = max(1, _MATRIX_CELLS // num_docs)
    overlaps = np.zeros((num_docs, num_docs))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(chunk), num_docs), np.float32)
        incidence[
            lengths_to_row_indices(chunk),
            doc_indices[row_offsets[start] : row_offsets[start + len(chunk)]],
        ] = 1
        overlaps += incidence.T @ incidence
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps


def _spanning_forest(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's parent in a forest with bounded fan-out and the same connected components as the graph.

    Edges must be given in both directions.
    """
    roots = np.arange(num_nodes)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    sorted_nodes = np.argsort(roots, kind="stable")
    offsets = run_offsets(roots[sorted_nodes])
    component_start = np.repeat(offsets[:-1], np.diff(offsets))
    parents = np.empty(num_nodes, np.int64)
    parents[sorted_nodes] = sorted_nodes[
        component_start + (np.arange(num_nodes) - component_start) // _FOREST_FANOUT
    ]
    return parents
