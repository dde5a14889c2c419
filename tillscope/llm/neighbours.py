"""Approximate nearest neighbour search by cosine similarity, with a collision-counting LSH index per segment.

Vectors are hash-partitioned into segments of bounded size, so many identical embeddings do not cause skew. Queries
are hash-partitioned into blocks. Each (segment, block) pair is one task, which returns the top ``k`` rows per
query, and Spark merges the results. Nothing is broadcast, and every vector is indexed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tillscope.llm.batches import Batches, rebatch_by_group, group_offsets
from tillscope.llm.collision_index import CollisionIndex, LshParams
from tillscope.llm.corpus import MEGABYTE

_SEGMENT_COMPONENTS = 1 << 22


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_own: bool = True,
    projections: int = 64,
    miss_rate: float = 0.1,
    segment_rows: int = 32_768,
    block_queries: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Both inputs must have an integer ``vec_id``
    and a numeric array ``embedding``; other columns are ignored. The score is the exact cosine similarity in double
    precision, with ties broken by the smaller id. A true neighbour is missed with probability at most
    ``miss_rate``; at 0 the search is exhaustive. If there are fewer than ``k`` candidates, all are returned.
    ``exclude_own`` excludes vectors with the same id as the query.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    Only vectors of the same dimension are compared. Duplicate vectors are ranked separately, and queries with the
    same id share one result list.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors, queries = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries).distinct(),
    )
    (n_vectors, vector_components), (n_queries, query_components) = (
        df.agg(count("*"), coalesce(F.sum("dimensions"), lit(0))).first()
        for df in (vectors, queries)
    )
    n_segments = max(
        1, -(-n_vectors // segment_rows), -(-vector_components // _SEGMENT_COMPONENTS)
    )
    min_parallel_blocks = min(
        vectors.sparkSession.sparkContext.defaultParallelism // n_segments,
        n_queries // 32,
    )
    n_blocks = max(
        1,
        -(-n_queries // block_queries),
        -(-query_components // _SEGMENT_COMPONENTS),
        min_parallel_blocks,
    )

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("vec_id", "embedding"), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    index_rows = vectors.select(
        "*",
        lit(0).alias("asks"),
        hash_to_bucket(n_segments).alias("segment"),
        explode_buckets(n_blocks).alias("block"),
    )
    query_rows = queries.select(
        "*",
        lit(1).alias("asks"),
        explode_buckets(n_segments).alias("segment"),
        hash_to_bucket(n_blocks).alias("block"),
    )
    search = partial(
        _search_batches,
        LshParams.for_miss_rate(projections, miss_rate, seed),
        k,
        exclude_own,
    )
    candidates = (
        index_rows.unionByName(query_rows)
        .repartitionById(
            n_segments * n_blocks, col("segment") * n_blocks + col("block")
        )
        .sortWithinPartitions("dimensions", "asks")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float | None:
    """Return the recall@k of ``results`` against a brute-force search, or None if there are no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    hits = results.select(*join_keys, lit(1.0).alias("hit")).distinct()
    ground_truth = nearest_neighbours(vectors, queries, k, projections=1, miss_rate=0.0)
    return (
        ground_truth.join(hits, join_keys, "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = ~exists("embedding", isnull)
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return typed_vectors.filter(is_valid).withColumn("dimensions", size("embedding"))


def _search_batches(
    hashing: LshParams, k: int, exclude_own: bool, batches: Batches
) -> Batches:
    for batch in rebatch_by_group(batches, ["dimensions"], 16 * MEGABYTE):
        offsets = group_offsets(batch, ["dimensions"])
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            rows = batch[start:end]
            ids = rows["vec_id"].to_numpy()
            vectors = rows["embedding"].flatten().to_numpy().reshape(len(ids), -1)
            n_indexed = np.count_nonzero(rows["asks"].to_numpy() == 0)
            if 0 < n_indexed < len(ids):
                index = CollisionIndex(ids[:n_indexed], vectors[:n_indexed], hashing)
                queries = zip(ids[n_indexed:], vectors[n_indexed:], strict=True)
                results = [
                    index.search(query, k, query_id if exclude_own else None)
                    for query_id, query in queries
                ]
                neighbours, scores = map(np.concatenate, zip(*results, strict=True))
                query_ids = np.repeat(
                    ids[n_indexed:],
                    [len(neighbour_ids) for neighbour_ids, _ in results],
                )
                yield pa.record_batch(
                    {"query_id": query_ids, "vec_id": neighbours, "score": scores}
                )
