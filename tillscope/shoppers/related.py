"""Item-to-item similarity based on product co-views within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.operators.ranking import top_k_per_group
from tillscope.sources.scratch import Scratch

_PRODUCTS_PER_CHUNK = 64
_PAIRS_PER_TASK = 4_000_000


def also_viewed(actions: DataFrame, scratch: Scratch, k: int = 10) -> DataFrame:
    """Return each product's ``k`` most similar products, among those co-viewed in at least two sessions.

    ``similarity`` is the cosine similarity: ``shared_sessions`` divided by the geometric mean of the two products'
    session counts. Counts are exact, and ties go to the smaller id. The result is valid until ``scratch`` is closed.

    A qualifying pair must occur in a session other than the product's longest. If that session is longer than the
    rest combined, it is skipped during candidate generation and only counted afterwards. A crawler that views the
    whole catalogue therefore adds one row per view and at most doubles a product's pairs. Other long sessions are
    split into chunks to spread the self-join across tasks.
    """
    views, products = _index_views(actions, scratch)
    forward_pair = struct("product", "other")
    reverse_pair = struct(col("other").alias("product"), col("product").alias("other"))
    others = products.selectExpr(
        "product AS other",
        "product_id AS other_product_id",
        "sessions AS other_sessions",
    )
    pairs = _count_cooccurrences(views, scratch).select(
        inline(array(forward_pair, reverse_pair)), "shared_sessions"
    )

    shared = col("shared_sessions").cast("double")
    # Rank by a single ratio of integers so that ties compare equal; square roots could add rounding error.
    rank_order = [
        desc(shared * shared / col("other_sessions")),
        asc("other_product_id"),
    ]
    similarity = shared / sqrt(col("sessions").cast("double") * col("other_sessions"))
    top_pairs = top_k_per_group(
        pairs.join(others, "other"), ["product"], k, rank_order, "similarity_rank"
    )
    return top_pairs.join(products, "product").select(
        "product_id",
        "similarity_rank",
        "other_product_id",
        "shared_sessions",
        similarity.alias("similarity"),
    )


def _index_views(actions: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated views that can contribute to a pair, and a product lookup table.

    Pairs far outnumber views, so ``session`` and ``product`` are numeric surrogate keys to reduce shuffle size.
    A product's ``longest`` is null unless that session is excluded from candidate generation.
    """
    views, view_count = scratch.store_and_count(
        actions.filter("is_view")
        .select("user_session", "product_id")
        .dropna()
        .distinct()
    )
    sessions = views.groupBy("user_session").agg(count("*").alias("length"))
    sessions = scratch.store(
        sessions.withColumn("session", monotonically_increasing_id())
    )
    views = scratch.store(
        _join_lookup(views, sessions, ["user_session"], view_count).drop("user_session")
    )

    is_skewed = F.max("length") > greatest(
        F.sum("length") - F.max("length"), lit(_PRODUCTS_PER_CHUNK)
    )
    longest = when(is_skewed, max_by("session", "length"))
    products = views.groupBy("product_id").agg(
        count("*").alias("sessions"), longest.alias("longest")
    )
    products = scratch.store(
        products.filter("sessions > 1").withColumn(
            "product", monotonically_increasing_id()
        )
    )
    views = _join_lookup(
        views.filter("length > 1"), products, ["product_id"], view_count
    )
    return views.select("session", "length", "product", "longest"), products


def _count_cooccurrences(views: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the (``product``, ``other``) pairs with at least two ``shared_sessions``, in one direction only."""
    is_candidate = ~col("session").eqNullSafe(col("longest"))
    views, pair_count = scratch.store_and_measure(
        views, F.sum(when(is_candidate, col("length")))
    )
    # Partition by pair count. Spark would size partitions by input views, and the aggregation would not fit in memory.
    num_partitions = max(
        views.sparkSession.sparkContext.defaultParallelism,
        (pair_count or 0) // _PAIRS_PER_TASK,
    )

    num_chunks = ceil(col("length") / _PRODUCTS_PER_CHUNK)
    chunk = pmod(xxhash64("product"), num_chunks)
    others = views.select(
        "session", chunk.alias("chunk"), col("product").alias("other")
    )
    candidates, probe_count = scratch.store_and_measure(
        views.filter(is_candidate)
        .withColumn("chunk", explode(sequence(lit(0), num_chunks - 1)))
        .repartition(num_partitions, "session", "chunk")
        .join(
            others.repartition(num_partitions, "session", "chunk").hint("merge"),
            ["session", "chunk"],
        )
        .filter("product < other")
        .groupBy("product", "longest", "other")
        .count()
        .filter("count > 1 OR longest IS NOT NULL"),
        count("longest"),
    )

    lookup_df = others.select(
        col("session").alias("longest"), "other", lit(1).alias("also")
    )
    probed = _join_lookup(
        candidates.filter("longest IS NOT NULL"),
        lookup_df,
        ["longest", "other"],
        probe_count,
        "left",
    )
    return (
        candidates.filter("longest IS NULL")
        .unionByName(probed, allowMissingColumns=True)
        .selectExpr("product", "other", "count + coalesce(also, 0) AS shared_sessions")
        .filter("shared_sessions >= 2")
    )


def _join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    row_count: int,
    how: str = "inner",
) -> DataFrame:
    return salted_join(df, lookup_df, keys, find_hot_keys(df, keys, row_count), how)
