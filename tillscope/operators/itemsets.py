"""Level-wise (Apriori-style) frequent itemset mining.

A basket generates a candidate only if two of its subsets, which differ in their last item, are frequent. Candidates
are counted as narrow rows, and only frequent ones are extended. Baskets with the same items form one weighted
row, and infrequent items are pruned up front. Each basket's prefixes are repartitioned across tasks before being
exploded into candidates, so a shared guest session with thousands of items does not cause a straggler.
(Spark's built-in FP-growth recurses once per item in a basket, and overflows the stack on such baskets.)
"""

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.sources.scratch import Scratch


def frequent_itemsets(
    basket_items: DataFrame,
    scratch: Scratch,
    support_denominator: int,
    least_baskets: int = 2,
) -> DataFrame:
    """Find itemsets of size 2 or more with support >= 1 / ``support_denominator`` and at least ``least_baskets`` baskets.

    ``basket_items`` has non-null ``basket`` and ``item``. Returns the sorted ``items``, their number of
    ``baskets``, ``support`` and ``lift``. The result is valid until ``scratch`` is closed.
    """
    basket_items, row_count = scratch.store_and_count(basket_items.distinct())
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(least_baskets, math.ceil(basket_count / support_denominator), 1)

    levels: list[DataFrame] = []
    prefixes = _build_initial_prefixes(basket_items, row_count, min_count)
    while True:
        candidates, row_count = scratch.store_and_count(_generate_candidates(prefixes))
        counts = candidates.groupBy("set").agg(F.sum("weight").alias("baskets"))
        level, itemset_count = scratch.store_and_count(
            counts.filter(col("baskets") >= min_count)
        )
        levels.append(level)
        if itemset_count < 2:
            break
        frequent = salted_join(
            candidates,
            level.select("set"),
            ["set"],
            find_hot_keys(candidates, ["set"], row_count),
        )
        prefix = F.slice("set", 1, len(levels)).alias("stem")
        prefixes = frequent.groupBy("basket", "weight", prefix).agg(
            collect_list(element_at("set", -1)).alias("ends")
        )

    support = try_divide("baskets", lit(basket_count))
    expected_support = aggregate(
        "set.item_baskets", lit(1.0), lambda acc, count: acc * count / basket_count
    )
    return functools.reduce(DataFrame.union, levels).select(
        col("set.item").alias("items"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _build_initial_prefixes(
    basket_items: DataFrame, row_count: int, min_count: int
) -> DataFrame:
    """Return weighted baskets, each with an empty prefix (``stem``) and its frequent items as extensions (``ends``)."""
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("item_baskets"))
        .filter(col("item_baskets") >= min_count)
    )
    # Only frequent items are collected, so list size is bounded by ``support_denominator`` times the mean basket size.
    return (
        salted_join(
            basket_items,
            frequent_items,
            ["item"],
            find_hot_keys(basket_items, ["item"], row_count),
        )
        .groupBy("basket")
        .agg(sort_array(collect_list(struct("item", "item_baskets"))).alias("ends"))
        .filter(size("ends") > 1)
        .groupBy("ends")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("weight"))
        .withColumn("stem", F.slice("ends", 1, 0))
    )


def _generate_candidates(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix with every pair of its extensions, returning ``basket``, ``weight`` and a sorted ``set``."""
    extended_prefixes = (
        prefixes.withColumn("ends", sort_array("ends"))
        .select("*", posexplode("ends").alias("position", "end"))
        .select(
            "basket",
            "weight",
            array_append("stem", col("end")).alias("stem"),
            F.slice("ends", col("position") + 2, size("ends")).alias("ends"),
        )
    )
    return (
        extended_prefixes.filter(size("ends") > 0)
        .repartition("basket", "stem")
        .withColumn("end", explode("ends"))
        .select("basket", "weight", array_append("stem", col("end")).alias("set"))
    )
