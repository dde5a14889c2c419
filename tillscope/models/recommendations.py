"""Brand recommendations based on groups of users with similar preferences.

The model is a mixture of brand distributions. Each group is seeded with the users who favour one of the most
popular brands; users are then reassigned to their maximum-likelihood group. Every group ranks the
whole catalogue, and each user is recommended the top unseen brands in their group's ranking. The cost is
linear in the number of observed user-brand pairs: no user-user or brand-brand pairs are generated.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
)

from tillscope.operators.joins import find_hot_keys, salted_join
from tillscope.operators.ranking import descending_order, top_k, top_k_per_group
from tillscope.sources.scratch import Scratch, materialize

RECOMMENDATION_START = date(2019, 11, 24)

# Weight of the prior, in interactions, that smooths each group's brand shares towards global popularity.
_PRIOR_INTERACTIONS = 100


class Recommendations(NamedTuple):
    """Recommended brands and hit counts among users who interacted with a new brand in the holdout period.

    ``baseline_hits`` is the number of users with a hit when everyone is recommended their most popular unseen brands.
    """

    rows: DataFrame
    test_users: int
    hits: int
    baseline_hits: int


def recommend_brands(
    actions: DataFrame,
    cutoff_date: date = RECOMMENDATION_START,
    k: int = 5,
    num_groups: int = 32,
    num_iterations: int = 1,
) -> Recommendations:
    """Recommend ``k`` unseen brands to each user, training only on actions before ``cutoff_date``.

    ``score`` is the brand's smoothed share of the user-brand interactions in the user's group.
    ``num_iterations`` is the number of group reassignment rounds.
    """
    valid_actions = actions.dropna(subset=["user_id", "brand"])
    with Scratch(actions.sparkSession) as scratch:
        history = (
            valid_actions.filter(col("event_day") < cutoff_date)
            .groupBy("user_id", "brand")
            .count()
        )
        interactions, interaction_count = scratch.store_and_count(history)
        hot_brands = find_hot_keys(interactions, ["brand"], interaction_count)

        brand_shares = _compute_brand_shares(
            interactions,
            _initialize_groups(interactions, num_groups),
            num_groups,
            scratch,
        )
        for _ in range(max(num_iterations, 1)):
            assignments = scratch.store(
                _assign_groups(
                    salted_join(interactions, brand_shares, ["brand"], hot_brands),
                    num_groups,
                )
            )
            brand_shares = _compute_brand_shares(
                interactions, assignments, num_groups, scratch
            )

        group_scores = brand_shares.select(
            "brand", posexplode("shares").alias("group", "score")
        )
        popularity_scores = brand_shares.select(
            "brand", lit(0).alias("group"), col("popularity").alias("score")
        )
        recommendations = materialize(
            _top_k_unseen_brands(
                assignments, group_scores, interactions, interaction_count, k
            )
        )
        baseline = _top_k_unseen_brands(
            assignments.withColumn("group", lit(0)),
            popularity_scores,
            interactions,
            interaction_count,
            k,
        )

        holdout = (
            valid_actions.filter(col("event_day") >= cutoff_date)
            .select("user_id", "brand")
            .distinct()
        )
        test_pairs = holdout.join(interactions, ["user_id", "brand"], "left_anti").join(
            assignments, "user_id", "left_semi"
        )
        return Recommendations(
            recommendations, *_count_hits(test_pairs, recommendations, baseline)
        )


def _initialize_groups(interactions: DataFrame, num_groups: int) -> DataFrame:
    """Group users by which of the top brands they interacted with most, omitting users with no such interaction."""
    popularity_order = descending_order("users", "brand")
    top_brands = top_k(
        interactions.groupBy("brand").agg(count("*").alias("users")),
        num_groups,
        popularity_order,
    )
    seeds = top_brands.select(
        "brand",
        (row_number().over(Window.orderBy(*popularity_order)) - 1).alias("group"),
    )
    initial_group = F.max(struct("count", "group"))["group"]
    return (
        interactions.join(broadcast(seeds), "brand")
        .groupBy("user_id")
        .agg(initial_group.alias("group"))
    )


def _compute_brand_shares(
    interactions: DataFrame, assignments: DataFrame, num_groups: int, scratch: Scratch
) -> DataFrame:
    """Compute each brand's share of all interactions (``popularity``) and its smoothed per-group ``shares``."""
    counts = (
        interactions.join(assignments, "user_id", "left")
        .groupBy("brand")
        .agg(
            count("*").alias("users"),
            *(
                count_if(col("group") == g).alias(f"users_{g}")
                for g in range(num_groups)
            ),
        )
    )
    counts, totals = scratch.store_and_measure(
        counts, array(*map(F.sum, counts.columns[1:]))
    )
    global_total, *group_totals = (total or 0 for total in totals)
    prior = _PRIOR_INTERACTIONS * col("popularity")
    shares = [
        (col(f"users_{g}") + prior) / (total + _PRIOR_INTERACTIONS)
        for g, total in enumerate(group_totals)
    ]
    with_popularity = counts.withColumn(
        "popularity", try_divide("users", lit(global_total))
    )
    return with_popularity.select("brand", "popularity", array(*shares).alias("shares"))


def _assign_groups(interactions_with_shares: DataFrame, num_groups: int) -> DataFrame:
    """Return each user's distinct brand count (``brands_met``) and maximum-likelihood ``group``."""
    weight = log1p("count")
    log_likelihoods = array(
        *(F.sum(weight * log(col("shares")[g])) for g in range(num_groups))
    )
    users = interactions_with_shares.groupBy("user_id").agg(
        count("*").alias("brands_met"), log_likelihoods.alias("fits")
    )
    best_group = array_position("fits", array_max("fits")) - 1
    return users.select("user_id", "brands_met", best_group.cast("int").alias("group"))


def _top_k_unseen_brands(
    assignments: DataFrame,
    scores: DataFrame,
    interactions: DataFrame,
    interaction_count: int,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` unseen brands. With n brands seen, only the group's top n + k need checking."""
    rank = row_number().over(
        Window.partitionBy("group").orderBy(*descending_order("score", "brand"))
    )
    ranking = scores.withColumn("place", rank.cast("long"))
    candidates = assignments.select(
        "user_id",
        "group",
        explode(sequence(lit(1), col("brands_met") + k)).alias("place"),
    )
    hot_keys = find_hot_keys(candidates, ["group", "place"], interaction_count)
    unseen = salted_join(candidates, ranking, ["group", "place"], hot_keys).join(
        interactions, ["user_id", "brand"], "left_anti"
    )
    top_brands = top_k_per_group(unseen, ["user_id"], k, [asc("place")], "brand_rank")
    return top_brands.select("user_id", "brand_rank", "brand", "score")


def _count_hits(
    test_pairs: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> tuple[int, int, int]:
    """Count the test users, those with at least one model hit, and those with at least one baseline hit."""
    for hit_col, predictions in {
        "hit": recommendations,
        "baseline_hit": baseline,
    }.items():
        predicted_pairs = predictions.select(
            "user_id", "brand", lit(True).alias(hit_col)
        )
        test_pairs = test_pairs.join(predicted_pairs, ["user_id", "brand"], "left")
    user_hits = test_pairs.groupBy("user_id").agg(
        F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit")
    )
    return tuple(user_hits.agg(count("*"), count("hit"), count("baseline_hit")).first())
