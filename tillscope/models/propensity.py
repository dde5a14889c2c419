"""Short-term purchase propensity model for existing users."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from tillscope.functions.arithmetic import linear_score, null_to_zero
from tillscope.models.classification import (
    ROUNDING_DIGITS,
    area_under_roc,
    with_smoothing_examples,
)
from tillscope.sources.scratch import materialize

PREDICTION_START = date(2019, 11, 24)


class Propensities(NamedTuple):
    """Scored users and, once outcomes are available, the ROC AUC for the prediction window."""

    rows: DataFrame
    area_under_roc: float | None


def purchase_propensity(
    actions: DataFrame, cutoff_date: date = PREDICTION_START, horizon_days: int = 7
) -> Propensities:
    """Predict the ``propensity`` to buy in the ``horizon_days`` starting at ``cutoff_date`` for users seen before it.

    The model is trained on a snapshot taken ``horizon_days`` earlier, so its features and labels both
    precede the cutoff. ``bought`` is the actual outcome and does not affect the propensity.
    """
    daily_activity = (
        actions.filter(
            col("user_id").isNotNull()
            & (col("event_day") < cutoff_date + timedelta(horizon_days))
        )
        .groupBy("user_id", "event_day")
        .agg(
            count("*").alias("actions"),
            count_if("is_cart").alias("carts"),
            count_if("is_purchase").alias("purchases"),
        )
    )
    snapshots = materialize(
        daily_activity.groupBy("user_id")
        .agg(
            _snapshot(cutoff_date - timedelta(horizon_days), horizon_days).alias(
                "earlier"
            ),
            _snapshot(cutoff_date, horizon_days).alias("current"),
        )
        .filter(col("current.actions") > 0)
    )

    features = _features()
    training_df = (
        snapshots.select("earlier.*")
        .filter(col("actions") > 0)
        .withColumns(features)
        .select(col("bought").cast("int").alias("label"), *features)
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        with_smoothing_examples(training_df).fillna(0)
    )
    model = LogisticRegression(family="binomial", regParam=0.02, tol=1e-5).fit(vectors)

    weights = dict(
        zip(features, model.coefficients.toArray().round(ROUNDING_DIGITS).tolist())
    )
    log_odds = linear_score(weights, round(model.intercept, ROUNDING_DIGITS))
    scored = (
        snapshots.select("user_id", "current.*")
        .withColumns(features)
        .select(
            "user_id",
            col("purchases").alias("past_purchases"),
            "bought",
            (1 / (1 + exp(-log_odds))).alias("propensity"),
        )
    )
    return Propensities(scored, area_under_roc(scored, "propensity", "bought"))


def _snapshot(cutoff_date: date, horizon_days: int) -> Column:
    """Aggregate a user's activity before ``cutoff_date`` and flag whether they bought in the prediction window."""
    days_ago = datediff(lit(cutoff_date), "event_day")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, horizon_days)
    in_horizon = days_ago.between(1 - horizon_days, 0)

    def sum_if(column: str, condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col(column))))

    return struct(
        F.min(when(is_past, days_ago)).alias("idle_days"),
        count_if(is_past).alias("active_days"),
        count_if(is_recent).alias("recent_days"),
        count_if(is_past & (col("purchases") > 0)).alias("buying_days"),
        sum_if("actions", is_past).alias("actions"),
        sum_if("carts", is_past).alias("carts"),
        sum_if("purchases", is_past).alias("purchases"),
        (sum_if("purchases", in_horizon) > 0).alias("bought"),
    )


def _features() -> dict[str, Column]:
    count_cols = (
        "idle_days",
        "active_days",
        "recent_days",
        "buying_days",
        "actions",
        "carts",
        "purchases",
    )
    return {f"log_{name}": log1p(name) for name in count_cols}
