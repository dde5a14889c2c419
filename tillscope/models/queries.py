"""Entry points that run each model on a data directory with default settings and log any holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillscope.models import (
    anomalies,
    forecast,
    fraud,
    propensity,
    recommendations,
    segments,
)
from tillscope.sources.scratch import make_unique_path
from tillscope.sources.tables import (
    read_actions,
    read_cities,
    read_order_lines,
    read_payments,
)

logger = logging.getLogger(__name__)


def fraud_scoring_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a fraud model on earlier payments, then score recent payments."""
    model_path = model_path or make_unique_path(spark, "fraud-model")
    scores = fraud.backtest_fraud_model(read_payments(spark, data_dir), model_path)
    logger.info(
        "Saved the fraud model at %s. Area under the ROC curve: %s.",
        model_path,
        scores.area_under_roc,
    )
    return scores.rows


def fraud_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud odds ratios for account age, time of day and amount."""
    return fraud.fraud_risk_factors(read_payments(spark, data_dir))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments by anomaly score relative to their customer and category."""
    return anomalies.payment_anomaly_scores(read_payments(spark, data_dir))


def rfm_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster buyers into seven segments by recency, frequency and monetary value."""
    model_path = model_path or make_unique_path(spark, "segment-model")
    buyers = segments.cluster_buyers(read_actions(spark, data_dir), model_path)
    logger.info("Saved the segment model at %s.", model_path)
    return buyers


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing user's propensity to buy in the next week."""
    scores = propensity.purchase_propensity(read_actions(spark, data_dir))
    logger.info(
        "Area under the ROC curve for the predicted week: %s.", scores.area_under_roc
    )
    return scores.rows


def brand_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen brands to each user."""
    df, test_users, hits, baseline_hits = recommendations.recommend_brands(
        read_actions(spark, data_dir)
    )
    logger.info(
        "Hits among %d test users: %d, against %d by popularity alone.",
        test_users,
        hits,
        baseline_hits,
    )
    return df


def province_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual daily units for each province."""
    result = forecast.forecast_province_demand(
        read_order_lines(spark, data_dir), read_cities(spark, data_dir)
    )
    logger.info(
        "Summed absolute error: %.1f, against %.1f for the plain mean.",
        result.error,
        result.baseline_error,
    )
    return result.rows
