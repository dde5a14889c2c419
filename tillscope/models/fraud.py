"""Fraud risk models trained on labelled payments."""

import math
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lit,
    log1p,
    lower,
    struct,
    trim,
    when,
)

from tillscope.functions.bands import band_by_inclusive_range
from tillscope.models.classification import (
    ROUNDING_DIGITS,
    area_under_roc,
    with_smoothing_examples,
)
from tillscope.operators.filters import drop_unparsed_rows
from tillscope.payments.bands import AGE_BANDS, account_band, amount_band, time_slot
from tillscope.sources.scratch import Scratch, materialize

SCORING_START = date(2024, 3, 1)

# Risk falls fastest in an account's first days, so the model uses finer bands for new accounts than the reports do.
_ACCOUNT_AGE_EDGES = (7, 30, 100, 300)

# Bins per unit of log amount: each bin spans about a 10% change in amount.
_LOG_AMOUNT_BINS_PER_UNIT = 10

# Bands to estimate odds ratios for. The band omitted from each list is the reference category.
_FACTOR_BANDS = {
    "account": ("0-100", "101-300"),
    "hour": ("23-5", "6-10", "11-17"),
    "amount": ("101-500", "501-1000", "1000up"),
}


class FraudScores(NamedTuple):
    """Scored payments and the ROC AUC on the labelled subset."""

    rows: DataFrame
    area_under_roc: float | None


def train_fraud_model(payments: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to the labelled payments and save it to a new path.

    All features have low cardinality, so the payments are scanned once and aggregated into one weighted
    example per combination. Feature hashing lets the model handle unseen categories.
    """
    features = _features()
    labelled = payments.select(
        _label().alias("label"), *(expr.alias(name) for name, expr in features.items())
    )
    training_df = (
        with_smoothing_examples(drop_unparsed_rows(labelled, "label"))
        .groupBy("label", *features)
        .count()
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.005, tol=1e-4
    )
    with Scratch(payments.sparkSession) as scratch:
        regression.fit(_hash_features(scratch.store(training_df), features)).save(
            model_path
        )


def score_payments(payments: DataFrame, model_path: str) -> DataFrame:
    """Predict a ``fraud_score`` from 0 to 1 for each payment with a saved model. ``label`` does not affect the score."""
    features = _features()
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(payments.withColumns(features), features)
    )
    score = F.round(vector_to_array("probability")[1], ROUNDING_DIGITS)
    return scored.select("line_no", _label().alias("label"), score.alias("fraud_score"))


def backtest_fraud_model(
    payments: DataFrame, model_path: str, cutoff_date: date = SCORING_START
) -> FraudScores:
    """Train and save a model on payments before ``cutoff_date``, then use it to score those on or after that date."""
    train_fraud_model(payments.filter(col("payment_day") < cutoff_date), model_path)
    scores = materialize(
        score_payments(payments.filter(col("payment_day") >= cutoff_date), model_path)
    )
    return FraudScores(scores, area_under_roc(scores, "fraud_score", "label"))


def fraud_risk_factors(payments: DataFrame, l2_penalty: float = 0.001) -> DataFrame:
    """Estimate the fraud odds ratio for each account age, time and amount band, controlling for the other factors.

    The regression minimises the mean log loss plus ``l2_penalty`` / 2 times the squared coefficients. It
    is fitted to at most 96 weighted combinations of bands and label, so the payments are scanned once.
    The result is empty unless both classes are present.
    """
    bands = {"account": account_band(), "hour": time_slot(), "amount": amount_band()}
    indicators = {
        f"{feature}_{label.replace('-', '_')}": (col(feature) == label).cast("int")
        for feature, labels in _FACTOR_BANDS.items()
        for label in labels
    }
    band_counts = materialize(
        drop_unparsed_rows(
            payments,
            "is_fraudulent",
            "account_age_days",
            "transaction_hour",
            "transaction_amount",
        )
        .filter(_label().isNotNull())
        .groupBy(
            _label().alias("label"),
            *(band.alias(feature) for feature, band in bands.items()),
        )
        .count()
        .withColumns({**indicators, "intercept": lit(1)})
    )
    if band_counts.select("label").distinct().count() < 2:
        return band_counts.sparkSession.createDataFrame(
            [], "factor string, row_count bigint, odds_ratio double"
        )

    regression = LogisticRegression(
        weightCol="count",
        regParam=l2_penalty,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(indicators), outputCol="features").transform(
            band_counts
        )
    )
    coefficients = dict(
        zip(indicators, model.coefficients.toArray()), intercept=model.intercept
    )
    factor_structs = [
        struct(
            lit(name).alias("factor"),
            F.sum(col(name) * col("count")).alias("row_count"),
            lit(math.exp(coefficient)).alias("odds_ratio"),
        )
        for name, coefficient in coefficients.items()
    ]
    return band_counts.agg(array(*factor_structs).alias("rows")).select(inline("rows"))


def _label() -> Column:
    return when(col("is_fraudulent").isin(0, 1), col("is_fraudulent"))


def _features() -> dict[str, Column]:
    amount = col("transaction_amount")
    account_age = col("account_age_days")
    return {
        "log_amount": when(
            amount > 0,
            floor(log1p(amount) * _LOG_AMOUNT_BINS_PER_UNIT)
            / _LOG_AMOUNT_BINS_PER_UNIT,
        ),
        "has_amount": amount > 0,
        "account_band": when(account_age >= 0, account_band(_ACCOUNT_AGE_EDGES)),
        "time_slot": time_slot(),
        "age_band": band_by_inclusive_range(col("customer_age"), AGE_BANDS),
        "method": lower(trim("payment_method")),
        "category": lower(trim("product_category")),
    }


def _hash_features(df: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=2**14
    ).transform(df)
