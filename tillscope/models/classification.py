"""Shared utilities for binary classifiers."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Beyond this precision, fitted values depend on the nondeterministic order of floating-point summation.
ROUNDING_DIGITS = 6


def with_smoothing_examples(examples: DataFrame) -> DataFrame:
    """Add one example with null features for each ``label``, similar to Laplace smoothing.

    Their effect on real data is negligible, but they keep the model defined on empty or single-class training data.
    """
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label")
    )
    return examples.unionByName(pseudo_examples, allowMissingColumns=True)


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the exact ROC AUC of the labelled rows, or None unless both classes are present."""
    labelled = (
        df.select(col(score_col).cast("double"), col(label_col).cast("double"))
        .toDF("score", "label")
        .dropna()
    )
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )
