"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM) instead of fixed thresholds."""

import json
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillscope.shoppers.rfm import ANCHOR_DAY, rfm_scores
from tillscope.sources.files import Folder
from tillscope.sources.scratch import Scratch, materialize

_MODEL_FILE = "segments.json"
_MAX_INITIALIZATIONS = 20
_ITERATIONS = 30


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and centroids for assigning buyers to segments, which are numbered by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, buyers: DataFrame, num_segments: int = 7, starts: int = 3) -> Self:
        """Fit k-means to the buyers' ``R``, ``F`` and ``M``, keeping the best of at least ``starts`` initializations.

        Buyers with identical features form one weighted point. With at most ``num_segments`` points, each is a centroid.
        """
        features = _rfm_features()
        statistics = array(*map(avg, features)), array(*map(stddev_pop, features))
        means, stddevs = buyers.agg(*statistics).first()
        scaled_features = _standardize_features(means, stddevs)
        points = buyers.groupBy(array(*scaled_features).alias("point")).agg(
            count("*").alias("buyers")
        )
        centroids = _fit_centroids(points, num_segments, starts) or [
            [0.0] * len(scaled_features)
        ]
        return cls(means, stddevs, sorted(centroids, key=lambda centroid: centroid[-1]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path."""
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(asdict(self)))

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Assign each existing or new buyer to the ``segment`` with the nearest centroid."""
        scaled_features = _standardize_features(self.means, self.deviations)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        )
        return buyers.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def cluster_buyers(
    actions: DataFrame, model_path: str, num_segments: int = 7, as_of: date = ANCHOR_DAY
) -> DataFrame:
    """Fit a model, save it to ``model_path``, and assign a segment to every buyer with non-null RFM values."""
    buyers = materialize(
        rfm_scores(actions, as_of).select("user_id", "R", "F", "M").dropna()
    )
    SegmentModel.fit(buyers, num_segments).save(actions.sparkSession, model_path)
    return SegmentModel.load(actions.sparkSession, model_path).assign(buyers)


def _fit_centroids(
    points: DataFrame, num_segments: int, starts: int
) -> list[list[float]]:
    with Scratch(points.sparkSession) as scratch:
        points, point_count = scratch.store_and_count(points)
        if point_count <= num_segments:
            return [row.point for row in points.collect()]
        vectors = points.withColumn("features", array_to_vector("point"))
        k_means = KMeans(
            k=num_segments, weightCol="buyers", maxIter=_ITERATIONS, tol=0.0
        )
        runs = []
        # A run can leave a cluster empty, so retry with new seeds until one does not, up to _MAX_INITIALIZATIONS.
        while len(runs) < starts or (min(runs)[0] and len(runs) < _MAX_INITIALIZATIONS):
            model = k_means.setSeed(len(runs)).fit(vectors)
            empty_cluster_count = num_segments - sum(
                size > 0 for size in model.summary.clusterSizes
            )
            runs.append(
                (
                    empty_cluster_count,
                    model.summary.trainingCost,
                    [centroid.tolist() for centroid in model.clusterCenters()],
                )
            )
    return min(runs)[-1]


def _rfm_features() -> list[Column]:
    """Return the RFM features, log-transforming frequency and spend so that outliers do not dominate the scale."""
    return [col("R").cast("double"), log1p("F"), log1p(greatest("M", lit(0.0)))]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_rfm_features(), means, stddevs)
    ]
