"""Segment providers into peer groups by spending level and volatility."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.analytics.totals import (
    filter_positive_lines,
    compute_provider_quarter_totals,
)
from claimbook.model import PROVIDER_KEY
from claimbook.scratch import checkpoint

FEATURES = ("log_level", "volatility")
MAX_ATTEMPTS = 5
# Maximum within-cluster share of the variance for a fit to be accepted without a retry.
TIGHT_FIT = 1 / 3
# Below this standard deviation a feature is only floating-point noise, which scaling must not amplify.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def provider_segments(
    expenses: DataFrame, k: int = 5, min_quarters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster providers by k-means on the mean and standard deviation of their log totals, both standardized.

    ``segment`` is numbered from 1 in ascending order of spending. If there are at most ``k`` distinct
    profiles, each gets its own segment.
    """
    profiles = checkpoint(
        compute_provider_quarter_totals(filter_positive_lines(expenses))
        .withColumn("log", F.log("total"))
        .groupBy(PROVIDER_KEY)
        .agg(
            F.count("*").alias("n"),
            F.avg("log").alias("log_level"),
            F.stddev_pop("log").alias("volatility"),
        )
        .filter(F.col("n") >= min_quarters)
        .drop("n")
    )
    feature_array = F.array(*FEATURES)
    distinct_profiles = sorted(
        values for (values,) in profiles.select(feature_array).distinct().take(k + 1)
    )
    if len(distinct_profiles) <= k:
        position = F.array_position(
            F.lit(distinct_profiles).cast("array<array<double>>"), feature_array
        )
        return profiles.withColumn("segment", position.cast("int"))

    feature_stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    standardized = [
        (
            (F.col(name) - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features = profiles.withColumn("features", array_to_vector(F.array(*standardized)))
    clustered = _fit_kmeans(features, k, seed).transform(features)
    centroids = clustered.groupBy("prediction").agg(*map(F.avg, FEATURES)).collect()
    sorted_cluster_ids = [
        row.prediction for row in sorted(centroids, key=lambda row: row[1:])
    ]
    segment = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")).cast(
        "int"
    )
    return clustered.select(*profiles.columns, segment.alias("segment"))


def _fit_kmeans(features: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed on an empty cluster or a poor fit, and return the best model."""
    scores = {}
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed + attempt, initSteps=4, maxIter=100, tol=0.01
        ).fit(features)
        cluster_sizes = model.summary.clusterSizes
        unexplained_variance = model.summary.trainingCost / (
            sum(cluster_sizes) * len(FEATURES)
        )
        if all(cluster_sizes) and unexplained_variance <= TIGHT_FIT:
            return model
        scores[model] = (cluster_sizes.count(0), unexplained_variance)
    return min(scores, key=scores.get)
