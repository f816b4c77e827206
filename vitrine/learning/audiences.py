"""Audience similarity and clustering, based on the seven age and gender rates in each listing's latest snapshot."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from vitrine.analytics.audience import get_latest_audiences
from vitrine.functions.audience import rate_or_zero
from vitrine.learning.training import repartition_deterministically
from vitrine.models.staging import active_listings
from vitrine.operators.neighbors import nearest_neighbors
from vitrine.schemas import DAY, ID, RATES
from vitrine.session import run_concurrently
from vitrine.sources.scratch import checkpoint

# Scale rates to integer hundredths of a percent so that sums and distances are exact.
_SCALE = 100

# A single k-means run can converge to a local optimum, with two centroids in one cluster and none in another.
_KMEANS_RESTARTS = 4


def _build_audience_vectors(stats: DataFrame) -> DataFrame:
    vector = array(*((rate_or_zero(name) * _SCALE).cast("int") for name in RATES))
    return get_latest_audiences(stats).select(ID, DAY, vector.alias("vector"))


def _distance_from_squared(squared_distance: Column) -> Column:
    return (sqrt(squared_distance) / _SCALE).alias("distance")


def similar_audiences(listings: DataFrame, stats: DataFrame, k: int = 5) -> DataFrame:
    """Find each active listing's k approximate nearest neighbors by audience. Reported distances are exact."""
    vectors = _build_audience_vectors(stats).join(
        active_listings(listings), ID, "left_semi"
    )
    neighbors = nearest_neighbors(vectors.select(col(ID).alias("id"), "vector"), k)
    return neighbors.select(
        col("id").alias(ID),
        "position",
        "neighbor_id",
        _distance_from_squared(col("squared_distance")),
    )


def _fit_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means with several seeds and return the sorted, distinct centroids of the lowest-cost model."""
    row_count = vectors.count()
    if not row_count:
        return [[0.0] * len(RATES)]
    train_df = repartition_deterministically(vectors, ID, row_count).select(
        array_to_vector(col("vector")).alias("features")
    )
    fit_tasks = [
        partial(KMeans(k=k, seed=seed + restart, tol=1.0).fit, train_df)
        for restart in range(_KMEANS_RESTARTS)
    ]
    best_model = min(
        run_concurrently(vectors.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        map(
            list, {tuple(centroid.tolist()) for centroid in best_model.clusterCenters()}
        )
    )


def audience_segments(stats: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Cluster audiences into k segments with k-means and assign each listing to its nearest centroid."""
    vectors = checkpoint(_build_audience_vectors(stats))

    def compute_squared_distance(centroid: Column, segment: Column) -> Column:
        squared_diffs = zip_with("vector", centroid, lambda x, y: F.pow(x - y, 2))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("squared"), segment.alias("segment"))

    nearest = array_min(
        transform(lit(_fit_centroids(vectors, k, seed)), compute_squared_distance)
    )
    assignments = vectors.withColumn("nearest", nearest)
    return assignments.select(
        ID, DAY, "nearest.segment", _distance_from_squared(col("nearest.squared"))
    )
