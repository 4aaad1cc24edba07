"""Clustering of municipal results by the distribution of students across the nine performance levels."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt

from cartilha.functions.indicators import is_level_sum_valid
from cartilha.schema import LEVEL_COLUMNS, RESULT_KEY
from cartilha.sources.storage import materialize_with_metrics


def cluster_profiles(
    results: DataFrame,
    num_clusters: int = 5,
    seed: int = 0,
    most_iterations: int = 200,
    num_partitions: int = 8,
) -> DataFrame:
    """Assign each complete level profile to a k-means cluster and compute its distance from the centroid.

    Initial centroids are sampled per partition, so the fit depends on ``num_partitions`` as well as the seed;
    use one partition per million results. Warns if k-means reaches the ``most_iterations`` limit.
    """
    complete = (
        results.dropna(subset=LEVEL_COLUMNS)
        .filter(is_level_sum_valid())
        .select(*RESULT_KEY, *LEVEL_COLUMNS)
    )
    profiles, (count,) = materialize_with_metrics(complete, F.count("*"))
    profiles = profiles.withColumn("features", array_to_vector(array(*LEVEL_COLUMNS)))
    if count:
        sorted_profiles = profiles.repartition(
            num_partitions, *RESULT_KEY
        ).sortWithinPartitions(*RESULT_KEY)
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=most_iterations,
            tol=0.02,
            predictionCol="cluster",
        )
        model = kmeans.fit(sorted_profiles)
        if model.summary.numIter >= most_iterations:
            warnings.warn(
                f"K-means has not converged in {most_iterations} iterations",
                RuntimeWarning,
                stacklevel=2,
            )
        assigned = model.transform(profiles)
    else:
        assigned = profiles.withColumn("cluster", lit(0))
    # Safe to broadcast: one row per cluster.
    centroids = broadcast(
        assigned.groupBy("cluster").agg(array(*map(avg, LEVEL_COLUMNS)).alias("mean"))
    )
    distance = sqrt(
        sum(
            (col(level) - col("mean")[index]) ** 2
            for index, level in enumerate(LEVEL_COLUMNS)
        )
    )
    return assigned.join(centroids, "cluster").select(
        *RESULT_KEY, "cluster", distance.alias("distance")
    )
