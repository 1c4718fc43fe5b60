"""Product segmentation using k-means clustering on scaled features."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr

from clickmill.models.points import AXES
from clickmill.scratch import checkpoint

Centers = list[list[float]]

_POINTS_PER_TASK = 50_000
_MAX_TASKS = 10_000

# Clustering has converged once every center is within this distance of its cluster's mean.
_CONVERGENCE_TOLERANCE = 0.002


def cluster_products(points_df: DataFrame, seed: int, k: int = 8) -> DataFrame:
    """Return each product's ``cluster`` (0 to ``k`` - 1) and that cluster's ``center``.

    Cluster IDs follow the sort order of the centers, lowest price first. Points are deduplicated
    before fitting and weighted by their product count.
    """
    points_df = checkpoint(points_df)
    weighted_points_df = checkpoint(points_df.groupBy(*AXES).count())
    num_points = weighted_points_df.count()
    if num_points > k:
        centers = refine_centers(
            weighted_points_df, _fit_centers(weighted_points_df, num_points, k, seed)
        )
    else:
        centers = sorted(map(list, weighted_points_df.select(*AXES).collect())) or [
            [0.0] * len(AXES)
        ]
    assigned_df = points_df.withColumn("own", _nearest_center(centers))
    return assigned_df.select("product_id", "own.cluster", "own.center")


def refine_centers(weighted_points_df: DataFrame, centers: Centers) -> Centers:
    """Refine ``centers`` until no cluster is empty and each center converges to its cluster's mean.

    MLlib stops when the centers barely move, which guarantees neither condition. One iteration
    usually confirms both. Each further iteration lowers the sum of squared distances, so the loop
    terminates.
    """
    weighted_mean = array(
        *[F.sum(col(axis) * col("count")) / F.sum("count") for axis in AXES]
    )
    while True:
        centers = sorted(centers)
        assigned_df = weighted_points_df.withColumn("own", _nearest_center(centers))
        means = dict(assigned_df.groupBy("own.cluster").agg(weighted_mean).collect())
        if len(means) < len(centers):
            farthest_point = (
                assigned_df.orderBy(desc("own.squares"), *AXES).select(*AXES).first()
            )
            centers[min(set(range(len(centers))) - means.keys())] = list(farthest_point)
        elif all(
            math.dist(centers[cluster_id], means[cluster_id]) <= _CONVERGENCE_TOLERANCE
            for cluster_id in means
        ):
            return centers
        else:
            centers = list(means.values())


def _fit_centers(
    weighted_points_df: DataFrame, size: int, k: int, seed: int
) -> Centers:
    # k-means samples its initial centers per partition, so partitioning and row order must depend
    # only on the data for results to be reproducible.
    num_partitions = min(math.ceil(size / _POINTS_PER_TASK), _MAX_TASKS)
    partitioned_df = weighted_points_df.repartition(
        num_partitions, *AXES, "count"
    ).sortWithinPartitions(*AXES)
    training_df = checkpoint(
        partitioned_df.select(array_to_vector(array(*AXES)).alias("features"), "count")
    )
    model = KMeans(
        k=k, seed=seed, weightCol="count", tol=_CONVERGENCE_TOLERANCE / 2, maxIter=100
    ).fit(training_df)
    centers = [center.tolist() for center in model.clusterCenters()]
    return centers + centers[:1] * (k - len(centers))


def _nearest_center(centers: Centers) -> Column:
    """Return a point's nearest ``cluster``, its ``center`` and the squared distance (``squares``)."""
    candidates = []
    for cluster_id, center in enumerate(centers):
        literals = [f"double('{value!r}')" for value in center]
        squared_distance = " + ".join(
            f"pow({axis} - {value}, 2)" for axis, value in zip(AXES, literals)
        )
        center_array = f"array({', '.join(literals)})"
        candidates.append(
            f"struct({squared_distance} AS squares, {cluster_id} AS cluster, {center_array} AS center)"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")
