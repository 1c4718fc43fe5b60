"""Exact k-nearest-neighbour search over products in the scaled feature space.

The space is partitioned into cells with similar point counts, regardless of data skew. Each point
is first queried against its own cell. That gives a search radius, and the point is then replicated
only to the other cells within that radius.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from clickmill.models import kd_tree
from clickmill.models.cells import SpatialPartitioner
from clickmill.models.points import AXES
from clickmill.operators.joins import Dimension
from clickmill.operators.ranking import get_top_k_per_group
from clickmill.scratch import checkpoint

_POINT_SCHEMA = ", ".join(f"{axis} double" for axis in AXES)
_MATCH_SCHEMA = f"{_POINT_SCHEMA}, cell string, neighbor_id string, distance double, is_farthest boolean"


def nearest_products(
    points: DataFrame, k: int = 5, cell_size: int = 2000, cells_per_tree: int = 10_000
) -> DataFrame:
    """Return the ``k`` nearest other products per ``product_id``, ranked by Euclidean distance."""
    axes, num_candidates = list(AXES), k + 1

    # Any number of products can share a point. Each distinct point is queried once, and k + 1 of
    # its products are enough to give any product k neighbours at that point.
    candidates = checkpoint(
        get_top_k_per_group(points, axes, ["product_id"], num_candidates)
    )
    partitioner = SpatialPartitioner(
        candidates, num_candidates, cell_size, cells_per_tree
    )

    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty:
            return pd.DataFrame()
        cell_points = cell_points.sort_values("product_id")
        indices, distances = kd_tree.nearest(
            queries[axes].to_numpy(), cell_points[axes].to_numpy(), num_candidates
        )
        matches_per_query = indices.shape[1]
        return queries.loc[
            queries.index.repeat(matches_per_query), [*axes, "cell"]
        ].assign(
            neighbor_id=cell_points["product_id"].to_numpy()[indices.ravel()],
            distance=distances.ravel(),
            is_farthest=([False] * (matches_per_query - 1) + [True]) * len(queries),
        )

    def search_own_cell(cell_points: pd.DataFrame) -> pd.DataFrame:
        return search_cell(cell_points[cell_points["rank"] == 1], cell_points)

    local_matches = checkpoint(
        partitioner.placed.groupBy("cell").applyInPandas(search_own_cell, _MATCH_SCHEMA)
    )
    search_radii = local_matches.filter("is_farthest").selectExpr(
        *axes, "distance", "cell AS home"
    )
    remote_queries = partitioner.near(search_radii).filter("cell <> home")
    remote_matches = partitioner.with_residents(remote_queries).applyInPandas(
        search_cell, _MATCH_SCHEMA
    )

    order_by = ["distance", "neighbor_id"]
    point_key = struct(*axes).alias("spot")
    top_k = get_top_k_per_group(
        local_matches.union(remote_matches), axes, order_by, num_candidates
    )
    top_k = top_k.groupBy(point_key).agg(
        sort_array(collect_list(struct(*order_by))).alias("best")
    )
    neighbors = F.filter(
        "best", lambda candidate: candidate["neighbor_id"] != col("product_id")
    )
    return (
        Dimension.measured(top_k, "spot")
        .add_to(points.select("product_id", point_key))
        .select("product_id", posexplode(F.slice(neighbors, 1, k)))
        .selectExpr("product_id", "pos + 1 AS rank", "col.neighbor_id", "col.distance")
    )
