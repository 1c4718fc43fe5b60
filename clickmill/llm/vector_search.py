"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Adding one coordinate maps all data vectors onto a unit sphere, which reduces maximum inner product
search to nearest neighbour search (Bachrach et al., 2014). The join then has four steps:

1. Queries and data are assigned to their nearest pivots, and each pivot's cell is summarised.
2. The summaries bound the distance from a cell to its queries' neighbours.
3. Nearby query cells are grouped. A data vector is replicated only to the groups that may need it.
4. Each group is searched in blocks, with exact integer scores, and the per-block top k are merged.

Pruning is more effective the more clustered the vectors are. On unstructured vectors nothing is
pruned, and the join degrades to a blocked brute-force search.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from clickmill.llm import arrays
from clickmill.llm.frames import dedup_by_id
from clickmill.scratch import checkpoint

# Tolerance for rounding error in distances on the unit sphere.
_SLACK = 1e-6

# Number of scores that a task holds in memory at a time.
_TILE = 2**21

_NO_SCORE = np.iinfo(np.int64).min
_TASK = ("group", "part", "block")


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(``scale`` * x). Null if any is null, non-finite or too big."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) < 2.0**62)
    return when(in_range, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 512,
    queries_per_task: int = 2048,
    data_per_task: int = 16384,
) -> DataFrame:
    """Find the ``k`` rows of ``data`` with the largest inner product for each of ``queries``.

    Both tables have a ``vec_id`` and an integer ``vector``; other columns are ignored. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and the
    row with the query's own id is excluded. With fewer than ``k`` candidates, all are returned.

    A row is dropped if its id, its vector or a component is null, or if its norm is 2^31 or more,
    since scores could overflow 64 bits. Rows are deduplicated by id, keeping the maximum vector.
    Shorter vectors are zero-padded.

    Up to ``max_pivots`` vectors and their summaries are collected, and a routing table of at most
    ``max_pivots`` squared rows is broadcast. The last three arguments only affect performance.
    """
    spark = data.sparkSession
    queries = _prepare_vectors(queries)
    data = _prepare_vectors(data)
    count, dim, max_norm = data.agg(
        F.count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    if not count or queries.isEmpty():
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )

    sample = data.orderBy(xxhash64("vec_id")).limit(min(max_pivots, math.isqrt(count)))
    space = _PivotSpace(sample.toArrow()["vector"].combine_chunks(), dim, max_norm)
    queries = checkpoint(space.assign(queries, True))
    data = checkpoint(space.assign(data, False))
    groups, routes = _plan_partitions(
        space, _summarise_cells(queries, data, k), queries_per_task, data_per_task
    )

    routed_queries = queries.join(broadcast(spark.createDataFrame(groups)), "cell")
    routed_data = data.join(broadcast(spark.createDataFrame(routes)), "cell")
    candidates = routed_data.filter(col("distance").between(col("least"), col("most")))
    cogrouped = _deal(routed_queries, "part", "block").cogroup(
        _deal(candidates, "block", "part")
    )
    block_top_k = cogrouped.applyInArrow(
        lambda left, right: _top_k_in_block(left, right, dim, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * 1.0 * x))
    rows = checkpoint(rows.withColumn("norm", norm)).filter(col("norm") < 2.0**31)
    return dedup_by_id(rows, "vec_id", "vector")


def _deal(rows: DataFrame, own: str, every: str):
    """Group ``rows`` by task key.

    Within its group, each row is hashed to one ``own`` bucket and replicated to all ``every``
    buckets.
    """
    hash_bucket = pmod(xxhash64("vec_id"), col(f"{own}s")).alias(own)
    all_buckets = explode(sequence(lit(0), col(f"{every}s") - 1)).alias(every)
    return rows.select("group", "vec_id", "vector", hash_bucket, all_buckets).groupBy(
        *_TASK
    )


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack ``vectors`` as matrix rows, truncated or zero-padded to ``dim`` columns."""
    offsets, values = arrays.unpack_lists(vectors)
    sizes = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < sizes[:, None]] = values[
        arrays.concat_ranges(offsets[:-1], sizes)
    ]
    return matrix


class _PivotSpace:
    """The ``pivots`` on a unit sphere where a smaller distance means a larger inner product."""

    def __init__(self, pivots: pa.ListArray, dim: int, max_norm: float):
        self._width = dim
        self._longest = max(max_norm, 1.0)
        self.pivots = self._lift(pivots, False)

    def _lift(self, vectors: pa.ListArray, is_query: bool) -> np.ndarray:
        points = _to_padded_matrix(vectors, self._width).astype(float)
        if is_query:
            points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
            return np.column_stack([points, np.zeros(len(points))])
        points /= self._longest
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def assign(self, rows: DataFrame, is_query: bool) -> DataFrame:
        """Add the ``cell`` of each row's nearest pivot and the ``distance`` to that pivot."""

        @arrow_udf("struct<cell: bigint, distance: double>")
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            points = self._lift(vectors, is_query)
            cells = (points @ self.pivots.T).argmax(axis=1)
            distances = np.linalg.norm(points - self.pivots[cells], axis=1)
            return pa.record_batch(
                {"cell": cells, "distance": distances}
            ).to_struct_array()

        assigned = rows.withColumn("nearest", find_nearest_pivot("vector"))
        return assigned.select("vec_id", "vector", "nearest.*")


class _CellStats(NamedTuple):
    """The id, row count and radius (maximum distance to the pivot) of each non-empty cell."""

    ids: np.ndarray
    counts: np.ndarray
    radii: np.ndarray


class _CellSummaries(NamedTuple):
    """Cell statistics for both tables, plus each data cell's ``wanted`` rows nearest its pivot."""

    queries: _CellStats
    data: _CellStats
    near_cells: np.ndarray
    near_distances: np.ndarray
    wanted: int


def _summarise_cells(queries: DataFrame, data: DataFrame, k: int) -> _CellSummaries:
    def collect_columns(rows: DataFrame) -> list[np.ndarray]:
        return [column.to_numpy() for column in rows.toArrow().sort_by("cell").columns]

    def collect_stats(rows: DataFrame) -> _CellStats:
        return _CellStats(
            *collect_columns(rows.groupBy("cell").agg(F.count("*"), F.max("distance")))
        )

    # Keep k + 1 rows, since one of them may be the query's own row.
    rank = (
        row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("place")
    )
    nearest = (
        data.select("cell", "distance", rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )
    return _CellSummaries(
        collect_stats(queries), collect_stats(data), *collect_columns(nearest), k + 1
    )


def _plan_partitions(
    space: _PivotSpace,
    summaries: _CellSummaries,
    queries_per_task: int,
    data_per_task: int,
) -> tuple[pa.Table, pa.Table]:
    """Return each query cell's group, and the distance ranges that route data rows to groups."""
    queries, data = summaries.queries, summaries.data
    pivot_dists = np.array(
        [np.linalg.norm(space.pivots - pivot, axis=1) for pivot in space.pivots]
    )

    # A query lies within its cell's radius, and enough rows lie within ``knn_bound`` of the pivot.
    # So by the triangle inequality, its neighbours lie within ``search_radii`` of the pivot.
    upper_bounds = (
        pivot_dists[np.ix_(queries.ids, summaries.near_cells)]
        + summaries.near_distances
    )
    knn_bound = np.sort(upper_bounds, axis=1)[:, : summaries.wanted][:, -1]
    search_radii = knn_bound + 2 * queries.radii + _SLACK

    groups, routes = [], []
    query_dists = pivot_dists[np.ix_(queries.ids, queries.ids)]
    for group_id, members in enumerate(
        _group_nearby_cells(query_dists, queries.counts, queries_per_task)
    ):
        lower_bounds = (
            pivot_dists[np.ix_(queries.ids[members], data.ids)]
            - search_radii[members, None]
        )
        # The upper bound holds because no row is closer to another pivot than to its own.
        min_dist = lower_bounds.min(axis=0)
        max_dist = search_radii[members].max()
        in_range = min_dist <= np.minimum(data.radii, max_dist)
        group_info = {
            "group": group_id,
            "parts": math.ceil(queries.counts[members].sum() / queries_per_task),
            "blocks": math.ceil(data.counts[in_range].sum() / data_per_task),
        }
        groups.append(_table(cell=queries.ids[members], **group_info))
        routes.append(
            _table(
                cell=data.ids[in_range],
                least=min_dist[in_range],
                most=max_dist,
                **group_info,
            )
        )
    return (
        pa.concat_tables(groups).combine_chunks(),
        pa.concat_tables(routes).combine_chunks(),
    )


def _table(**columns: np.ndarray | float) -> pa.Table:
    broadcast_columns = np.broadcast_arrays(*columns.values())
    return pa.table([column.copy() for column in broadcast_columns], list(columns))


def _group_nearby_cells(
    distances: np.ndarray, counts: np.ndarray, max_rows: int
) -> Iterator[np.ndarray]:
    """Yield groups of nearby cells with up to ``max_rows`` rows, or a single oversized cell."""
    remaining = np.arange(len(counts))
    while len(remaining):
        remaining = remaining[
            np.argsort(distances[remaining[-1], remaining], kind="stable")
        ]
        n_cells = max(
            1, np.searchsorted(np.cumsum(counts[remaining]), max_rows, "right")
        )
        yield remaining[:n_cells]
        remaining = remaining[n_cells:]


def _top_k_in_block(queries: pa.Table, data: pa.Table, dim: int, k: int) -> pa.Table:
    """Return the top ``k`` rows of one data block for each of ``queries``."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_vecs, data_vecs = [
        _to_padded_matrix(table["vector"].combine_chunks(), dim)
        for table in (queries, data)
    ]
    # Doubles multiply much faster than integers, and are exact below 2^53.
    if (
        int(np.abs(query_vecs).max(initial=0))
        * int(np.abs(data_vecs).max(initial=0))
        * dim
        < 2**53
    ):
        query_vecs = query_vecs.astype(float)
        data_vecs = data_vecs.astype(float)

    results = [np.empty((3, 0), np.int64)]
    batch_size = max(1, _TILE // max(len(data_ids), 1))
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = (query_vecs[start : start + batch_size] @ data_vecs.T).astype(np.int64)
        scores[batch_ids[:, None] == data_ids] = _NO_SCORE
        for _ in range(min(k, len(data_ids))):
            best_idx = np.arange(len(batch_ids)), scores.argmax(axis=1)
            results.append(
                np.stack([batch_ids, data_ids[best_idx[1]], scores[best_idx]])
            )
            scores[best_idx] = _NO_SCORE
    results = np.hstack(results)
    return pa.table(
        list(results[:, results[2] > _NO_SCORE]), ["query_id", "vec_id", "score"]
    )
