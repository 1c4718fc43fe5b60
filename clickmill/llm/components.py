"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode

from clickmill.llm.frames import salted_lookup
from clickmill.scratch import checkpoint

_STAR_SCHEMA = "node bigint, root bigint"

# Number of edges a task buffers before contracting them in memory.
_EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (two ID columns) to its component's minimum ID, ``root``.

    Root nodes have no row of their own. Each iteration repartitions edges by node, contracts each
    partition into stars, and applies pointer jumping to link every node to its grandparent. Edges
    are partitioned by their larger ID, so the root of a huge component doesn't cause skew.
    """
    stars = _contract_edges(edges.toDF("node", "root"))
    while True:
        stars = checkpoint(_contract_edges(stars.repartition("node")))
        if _has_converged(stars):
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        with_grandparents = salted_lookup(stars, parents, ["root"], "node", "left")
        stars = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )


def _has_converged(stars: DataFrame) -> bool:
    """Check that every node has exactly one root and no root has a parent."""
    endpoints = stars.select(posexplode(array("node", "root")).alias("as_root", "id"))
    counts = endpoints.groupBy("id").agg(
        (F.sum(1 - col("as_root")) + F.max("as_root")).alias("uses")
    )
    return counts.filter(col("uses") > 1).count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= _EDGE_BATCH_SIZE:
                yield _edges_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _edges_to_stars(np.hstack(buffer))

    # Sort for determinism, so a retried task produces the same stars as the original attempt.
    return edges.sortWithinPartitions("node", "root").mapInArrow(
        contract_partition, _STAR_SCHEMA
    )


def _edges_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find, linking each tree to its smallest adjacent root until no edge spans trees."""
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[has_parent], "root": node_ids[roots[has_parent]]}
    )
