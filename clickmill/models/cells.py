"""Spatial partitioning of any number of points into cells with a bounded point count.

A root k-d tree, built from a bounded sample, partitions the whole space. Each oversized cell is
split recursively with its own tree. The trees are built and stored in Spark, one row per tree.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickmill.models import kd_tree
from clickmill.models.points import AXES
from clickmill.operators.joins import Dimension
from clickmill.scratch import checkpoint

# Pickle the kd_tree module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(kd_tree)

_SAMPLE_PER_CELL = 48
_POINTS_PER_PART = 50_000


class SpatialPartitioner:
    """Partitions points into cells that hold between ``least`` and ``2 * size`` points.

    ``placed`` holds the points with their assigned ``cell``. Each tree has at most roughly
    ``per_tree`` cells. No more than ``least`` points may share the same coordinates.
    """

    def __init__(
        self, points: DataFrame, least: int, size: int, per_tree: int = 10_000
    ):
        self._size = size
        self._levels: list[tuple[Dimension, DataFrame]] = []
        self.placed = points.withColumn("cell", lit(""))
        n_cells = 0
        while True:
            sizes = checkpoint(self.placed.groupBy("cell").count())
            prev_n_cells, (n_cells, max_size) = (
                n_cells,
                sizes.agg(count("*"), F.max("count")).first(),
            )
            if n_cells == prev_n_cells or max_size <= 2 * size:
                break
            oversized = Dimension.measured(
                sizes.filter(col("count") > 2 * size), "cell"
            )
            sample_size = (
                F.least(ceil(col("count") / size), lit(per_tree)) * _SAMPLE_PER_CELL
            )
            hash_bucket = pmod(xxhash64(*self.placed.columns), col("count"))
            trees = _build_trees(
                oversized.add_to(self.placed).filter(hash_bucket < sample_size), least
            )
            self._levels.append((oversized, checkpoint(trees)))
            zero_radius = self.placed.withColumn("distance", lit(0.0))
            self.placed = _route_to_child_cells(zero_radius, *self._levels[-1]).drop(
                "distance"
            )

    def near(self, queries: DataFrame) -> DataFrame:
        """Return one row per query point and ``cell`` that may lie within its ``distance``."""
        queries = queries.withColumn("cell", lit(""))
        for level in self._levels:
            queries = _route_to_child_cells(queries, *level)
        return queries

    def with_residents(self, queries: DataFrame) -> PandasCogroupedOps:
        """Cogroup the ``queries`` of each ``cell`` with all points assigned to that cell.

        Any number of queries can hit one cell, so they are salted into cell-sized buckets.
        """
        counts = Dimension.measured(queries.groupBy("cell").count(), "cell")
        salted, replicated = _salt_cells(queries, self.placed, counts, 2 * self._size)
        return salted.groupBy("cell", "part").cogroup(
            replicated.groupBy("cell", "part")
        )


def _build_trees(sample: DataFrame, least: int) -> DataFrame:
    axes = list(AXES)

    def build_tree(points: pd.DataFrame) -> pd.DataFrame:
        tree = kd_tree.KdTree(points[axes].to_numpy(), least, _SAMPLE_PER_CELL)
        return points[["cell"]].head(1).assign(tree=[tree.to_bytes()])

    return sample.groupBy("cell").applyInPandas(build_tree, "cell string, tree binary")


def _route_to_child_cells(
    points: DataFrame, oversized: Dimension, trees: DataFrame
) -> DataFrame:
    """Route ``points`` in ``oversized`` cells to the child cells within their ``distance``."""
    axes = list(AXES)

    def traverse_tree(pdf: pd.DataFrame, tree_pdf: pd.DataFrame) -> pd.DataFrame:
        tree = kd_tree.KdTree.from_bytes(tree_pdf["tree"][0])
        row_idx, nodes = tree.cells_near(
            pdf[axes].to_numpy(), pdf["distance"].to_numpy()
        )
        return pdf.iloc[row_idx].assign(
            cell=[f"{tree_pdf['cell'][0]}/{node}" for node in nodes.tolist()]
        )

    salted, replicated = _salt_cells(points, trees, oversized, _POINTS_PER_PART)
    groups = salted.dropna(subset="part").groupBy("cell", "part")
    routed = groups.cogroup(replicated.groupBy("cell", "part")).applyInPandas(
        traverse_tree, salted.schema
    )
    return checkpoint(salted.filter(col("part").isNull()).union(routed).drop("part"))


def _salt_cells(
    points: DataFrame, shared: DataFrame, counts: Dimension, size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's ``points`` into buckets of about ``size``; replicate its ``shared`` rows.

    For a cell missing from ``counts``, the points' ``part`` is null and nothing is replicated.
    """
    n_salts = ceil(col("count") / size)
    salted = counts.add_to(points).withColumn("part", pmod(xxhash64(*AXES), n_salts))
    replicated = counts.add_to(shared).withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.drop("count"), replicated.drop("count")
