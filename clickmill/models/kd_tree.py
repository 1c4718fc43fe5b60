"""A NumPy-backed k-d tree, used to partition space across Spark tasks and within each task."""

import numpy as np

_LEAF_SIZE = 48
_PAIRS_AT_ONCE = 250_000


class KdTree:
    """Partitions space into leaf cells that hold from ``least`` to about ``most`` points each."""

    def __init__(self, points: np.ndarray, least: int, most: int):
        groups, nodes = [points], []
        while len(nodes) < len(groups):
            group, groups[len(nodes)] = groups[len(nodes)], None
            axis, threshold = (
                _find_best_split(group, least) if len(group) > most else (-1, 0.0)
            )
            nodes.append((axis, threshold, len(groups)))
            if axis >= 0:
                left_mask = group[:, axis] < threshold
                groups += [group[left_mask], group[~left_mask]]
        self._axis, self._cut, self._lower = map(np.array, zip(*nodes, strict=True))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return np.stack([self._axis, self._cut, self._lower]).astype("<f8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        """Deserialize a tree produced by ``to_bytes``."""
        tree = cls.__new__(cls)
        axis, tree._cut, left_child = np.frombuffer(data, "<f8").reshape(3, -1)
        tree._axis, tree._lower = axis.astype(np.int64), left_child.astype(np.int64)
        return tree

    def cells_near(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing point indices with cells that may be within ``radius``."""
        index = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        while (is_internal := self._axis[node] >= 0).any():
            active = index[is_internal]
            parent = node[is_internal]
            delta = points[active, self._axis[parent]] - self._cut[parent]
            go_left = delta < radius[active]
            go_right = delta >= -radius[active]
            left = self._lower[parent]
            index = np.concatenate(
                [index[~is_internal], active[go_left], active[go_right]]
            )
            node = np.concatenate(
                [node[~is_internal], left[go_left], left[go_right] + 1]
            )
        return index, node

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        index, cell = self.cells_near(points, np.zeros(len(points)))
        return cell[np.argsort(index)]


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, nearest first."""
    k = min(k, len(points))
    tree = KdTree(points, k, max(_LEAF_SIZE, 2 * k))
    point_cells = tree.cell_of(points)
    by_cell = np.argsort(point_cells, kind="stable")
    cell_sizes = np.bincount(point_cells)
    cell_starts = np.cumsum(cell_sizes) - cell_sizes

    def search(batch: np.ndarray, radius: np.ndarray, max_distance: np.ndarray):
        query, cell = tree.cells_near(batch, radius)
        counts = cell_sizes[cell]
        offsets = np.repeat(cell_starts[cell] - (np.cumsum(counts) - counts), counts)
        query = np.repeat(query, counts)
        point = by_cell[offsets + np.arange(counts.sum())]
        distance = np.linalg.norm(batch[query] - points[point], axis=1)
        in_range = distance <= max_distance[query]
        query = query[in_range]
        point = point[in_range]
        distance = distance[in_range]
        order = np.lexsort((point, distance, query))
        top_k = order[
            np.searchsorted(query[order], np.arange(len(batch)))[:, None] + np.arange(k)
        ]
        return point[top_k], distance[top_k]

    # Size batches for the worst case: a distant query may be compared with every point.
    batch_size = max(_PAIRS_AT_ONCE // len(points), 1)

    # A query's own cell has at least k points, so the k-th distance bounds the search elsewhere.
    results = []
    for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
        kth_distance = search(batch, np.zeros(len(batch)), np.full(len(batch), np.inf))[
            1
        ][:, -1]
        results.append(search(batch, kth_distance, kth_distance))
    indices, distances = zip(*results, strict=True)
    return np.concatenate(indices), np.concatenate(distances)


def _find_best_split(points: np.ndarray, least: int) -> tuple[int, float]:
    """Return the most balanced split on the widest axis that allows ``least`` points per side.

    The axis is -1 if there is no such split. The threshold is the midpoint between two values: if
    it equalled a value, every point with that value would have to search both sides.
    """
    for axis in np.argsort(-np.ptp(points, axis=0)):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= least) & (candidates <= len(values) - least)
        ]
        if candidates.size:
            split_index = candidates[np.abs(candidates - len(values) / 2).argmin()]
            lower = values[split_index - 1]
            upper = values[split_index]
            midpoint = (lower + upper) / 2
            return int(axis), midpoint if lower < midpoint < upper else upper
    return -1, 0.0
