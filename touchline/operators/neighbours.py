"""Exact k-nearest neighbours in low dimensions, without comparing all pairs.

A k-d tree partitions the space into cells with roughly equal point counts. The first pass uses each
point's own cell to find a search radius that must contain its neighbours. The second searches only
the cells within that radius. Within a task, each cell is subdivided in the same way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import transform, xxhash64

from touchline.operators.top import top_n
from touchline.session import group_rows, register_pickle_by_value
from touchline.sources.scratch import materialize

register_pickle_by_value(__name__)

CELL_POINTS = 4096

# Limits the size of the tree sent to every task (1 MB), and of the sample used to fit it.
MAX_DEPTH = 16

_SAMPLES_PER_CELL = 32
_LEAF_POINTS = 128
_BLOCK_ROWS = 4096

# Jitter added to coordinates, so that identical points can still be split across cells.
_EPSILON = 1e-11


@dataclass(frozen=True)
class _Cells:
    """A k-d tree that splits a cell along ``axes[level][cell]`` at median ``cuts[level][cell]``.

    Each cell is split along its axis of greatest dispersion. Splitting on a constant axis would put
    both children within every point's search radius, doubling the number of cells to search.
    """

    axes: list[np.ndarray]
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "_Cells":
        axes, cuts, cell = [], [], np.zeros(len(points), dtype=np.int64)
        for level in range(depth):
            sizes = np.bincount(cell, minlength=2**level)
            axes.append(
                np.argmax(
                    [_scatter(coords, cell, sizes) for coords in points.T], axis=0
                )
            )
            values = points[np.arange(len(points)), axes[-1][cell]]
            median_idx = np.cumsum(sizes) - sizes // 2 - 1
            cuts.append(values[np.lexsort((values, cell))][median_idx])
            cell = 2 * cell + (values > cuts[-1][cell])
        return cls(axes, cuts)

    def locate(self, points: np.ndarray) -> np.ndarray:
        point_idx = np.arange(len(points))
        cell = np.zeros(len(points), dtype=np.int64)
        for axes, cuts in zip(self.axes, self.cuts):
            cell = 2 * cell + (points[point_idx, axes[cell]] > cuts[cell])
        return cell

    def reached(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the cells within each point's radius."""
        point_idx = np.arange(len(points))
        cell_offsets = np.zeros_like(points)
        cell = np.zeros(len(points), dtype=np.int64)
        for axes, cuts in zip(self.axes, self.cuts):
            axis = axes[cell]
            offset = points[point_idx, axis] - cuts[cell]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(point_idx)), axis] = offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radii[point_idx]
            near_child = 2 * cell + (offset > 0)
            cell = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return point_idx, cell


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """For each point (``id``, ``owner``, ``vector``), find the ``k`` nearest with another owner.

    Return ``id``, ``other``, the Euclidean ``distance`` and its 1-based rank as ``place``.
    """
    jittered = transform(
        "vector", lambda x, axis: x + xxhash64("id", axis) * (_EPSILON / 2.0**63)
    )
    points = materialize(points.select("id", "owner", "vector", jittered.alias("at")))
    tree = _fit_cells(points)
    point_schema = ", ".join(f"{name} {dtype}" for name, dtype in points.dtypes)
    id_type = dict(points.dtypes)["id"]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "cell", pa.array(tree.locate(_to_matrix(batch["at"])))
            )

    def build_queries(cell_points: pa.Table) -> pa.Table:
        radii = _knn_radius_bounds(cell_points, k)
        point_idx, cell = tree.reached(_to_matrix(cell_points["at"]), radii)
        queries = cell_points.take(point_idx).append_column(
            "radius", pa.array(radii[point_idx])
        )
        return queries.drop_columns("cell").append_column("visited", pa.array(cell))

    points_by_cell = points.mapInArrow(
        assign_cells, f"{point_schema}, cell bigint"
    ).groupBy("cell")
    queries = points_by_cell.applyInArrow(
        build_queries, f"{point_schema}, radius double, visited bigint"
    )
    candidates = (
        queries.groupBy("visited")
        .cogroup(points_by_cell)
        .applyInArrow(
            lambda cell_queries, cell_points: _find_candidates(
                cell_queries, cell_points, k
            ),
            f"id {id_type}, other {id_type}, distance double",
        )
    )
    return top_n(candidates, ["id"], ["distance", "other"], k, "place")


def _fit_cells(points: DataFrame) -> _Cells:
    count = points.count()
    depth = min(
        _depth(count, min(CELL_POINTS, group_rows(points.sparkSession))), MAX_DEPTH
    )
    if not depth:
        return _Cells([], [])
    sample_size = _SAMPLES_PER_CELL * 2**depth
    sample = points.select("at").sample(fraction=min(1.0, sample_size / count), seed=0)
    return _Cells.fit(_to_matrix(sample.limit(2 * sample_size).toArrow()["at"]), depth)


def _scatter(values: np.ndarray, cell: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each cell's sum of absolute deviations from its mean."""
    means = np.bincount(cell, values, len(sizes)) / np.maximum(sizes, 1)
    return np.bincount(cell, np.abs(values - means[cell]), len(sizes))


def _depth(num_points: int, cell_size: int) -> int:
    return math.ceil(math.log2(num_points / cell_size)) if num_points > cell_size else 0


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return flat.to_numpy().reshape(len(vectors), -1)


def _knn_radius_bounds(cell_points: pa.Table, k: int) -> np.ndarray:
    """Return an upper bound on each point's distance to its k-th neighbour with another owner."""
    radii = np.full(len(cell_points), np.inf)
    for query_idx, _, distances in _closest_by_leaf(
        cell_points, np.zeros(len(cell_points)), cell_points, k
    ):
        if distances.shape[1] == k:
            radii[query_idx] = np.minimum(radii[query_idx], distances.max(axis=1))
    return radii * (1 + 1e-12)


def _find_candidates(queries: pa.Table, cell_points: pa.Table, k: int) -> pa.Table:
    """Return the cell's points within each query's radius that could be among its ``k`` nearest."""
    starts = range(0, max(len(queries), 1), _BLOCK_ROWS)
    blocks = (queries.slice(start, _BLOCK_ROWS) for start in starts)
    return pa.concat_tables(
        _find_block_candidates(block, cell_points, k) for block in blocks
    )


def _find_block_candidates(
    queries: pa.Table, cell_points: pa.Table, k: int
) -> pa.Table:
    query_idx, point_idx = np.empty((2, 0), dtype=np.int64)
    distances = np.empty(0)
    if len(queries) and len(cell_points):
        radii = queries["radius"].to_numpy()
        pairs = [(query_idx, point_idx)]
        for leaf_query_idx, leaf_point_idx, jittered_dist in _closest_by_leaf(
            queries, radii, cell_points, k
        ):
            row, column = np.nonzero(
                np.isfinite(jittered_dist)
                & (jittered_dist <= radii[leaf_query_idx, None])
            )
            pairs.append((leaf_query_idx[row], leaf_point_idx[row, column]))
        query_idx, point_idx = np.concatenate(pairs, axis=1)
        offsets = (
            _to_matrix(queries["vector"])[query_idx]
            - _to_matrix(cell_points["vector"])[point_idx]
        )
        distances = np.linalg.norm(offsets, axis=1)
        order = np.lexsort((distances, query_idx))
        nearest = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        query_idx = query_idx[nearest]
        point_idx = point_idx[nearest]
        distances = distances[nearest]
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "other": cell_points["id"].take(point_idx),
            "distance": distances,
        }
    )


def _closest_by_leaf(
    queries: pa.Table, radii: np.ndarray, cell_points: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield in-range query indices per leaf, with their nearest points' indices and distances."""
    query_coords = _to_matrix(queries["at"])
    point_coords = _to_matrix(cell_points["at"])
    owners = pa.concat_arrays([*queries["owner"].chunks, *cell_points["owner"].chunks])
    query_owners, point_owners = np.split(
        owners.dictionary_encode().indices.to_numpy(), [len(queries)]
    )
    tree = _Cells.fit(point_coords, _depth(len(cell_points), _LEAF_POINTS))
    points_by_leaf = dict(
        _group_by_key(np.arange(len(cell_points)), tree.locate(point_coords))
    )
    for leaf, leaf_query_idx in _group_by_key(*tree.reached(query_coords, radii)):
        if leaf not in points_by_leaf:
            continue
        point_idx = points_by_leaf[leaf]
        for query_idx in np.array_split(
            leaf_query_idx, math.ceil(len(leaf_query_idx) / _BLOCK_ROWS)
        ):
            coords_by_axis = zip(query_coords[query_idx].T, point_coords[point_idx].T)
            squared_dist = sum(np.subtract.outer(q, p) ** 2 for q, p in coords_by_axis)
            squared_dist[
                np.equal.outer(query_owners[query_idx], point_owners[point_idx])
            ] = np.inf
            nearest = np.argpartition(squared_dist, min(k, len(point_idx)) - 1, axis=1)[
                :, :k
            ]
            yield query_idx, point_idx[nearest], np.sqrt(
                np.take_along_axis(squared_dist, nearest, axis=1)
            )


def _group_by_key(
    values: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(values[order], starts[1:]))
