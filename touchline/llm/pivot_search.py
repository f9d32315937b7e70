"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, its *radius* (Jagadish and
others, "iDistance", 2005). Sorted by that key, the vectors fall into *cells* of bounded size, and
a cell into *annuli*. By the triangle inequality a query is no closer to a vector than their
distances from the pivot differ, which bounds the score of a whole pivot, cell or annulus.

A query first searches the cell that its own key falls in. Its k-th score there decides which other
cells it is sent to at all. Vectors are whole numbers, so that scores and ties are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    forall,
    greatest,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from touchline.llm.batches import as_matrix, chunk_slices
from touchline.llm.sampling import sample_by_hash
from touchline.operators.joins import lookup
from touchline.operators.top import top_n
from touchline.sources.scratch import materialize

CELL_ROWS = 8192
QUERY_BLOCK_ROWS = 8192
MAX_PIVOTS = 1024
PIVOT_SAMPLE_ROWS = 8192

_ANNULI_PER_CELL = 32
_BATCH_ROWS = 128
_PIVOT_REFINEMENTS = 5
# Bounds are taken in floating point, and widened by this part so that rounding can't lose a match.
_BOUND_TOLERANCE = 1e-6
_NO_SCORE, _TOP_SCORE = -(2**63), 2**63 - 1
_CELL_KEYS = ["pivot", "band"]


@dataclass(frozen=True)
class PivotIndex:
    """The pivots, and every vector with its ``pivot``, ``band``, ``radius`` and ``length``."""

    pivots: np.ndarray
    entries: DataFrame

    def extents(self, *keys: str) -> DataFrame:
        return self.entries.groupBy(*keys).agg(
            F.min("radius").alias("inner"),
            F.max("radius").alias("outer"),
            F.max("length").alias("longest"),
        )


def build_index(
    vectors: DataFrame,
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
    sample_rows: int = PIVOT_SAMPLE_ROWS,
) -> PivotIndex:
    """Index all rows of ``vec_id`` and ``vector``, an array of whole numbers.

    The pivots are k-means centres of the ``sample_rows`` vectors with the least hashes; they
    affect speed only. However many vectors share a pivot, or are equal, no cell exceeds
    ``cell_rows``. Rows with a null id, vector or component are left out, repeated rows count once,
    shorter vectors end in zeros, and other columns are ignored.
    """
    rows = materialize(_filter_valid_vectors(vectors, "vec_id"))
    count, width = rows.agg(F.count("*"), F.max(size("vector"))).first()
    sample = sample_by_hash(rows, xxhash64("vec_id"), sample_rows).toArrow()["vector"]
    wanted = min(max_pivots, math.ceil(2 * count / cell_rows))
    pivots = _fit_centroids(as_matrix(sample, width or 1).astype(float), wanted)

    def key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, lengths, distances in _iter_pivot_distances(batches, pivots):
            nearest = distances.argmin(axis=1)
            radii = distances.min(axis=1)
            yield _append_columns(some, pivot=nearest, radius=radii, length=lengths)

    schema = "vec_id long, vector array<long>, pivot long, radius double, length double"
    key = ["pivot", "radius", "vec_id"]
    keyed = rows.mapInArrow(key_batches, schema)
    in_order = keyed.repartitionByRange(*key).sortWithinPartitions(*key)
    band = expr(f"monotonically_increasing_id() div {cell_rows:d}")
    return PivotIndex(pivots, materialize(in_order.withColumn("band", band)))


def top_k(
    index: PivotIndex, queries: DataFrame, k: int, block_rows: int = QUERY_BLOCK_ROWS
) -> DataFrame:
    """The ``k`` highest inner products for each row of ``query_id`` and ``vector``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Ties go to the smaller
    ``vec_id``, and the vector with the query's own id is skipped. There are fewer rows if there are
    fewer vectors. A score beyond 64 bits is clamped. Odd query rows are treated as in
    ``build_index``, and of different vectors under one id the least is searched for.

    Queries are neither collected nor broadcast: a task holds one cell and about ``block_rows``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    asked = materialize(asked)
    blocks = max(1, math.ceil(asked.count() / block_rows))
    cells = index.extents(*_CELL_KEYS)
    reach = index.extents("pivot").toArrow()

    unbounded = asked.withColumn("floor", lit(_NO_SCORE))
    nearest = lookup(
        _route_queries(unbounded, index.pivots, reach, nearest_only=True),
        cells,
        ["pivot"],
    )
    off_centre = F.abs(2 * col("distance") - col("inner") - col("outer"))
    homes = materialize(top_n(nearest, ["query_id"], [off_centre, "band"], 1))
    at_home = materialize(_search_cells(index, homes, blocks, k))

    floors = at_home.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("kth")
    )
    bounded = homes.join(floors, "query_id", "left").select(
        "query_id",
        "vector",
        coalesce("kth", lit(_NO_SCORE)).alias("floor"),
        struct(*_CELL_KEYS).alias("home"),
    )
    extent = map(col, ["length", "distance", "inner", "outer", "longest"])
    promising = _score_upper_bound(*extent, lambda a, b: greatest(a, lit(b))) >= col(
        "floor"
    )
    visits = lookup(_route_queries(bounded, index.pivots, reach), cells, ["pivot"])
    visits = materialize(
        visits.filter(promising & (struct(*_CELL_KEYS) != col("home")))
    )

    found = at_home.unionByName(_search_cells(index, visits, blocks, k))
    best = top_n(found, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return best.select("query_id", "rank", "vec_id", "score")


def search_cell(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Each query's best in one cell: it takes annuli by falling bound, until none can matter."""
    members = members.sort_by("radius")
    points, probes = _to_padded_matrices(members["vector"], queries["vector"])
    ids, radii, lengths = (
        members[name].to_numpy() for name in ("vec_id", "radius", "length")
    )
    query_ids = queries["query_id"].to_numpy()
    floors = queries["floor"].to_numpy().copy()

    annuli = list(chunk_slices(len(ids), math.ceil(len(ids) / _ANNULI_PER_CELL)))
    extents = np.array(
        [(radii[part][0], radii[part][-1], lengths[part].max()) for part in annuli]
    )
    position = (queries[name].to_numpy()[:, None] for name in ("length", "distance"))
    bounds = _score_upper_bound(*position, *extents.T, np.maximum)

    best_scores = np.full((len(probes), min(k, len(ids))), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    searching = np.arange(len(probes))
    for next_annulus in np.argsort(-bounds, axis=1, kind="stable").T:
        searching = searching[
            bounds[searching, next_annulus[searching]] >= floors[searching]
        ]
        for number in np.unique(next_annulus[searching]):
            who = searching[next_annulus[searching] == number]
            annulus = annuli[number]
            scores = _inner_products(probes[who], points[annulus])
            scores[query_ids[who, None] == ids[annulus]] = _NO_SCORE
            improved = scores.max(axis=1) >= floors[who]
            who, scores = who[improved], scores[improved]
            rival_ids = np.hstack(
                [best_ids[who], np.broadcast_to(ids[annulus], scores.shape)]
            )
            scores = np.hstack([best_scores[who], scores])
            order = np.lexsort((rival_ids, ~scores))[:, : best_ids.shape[1]]
            best_scores[who] = np.take_along_axis(scores, order, axis=1)
            best_ids[who] = np.take_along_axis(rival_ids, order, axis=1)
            floors[who] = np.maximum(floors[who], best_scores[who, -1])

    kept = (best_scores >= floors[:, None]) & (best_scores != _NO_SCORE)
    askers = query_ids.repeat(kept.sum(axis=1))
    return pa.table(
        {"query_id": askers, "vec_id": best_ids[kept], "score": best_scores[kept]}
    )


def _filter_valid_vectors(rows: DataFrame, key: str) -> DataFrame:
    typed = rows.select(col(key).cast("long"), col("vector").cast("array<long>"))
    return (
        typed.dropna()
        .filter(forall("vector", lambda value: value.isNotNull()))
        .distinct()
    )


def _score_upper_bound(length, distance, inner, outer, longest, larger):
    """The most that a vector with a radius from ``inner`` to ``outer`` can score.

    It follows from 2 q.x = q² + x² - (q - x)², or where that is less, as for vectors of very
    different lengths, from q.x <= |q| |x|. The arguments are arrays or columns, and ``larger``
    picks the greater of two of them.
    """
    gap = larger(inner - distance, distance - outer)
    gap = larger(gap - _BOUND_TOLERANCE * (distance + outer + length + longest), 0.0)
    bound = (
        (length * length + longest * longest) * (1 + _BOUND_TOLERANCE) - gap * gap
    ) / 2
    parallel = length * longest * (1 + _BOUND_TOLERANCE)
    return larger(-larger(-bound, -parallel), float(_NO_SCORE))


def _route_queries(
    queries: DataFrame, pivots: np.ndarray, reach: pa.Table, nearest_only: bool = False
) -> DataFrame:
    """Each query with its ``length`` and ``distance``, for each pivot that can beat its floor."""
    used, *extents = (column.to_numpy() for column in reach.columns)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, lengths, distances in _iter_pivot_distances(batches, pivots[used]):
            if nearest_only:
                wanted = distances == distances.min(
                    axis=1, keepdims=True, initial=np.inf
                )
            else:
                bounds = _score_upper_bound(
                    lengths[:, None], distances, *extents, np.maximum
                )
                wanted = bounds >= some["floor"].to_numpy()[:, None]
            query, pivot = np.nonzero(wanted)
            added = {
                "pivot": used[pivot],
                "length": lengths[query],
                "distance": distances[wanted],
            }
            yield _append_columns(some.take(query), **added)

    schema = queries.selectExpr(
        "*", "0L pivot", "0D length", "0D distance"
    ).schema.toNullable()
    return queries.mapInArrow(route_batches, schema)


def _search_cells(
    index: PivotIndex, visits: DataFrame, blocks: int, k: int
) -> DataFrame:
    task = [*_CELL_KEYS, "block"]
    visits = visits.withColumn("block", pmod(xxhash64("query_id"), lit(blocks)))
    members = index.entries.join(visits.select(task).distinct(), _CELL_KEYS)
    queries = visits.select(*task, "query_id", "vector", "floor", "length", "distance")
    together = queries.groupBy(*task).cogroup(
        members.toDF(*members.columns).groupBy(*task)
    )
    return together.applyInArrow(
        lambda asking, cell: search_cell(asking, cell, k),
        "query_id long, vec_id long, score long",
    )


def _append_columns(batch: pa.RecordBatch, **added: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *added.values()], [*batch.column_names, *added]
    )


def _to_padded_matrices(
    *columns: pa.Array | pa.ChunkedArray, at_least: int = 1
) -> list[np.ndarray]:
    sizes = (pc.max(pc.list_value_length(column)).as_py() for column in columns)
    width = max(at_least, *sizes)
    return [as_matrix(column, width) for column in columns]


def _iter_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few rows at a time, with their vectors' lengths and distances from all pivots."""
    for batch in batches:
        for part in chunk_slices(batch.num_rows, _BATCH_ROWS):
            (points,) = _to_padded_matrices(
                batch["vector"][part], at_least=pivots.shape[1]
            )
            points = points.astype(float)
            yield batch[part], np.linalg.norm(points, axis=1), _distances(
                points, pivots
            )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    products = points[:, : pivots.shape[1]] @ pivots.T
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * products
    return np.sqrt(np.maximum(squares, 0))


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    centres = sample[:count]
    for _ in range(_PIVOT_REFINEMENTS if count else 0):
        parts = chunk_slices(len(sample), _BATCH_ROWS)
        nearest = np.concatenate(
            [_distances(sample[part], centres).argmin(1) for part in parts]
        )
        centres = np.array(
            [sample[nearest == one].mean(axis=0) for one in np.unique(nearest)]
        )
    return centres


def _inner_products(probes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Doubles are fast, and exact while no sum can reach 2**53."""
    left = probes.astype(float)
    right = points.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = probes.astype(object) @ points.astype(object).T
    return exact.clip(-_TOP_SCORE, _TOP_SCORE).astype(np.int64)
