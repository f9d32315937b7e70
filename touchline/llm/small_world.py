"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Follows Malkov and Yashunin (2018), with insertions and searches batched in lockstep so they can be
vectorized. Points must be in random order: layer l then holds the first n / DEGREE**l points,
which replaces sampling a level for each point.
"""

from collections.abc import Iterator

import numpy as np

from touchline.llm.batches import chunk_slices

DEGREE = 16
BUILD_BEAM_WIDTH = 32
NO_NODE = -1

_MAX_NEIGHBOURS = 2 * DEGREE
_LOCKSTEP_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 2**14
# Range search expands nodes whose angle to the query is up to this multiple of the threshold angle.
_DETOUR_FACTOR = 1.5


def layer_sizes(num_points: int) -> list[int]:
    sizes = [num_points]
    while sizes[-1] > _MAX_NEIGHBOURS:
        sizes.append(sizes[-1] // DEGREE)
    return sizes


def paired_inner_products(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of ``a[a_idx]`` and ``b[b_idx]``."""
    products = np.empty(len(a_idx), a.dtype)
    for chunk in chunk_slices(len(a_idx), _PAIR_BATCH_SIZE):
        products[chunk] = np.einsum("ij,ij->i", a[a_idx[chunk]], b[b_idx[chunk]])
    return products


class SmallWorld:
    """An HNSW index with node 0 as its entry point.

    ``layers[l][node]`` lists a node's neighbours in layer l.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        self.points = points
        self.layers = layers

    @classmethod
    def build(cls, points: np.ndarray) -> "SmallWorld":
        sizes = layer_sizes(len(points))
        graph = cls(
            points,
            [np.full((size, _MAX_NEIGHBOURS), NO_NODE, np.int32) for size in sizes],
        )
        num_inserted = 1
        while num_inserted < len(points):
            stop = min(
                num_inserted + min(num_inserted, _LOCKSTEP_BATCH_SIZE), len(points)
            )
            graph._insert(np.arange(num_inserted, stop))
            num_inserted = stop
        return graph

    def neighbour_lists(self) -> list[np.ndarray]:
        """Serialize each node's neighbours across all its layers, bottom layer first."""
        return [
            np.concatenate([layer[node] for layer in self.layers if node < len(layer)])
            for node in range(len(self.points))
        ]

    @classmethod
    def restore(cls, points: np.ndarray, neighbours: np.ndarray) -> "SmallWorld":
        """Rebuild the graph from the concatenated output of ``neighbour_lists``."""
        sizes = layer_sizes(len(points))
        adjacency = neighbours.reshape(-1, _MAX_NEIGHBOURS)
        layer_counts = sum(
            (np.arange(len(points)) < size).astype(int) for size in sizes
        )
        offsets = np.cumsum(layer_counts) - layer_counts
        return cls(
            points,
            [adjacency[offsets[:size] + level] for level, size in enumerate(sizes)],
        )

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, point indices) with similarity >= ``min_cosine``.

        Beam search only needs to reach a query's neighbourhood; expansion from there is not
        limited by the beam width. If ``beam_width`` is None, the search is brute force.
        """
        for chunk in chunk_slices(len(queries), _LOCKSTEP_BATCH_SIZE):
            batch = queries[chunk]
            if beam_width is None:
                query_idx, node_idx = np.nonzero(batch @ self.points.T >= min_cosine)
            else:
                entry_points = np.zeros(len(batch), np.int32)
                for layer in self.layers[:0:-1]:
                    entry_points = self._search(batch, entry_points, layer, 1)[0][:, 0]
                nearest = self._search(batch, entry_points, self.layers[0], beam_width)
                query_idx, node_idx = self._spread(batch, *nearest, min_cosine)
            yield query_idx + chunk.start, node_idx

    def _search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first and return each query's nearest nodes and their cosines."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        cosines = self._cosines(queries, nodes)
        unexpanded = nodes != NO_NODE
        # The extra last column is indexed by the NO_NODE sentinel (-1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while active.size:
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbours[~unvisited] = NO_NODE
            scores = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_idx = np.argsort(-scores, axis=1)[:, :beam_width]
            top_idx += np.arange(0, scores.size, scores.shape[1])[:, None]
            cosines[active] = scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            unexpanded[active] = np.hstack([unexpanded[active], unvisited]).take(
                top_idx
            )
            active = active[unexpanded[active].any(axis=1)]
        return nodes, cosines

    def _spread(
        self,
        queries: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
        min_cosine: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        expand_cutoff = np.cos(
            min(_DETOUR_FACTOR * np.arccos(max(min_cosine, -1)), np.pi)
        )
        active = np.flatnonzero(cosines[:, 0] >= expand_cutoff)
        queries, nodes = queries[active], nodes[active]
        visited, reached, matched = np.zeros(
            (3, len(active), len(self.points) + 1), bool
        )
        visited[:, NO_NODE] = True
        np.put_along_axis(reached, nodes, True, axis=1)
        while (frontier := np.flatnonzero(reached & ~visited)).size:
            query_idx, node_idx = np.divmod(frontier, visited.shape[1])
            scores = paired_inner_products(queries, query_idx, self.points, node_idx)
            visited[query_idx, node_idx], matched[query_idx, node_idx] = (
                True,
                scores >= min_cosine,
            )
            query_idx = query_idx[scores >= expand_cutoff]
            node_idx = node_idx[scores >= expand_cutoff]
            for chunk in chunk_slices(len(query_idx), _PAIR_BATCH_SIZE):
                reached[query_idx[chunk, None], self.layers[0][node_idx[chunk]]] = True
        query_idx, node_idx = np.divmod(np.flatnonzero(matched), matched.shape[1])
        return active[query_idx], node_idx

    def _insert(self, new_nodes: np.ndarray) -> None:
        points = self.points[new_nodes]
        entry_points = np.zeros(len(new_nodes), np.int32)
        for layer in self.layers[::-1]:
            nodes = new_nodes[new_nodes < len(layer)]
            nearest, _ = self._search(
                points, entry_points, layer, BUILD_BEAM_WIDTH if nodes.size else 1
            )
            entry_points = nearest[:, 0]
            if nodes.size:
                # Points in the same batch aren't linked in the graph yet, so compare them directly.
                batch_cosines = self.points[nodes] @ self.points[nodes].T
                np.fill_diagonal(batch_cosines, -np.inf)
                peers = nodes[
                    np.argsort(-batch_cosines, axis=1)[:, : min(DEGREE, len(nodes) - 1)]
                ]
                neighbours = self._diverse(
                    nodes, np.hstack([nearest[: len(nodes)], peers]), DEGREE
                )
                layer[nodes, :DEGREE] = neighbours
                self._link_back(layer, nodes.repeat(DEGREE), neighbours.ravel())

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        sources = sources[targets != NO_NODE]
        targets = targets[targets != NO_NODE]
        order = np.lexsort(
            (
                -paired_inner_products(self.points, sources, self.points, targets),
                targets,
            )
        )
        unique_targets, starts, row_idx = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - starts[row_idx]
        incoming = np.full(
            (len(unique_targets), min(rank.max() + 1, DEGREE)), NO_NODE, np.int32
        )
        incoming[row_idx[rank < DEGREE], rank[rank < DEGREE]] = sources[order][
            rank < DEGREE
        ]

        candidates = np.sort(np.hstack([layer[unique_targets], incoming]), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NODE
        candidates = np.sort(candidates, axis=1)[:, ::-1]
        layer[unique_targets] = candidates[:, :_MAX_NEIGHBOURS]
        overflow_rows = np.flatnonzero(candidates[:, _MAX_NEIGHBOURS] != NO_NODE)
        for chunk in chunk_slices(len(overflow_rows), _LOCKSTEP_BATCH_SIZE):
            rows = overflow_rows[chunk]
            layer[unique_targets[rows]] = self._diverse(
                unique_targets[rows], candidates[rows], _MAX_NEIGHBOURS
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per node using the HNSW diversity heuristic.

        Candidates are ranked by similarity, but those closer to an already selected neighbour than
        to the node itself are ranked last.
        """
        cosines = self._cosines(self.points[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, cosines)
        )
        vectors = self.points[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        selected_idx = np.argsort(pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, selected_idx, axis=1)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == NO_NODE] = -np.inf
        return cosines
