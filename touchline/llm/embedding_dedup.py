"""Near-duplicate detection for embeddings, using one small-world graph per shard.

Distinct vectors are hash-partitioned into shards, so large near-duplicate clusters don't cause
skew. Each shard's graph is built once and materialized. A task then loads a pair of shards and
queries each graph with the other's vectors, so every vector is searched against every shard. Tasks
emit only a link count and a local root per vector, never the matching pairs.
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
    count,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.batches import as_matrix, chunk_slices
from touchline.llm.groups import UnionFind, assign_component_ids, salted_left_join
from touchline.llm.small_world import SmallWorld, paired_inner_products
from touchline.llm.vectors import is_finite
from touchline.sources.scratch import materialize

MIN_COSINE = 0.95
MIN_RECALL = 0.95
SHARD_ROWS = 16_384
MIN_SHARDS = 4
AUDIT_QUERIES = 256
BEAM_WIDTHS = (16, 32, 64, 128, 256, 512)

# The float32 graph search lowers its threshold by this much; matches are then verified in float64.
_ROUNDING_TOLERANCE = 1e-4
_BATCH_ROWS = 256
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "low": pa.int64(),
        "high": pa.int64(),
        "beam": pa.int32(),
        "recall": pa.float64(),
        "linked": pa.list_(
            pa.struct(dict.fromkeys(["node", "root", "partners"], pa.int64()))
        ),
    }
)


@dataclass(frozen=True)
class EmbeddingGroups:
    """Grouped ``vectors``, plus ``audits`` with the ``beam`` and ``recall`` of each shard pair."""

    vectors: DataFrame
    audits: DataFrame


class Shard:
    """One shard's rows within a task, sorted to match its graph's node indices."""

    def __init__(self, rows: pa.Table, dim: int):
        self.rows = rows.sort_by([("draw", "ascending"), ("node", "ascending")])
        values = as_matrix(self.rows["vector"], dim)
        # Scaling by a power of two is exact and prevents overflow or underflow in the norm.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.points = (self.values / self.lengths[:, None]).astype(np.float32)

    def graph(self) -> SmallWorld:
        return SmallWorld.restore(
            self.points, pc.list_flatten(self.rows["neighbours"]).to_numpy()
        )


def group_near_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_recall: float = MIN_RECALL,
    shard_rows: int = SHARD_ROWS,
) -> EmbeddingGroups:
    """Link vectors found with cosine similarity >= ``min_cosine`` into connected components.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in the component) and ``kept`` (whether the two ids are equal).
    Links are undirected and uncapped, and no pair below the threshold is linked. See
    ``tune_beam_width`` for ``min_recall``.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Exact duplicates are all linked, and shorter vectors are zero-padded. Rows with a null id are
    dropped, and duplicate ids resolve to the greatest valid vector. Other columns are ignored,
    and empty input produces empty output.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = is_finite(vector) & exists(vector, lambda value: value != 0)
    rows = materialize(
        embeddings.where(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(when(is_valid, vector)).alias("vector"))
    )
    distinct_vectors = materialize(
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    num_vectors, dim = distinct_vectors.agg(count("*"), F.max(size("vector"))).first()
    num_shards = max(MIN_SHARDS, math.ceil(num_vectors / shard_rows))
    graphs = materialize(_build_graphs(distinct_vectors, num_shards, dim))
    search_results = materialize(
        _search_graphs(graphs, num_shards, dim, min_cosine, min_recall)
    )

    linked_nodes = search_results.select(inline("linked"))
    link_counts = linked_nodes.groupBy("node").agg(F.sum("partners").alias("partners"))
    node_stats = distinct_vectors.join(link_counts, "node", "left")
    members = salted_left_join(rows, node_stats, "vector", "vec_id").select(
        "vec_id",
        coalesce("node", "vec_id").alias("node"),
        (coalesce("copies", lit(1)) - 1 + coalesce("partners", lit(0))).alias(
            "n_links"
        ),
    )
    edges = linked_nodes.select("node", "root").toDF("a", "b")
    components = assign_component_ids(materialize(members), "vec_id", edges)
    is_representative = (col("vec_id") == col("component_id")).alias("kept")
    vectors = components.select("vec_id", "n_links", "component_id", is_representative)
    return EmbeddingGroups(vectors, search_results.drop("linked"))


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, min_cosine: float, min_recall: float
) -> tuple[int | None, float]:
    """Return the smallest beam width that reaches ``min_recall``, and its measured recall.

    Recall is measured against brute force on two samples, which must both pass: ``AUDIT_QUERIES``
    queries, and as many synthetic probes made by rotating graph points by almost the threshold
    angle. The probes are worst-case matches that keep the check strict when real matches are rare.
    If no width passes, return ``(None, 1.0)`` to fall back to exact search.
    """
    rng = np.random.default_rng(0)
    origins = graph.points[rng.permutation(len(graph.points))[:AUDIT_QUERIES]]
    orthogonal = rng.normal(size=origins.shape)
    orthogonal -= (orthogonal * origins).sum(axis=1, keepdims=True) * origins
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    angle = 0.98 * np.arccos(max(min_cosine, -1))
    probes = (np.cos(angle) * origins + np.sin(angle) * orthogonal).astype(np.float32)
    samples = [queries[rng.permutation(len(queries))[:AUDIT_QUERIES]], probes]

    def count_matches(sample: np.ndarray, beam_width: int | None) -> np.ndarray:
        batches = graph.within(sample, min_cosine, beam_width)
        return sum(np.bincount(query, minlength=len(sample)) for query, _ in batches)

    def compute_recall(
        sample: np.ndarray, expected: np.ndarray, beam_width: int
    ) -> float:
        """Macro-average recall over queries with matches, so large clusters can't mask misses."""
        recalls = np.minimum(
            count_matches(sample, beam_width)[expected > 0] / expected[expected > 0], 1
        )
        return float(recalls.mean()) if recalls.size else 1.0

    exact_counts = [count_matches(sample, None) for sample in samples]
    for beam_width in BEAM_WIDTHS:
        recall = min(
            compute_recall(sample, expected, beam_width)
            for sample, expected in zip(samples, exact_counts)
        )
        if recall >= min_recall:
            return beam_width, recall
    return None, 1.0


def _build_graphs(distinct_vectors: DataFrame, num_shards: int, dim: int) -> DataFrame:
    def build_shard_graph(rows: pa.Table) -> pa.Table:
        shard = Shard(rows, dim)
        neighbours = SmallWorld.build(shard.points).neighbour_lists()
        return shard.rows.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.int32()))
        )

    sharded_df = distinct_vectors.withColumn("draw", xxhash64("node"))
    sharded_df = sharded_df.withColumn("shard", pmod("draw", lit(num_shards)))
    schema = sharded_df.withColumn("neighbours", lit(None).cast("array<int>")).schema
    return sharded_df.groupBy("shard").applyInArrow(build_shard_graph, schema)


def _search_graphs(
    graphs: DataFrame, num_shards: int, dim: int, min_cosine: float, min_recall: float
) -> DataFrame:
    def search_pair(pair: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shards = [
            rows.filter(pc.field("shard") == shard_id)
            for shard_id in dict.fromkeys(pair)
        ]
        result = {"low": pair[0].as_py(), "high": pair[1].as_py(), "recall": 1.0}
        if all(shard.num_rows for shard in shards):
            shards = [Shard(shard, dim) for shard in shards]
            result |= _compare_shards(shards[0], shards[-1], min_cosine, min_recall)
        return pa.Table.from_pylist([result], _SEARCH_RESULT_SCHEMA)

    paired_df = graphs.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    pair = {"low": least("shard", "other"), "high": greatest("shard", "other")}
    return (
        paired_df.withColumns(pair)
        .groupBy(*pair)
        .applyInArrow(search_pair, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )


def _compare_shards(
    low: Shard, high: Shard, min_cosine: float, min_recall: float
) -> dict:
    """Search two shards in both directions, deduplicating verified pairs in a bitmap."""
    pair_bitmap = np.zeros((len(low.points), math.ceil(len(high.points) / 8)), np.uint8)
    beam_widths, recalls = [], []
    for query_shard, target_shard in dict.fromkeys([(low, high), (high, low)]):
        graph = target_shard.graph()
        search_threshold = min_cosine - _ROUNDING_TOLERANCE
        beam_width, recall = tune_beam_width(
            graph, query_shard.points, search_threshold, min_recall
        )
        beam_widths.append(beam_width or len(target_shard.points))
        recalls.append(recall)
        for query, node in graph.within(
            query_shard.points, search_threshold, beam_width
        ):
            a, b = (query, node) if query_shard is low else (node, query)
            if low is high:
                a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            products = paired_inner_products(low.values, a, high.values, b)
            is_match = products / (low.lengths[a] * high.lengths[b]) >= min_cosine
            a, b = a[is_match], b[is_match]
            np.bitwise_or.at(pair_bitmap, (a, b // 8), (128 >> b % 8).astype(np.uint8))
    return {
        "beam": max(beam_widths),
        "recall": min(recalls),
        "linked": [*_summarise_links(low, high, pair_bitmap)],
    }


def _summarise_links(
    low: Shard, high: Shard, pair_bitmap: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Return each linked node, its local root and its neighbour count including their duplicates."""
    nodes, copy_counts = (
        np.concatenate([low.rows[name].to_numpy(), high.rows[name].to_numpy()])
        for name in ("node", "copies")
    )
    union_find = UnionFind(nodes)
    link_counts = np.zeros_like(nodes)
    linked_rows = np.flatnonzero(pair_bitmap.any(axis=1))
    for chunk in chunk_slices(len(linked_rows), _BATCH_ROWS):
        row, column = np.nonzero(np.unpackbits(pair_bitmap[linked_rows[chunk]], axis=1))
        a = linked_rows[chunk][row]
        b = column + len(low.points)
        np.add.at(link_counts, a, copy_counts[b])
        np.add.at(link_counts, b, copy_counts[a])
        union_find.join(a, b)
    return zip(
        *(
            values[link_counts > 0].tolist()
            for values in (nodes, union_find.roots(), link_counts)
        )
    )
