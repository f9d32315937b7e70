import numpy as np

from tests.llm.support import brute_force_components, table, with_conflicting_columns
from touchline.llm.embedding_dedup import (
    BEAM_WIDTHS,
    tune_beam_width,
    group_near_duplicate_embeddings,
)
from touchline.llm.small_world import NO_NODE, SmallWorld

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_edges_meet_target_recall_without_false_positives(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 48))
    vectors[:900] = vectors[0] + 0.1 * rng.normal(size=(900, 48))
    vectors[900:1000] = vectors[900]
    # These pairs fall on both sides of the cosine similarity threshold.
    vectors[1000:1500] = 3 * (vectors[1500:2000] + 0.32 * rng.normal(size=(500, 48)))
    groups = group_near_duplicate_embeddings(
        table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA), shard_rows=600
    )
    _, degrees, components, is_kept = np.array(sorted(groups.vectors.collect())).T
    adjacency = build_adjacency_matrix(vectors)
    expected_degrees = adjacency.sum(axis=1)
    expected_components = np.array(
        [*brute_force_components(list(range(3000)), adjacency).values()]
    )

    assert (degrees <= expected_degrees).all() and degrees.sum() % 2 == 0
    assert degrees[:900].sum() >= 0.99 * expected_degrees[:900].sum()
    assert (degrees[900:1000] == 99).all()
    assert degrees[1000:].sum() >= 0.98 * expected_degrees[1000:].sum() > 300
    assert (expected_components[components] == expected_components).all()
    assert (components == expected_components).mean() > 0.995
    assert (is_kept == (components == np.arange(3000))).all()
    audits = groups.audits.collect()
    assert len(audits) == 15 and all(
        row.recall >= 0.95 and row.beam in BEAM_WIDTHS for row in audits
    )


def test_beam_width_increases_as_graph_degrades():
    points = l2_normalize(np.random.default_rng(1).normal(size=(2000, 32))).astype(
        np.float32
    )
    original = SmallWorld.build(points)
    graph = SmallWorld.restore(points, np.concatenate(original.neighbour_lists()))
    assert [layer.tolist() for layer in graph.layers] == [
        layer.tolist() for layer in original.layers
    ]
    assert len(graph.layers) == 3
    baseline_width, _ = tune_beam_width(graph, points, 0.95, 0.95)
    graph.layers[0][:, np.arange(32) % 4 > 0] = NO_NODE
    degraded_width, recall = tune_beam_width(graph, points, 0.95, 0.95)
    assert baseline_width < degraded_width and recall >= 0.95
    graph.layers[0][:] = NO_NODE
    assert tune_beam_width(graph, points, 0.95, 0.95) == (None, 1.0)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, None),
        (20, [0.0, 1.0]),
        (21, [-1.0, 0.0]),
    ]
    rows += [(10, [1.0, 0.0]), (10, [1.0, 0.0]), (11, [1e300])]
    rows += [(12, [1e-300, 0.0]), (13, [1.0, 0.0])]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "vector", "node", "kept"
    )
    assert sorted(group_near_duplicate_embeddings(embeddings_df).vectors.collect()) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 3, 10, vec_id == 10) for vec_id in range(10, 14)),
        (20, 0, 20, True),
        (21, 0, 21, True),
    ]
    assert (
        group_near_duplicate_embeddings(embeddings_df.limit(0)).vectors.collect() == []
    )
