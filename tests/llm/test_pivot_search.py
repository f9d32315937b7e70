import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import table, with_conflicting_columns
from touchline.llm import pivot_search
from touchline.llm.definitions import BEST_MATCHES_SQL
from touchline.llm.pivot_search import build_index, top_k
from touchline.llm.vectors import quantize

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    def score(left_id: int, right_id: int) -> int:
        inner_product = sum(x * y for x, y in zip(vectors[left_id], vectors[right_id]))
        return max(min(inner_product, 2**63 - 1), 1 - 2**63)

    return [
        (query_id, rank, match_id, score(query_id, match_id))
        for query_id in sorted(query_ids)
        for rank, match_id in enumerate(
            sorted(
                vectors.keys() - {query_id},
                key=lambda vec_id: (-score(query_id, vec_id), vec_id),
            )[:k],
            1,
        )
    ]


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-900, 900, (8, dimensions))
    return centroids[rng.integers(8, size=count)] + rng.integers(
        -60, 60, (count, dimensions)
    )


@pytest.mark.parametrize("width", [2, 24])
def test_search_is_exact_with_ties_and_many_duplicates(spark, width):
    points = make_clustered_vectors(width, 900, width)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_index(vectors_df, cell_rows=64)
    assert (
        index.entries.groupBy("pivot", "band").count().agg(F.max("count")).first()[0]
        <= 64
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0").toDF("query_id", "vector")
    matches = top_k(index, queries_df, 7, block_rows=40).collect()
    assert sorted(matches) == brute_force_top_k(vectors, list(range(0, 900, 10)), 7)


@pytest.fixture
def scored(monkeypatch) -> list[int]:
    """Record the number of vectors scored in each ``_inner_products`` call."""
    batch_sizes = []
    original_fn = pivot_search._inner_products
    monkeypatch.setattr(
        pivot_search,
        "_inner_products",
        lambda a, b: batch_sizes.append(len(b)) or original_fn(a, b),
    )
    return batch_sizes


def search_pivot_cell(
    pivot: np.ndarray, points: np.ndarray, query_id: int, cell_size: int
) -> list[int]:
    """Return the top five match IDs for ``query_id`` among the first ``cell_size`` points."""
    radii = np.linalg.norm(points - pivot, axis=1)
    norms = np.linalg.norm(points, axis=1)
    columns = [np.arange(len(points)), points.tolist(), radii, norms]
    cell = pa.table(columns, ["vec_id", "vector", "radius", "length"]).slice(
        0, cell_size
    )
    query = pa.table(columns, ["query_id", "vector", "distance", "length"]).slice(
        query_id, 1
    )
    matches = pivot_search.search_cell(
        query.append_column("floor", [[-(2**63)]]), cell, 5
    )
    return matches["vec_id"].to_pylist()


def test_prunes_annuli_beyond_the_bound(scored):
    angles = np.linspace(0, np.pi, 3200)
    points = (10_000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    expected = brute_force_top_k(dict(enumerate(points.tolist())), [1500], 5)
    assert search_pivot_cell(points[0], points, 1500, 3200) == [
        vec_id for _, _, vec_id, _ in expected
    ]
    assert sum(scored) <= 300


def test_large_norm_query_prunes_small_norm_vectors(scored):
    points = np.outer([*range(3200), 50_000], [3, 4])
    assert search_pivot_cell(np.array([-4000, 3000]), points, 3200, 3200) == [
        *range(3199, 3194, -1)
    ]
    assert sum(scored) == 100


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [3, 4],
        2: [0, 0],
        3: [],
        4: [-5],
        5: [1, 1, 9],
        6: [2**31 + 1, 1],
        7: [2**62, 3],
    }
    invalid_rows = [(8, None), (9, [1, None]), (None, [7, 7])]
    vectors_df = table(
        spark, [*valid_vectors.items(), (1, [3, 4]), *invalid_rows], VECTOR_SCHEMA
    )
    queries_df = with_conflicting_columns(
        vectors_df.toDF("query_id", "vector"), "floor", "score", "vec_id"
    )
    index = build_index(
        with_conflicting_columns(vectors_df, "pivot", "radius", "band"), cell_rows=3
    )
    assert sorted(top_k(index, queries_df, 10).collect()) == brute_force_top_k(
        valid_vectors, list(valid_vectors), 10
    )
    assert top_k(index, queries_df.limit(0), 10).collect() == []
    assert top_k(build_index(vectors_df.limit(0)), queries_df, 10).collect() == []


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        ([0.5, -0.0001],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
    ]
    quantized_df = table(spark, rows, "v array<float>").select(quantize(col("v"), 1024))
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]
