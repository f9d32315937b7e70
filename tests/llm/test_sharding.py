from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from touchline.llm.sharding import Permutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=5)
    positions = permutation.places(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.numbers(positions).tolist() == list(range(size))


def test_permutation_shuffles_and_depends_on_seed():
    indices = np.arange(10_000)
    first, second = (Permutation(10_000, seed).places(indices) for seed in (0, 1))
    for a, b in [(indices, first), (first, second), (first[:-1], first[1:])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.05
    large_perm = Permutation(3 * 10**12)
    assert (
        large_perm.numbers(large_perm.places(indices * 10**8)).tolist()
        == (indices * 10**8).tolist()
    )


def test_shard_assignment_depends_only_on_row_numbers(spark):
    ids = sorted(np.random.default_rng(1).choice(10**9, 5000, replace=False).tolist())
    positions = Permutation(5000).places(np.arange(5000)).tolist()
    expected = [
        (doc_id, position % 7, position // 7)
        for doc_id, position in zip(ids, positions)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = table(session, zip(ids), "doc_id long").repartition(5)
    assert sorted(assign_shards(docs_df, 7).collect()) == expected


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "y"),
        *[(3, "long " * 50_000)] * 8,
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, rows), "number", "place", "slot"), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={n}").to_pylist() for n in range(3)
    ]
    assert [[row["slot"] for row in shard] for shard in shards] == [
        [*range(n)] for n in (7, 7, 6)
    ]
    assert Counter((row["doc_id"], row["text"]) for row in sum(shards, [])) == Counter(
        rows
    )
    assert assign_shards(table(spark, []), 3).collect() == []
