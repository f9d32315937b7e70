import random
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    format_string,
    lead,
    lit,
    sha1,
    spark_partition_id,
)

from tests.support.compare import assert_same_rows
from tests.support.plain import components, edit_distance
from touchline.operators import ordered
from touchline.operators.components import connected_components
from touchline.operators.joins import prefilter
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.ordered import GroupOrder
from touchline.operators.spelling import candidate_pairs, fuzzy_join, best_fuzzy_matches
from touchline.operators.top import top_n
from touchline.session import GROUP_ROWS_SETTING


@pytest.mark.parametrize(
    ("group_rows", "max_cuts"), [(10_000, 100), (1, 10_000), (40, 100), (2, 6)]
)
def test_window_results_are_independent_of_slice_boundaries(
    spark, tiny_tasks, monkeypatch, group_rows, max_cuts
):
    spark.conf.set(GROUP_ROWS_SETTING, group_rows)
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rng = random.Random(group_rows)
    sizes = {"hot": 600, None: 150, "single": 1, "few": 3}
    groups = {
        key: sorted(
            (rng.choice([0, 0, 0, 1, 2]), f"{n}", rng.randint(0, 9))
            for n in range(size)
        )
        for key, size in sizes.items()
    }
    df = spark.createDataFrame(
        [(key, *row) for key, group in groups.items() for row in group],
        "key string, score int, name string, value int",
    ).repartition(5)

    order = GroupOrder(df, ["key"], ["score", "name"])
    result = order.with_sums(df, {"running": col("value")}, {"total": col("value")})
    result = order.with_neighbours(
        order.numbered(result, "place"),
        3,
        lambda w: {
            "trailing": F.sum("value").over(w.rowsBetween(-3, 0)),
            "next": lead("name").over(w),
        },
    )

    expected = []
    for key, group in groups.items():
        _, names, values = zip(*group)
        expected += [
            {
                "key": key,
                "name": names[i],
                "place": i + 1,
                "running": running_total,
                "total": sum(values),
            }
            | {
                "trailing": sum(values[max(0, i - 3) : i + 1]),
                "next": (*names, None)[i + 1],
            }
            for i, running_total in enumerate(accumulate(values))
        ]
    assert_same_rows(result.drop("score", "value"), expected)


def test_row_number_distributes_hot_key_across_partitions(spark, tiny_tasks):
    spark.conf.set(GROUP_ROWS_SETTING, 20_000)
    df = spark.range(600_000).select(
        lit("hot").alias("key"), sha1(F.hex("id")).alias("name")
    )
    numbered = ordered.with_row_number(df, ["key"], ["name"])
    stats = (
        numbered.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("place"))
        .collect()
    )
    assert sum(rank_sum for _, _, rank_sum in stats) == 600_000 * 600_001 // 2
    assert max(count for _, count, _ in stats) < 200_000


def test_prefilter_broadcasts_only_within_size_limit(spark, monkeypatch):
    df = spark.range(100).select(col("id").cast("string"))
    keys_df = df.filter("id < 10")
    assert prefilter(df, keys_df).count() == 10
    monkeypatch.setattr("touchline.operators.joins.BROADCAST_BYTES", 100)
    assert prefilter(df, keys_df) is df


def test_connected_components(spark):
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1000 + n) for n in range(1, 200)]
    random_edges = [
        (rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(150)
    ]
    edges = chain + star + random_edges + chain[:5] + [(7000, 7000)]
    labels = connected_components(spark.createDataFrame(edges, "a int, b int"))
    actual = labels.groupBy("component").agg(collect_list("node")).collect()
    expected = [group for group in components(edges) if len(group) > 1]
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))


@pytest.mark.parametrize("length", [2, 6, 13, 40])
def test_fuzzy_matching_finds_all_close_pairs_and_best_matches(
    spark, monkeypatch, length
):
    rng, alphabet = random.Random(length), "abé😀"

    def add_typos(word: list[str]) -> str:
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choices(alphabet, k=rng.randint(0, 1))
                + word[position + rng.randint(0, 1) :]
            )
        return "".join(word)

    base_word = rng.choices(alphabet, k=length)
    words = sorted({add_typos(base_word) for _ in range(500)})
    names_df, known_df = (
        spark.createDataFrame(
            [("x", word, word) for word in subset], ["key", column, "spelling"]
        )
        for column, subset in (("name", words[::2]), ("known", words[::3]))
    )
    expected = [
        {
            "key": "x",
            "name": left,
            "known": right,
            "distance": edit_distance(left, right),
        }
        for left, right in product(words[::2], words[::3])
        if edit_distance(left, right) <= 2
    ]
    assert_same_rows(fuzzy_join(names_df, known_df, ["key"]), expected)

    monkeypatch.setattr("touchline.operators.spelling.CROWD", 4)
    farthest_first = sorted(
        expected, key=lambda row: (row["distance"], row["known"]), reverse=True
    )
    nearest = {row["name"]: row for row in farthest_first}
    assert_same_rows(
        best_fuzzy_matches(names_df, known_df, ["key"], "known"), nearest.values()
    )


def test_candidate_pairs_stay_bounded_for_names_with_shared_prefix(spark):
    def count_pairs_per_name(count: int) -> float:
        spelling = format_string("athletic and social club no. %04d", "id").alias(
            "spelling"
        )
        clubs = spark.range(count).select(lit("x").alias("key"), "id", spelling)
        known_df = clubs.filter("id % 5 > 0").withColumnRenamed("id", "known")
        pairs = candidate_pairs(clubs.filter("id % 5 = 0"), known_df, ["key"], "known")
        return pairs.count() / (count / 5)

    small_input_ratio = count_pairs_per_name(250)
    large_input_ratio = count_pairs_per_name(1000)
    assert large_input_ratio < 1.5 * small_input_ratio < 20


def test_top_n_is_exact_for_large_n(spark):
    df = spark.range(9000).withColumn("key", col("id") % 2)
    top_rows = top_n(df, ["key"], [desc("id")], 1200, "place").collect()
    assert sorted(top_rows) == [
        (n, n % 2, (8999 - n) // 2 + 1) for n in range(6600, 9000)
    ]


@pytest.mark.parametrize(
    ("count", "group_rows"), [(4, 100), (1500, 100_000), (1500, 300), (200, 3)]
)
def test_nearest_neighbours_are_exact(spark, tiny_tasks, count, group_rows):
    spark.conf.set(GROUP_ROWS_SETTING, group_rows)
    vectors = np.random.default_rng(0).lognormal(size=(count, 3))
    vectors[::3] = 0.0
    vectors[1::7, 0] = 1.0
    owners = np.arange(count) // 2
    points = spark.createDataFrame(
        zip(range(count), map(str, owners), vectors.tolist()),
        "id int, owner string, vector array<double>",
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[owners[:, None] == owners] = np.inf

    actual = nearest_neighbours(points, 5).collect()
    assert (
        len(actual)
        == len({(row.id, row.other) for row in actual})
        == count * min(5, count - 2)
    )
    sorted_distances = np.sort(distances, axis=1)
    for row in actual:
        assert row.distance == pytest.approx(distances[row.id, row.other], abs=1e-12)
        assert row.distance == pytest.approx(
            sorted_distances[row.id, row.place - 1], abs=1e-9
        )
