from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from touchline.operators.hot_keys import (
    SALT_BUCKETS_PER_TASK,
    find_hot_keys,
    salted_join,
)
from touchline.operators.joins import lookup
from touchline.session import get_parallelism

ROW_COUNT = 30_000


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed rows: two thirds have key -1, a tenth have a null key, other keys are rare."""
    row_id = col("id")
    key = when(row_id % 3 > 0, -1).when(row_id % 30 >= 9, row_id % 2000)
    return spark.range(ROW_COUNT).withColumn("key", key)


@pytest.fixture
def default_skew_handling(spark) -> Iterator[None]:
    """Use AQE's default skew join handling, with thresholds low enough for a small table."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def test_find_hot_keys_returns_only_skewed_key(spark, rows):
    ((key, num_buckets),) = find_hot_keys(rows, ["key"]).collect()
    assert key == -1
    assert num_buckets == pytest.approx(
        SALT_BUCKETS_PER_TASK * get_parallelism(spark) * 2 / 3, abs=2
    )
    assert (
        find_hot_keys(rows, ["id"]).isEmpty()
        and find_hot_keys(rows.limit(0), ["key"]).isEmpty()
    )


def test_salted_join_matches_regular_join(spark, rows):
    lookup_df = spark.range(-1, 1500).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    for df in (rows, rows.filter("key >= 0"), rows.limit(0)):
        actual = salted_join(df, lookup_df, ["key"], "id")
        expected = df.join(lookup_df, "key")
        assert actual.columns == expected.columns
        assert Counter(actual.collect()) == Counter(expected.collect())


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    joined = salted_join(rows, spark.range(-1, 2000).toDF("key"), ["key"], "id")
    key_partitions = joined.select("key", spark_partition_id()).collect()
    row_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == -1
    )
    assert (
        len(row_counts) >= get_parallelism(spark)
        and max(row_counts.values()) < row_counts.total() / 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_even_before_aggregation(
    rows, default_skew_handling, how
):
    key_counts = rows.filter("key < 1500").groupBy("key").count()
    actual = lookup(rows, key_counts, ["key"], how)
    expected = rows.join(key_counts, "key", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())

    totals = actual.groupBy("key").sum()
    totals.collect()
    assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()
