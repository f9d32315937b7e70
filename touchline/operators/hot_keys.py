"""Detection and salting of hot keys, which have too many rows for one task.

Adaptive query execution (AQE) splits skewed partitions by join input size. That doesn't help
window functions, or joins in which many narrow rows each match a wide row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from touchline.session import get_parallelism
from touchline.sources.scratch import materialize

SALT_BUCKETS_PER_TASK = 8

_SAMPLES_PER_BUCKET = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in ``_shares``.

    There are at most ``SALT_BUCKETS_PER_TASK`` hot keys per task regardless of table size, so they
    are safe to broadcast. They are estimated from a sample, so use them only to balance load, not
    to determine results. Null keys are excluded. ``df`` is read twice.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    fraction = min(1.0, num_buckets * _SAMPLES_PER_BUCKET / max(df.count(), 1))
    sample = df.select(*keys).sample(fraction, seed=0).dropna()
    bucket_counts = sample.groupBy(*keys).agg(
        ceil(count("*") / _SAMPLES_PER_BUCKET).alias("_shares")
    )
    return materialize(
        bucket_counts.filter(col("_shares") > 1)
        .orderBy(desc("_shares"))
        .limit(num_buckets)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys by ``spread_by`` to split their rows across tasks.

    Only the hot keys' rows in ``lookup_df`` are replicated, once per salt bucket. Both sides are
    read more than once, so they should be materialized.
    """
    keys, hot_keys = list(keys), broadcast(find_hot_keys(df, keys))
    if hot_keys.isEmpty():
        return df.join(lookup_df, keys)
    num_buckets = col("_shares")
    salted = df.join(hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(spread_by), num_buckets)
    )
    replicated = lookup_df.join(hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    # Repartition explicitly, or Spark would broadcast the narrow rows or coalesce them to one task.
    salted = salted.repartition(get_parallelism(df.sparkSession), *keys, "_salt")
    hot_joined = salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop(
        "_salt", "_shares"
    )
    return (
        df.join(hot_keys, keys, "left_anti")
        .join(lookup_df, keys)
        .unionByName(hot_joined)
    )
