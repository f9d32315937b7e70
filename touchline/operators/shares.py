"""Salt large groups so that work on a group can stay within the partitions that hold it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from touchline.session import get_parallelism, get_target_rows_per_task
from touchline.sources.scratch import materialize

# Salt buckets are hash-partitioned, so each task needs many of them for the load to balance.
SALT_BUCKETS_PER_TASK = 64
SAMPLES_PER_BUCKET = 16
# Limits the size of the broadcast table.
MAX_LISTED_GROUPS = 16_384


def with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    count: int,
    name: str = "share",
) -> DataFrame:
    """Assign each row a salt bucket within its group by hashing ``spread_by``.

    ``count`` is the approximate row count. Most groups get a single bucket. Group sizes are
    sampled, so results must not depend on the salt. If there are too many large groups to
    broadcast, all unlisted groups use the bucket count of the smallest listed one.
    """
    spark = rows.sparkSession
    bucket_size = min(
        get_target_rows_per_task(spark) / SALT_BUCKETS_PER_TASK,
        count / get_parallelism(spark),
    )
    fraction = SAMPLES_PER_BUCKET / max(bucket_size, SAMPLES_PER_BUCKET)
    sample = rows.select(struct(*keys).alias("_group")).sample(fraction, seed=0)
    bucket_counts = sample.groupBy("_group").agg(
        ceil(F.count("*") / SAMPLES_PER_BUCKET).alias("_shares")
    )
    largest_first = bucket_counts.filter(col("_shares") > 1).orderBy(desc("_shares"))
    large_groups = materialize(largest_first.limit(MAX_LISTED_GROUPS))
    num_listed, min_buckets = large_groups.agg(F.count("*"), F.min("_shares")).first()
    num_buckets = coalesce(
        "_shares", lit(min_buckets if num_listed == MAX_LISTED_GROUPS else 1)
    )
    return (
        rows.join(broadcast(large_groups), struct(*keys) == col("_group"), "left")
        .withColumn(name, pmod(xxhash64(spread_by), num_buckets))
        .drop("_group", "_shares")
    )
