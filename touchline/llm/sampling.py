"""Bounded, deterministic sampling for model training, independent of input partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col

_OVERSAMPLE_ROWS = 100


def sample_by_hash(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the smallest 64-bit ``hash_col``.

    The hash is added as the ``draw`` column. Only about twice ``sample_size`` rows are shuffled
    and sorted, regardless of the input size or number of tasks.
    """
    hashed = df.withColumn("draw", hash_col)
    distinct_count = hashed.agg(approx_count_distinct("draw")).first()[0]
    fraction = (2 * sample_size + _OVERSAMPLE_ROWS) / max(distinct_count, 1)
    candidates = hashed.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    return candidates.distinct().orderBy("draw", *df.columns).limit(sample_size)
