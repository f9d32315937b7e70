"""Deduplication that avoids an extra shuffle where it is safe to do so.

A plain ``distinct`` deduplicates map-side and partitions the remaining rows evenly regardless of
skew, but the next step must then shuffle everything again. These operators first estimate the
largest group from the key columns, and fall back to that plan only if it is too large for a task.
The same estimate sets the partition count, so partition size doesn't grow with the table.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lit, pmod, row_number, xxhash64

from touchline.functions.columns import ColumnOrName
from touchline.operators.top import top_n
from touchline.session import group_rows, get_parallelism, get_target_rows_per_task

# Number of sampled rows that represent one task's worth of data when estimating group sizes.
SAMPLES_PER_TASK = 16
# Approximate size of a row in a Parquet file.
STORED_ROW_BYTES = 16


class SizeEstimate(NamedTuple):
    """An approximate row count, and whether any group is too large for one task."""

    rows: int
    oversized: bool


# Cache recent estimates, so a run that reads a table several times samples it only once.
_size_cache: dict[tuple[int, int, int], SizeEstimate] = {}
_MAX_CACHE_ENTRIES = 1024


def is_small_table(rows: DataFrame) -> bool:
    """Return whether ``rows`` comes from a single table small enough to skip skew detection."""
    size = _stored_bytes(rows)
    return size is not None and size <= STORED_ROW_BYTES * group_rows(rows.sparkSession)


def has_oversized_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    return estimate_size(rows, keys).oversized


def estimate_size(rows: DataFrame, keys: Sequence[str]) -> SizeEstimate:
    """Estimate the row count and skew. This affects only the query plan, never the result."""
    if is_small_table(rows):
        return SizeEstimate(_stored_bytes(rows) // STORED_ROW_BYTES, False)
    keys_df = rows.select(*keys)
    max_rows = group_rows(rows.sparkSession)
    cache_key = (keys_df.semanticHash(), _stored_bytes(rows), max_rows)
    estimate = _size_cache.get(cache_key)
    if estimate is None:
        num_samples = min(SAMPLES_PER_TASK, max_rows)
        group_sizes = (
            keys_df.sample(fraction=num_samples / max_rows, seed=0)
            .groupBy(*keys)
            .count()
        )
        total, largest = group_sizes.agg(F.sum("count"), F.max("count")).first()
        estimate = SizeEstimate(
            (total or 0) * max_rows // num_samples, (largest or 0) > num_samples
        )
        if len(_size_cache) >= _MAX_CACHE_ENTRIES:
            _size_cache.clear()
        if None not in cache_key:
            _size_cache[cache_key] = estimate
    return estimate


def _stored_bytes(rows: DataFrame) -> int | None:
    """Return the source table's size in bytes, or None unless the plan has exactly one source."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        int(str(scans.head().computeStats().sizeInBytes()))
        if scans.size() == 1
        else None
    )


def spread(
    rows: DataFrame, keys: Sequence[ColumnOrName], count: int, least_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys``, sized for about ``count`` rows, unless one partition is enough.

    By default, Spark caps the partition count at its configured value and coalesces partitions by
    compressed size, while a sort needs many times that much memory.
    """
    num_partitions = math.ceil(count / get_target_rows_per_task(rows.sparkSession))
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, least_tasks, get_parallelism(rows.sparkSession)), *keys
    )


def repartition_for_dedup(rows: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Repartition for a ``distinct``, unless the duplicates of one row would overload a task."""
    count, oversized = estimate_size(rows, dedup_keys)
    return rows if oversized else spread(rows, dedup_keys, count)


def distinct_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    size: SizeEstimate | None = None,
    sort_keys: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows, leaving them partitioned for an aggregate or join on ``keys`` if possible.

    If the next step sorts by ``sort_keys``, deduplication reuses that sort instead of a hash table.
    """
    count, oversized = size or estimate_size(rows, keys)
    if not oversized:
        rows = spread(rows.repartition(*keys), keys, count)
    elif count > get_target_rows_per_task(rows.sparkSession):
        rows = repartition_for_dedup(rows, rows.columns)
    if sort_keys:
        other_columns = [name for name in rows.columns if name not in sort_keys]
        return top_n(rows, [*sort_keys, *other_columns], keys, 1)
    return rows.distinct()


def top_n_distinct(
    rows: DataFrame,
    dedup_keys: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    place: str | None = None,
    whole: DataFrame | None = None,
    size: SizeEstimate | None = None,
) -> DataFrame:
    """Return the ``top_n`` rows, deduplicated on ``dedup_keys``. Only duplicates may tie.

    If ``rows`` was filtered by a join, pass its source as ``whole``, which is cheaper to sample.
    """
    whole = rows if whole is None else whole
    size = size or estimate_size(whole, keys)
    if size.oversized and has_oversized_group(whole, dedup_keys):
        rows = _top_n_candidates(rows.distinct(), dedup_keys, keys, order_by, n, size)
        return top_n(rows, keys, order_by, n, place)
    rows = _top_n_candidates(rows, dedup_keys, keys, order_by, n, size)
    rank_column = place or "_place"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_first = row_number().over(window) == F.rank().over(window)
    ranked = rows.withColumns(
        {rank_column: dense_rank().over(window), "_first_copy": is_first}
    )
    return ranked.filter((col(rank_column) <= n) & col("_first_copy")).drop(
        "_place", "_first_copy"
    )


def top_n_repartitioned(
    rows: DataFrame,
    salt_keys: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    place: str | None = None,
    whole: DataFrame | None = None,
) -> DataFrame:
    """Run ``top_n`` with partitions sized to the input, salting oversized groups by ``salt_keys``.

    If ``rows`` is expensive, pass a ``whole`` with at least as many rows per group to sample.
    """
    size = estimate_size(rows if whole is None else whole, keys)
    return top_n(
        _top_n_candidates(rows, salt_keys, keys, order_by, n, size),
        keys,
        order_by,
        n,
        place,
    )


def _top_n_candidates(
    rows: DataFrame,
    salt_keys: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    size: SizeEstimate,
) -> DataFrame:
    """Return a superset of each group's top ``n`` rows and duplicates, partitioned by ``spread``.

    Without repartitioning first, Spark applies a limit by sorting each task's entire input.
    If any group is oversized, groups are salted into buckets that each keep only their top rows.
    """
    count, oversized = size
    if oversized and count > get_target_rows_per_task(rows.sparkSession):
        num_buckets = math.ceil(count / group_rows(rows.sparkSession))
        bucket_keys = [*keys, pmod(xxhash64(*salt_keys), lit(num_buckets))]
        rank = dense_rank().over(Window.partitionBy(*bucket_keys).orderBy(*order_by))
        ranked = spread(rows, bucket_keys, count).withColumn("_place", rank)
        rows = ranked.filter(col("_place") <= n).drop("_place")
    return spread(rows, keys, count)
