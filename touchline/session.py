"""SparkSession configuration and job submission helpers."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
GROUP_ROWS_SETTING = "spark.touchline.groupRows"
TASK_ROWS_SETTING = "spark.touchline.taskRows"
STATE_PARTITIONS_SETTING = "spark.touchline.statePartitions"
DATABASE_SETTING = "spark.touchline.databaseUrl"

DEFAULT_GROUP_ROWS = 100_000
DEFAULT_TASK_ROWS = 500_000

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    # A megabyte of compressed HTML takes seconds to process, too much to coalesce into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may not have its executors yet, so the shuffle partition count is its lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores if is_local(spark) else max(cores, int(spark.conf.get(SHUFFLE_SETTING)))
    )


def group_rows(spark: SparkSession) -> int:
    """Return the row count above which a league, team or player group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_target_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a sort task, across all of its groups."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session for one stream, leaving the caller's settings unchanged.

    State is stored off-heap in RocksDB. The shuffle partition count at a stream's first start
    permanently fixes its number of state partitions. Batch jobs need a high count, but each state
    partition writes files in every micro-batch, so the default here is one per core.
    """
    session = spark.newSession()
    inherited = {
        key: v for key, v in spark.conf.getAll.items() if spark.conf.isModifiable(key)
    }
    partitions = spark.conf.get(STATE_PARTITIONS_SETTING, str(get_parallelism(spark)))
    for key, value in (
        _ROCKSDB_STATE_SETTINGS | inherited | {SHUFFLE_SETTING: partitions}
    ).items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure.
    """
    with_spark_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(with_spark_context(action)) for action in actions]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
