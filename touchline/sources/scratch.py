"""Intermediate tables in the cluster's shared checkpoint directory.

They survive executor loss, truncate lineage, and provide accurate sizes for join planning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchline.session import SHUFFLE_SETTING, is_local
from touchline.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="touchline-")).as_uri()


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique scratch location under the shared checkpoint directory."""
    return ManagedFolder(spark, f"{shared_folder(spark).rstrip('/')}/touchline", prefix)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize the rows as Parquet files that are deleted when the application exits."""
    return _write_and_reload(
        rows, new_scratch_folder(rows.sparkSession, "scratch"), *partition_by
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize the rows as Parquet files that are deleted when the context exits.

    Pass ``spark`` to read them back in a different session.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, retaining it until the next call or application exit."""
        folder = new_scratch_folder(rows.sparkSession, "scratch")
        checkpointed_df = _write_and_reload(rows, folder)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpointed_df


@contextmanager
def partitioned(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Repartition the rows by ``keys`` and cache them for repeated joins within the context.

    The rows are not checkpointed, so partitions on a lost executor are recomputed.
    """
    cached_df = rows.repartition(
        int(rows.sparkSession.conf.get(SHUFFLE_SETTING)), *keys
    ).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _write_and_reload(
    rows: DataFrame, folder: ManagedFolder, *partition_by: str
) -> DataFrame:
    rows.write.parquet(folder.path, partitionBy=list(partition_by) or None)
    folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
