"""Versioned output tables that remain readable while being overwritten.

Spark's overwrite mode deletes a table before writing the new one. Here every write goes to a new
Parquet directory, and a small manifest, committed last, lists the directories in the table::

    <root>/<table>/data-<id>/[<column>=<part>/]*.parquet
    <root>/<table>/_manifests/<version>.json

A failed write therefore leaves the table unchanged, and readers are isolated from writes. Each
table supports only one writer at a time. A long-running writer, such as a stream, deletes its own
directories once they have been unreferenced for an hour. Directories from earlier runs are only
listed, never deleted.
"""

import json
import math
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from string import Formatter
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from touchline.operators.joins import lookup, filter_to_groups
from touchline.session import group_rows
from touchline.sources.files import StoragePath, ManagedFolder
from touchline.sources.scratch import new_scratch_folder

GRACE_SECONDS = 3600
MAX_BUCKETS = 16_384

_BUCKET_COLUMN = "bucket"
# A delta holds each group's new rows plus a marker row, which acts as a tombstone if it has none.
_VERSION, _MARKER = "_version", "_marker"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    label: str | None = None
    bucketing: dict[str, Any] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)

    def in_use(self) -> set[str]:
        return {
            path.partition("/")[0] for path in self.folders.values()
        } | self.changes.keys()


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


class StoredTable:
    """A versioned table that supports full and partition-level overwrites."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._manifests = StoragePath(spark, f"{folder}/_manifests")
        self._seen = _Manifest()
        self._unused_since: dict[ManagedFolder, float | None] = {}

    def exists(self) -> bool:
        return self._current().version > 0

    def label(self) -> str | None:
        """Return the last write's label, which writers use as an idempotency key."""
        return self._current().label

    def live_folders(self) -> list[str]:
        """Return the table's base Parquet directories, excluding any ``change_folders``."""
        return [f"{self.folder}/{path}" for path in self._current().folders.values()]

    def change_folders(self) -> list[str]:
        """Return the delta directories not yet compacted into the base data."""
        return [f"{self.folder}/{name}" for name in self._current().changes]

    def retired_folders(self) -> list[str]:
        """Return existing directories that only earlier table versions reference."""
        existing = set(StoragePath(self.spark, self.folder).names())
        referenced = set().union(
            *(self._load(version).in_use() for version in self._versions())
        )
        retired = (existing & referenced) - self._current().in_use()
        return [f"{self.folder}/{name}" for name in sorted(retired)]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given partitions plus any pending deltas."""
        manifest = self._current()
        if not manifest.version:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        selected = (
            manifest.folders.keys() if partitions is None else set(map(str, partitions))
        )
        paths = [
            path
            for partition, path in manifest.folders.items()
            if partition in selected
        ]
        df = self._scan(StructType.fromJson(manifest.schema), paths)
        if not manifest.changes:
            return df
        changed_keys, deltas = self._latest_changes(manifest, list(manifest.changes))
        unchanged = lookup(df, changed_keys, changed_keys.columns, "left_anti").select(
            df.columns
        )
        return unchanged.union(deltas.filter(~col(_MARKER)).select(df.columns))

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table's schema and data, and return the new snapshot."""
        version = self._current().version + 1
        data_dir = self._new_data()
        df.write.parquet(data_dir.path)
        self._publish(
            _Manifest(version, df.schema.jsonValue(), {"": data_dir.name}, label)
        )
        return self.read()

    def replace_parts(
        self, df: DataFrame, column: str, partitions: Iterable[int] | None = None
    ) -> None:
        """Partition ``df`` by an integer column and overwrite ``partitions`` (all by default)."""
        current = self._current()
        replaced = (
            current.folders.keys() if partitions is None else set(map(str, partitions))
        )
        folders = {
            key: path for key, path in current.folders.items() if key not in replaced
        }
        folders |= self._write_parts(df, column)
        self._publish(
            _Manifest(current.version + 1, df.drop(column).schema.jsonValue(), folders)
        )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def _latest_changes(
        self, manifest: _Manifest, names: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the keys changed by these deltas, and each key's latest rows and marker."""
        schema = (
            StructType.fromJson(manifest.schema)
            .add(_VERSION, "long")
            .add(_MARKER, "boolean")
        )
        deltas = self._scan(schema, names)
        keys = manifest.bucketing["keys"]
        latest = (
            deltas.filter(_MARKER).groupBy(keys).agg(F.max(_VERSION).alias(_VERSION))
        )
        return latest.select(keys), lookup(
            deltas, latest, [*keys, _VERSION], "left_semi"
        )

    def _write_parts(self, df: DataFrame, column: str) -> dict[str, str]:
        folder, prefix = self._new_data(), f"{column}="
        df.write.parquet(folder.path, partitionBy=column)
        names = StoragePath(self.spark, folder.path).names()
        return {
            n.removeprefix(prefix): f"{folder.name}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _new_data(self) -> ManagedFolder:
        data_dir = ManagedFolder(self.spark, self.folder, "data")
        # An uncommitted directory has no readers, so it needs no grace period before deletion.
        self._unused_since[data_dir] = -math.inf
        return data_dir

    def _versions(self) -> list[int]:
        names = (name.removesuffix(".json") for name in self._manifests.names())
        return [int(name) for name in names if name.isdigit()]

    def _load(self, version: int) -> _Manifest:
        return _Manifest(
            **json.loads(self._manifests.read_text(_manifest_name(version)))
        )

    def _current(self) -> _Manifest:
        """Return the latest manifest.

        Streams add a manifest per batch, so list the directory once, then probe for new versions.
        """
        version = self._seen.version or max(self._versions(), default=0)
        while self._manifests.has(_manifest_name(version + 1)):
            version += 1
        if version != self._seen.version:
            self._seen = self._load(version)
        return self._seen

    def _publish(self, manifest: _Manifest) -> None:
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._remove_own_unused(manifest.in_use())

    def _remove_own_unused(self, in_use: set[str]) -> None:
        now = time.monotonic()
        for data_dir, unused_since in list(self._unused_since.items()):
            if data_dir.name in in_use:
                self._unused_since[data_dir] = None
            elif unused_since is None:
                self._unused_since[data_dir] = now
            elif now - unused_since >= GRACE_SECONDS:
                data_dir.remove()
                del self._unused_since[data_dir]


class KeyedTable(StoredTable):
    """A merge-on-read table that replaces groups by ``keys``, at a cost proportional to their size.

    Each change is appended as a delta that overrides older data on read. Deltas are compacted
    together, and eventually into the base data, once they reach half the size of the next older
    level, so each row is rewritten a logarithmic number of times. The table is hash-bucketed by
    ``found_by`` (some or all of the keys), with a bucket count that scales with its size. Lookups
    read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.found_by = list(found_by or keys)

    def start_from(self, df: DataFrame) -> "KeyedTable":
        """Create the table from ``df`` if it doesn't exist."""
        if not self.exists():
            self._write_whole(df)
        return self

    def start_empty(self, schema: StructType) -> "KeyedTable":
        """Create an empty table with ``schema`` if it doesn't exist."""
        if not self.exists():
            self._publish(_Manifest(1, schema.jsonValue()))
        return self

    def read_buckets(self, groups: DataFrame) -> DataFrame:
        """Read the buckets matching ``groups`` on ``found_by``. May include non-matching rows."""
        count = self._current().bucketing["count"] if self._is_stored_by_keys() else 1
        if count == 1:
            return self.read()
        return self.read(
            row[0] for row in groups.select(self._bucket(count)).distinct().collect()
        )

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Read the rows matching ``groups`` on its key columns, which must include ``found_by``."""
        join_keys = [key for key in self.keys if key in groups.columns]
        return filter_to_groups(self.read_buckets(groups), groups.select(join_keys))

    def rewrite(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Replace the groups in ``changes`` with the result of ``merge`` on their stored rows."""
        self.replace_groups(changes, merge(self.read_groups(changes)), label)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing any stored rows with the same keys."""
        self.replace_groups(df, df)

    def replace_groups(
        self, groups: DataFrame, df: DataFrame, label: str | None = None
    ) -> None:
        """Replace the stored rows whose keys appear in ``groups`` with ``df``.

        Every row of ``df`` must belong to one of these groups. Groups with no new rows are deleted.
        """
        if not self._current().in_use():
            self._write_whole(df, label)
            return
        if not self._is_stored_by_keys():
            self._write_whole(self.read(), self.label())
        current = self._current()
        df = self.read().limit(0).unionByName(df, allowMissingColumns=True)
        markers = groups.select(*self.keys, lit(True).alias(_MARKER)).distinct()
        delta = df.withColumn(_MARKER, lit(False)).unionByName(markers, True)
        updated = replace(current, schema=df.schema.jsonValue(), label=label)
        self._add_change(
            updated, delta.withColumn(_VERSION, lit(current.version).cast("long"))
        )
        self._fold_changes()

    def _add_change(self, manifest: _Manifest, delta: DataFrame) -> None:
        data_dir = self._new_data()
        delta.write.parquet(data_dir.path)
        if row_count := self._scan(delta.schema, [data_dir.name]).count():
            changes = manifest.changes | {data_dir.name: row_count}
            self._publish(
                replace(manifest, version=manifest.version + 1, changes=changes)
            )

    def _fold_changes(self) -> None:
        manifest = self._current()
        older, to_compact = dict(manifest.changes), {}
        while older and (
            not to_compact or 2 * sum(to_compact.values()) >= [*older.values()][-1]
        ):
            to_compact.update([older.popitem()])
        if not older and 2 * sum(to_compact.values()) >= manifest.bucketing["rows"]:
            self._write_whole(self.read(), manifest.label, manifest.bucketing["rows"])
        elif len(to_compact) > 1:
            _, compacted = self._latest_changes(manifest, list(to_compact))
            self._add_change(replace(manifest, changes=older), compacted)

    def _write_whole(
        self, df: DataFrame, label: str | None = None, expected_rows: int = 0
    ) -> None:
        """Write the full table, bucketed for ``expected_rows``. Rebucket if there are far more."""
        version = self._current().version + 1
        buckets = self._buckets_for(expected_rows)
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(buckets))
        # Rebalancing avoids small files while still splitting a large bucket across tasks.
        # Without a row estimate, all rows initially go to one bucket, which needs no shuffle.
        if expected_rows:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        folders = self._write_parts(bucketed_df, _BUCKET_COLUMN)
        written_df = self._scan(df.schema, list(folders.values()))
        size = written_df.count()
        if self._buckets_for(size) > 4 * buckets:
            self._write_whole(written_df, label, size)
            return
        bucketing = {
            "keys": self.keys,
            "found_by": self.found_by,
            "count": buckets,
            "rows": size,
        }
        self._publish(
            _Manifest(version, df.schema.jsonValue(), folders, label, bucketing)
        )

    def _is_stored_by_keys(self) -> bool:
        bucketing = self._current().bucketing
        return (bucketing.get("keys"), bucketing.get("found_by")) == (
            self.keys,
            self.found_by,
        )

    def _buckets_for(self, row_count: int) -> int:
        return min(max(math.ceil(row_count / group_rows(self.spark)), 1), MAX_BUCKETS)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.found_by), lit(num_buckets))


class Warehouse:
    """A directory of stored tables. ``root`` defaults to a new path in the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_folder(spark, "output").path

    def names(self) -> list[str]:
        entries = StoragePath(self.spark, self.root).names()
        return [name for name in entries if self.table(name).exists()]

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}")

    def keyed_table(
        self, name: str, keys: Sequence[str], found_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", keys, found_by)

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run a SQL query that references tables as ``{name}`` and bind parameters as ``:name``."""
        table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
        tables = {name: self.table(name).read() for name in table_names}
        return self.spark.sql(query, args=parameters, **tables)
