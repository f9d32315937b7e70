"""Read and write SQL database tables over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import RLock
from typing import Any, NamedTuple
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json, to_json

from touchline.session import DATABASE_SETTING, is_local
from touchline.sources.scratch import materialize, new_scratch_folder, staged

MAX_WRITE_ATTEMPTS = 3

# Table rename statement, with overrides for dialects that use a different syntax.
_DEFAULT_RENAME_SQL = "ALTER TABLE {} RENAME TO {}"
_RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {} TO {}",
    "db2": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}


class IncompleteExportError(RuntimeError):
    """Raised when an exported table's row count doesn't match the source."""


class JdbcPartitionSpec(NamedTuple):
    """A numeric partition column and its bounds. Out-of-range and null values are still read."""

    column: str
    low: int
    high: int


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings. The URL and options are never persisted or logged.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. Array columns are
    serialized as JSON strings, because few databases support arrays.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the session, falling back to an embedded one."""
        url = spark.conf.get(DATABASE_SETTING, None)
        return cls(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database for trying an export in local mode."""
        if not is_local(spark):
            raise ValueError(
                "executors can't reach an embedded database; pass a connection"
            )
        db_path = urlsplit(new_scratch_folder(spark, "database").path).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_path}.log"
        )
        return cls(f"jdbc:derby:{db_path};create=true", connections=2)

    def replace(self, name: str, df: DataFrame) -> None:
        """Write to a staging table, validate its row count, then swap it in for the target.

        A task retried after committing inserts duplicate rows. The count check detects this and
        the load is retried. If the load fails, the existing table is left unchanged.
        """
        spark = df.sparkSession
        staging_table = f"{name}_{uuid4().hex[:12]}"
        array_columns = (
            column for column, dtype in df.dtypes if dtype.startswith("array")
        )
        serialized_df = df.withColumns(
            {column: to_json(column) for column in array_columns}
        )
        writer = (
            serialized_df.write.format("jdbc")
            .options(**self._options())
            .mode("overwrite")
        )
        expected = df.count()
        try:
            for _ in range(MAX_WRITE_ATTEMPTS):
                writer.save(dbtable=staging_table, numPartitions=self.connections)
                actual = self.count(spark, staging_table)
                if actual == expected:
                    self._drop(spark, name, successor=staging_table)
                    return
            raise IncompleteExportError(
                f"{name} would hold {actual} rows instead of {expected}"
            )
        finally:
            self._drop(spark, staging_table)

    def has(self, spark: SparkSession, name: str) -> bool:
        with self._connection(spark, name) as (_, exists):
            return exists

    def count(self, spark: SparkSession, name: str) -> int:
        return (
            self._reader(spark)
            .load(dbtable=f"(SELECT COUNT(*) AS n FROM {name}) t")
            .first()[0]
        )

    def read(
        self,
        spark: SparkSession,
        name: str,
        array_columns: Sequence[str] = (),
        partition_spec: JdbcPartitionSpec | None = None,
    ) -> DataFrame:
        """Read a table, parsing ``array_columns`` from JSON into string arrays.

        Spark pushes filters down to the database. Pass ``partition_spec`` to read in parallel.
        """
        reader = self._reader(spark)
        if partition_spec:
            reader = reader.options(
                partitionColumn=partition_spec.column,
                lowerBound=partition_spec.low,
                upperBound=partition_spec.high,
                numPartitions=self.connections,
            )
        parsed_columns = {
            column: from_json(column, "array<string>") for column in array_columns
        }
        return reader.load(dbtable=name).withColumns(parsed_columns)

    def _options(self) -> dict[str, str]:
        return {"url": self.url, **self.options}

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(preferTimestampNTZ=True)
            .options(**self._options())
        )

    @contextmanager
    def _connection(self, spark: SparkSession, name: str) -> Iterator[tuple[Any, bool]]:
        """Yield a connection from Spark's JDBC connection factory, and whether the table exists."""
        sql = spark._jvm.org.apache.spark.sql
        settings = spark._jvm.PythonUtils.toScalaMap(
            self._options() | {"dbtable": name}
        )
        options = sql.execution.datasources.jdbc.JdbcOptionsInWrite(settings)
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            exists = sql.execution.datasources.jdbc.JdbcUtils.tableExists(
                connection, options
            )
            yield connection, exists
        finally:
            connection.close()

    def _drop(
        self, spark: SparkSession, name: str, successor: str | None = None
    ) -> None:
        """In one transaction, drop ``name`` if it exists and rename any ``successor`` to it."""
        with self._connection(spark, name) as (connection, exists):
            connection.setAutoCommit(False)
            try:
                if exists:
                    connection.createStatement().execute(f"DROP TABLE {name}")
                if successor:
                    rename = _RENAME_SQL_BY_DIALECT.get(
                        self.url.split(":")[1], _DEFAULT_RENAME_SQL
                    )
                    connection.createStatement().execute(rename.format(successor, name))
                connection.commit()
            finally:
                connection.rollback()


class TableReadSpec(NamedTuple):
    """A table's read options: JDBC partitioning (``split``) and array columns (``lists``)."""

    split: JdbcPartitionSpec | None = None
    lists: Sequence[str] = ()


class DatabaseTable:
    """A JDBC table that a pipeline can use in place of a ``StoredTable``.

    It is fetched once and materialized in the shared checkpoint directory, so a plan that scans it
    several times sees a consistent snapshot and doesn't query the database again.
    """

    def __init__(self, tables: "DatabaseTables", name: str, read_spec: TableReadSpec):
        self._spark = tables.spark
        self._database = tables.database
        self._turn = tables.turn
        self._name, self._layout = name, read_spec
        self._label: str | None = None
        self._fetched: DataFrame | None = None

    def exists(self) -> bool:
        with self._turn:
            return self._database.has(self._spark, self._name)

    def label(self) -> str | None:
        """Return the label of this instance's last write. Labels aren't persisted."""
        return self._label

    def read(self) -> DataFrame:
        with self._turn:
            if self._fetched is None:
                partition_spec, array_columns = self._layout
                df = self._database.read(
                    self._spark, self._name, array_columns, partition_spec
                )
                self._fetched = materialize(df)
            return self._fetched

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        with staged(df) as staged_df, self._turn:
            self._database.replace(self._name, staged_df)
            self._label, self._fetched = label, None
        return self.read()


class DatabaseTables:
    """A database's tables by name. They share a lock to stay within its ``connections`` limit."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        specs: Mapping[str, TableReadSpec],
    ):
        self.spark = spark
        self.database = database
        self.turn = RLock()
        self._tables = {
            name: DatabaseTable(self, name, spec) for name, spec in specs.items()
        }

    def table(self, name: str) -> DatabaseTable:
        return self._tables[name]
