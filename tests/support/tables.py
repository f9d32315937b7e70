"""Helpers for building raw tables from Python rows. Columns omitted from a row default to null."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.sources import tables
from touchline.sources.tables import RawTable

RAW_TABLES = [table for table in vars(tables).values() if isinstance(table, RawTable)]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(table: RawTable, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, table: RawTable, columns: str, *rows: tuple, **defaults: Any
) -> DataFrame:
    """Create a DataFrame from tuples of values for the space-separated ``columns``.

    ``defaults`` supplies values shared by all rows. The league is "North" unless overridden.
    """
    records = [
        {"league": "North", **defaults, **dict(zip(columns.split(), row))}
        for row in rows
    ]
    return spark.createDataFrame(to_arrow_table(table, records), table.schema)


def write_table(
    data_dir: Path, table: RawTable, rows: Iterable[Mapping[str, Any]]
) -> None:
    pq.write_table(to_arrow_table(table, rows), table.path(str(data_dir)))


def append_file(
    data_dir: Path, table: RawTable, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def read_rows(data_dir: str, table: RawTable) -> list[dict[str, Any]]:
    return pq.read_table(table.path(data_dir)).to_pylist()
