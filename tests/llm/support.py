"""Small synthetic corpora and shared test helpers."""

import os
import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the tokenizer files' folder",
)

DOCUMENT_SCHEMA = "doc_id long, text string"
FUNCTION_WORDS = "the of and to in is that it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "ΟΔΟΣ İstanbul Straße ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a",
    "no\N{NO-BREAK SPACE}break \N{LINE SEPARATOR} \x1c!\x1f? nul\x00here \x0b\x0c\x85x",
    "😀👩‍👩‍👧 漢字かな交じり文 ١٢٣ ½",
    "it's we'LL 'd ''s don't!!! 12345 a</w> </w>",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext",
]


def prose(seed: int, words: int) -> str:
    """Generate prose-like text from random pseudo-words and common function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS)
        stem = "".join(rng.choices("th er an ou ing é st re ble on wh ea".split(), k=3))
        return stem + rng.choice(["", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(words))


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: all caps, symbol noise, a navigation menu or repeated words."""
    base_words = prose(seed, words).split()
    return [
        " ".join(f"{word.upper()}!!" for word in base_words),
        " ".join(f"{word}###" for word in base_words),
        " | ".join(base_words),
        " ".join(word for word in base_words[:3] for _ in range(words // 3)),
    ][seed % 4]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal or output columns, plus a dotted name."""
    return rows.withColumns({name: lit("extra") for name in ("row", "a.b", *names)})


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def brute_force_components(ids: list[int], adjacency: np.ndarray) -> dict[int, int]:
    """Compute connected components by brute force from an adjacency matrix."""
    labels = np.array(ids)
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if (next_labels == labels).all():
            return dict(zip(ids, labels.tolist()))
        labels = next_labels


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
