"""Deterministically shuffle rows into balanced shards with a Feistel permutation of row numbers."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from touchline.llm.columns import pack_row, unpack_row
from touchline.llm.numbering import number_rows

_FEISTEL_ROUNDS = 6


class Permutation:
    """A keyed, invertible permutation of 0 .. size - 1 that needs no lookup table.

    A Feistel network permutes integers of the smallest even bit width that covers the range. It
    is reapplied to out-of-range results until they are in range, under four times on average
    (cycle walking: Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_mask = (1 << self._half_bits) - 1
        seeds = _splitmix64(np.full(_FEISTEL_ROUNDS, seed % 2**64, np.uint64))
        self._keys = _splitmix64(
            seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def places(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, lambda values: self._network(values, self._keys))

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their original row numbers."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys[::-1])
        )

    def _walk(
        self, inputs: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in round_keys:
            left, right = right, left ^ (_splitmix64(right ^ key) & self._half_mask)
        return (right << self._half_bits) | left


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` (position within the shard) columns.

    Rows are numbered by ``order_by``, nulls first, and ``Permutation`` maps each number to a
    position p: shard p mod ``num_shards``, slot p div ``num_shards``. Shard sizes therefore differ
    by at most one row, slots are contiguous, and the result is independent of input partitioning.
    Rows that tie on ``order_by``, including duplicates, get separate slots in unspecified order.
    Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = [col("row")[name] for name in order_by]
    numbered, row_count = number_rows(df.select(pack_row()), sort_keys)
    permutation = Permutation(row_count, seed)

    @arrow_udf("long")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.places(row_numbers.to_numpy()))

    return unpack_row(
        numbered.withColumn("place", permute_udf("number")),
        shard=(col("place") % num_shards).cast("int"),
        slot=expr(f"place div {num_shards:d}"),
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory with one ``shard=N`` partition per shard.

    Reading a shard's files in name order yields rows in slot order. Large shards are written by
    multiple tasks.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
