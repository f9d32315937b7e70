"""Joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from touchline.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
NUM_SALTS = 16
# Bloom filter size in 64-bit words: fits a broadcast, with 2% false positives per million keys.
SIEVE_WORDS = 3 * 2**18

_ROW_OVERHEAD_BYTES = 32


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` so that adaptive query execution (AQE) can split hot keys.

    By default, AQE won't split a skewed join that shares its partitioning with an adjacent step.
    To avoid that, both sides get an extra join key, derived from the first and used only here.
    """
    derived_key = F.hash(col(keys[0]).cast("string"))
    rows, lookup_df = (
        side.withColumn("_own_key", derived_key) for side in (rows, lookup_df)
    )
    return rows.join(lookup_df, [*keys, "_own_key"], how).drop("_own_key")


def fits_broadcast(df: DataFrame) -> bool:
    """Check serialized row sizes against the broadcast limit; compressed file sizes can mislead."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match on the columns of ``keys_df`` before a later join shuffles them.

    If ``keys_df`` is too large to broadcast, some unmatched rows remain for that join to drop.
    """
    if not fits_broadcast(keys_df):
        return _apply_bloom_filter(rows, keys_df)
    return rows.join(broadcast(keys_df), keys_df.columns, "left_semi")


def _apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` with a single-hash Bloom filter of ``keys_df``, with no false negatives.

    Return all rows if the key types (and so hashes) differ, or the filter is too big to broadcast.
    """
    keys = keys_df.columns
    if rows.select(keys).dtypes != keys_df.dtypes:
        return rows
    word, bit = _word_and_bit(keys)
    bloom_filter = materialize(
        keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    )
    if not fits_broadcast(bloom_filter):
        return rows
    might_match = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bloom_filter), might_match, "left_semi")


def _word_and_bit(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS)), bit


def filter_to_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``groups``, broadcasting where possible to avoid shuffling ``rows``."""
    keys_df = groups.distinct()
    if fits_broadcast(keys_df):
        return rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return lookup(
        _apply_bloom_filter(rows, groups), keys_df, keys_df.columns, "left_semi"
    )


def join_to_stream(
    stream_df: DataFrame, static_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join a static table to a stateful stream, where AQE is unavailable.

    If the table is too large to broadcast, salt the join by ``spread_by`` to distribute hot keys.
    """
    if fits_broadcast(static_df):
        return stream_df.join(broadcast(static_df), list(keys))
    salted = stream_df.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    replicated = static_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).drop("_salt")
