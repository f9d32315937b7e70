"""Byte-pair encoding and decoding of whole texts. Neither needs a shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from touchline.llm.batches import iter_python_values, slice_batches
from touchline.llm.columns import utf8
from touchline.llm.vocabulary import Vocabulary


def encode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without adding special tokens or truncating.

    The ids are an array or, if ``packed``, little-endian 32-bit integers that training code can
    memory-map. Special tokens that appear in the text map to their own ids. Null or empty text
    yields no tokens. Rows are encoded independently, including duplicates. Other columns pass
    through, except that an existing ``token_ids`` column is replaced.
    """
    return _encode_documents(documents, vocabulary, packed, and_decoded=False)


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    return _encode_documents(documents, vocabulary, packed, and_decoded=True)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or array ``token_ids`` into a ``text`` column, replacing any existing one.

    Special tokens are included. If the vocabulary declares no decoder, token strings are joined
    with spaces. Null and unknown ids are skipped, rows without ids decode to an empty string,
    and invalid UTF-8 bytes become U+FFFD.
    """
    input_df = encoded_df.drop("text")
    sanitized_df = _sanitize_column_names(input_df)
    ids_index = input_df.columns.index("token_ids")
    schema = StructType([*sanitized_df.schema]).add("text", StringType())
    packed = input_df.schema["token_ids"].dataType == BinaryType()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = _make_decoder(vocabulary)
        for batch in slice_batches(batches):
            ids = _unpack_ids(batch[ids_index]) if packed else batch[ids_index]
            yield batch.append_column("text", decode_ids(ids))

    return sanitized_df.mapInArrow(decode_batches, schema).toDF(
        *input_df.columns, "text"
    )


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool, and_decoded: bool
) -> DataFrame:
    input_df = documents.drop("token_ids").withColumn("token_ids", utf8()).drop("text")
    sanitized_df = _sanitize_column_names(input_df)
    ids_index = len(input_df.columns) - 1
    ids_type = BinaryType() if packed else ArrayType(IntegerType())
    schema = StructType(sanitized_df.schema.fields[:ids_index]).add(
        "token_ids", ids_type
    )
    if and_decoded:
        schema.add("text", StringType())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = vocabulary.encoder()
        decode_ids = _make_decoder(vocabulary)
        for batch in slice_batches(batches):
            texts = (
                text.decode(errors="replace")
                for text in iter_python_values(batch[ids_index])
            )
            ids = pa.array(list(map(encode_text, texts)), pa.binary())
            result = batch.set_column(
                ids_index, "token_ids", ids if packed else _unpack_ids(ids)
            )
            yield (
                result.append_column("text", decode_ids(_unpack_ids(ids)))
                if and_decoded
                else result
            )

    return sanitized_df.mapInArrow(encode_batches, schema).toDF(
        *input_df.columns[:ids_index], *schema.names[ids_index:]
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    token_bytes, separator = vocabulary.spellings()
    id_to_token = pa.array(token_bytes, pa.binary())

    def decode_ids(ids: pa.Array) -> pa.Array:
        joined = pc.binary_join(_ids_to_tokens(ids, id_to_token), separator)
        return pa.array(
            [text.decode(errors="replace") for text in iter_python_values(joined)],
            pa.string(),
        )

    return decode_ids


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since ``mapInArrow`` doesn't support dots in column names."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def _unpack_ids(packed: pa.Array) -> pa.Array:
    ids = [np.frombuffer(row or b"", "<i4") for row in iter_python_values(packed)]
    return pa.array(ids, pa.list_(pa.int32()))


def _ids_to_tokens(ids: pa.Array, id_to_token: pa.Array) -> pa.Array:
    """Map each list of ids to a list of token bytes, dropping null and unknown ids."""
    flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
    tokens = id_to_token.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(id_to_token)))
    )
    cumulative_valid = np.append(
        0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy()))
    return pa.ListArray.from_arrays(cumulative_valid[offsets], tokens.drop_null())
