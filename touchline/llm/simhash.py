"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh64_intdigest

from touchline.llm.batches import iter_python_values
from touchline.llm.columns import pack_row, unpack_row, utf8
from touchline.llm.gray_index import CODES_PER_BLOCK, hamming_links
from touchline.llm.groups import assign_component_ids
from touchline.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lower-cased. Every occurrence of a shingle
    counts. Text shorter than ``shingle_words`` is one shingle; text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)).size:
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    codes_per_block: int = CODES_PER_BLOCK,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Two documents are linked if their fingerprints are within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    in the component. Other columns are ignored. Null and empty texts have fingerprint 0, which is
    linked like any other. Duplicate rows get the same result. Rows with a null id are included but
    can't supply the component id, so it is null if all ids in the component are null. Empty input
    gives empty output.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text, shingle_words) for text in iter_python_values(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    nodes = materialize(
        documents.select("doc_id", fingerprint_udf(utf8()).alias("node"))
    )
    edges = hamming_links(
        nodes.select(col("node").alias("code")), max_distance, codes_per_block
    )
    return assign_component_ids(nodes, "doc_id", edges).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows sharing an id are deduplicated to the one whose text sorts first. All rows with a null id
    are kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        documents.filter(col("doc_id").isNotNull())
        .select("doc_id", pack_row())
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
    )
    return unpack_row(deduplicated).union(documents.filter(col("doc_id").isNull()))
