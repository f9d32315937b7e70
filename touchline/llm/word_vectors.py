"""Random indexing word vectors, pooled into one vector per document.

Every word has a fixed sparse index vector with a few +1 and -1 entries. Its context vector sums its
neighbours' index vectors over the corpus, rotated to distinguish left from right context (Sahlgren,
Holst and Kanerva, "Permutations as a means to encode order in word space", 2008). Words are hashed
into a fixed number of buckets, so the table takes 8 MB regardless of corpus size.
"""

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.batches import iter_python_values, chunk_slices, slice_batches
from touchline.llm.columns import utf8

BUCKETS = 2**15
DIMENSIONS = 64
NEIGHBOUR_DISTANCES = (1, 2, 3, 4)
# Downweight the mean vector's dimensions so they don't dominate the few scalar features.
POOLED_FEATURE_SCALES = np.append(
    np.full(DIMENSIONS, 0.25), np.ones(2 + len(NEIGHBOUR_DISTANCES))
)

_SIGNS = (1, -1, 1, -1)
_WORD_BATCH_SIZE = 2**14
# Preserve case and treat newlines and punctuation runs as words: they distinguish junk from prose.
_WORD = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+|\n")


def word_buckets(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, _WORD.findall(text)), np.int64) % BUCKETS


def index_vector_positions(seed: int) -> np.ndarray:
    """Return the nonzero positions of the index vectors, indexed by sign and bucket."""
    draws = np.random.default_rng(seed).random((BUCKETS, DIMENSIONS), np.float32)
    return draws.argsort(axis=1, kind="stable")[:, : len(_SIGNS)].T.astype(np.int8)


def context_sums(documents: DataFrame, positions: np.ndarray) -> np.ndarray:
    """Compute each bucket's context vector over the corpus, pre-aggregating per partition."""
    dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS * DIMENSIONS, np.int64)
        for batch in slice_batches(batches):
            hashed_texts = [word_buckets(text) for text in iter_python_values(batch[0])]
            left = np.concatenate([words[:-1] for words in hashed_texts])
            right = np.concatenate([words[1:] for words in hashed_texts])
            for words, neighbours, shift in ((right, left, -1), (left, right, 1)):
                row_offsets = words * DIMENSIONS
                for rotated, sign in zip((positions + shift) % DIMENSIONS, _SIGNS):
                    np.add.at(sums, row_offsets + rotated[neighbours], sign)
        matrix = sums.reshape(BUCKETS, DIMENSIONS)
        nonzero_buckets = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *matrix[nonzero_buckets].T], ["bucket", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["bucket", *dim_cols])
    partial_sums = documents.select(utf8().alias("text")).mapInArrow(
        sum_partition, schema
    )
    buckets, *totals = partial_sums.groupBy("bucket").sum(*dim_cols).toArrow().columns
    sums = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for dimension, total in enumerate(totals):
        sums[buckets.to_numpy(), dimension] = total.to_numpy()
    return sums


def learn_word_vectors(documents: DataFrame, seed: int = 0) -> np.ndarray:
    """Return one unit vector per bucket, weighting its index and context vectors equally."""
    positions = index_vector_positions(seed)
    vectors = _normalize_rows(context_sums(documents, positions))
    for dimensions, sign in zip(positions, _SIGNS):
        vectors[np.arange(BUCKETS), dimensions] += sign / np.sqrt(len(_SIGNS))
    return _normalize_rows(vectors)


def pool_word_vectors(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into one feature vector, all zeros if it has no words.

    The features are the direction and norm of the mean word vector, the log word count, and the
    mean cosine similarity between words at each neighbour distance, which captures repetition.
    """
    words = word_buckets(text)
    vector_sum = np.zeros(DIMENSIONS)
    cosine_sums = np.zeros(len(NEIGHBOUR_DISTANCES))
    for chunk in chunk_slices(len(words), _WORD_BATCH_SIZE):
        batch = vectors[words[chunk.start : chunk.stop + max(NEIGHBOUR_DISTANCES)]]
        vector_sum += batch[:_WORD_BATCH_SIZE].sum(axis=0)
        shifted_batches = (
            batch[distance:][:_WORD_BATCH_SIZE] for distance in NEIGHBOUR_DISTANCES
        )
        cosine_sums += [
            np.einsum("ij,ij->", batch[: len(shifted)], shifted)
            for shifted in shifted_batches
        ]
    count = max(len(words), 1)
    norm = np.linalg.norm(vector_sum)
    return np.hstack(
        [vector_sum / max(norm, 1e-9), norm / count, np.log(count), cosine_sums / count]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
