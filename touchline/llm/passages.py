"""Deduplicate passages across documents using content-defined chunking.

Texts are split at local minima of a gear rolling hash. Boundaries depend only on nearby words, so
a passage produces the same chunks regardless of its position or any text inserted before it.
Chunks are deduplicated by digest, and a chunk's owner is the document with the smallest id that
contains it. Passages rarely align with chunk boundaries, so the owner's text around each duplicate
chunk is then compared with the later document to verify the match and find its exact span.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    make_valid_utf8,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from touchline.llm.batches import slice_batches
from touchline.llm.columns import utf8
from touchline.operators.hot_keys import find_hot_keys, salted_join
from touchline.sources.scratch import materialize, staged

MIN_WORDS = 50

# A 16-bit gear hash depends only on the last 16 bytes, which span at most eight words.
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_GEAR_WINDOW_WORDS = 8
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# Chunks starting in the same region of this size in their owner are fetched as one excerpt.
_EXCERPT_BYTES = 4096

_CHUNK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "digest": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


class Words:
    """A text split into words, with whitespace normalised for comparison."""

    def __init__(self, text: bytes):
        self.starts, self.ends = _find_true_runs(
            ~_IS_WHITESPACE[np.frombuffer(text, np.uint8)]
        ).T
        self._spaced = b" ".join(text.split()) + b" "
        self._offsets = np.append(0, np.cumsum(self.ends - self.starts + 1))

    def __len__(self) -> int:
        return len(self.starts)

    def gear_hashes(self) -> np.ndarray:
        """Return the rolling hash ``hash = 2 * hash + GEAR[byte]`` at the end of each word."""
        hashes = _GEAR_TABLE[np.frombuffer(self._spaced, np.uint8)]
        for stride in (1, 2, 4, 8):
            hashes[stride:] += hashes[:-stride] << stride
        return hashes[self._offsets[1:] - 2]

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        slices = map(
            slice, self._offsets[starts].tolist(), self._offsets[stops].tolist()
        )
        digests = map(xxh3_64_intdigest, map(self._spaced.__getitem__, slices))
        return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)

    def phrases(self, ngram_size: int) -> np.ndarray:
        starts = np.arange(len(self) - ngram_size + 1)
        return self.digests(starts, starts + ngram_size)


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker, sized so any passage of ``min_words`` words has a full chunk."""

    min_words: int = MIN_WORDS

    def __post_init__(self) -> None:
        if self.min_words < 3 * _GEAR_WINDOW_WORDS:
            raise ValueError(f"min_words must be at least {3 * _GEAR_WINDOW_WORDS}")

    @property
    def longest(self) -> int:
        return (self.min_words - _GEAR_WINDOW_WORDS - self.shortest) // 2

    @property
    def shortest(self) -> int:
        return self.min_words // 5

    def chunks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive stop word indices of each chunk.

        In each sliding window of ``longest`` words, a boundary follows the word with the smallest
        hash. Chunks overlap so that every n-gram of ``shortest`` words is contained in a chunk.
        """
        windows = sliding_window_view(words.gear_hashes(), self.longest)
        boundaries = np.unique(windows.argmin(axis=1) + np.arange(len(windows))) + 1
        boundaries = boundaries[boundaries + self.shortest <= len(words)]
        return np.append(0, boundaries), np.append(
            boundaries + self.shortest - 1, len(words)
        )

    def distinct_chunks(self, doc_id: int, words: Words) -> list[np.ndarray]:
        """Return distinct digests, with byte ranges padded to cover a match's undetected ends."""
        starts, stops = self.chunks(words)
        digests, unique_idx = np.unique(words.digests(starts, stops), return_index=True)
        margin = 2 * self.longest
        byte_starts = words.starts[np.maximum(starts[unique_idx] - margin, 0)]
        byte_ends = words.ends[np.minimum(stops[unique_idx] + margin, len(words)) - 1]
        return [np.full(len(unique_idx), doc_id), digests, byte_starts, byte_ends]

    def repeated_runs(self, words: Words, excerpts: list[bytes]) -> np.ndarray:
        """Return (start, stop) runs of ``min_words`` or more whose n-grams are all in ``excerpts``.

        Adjacent short duplicates don't form a run, because the n-grams spanning them don't match.
        """
        seen = np.concatenate(
            [Words(excerpt).phrases(self.shortest) for excerpt in excerpts]
        )
        runs = _find_true_runs(np.isin(words.phrases(self.shortest), seen)) + [
            0,
            self.shortest - 1,
        ]
        is_duplicate = np.zeros(len(words), bool)
        for start, stop in runs[runs[:, 1] - runs[:, 0] >= self.min_words]:
            is_duplicate[start:stop] = True
        return _find_true_runs(is_duplicate)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in documents with smaller ids.

    The first document containing a passage keeps it. Shorter duplicates, such as a licence line,
    are preserved, as is text repeated only within one document. Words are split on ASCII
    whitespace and compared exactly.

    Matches are verified n-gram by n-gram against each chunk's owner. As a result, a passage that
    barely reaches ``min_words`` may be missed if the owners contain only its middle. Also, if an
    earlier document has a line twice in a row, any number of consecutive repeats of it will match.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_words`` and
    ``removed_spans`` (code point offsets in the original text, end exclusive). Other columns are
    ignored. Null text stays null. Rows with a null id are returned unchanged and never own a chunk;
    rows with the same id aren't deduplicated against each other. Empty input produces empty output.
    """
    chunker = Chunker(min_words)
    df = documents.select(col("doc_id").cast("long"), "text")
    texts = df.where(col("doc_id").isNotNull())
    with staged(_chunk_documents(texts, chunker)) as chunks:
        excerpt_ranges = materialize(_required_excerpts(chunks))

    # Both joins use the same join key, so the texts are shuffled only once.
    excerpt = substring(utf8(), col("start") + 1, col("end") - col("start"))
    excerpts = (
        salted_join(excerpt_ranges, texts, ["doc_id"], spread_by="later_id")
        .select(col("later_id").alias("doc_id"), excerpt.alias("excerpt"))
        .groupBy("doc_id")
        .agg(collect_list("excerpt").alias("excerpts"))
    )
    with_excerpts = texts.join(excerpts, "doc_id", "left").unionByName(
        df.where(col("doc_id").isNull()), allowMissingColumns=True
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = [_remove_repeats(chunker, **row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    sanitised = with_excerpts.withColumn("text", make_valid_utf8("text"))
    return sanitised.mapInArrow(deduplicate_batches, from_arrow_schema(_RESULT_SCHEMA))


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one (start, stop) row for each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _chunk_documents(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_chunks = [
                chunker.distinct_chunks(row["doc_id"], words)
                for row in batch.to_pylist()
                if len(words := Words(row["text"])) >= chunker.min_words
            ]
            if doc_chunks:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*doc_chunks))), _CHUNK_SCHEMA
                )

    encoded = texts.withColumn("text", utf8())
    return encoded.mapInArrow(chunk_batches, from_arrow_schema(_CHUNK_SCHEMA))


def _with_owners(chunks: DataFrame) -> DataFrame:
    """Add ``owner``, each chunk's location in the first document that contains it.

    Owners of hot digests are broadcast to avoid shuffling those chunks.
    """
    owner = F.min(struct("doc_id", "start", "end"))
    hot_digests = broadcast(find_hot_keys(chunks, ["digest"]))
    hot, cold = (
        chunks.join(hot_digests, "digest", how) for how in ("left_semi", "left_anti")
    )
    hot_owners = broadcast(hot.groupBy("digest").agg(owner.alias("owner")))
    cold = cold.withColumn("owner", owner.over(Window.partitionBy("digest")))
    return cold.unionByName(hot.join(hot_owners, "digest"))


def _required_excerpts(chunks: DataFrame) -> DataFrame:
    """Return the byte ranges of each owner (``doc_id``) to compare with each later document."""
    return (
        _with_owners(chunks)
        .select(col("doc_id").alias("later_id"), "owner.*")
        .where(col("later_id") != col("doc_id"))
        .groupBy(
            "later_id", "doc_id", floor(col("start") / _EXCERPT_BYTES).alias("region")
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("region")
    )


def _remove_repeats(
    chunker: Chunker, doc_id: int | None, text: str | None, excerpts: list[bytes] | None
) -> dict:
    spans, removed_words = [], 0
    if text and excerpts:
        encoded = text.encode()
        words = Words(encoded)
        word_starts, word_stops = chunker.repeated_runs(words, excerpts).T
        removed_words = int((word_stops - word_starts).sum())
        character_starts = np.flatnonzero(
            (np.frombuffer(encoded, np.uint8) & 0xC0) != 0x80
        )
        starts = character_starts.searchsorted(words.starts[word_starts]).tolist()
        ends = character_starts.searchsorted(words.ends[word_stops - 1]).tolist()
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        text = "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, None])
        )
    return {
        "doc_id": doc_id,
        "text": text,
        "removed_words": removed_words,
        "removed_spans": spans,
    }
