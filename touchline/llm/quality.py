"""Text quality classifier: a two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from touchline.llm.batches import as_matrix, iter_python_values
from touchline.llm.columns import utf8
from touchline.llm.network import Network, fit_network
from touchline.llm.sampling import sample_by_hash
from touchline.llm.word_vectors import (
    POOLED_FEATURE_SCALES,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a document is high quality, based only on its full text.

        Null text is scored as an empty string. Scoring does not require a shuffle.
        """

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            pooled = (
                pool_word_vectors(text, self.word_vectors)
                for text in iter_python_values(texts)
            )
            return pa.array(
                [self.network.probability(vector) for vector in pooled], pa.float64()
            )

        return score_udf(utf8(text_col))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all documents and fit the network on a labelled sample.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1. The sample is the ``max_examples``
    labelled documents with the smallest hashes; only their pooled vectors are collected.

    Other label values, null ids and documents with conflicting labels are skipped. Duplicate rows
    count once, and other columns are ignored. Unless both classes are present, every text scores
    the smoothed positive rate, which is 0.5 when there are no examples.
    """
    word_vectors = learn_word_vectors(documents, seed)

    @arrow_udf("array<double>")
    def pool_vectors_udf(texts: pa.Array) -> pa.Array:
        vectors = [
            pool_word_vectors(text, word_vectors) for text in iter_python_values(texts)
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(
        valid_labels, xxhash64(lit(seed), "doc_id"), max_examples
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", pool_vectors_udf(utf8()).alias("inputs"))
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = as_matrix(examples["inputs"], len(POOLED_FEATURE_SCALES))
    network = fit_network(
        features, examples["label"].to_numpy(), POOLED_FEATURE_SCALES, seed
    )
    return QualityModel(word_vectors, network)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all columns. Rows are scored independently."""
    return documents.filter(model.score() >= min_score)
