"""Build a filtered, deduplicated, masked, mixed and tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last preserve their input columns. See each operator's docstring for how it handles null,
empty and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from touchline.llm import bpe, jobs
from touchline.llm.columns import pack_row, unpack_row, word_count
from touchline.llm.mixing import mix_sources
from touchline.llm.quality import drop_low_quality
from touchline.llm.secret_scan import mask_secrets
from touchline.llm.simhash import drop_near_duplicates
from touchline.sources.scratch import IterationCheckpointer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop those it rejects."""
    return drop_low_quality(docs, jobs.quality_model(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for documents whose text changed."""
    masked_df = mask_secrets(docs.select("doc_id", "text", pack_row(without="text")))
    has_secrets = size("secrets") > 0
    n_chars = when(has_secrets, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(masked_df, text=col("text"), n_chars=n_chars).to(
        docs.schema.toNullable()
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources. A document appears each time it is sampled, with its original ID."""
    mixed_df = mix_sources(
        docs.select("doc_id", "source", pack_row()), word_count("row.text")
    )
    return unpack_row(mixed_df)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and the SHA-256 digest of its decoded text."""
    metadata_cols = ["doc_id", "lang", "source"]
    return bpe.round_trip(
        docs.select(*metadata_cols, "text"), jobs.default_vocabulary()
    ).select(
        *metadata_cols,
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output to Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
