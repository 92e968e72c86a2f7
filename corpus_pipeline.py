"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.llm import bpe, jaccard, mixing, quality, secret_scan
from settlebook.llm.queries import (
    BUDGET_SHARE,
    ENCODING_TOKENIZER,
    MAX_EPOCHS,
    SOURCE_WEIGHTS,
)
from settlebook.llm.runtime import checkpoint_to_storage
from settlebook.llm.tables import read_corpus_table
from settlebook.llm.vocabulary import Vocabulary


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality policy. Rows with null or empty text are dropped."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest doc_id. Rows with a null ID are kept."""
    return jaccard.remove_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Null text and text without secrets are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Rows with no words are dropped."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, BUDGET_SHARE, MAX_EPOCHS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, ids, n_tokens, ids_sha256, decoded_sha256) per row, including duplicates."""
    vocabulary = Vocabulary.read(ENCODING_TOKENIZER)
    # Decoding in the same task would need a second Python worker on every core.
    encoded_df = checkpoint_to_storage(bpe.encode(docs, vocabulary), "token-ids")
    return bpe.compute_digests(encoded_df, vocabulary, keep_ids=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
