"""The corpus operators with production parameters, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from settlebook.llm import bpe, licenses, mixing, quality, secret_scan, sharding, warc
from settlebook.llm.jaccard import JaccardJoin
from settlebook.llm.neighbours import VectorIndex
from settlebook.llm.tables import read_corpus_table
from settlebook.llm.token_counts import count_tokens
from settlebook.llm.vocabulary import Vocabulary
from settlebook.sources.folders import create_scratch_folder

TOPOLOGY = sharding.Topology.even(regions=2, racks_per_region=3, shards_per_rack=4)
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
QUERY_ID_STEP = 100
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 512


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ledger entry with its results under the base and current policies."""
    ledger = quality.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    verdicts = quality.apply_policy(ledger).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        *quality.QualityMetrics._fields[:5],
        "base_failed",
        "kept",
    ]
    return verdicts.select(*leading_cols, *verdicts.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention counts for each quality policy, as defined and with each rule toggled."""
    return quality.compute_ablations(
        quality.build_ledger(read_corpus_table(spark, data_dir, "documents"))
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards, and its shard after adding a 25th."""
    manifest = sharding.shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), TOPOLOGY
    )
    return sharding.assign_shards(
        manifest, TOPOLOGY.grown(), output="grown_shard"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and Jaccard similarity >= 0.75."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a data mix of 150% of the corpus, capped at two epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, BUDGET_SHARE, MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, spans and positions of exact core phrase matches."""
    scanned_df = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    core_phrases = [notice.phrase for notice in licenses.CORE_NOTICES]
    core_matches = F.filter(
        "matches", lambda match: match.phrase.isin(core_phrases) & (match.edits == 0)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches.first_word).alias("first_word"),
        array_max(core_matches.first_word).alias("last_word"),
        licenses.format_labels(core_matches).alias("base_labels"),
        "labels",
        "score",
        _format_spans(col("matches"), "label", "start", "end", "edits").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch storage, read them back and resolve revisits."""
    archive_dir = create_scratch_folder(spark, "archives").path
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 512-token context."""
    vocabulary = Vocabulary.read(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, finding counts and a digest of pattern-only findings."""
    scanned_df = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    pattern_findings = F.filter("findings", lambda finding: ~finding.confirmed)

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "long"
        )

    return scanned_df.select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(_format_spans(pattern_findings, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("findings"), "kind", "start", "end").alias("spans"),
        (size("findings") - size(pattern_findings)).cast("long").alias("n_confirmed"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary.read(ENCODING_TOKENIZER, tokenizer_dir)
    encoded_df = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return bpe.compute_digests(encoded_df, vocabulary)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
