"""Compute each document's word shingle set and its rarest-first prefix for prefix filtering.

Shingle document frequencies must be counted over the whole corpus, which is the largest shuffle of
a similarity join. To keep it small, documents are hashed into *home* partitions of a few megabytes
and shingles into the same number of *buckets*. Each partition pre-aggregates its counts and sends
each shingle to its bucket once, as four bytes plus a local document frequency. Even a shingle found
in a third of the corpus is therefore shuffled only once per partition. Buckets return global counts
only for shingles that occur in at least two documents.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from settlebook.llm.runtime import arrow_schema, prepare

HOME_PARTITION_BYTES = 4 << 20
# Upper bound on the number of prefix matches a document can require.
MAX_PREFIX_MATCHES = 8
# Verifying this many shingles of a candidate costs about as much as one more prefix hit.
SHINGLES_PER_HIT = 32

_COUNTS_SCHEMA = "home int, bucket int, tails array<int>, holders array<int>"
_PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, shingles array<long>,"
    " n_own long, prefix array<long>, matches int"
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the `width`-word shingles in a text.

    ASCII letters are lowercased first. A text with fewer than `width` words yields a single
    shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    count = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:count]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 32)) * _ODD_MULTIPLIER + word_hashes[
            offset : offset + count
        ]
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def choose_required_matches(doc_freqs: np.ndarray, base: int, size: int) -> int:
    """Choose how many prefix shingles a candidate must match, minimizing the estimated cost.

    `doc_freqs` holds the document frequencies of the document's shared shingles, rarest first. The
    first `base` of them form the minimum prefix. Each extra required match extends the prefix by
    one shingle, whose posting list must be scanned, and is expected to reduce the number of
    candidates proportionally.
    """
    hits = np.cumsum(doc_freqs[: base + MAX_PREFIX_MATCHES - 1] - 1, dtype=np.float64)[
        base - 1 :
    ]
    candidates = hits[0] / np.arange(1, len(hits) + 1)
    return int(np.argmin(hits + candidates * size / SHINGLES_PER_HIT)) + 1


def profiles(
    texts_df: DataFrame, width: int, threshold: Fraction, partition_bytes: int
) -> DataFrame:
    """Build a similarity join profile for each (doc_id, text) row. Ids must be unique.

    All documents use the same global shingle order: by document frequency, then by hash.

    - n_shingles: the size of the shingle set. The remaining columns are null unless the document
      shares enough shingles with the rest of the corpus to reach the similarity `threshold`.
    - fingerprint, shingles: a 128-bit hash of the set, and the set itself.
    - n_own: the number of shingles unique to the document. They sort first and never match.
    - prefix: the next shingles in order, enough that a similar document must share `matches`
      of them.
    """
    spark = texts_df.sparkSession
    prepare(spark)
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / partition_bytes), spark.sparkContext.defaultParallelism
    )
    counts_schema = arrow_schema(_COUNTS_SCHEMA)
    profiles_schema = arrow_schema(_PROFILES_SCHEMA)

    def count_local_shingles(partition: pa.Table) -> pa.Table:
        hashes = np.concatenate(list(_build_shingle_sets(partition, width).values()))
        keys, doc_freqs = np.unique(
            _make_bucket_keys(hashes, num_partitions), return_counts=True
        )
        return _pack_counts(
            np.full(len(keys), partition["home"][0].as_py()),
            keys,
            doc_freqs,
            counts_schema,
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        partition_ids, keys, doc_freqs = _unpack_counts(bucket)
        key_indices = np.unique(keys, return_inverse=True)[1]
        totals = np.minimum(
            np.bincount(key_indices, doc_freqs), np.iinfo(np.int32).max
        )[key_indices]
        is_shared = totals > 1
        return _pack_counts(
            partition_ids[is_shared], keys[is_shared], totals[is_shared], counts_schema
        )

    def build_partition_profiles(
        partition: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        _, keys, totals = _unpack_counts(global_counts.sort_by("bucket"))
        keys = np.append(keys, np.iinfo(np.int64).max)
        totals = np.append(totals, 1)
        rows = []
        for doc_id, shingles in _build_shingle_sets(partition, width).items():
            lookup_keys = _make_bucket_keys(shingles, num_partitions)
            positions = np.searchsorted(keys, lookup_keys)
            doc_freqs = np.where(keys[positions] == lookup_keys, totals[positions], 1)
            rows.append(
                {"doc_id": doc_id, **_build_profile(shingles, doc_freqs, threshold)}
            )
        return pa.Table.from_pylist(rows, profiles_schema)

    partitioned_df = texts_df.select(
        pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int").alias("home"),
        "doc_id",
        col("text").cast("binary"),
    ).repartition("home")
    local_counts_df = partitioned_df.groupBy("home").applyInArrow(
        count_local_shingles, _COUNTS_SCHEMA
    )
    global_counts_df = local_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, _COUNTS_SCHEMA
    )
    return (
        partitioned_df.groupBy("home")
        .cogroup(global_counts_df.groupBy("home"))
        .applyInArrow(build_partition_profiles, _PROFILES_SCHEMA)
    )


def _build_shingle_sets(partition: pa.Table, width: int) -> dict[int, np.ndarray]:
    docs = zip(partition["doc_id"].to_pylist(), partition["text"].to_pylist())
    return {doc_id: shingle_set(text, width) for doc_id, text in docs}


def _build_profile(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> dict:
    size = len(shingles)
    shared_indices = np.flatnonzero(doc_freqs > 1)
    min_prefix_len = len(shared_indices) - math.ceil(threshold * size) + 1
    if not size or min_prefix_len < 1:
        return {"n_shingles": size}
    rarest_first = shared_indices[np.argsort(doc_freqs[shared_indices], kind="stable")]
    required_matches = choose_required_matches(
        doc_freqs[rarest_first], min_prefix_len, size
    )
    return {
        "n_shingles": size,
        "fingerprint": xxhash.xxh3_128_digest(shingles),
        "shingles": shingles.view(np.int64),
        "n_own": size - len(shared_indices),
        "prefix": shingles[rarest_first[: min_prefix_len + required_matches - 1]].view(
            np.int64
        ),
        "matches": required_matches,
    }


def _make_bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build 64-bit keys: the bucket id in the high half and the hash's low 32 bits in the low half.

    Shingles whose keys collide are counted together. This can only overestimate a frequency, and
    does so consistently for all documents, so the join result is unaffected.
    """
    return (
        (hashes >> 32) * np.uint64(num_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _pack_counts(
    partition_ids: np.ndarray,
    keys: np.ndarray,
    doc_freqs: np.ndarray,
    schema: pa.Schema,
) -> pa.Table:
    """Pack consecutive entries with the same home partition and bucket into one row."""
    bucket_ids = keys >> 32
    starts = np.flatnonzero(
        np.diff(partition_ids, prepend=-1) | np.diff(bucket_ids, prepend=-1)
    )
    offsets = np.append(starts, len(keys)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (keys, doc_freqs)
    )
    return pa.table(
        [partition_ids[starts], bucket_ids[starts], *list_arrays], schema=schema
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bits, doc_freqs = (
        table[name].combine_chunks() for name in ("tails", "holders")
    )
    lengths = low_bits.value_lengths().to_numpy()
    partition_ids, bucket_ids = (
        np.repeat(table[name].to_numpy(), lengths) for name in ("home", "bucket")
    )
    keys = bucket_ids.astype(np.int64) << 32 | low_bits.flatten().to_numpy().view(
        np.uint32
    )
    return partition_ids, keys, doc_freqs.flatten().to_numpy()
