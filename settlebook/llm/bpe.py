"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces."""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructType

from settlebook.llm.runtime import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slices,
    checkpoint_to_storage,
    select_doc_texts,
    row_as_struct,
)
from settlebook.llm.vocabulary import MAX_COMMON_WORDS, Vocabulary, WordTable

# Consecutive words or ids per chunk, one column (lane) each. All lane joins reuse one broadcast.
NUM_LANES = 16


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return (doc_id, ids) for each (doc_id, text) row, matching the tokenizer on the full text.

    Each distinct word is encoded once. Common words are resolved with a map-side broadcast join,
    which leaves a placeholder for each rare word. Only rare words go through a shuffle join, and
    their ids then replace the placeholders in position order.

    Null text is treated as empty and yields no ids. Long texts are not truncated. Duplicate rows
    and rows with duplicate or null doc_ids are preserved. Other columns are ignored, and empty
    input returns an empty result.
    """
    id_type = vocabulary.id_type
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    doc_words = select_doc_texts(docs).select(
        doc_key.alias("row"), vocabulary.words(col("text")).alias("items")
    )
    words = doc_words.select(
        "row.*", posexplode_outer("items").alias("position", "word")
    )
    words = words.filter(col("word").isNotNull())
    word_table = WordTable.of(
        words, vocabulary, partial(_pack_ids, id_type), "binary", max_common_words
    )

    # A document's rare words are scattered across the word table, so partial aggregation before
    # the shuffle would not help.
    rare_ids = (
        words.join(broadcast(word_table.common), "word", "left_anti")
        .join(word_table.rare, "word")
        .select("doc_id", "text_hash", "position", "value")
        .repartition("doc_id", "text_hash")
        .distinct()
        .groupBy("doc_id", "text_hash")
        .agg(
            sort_array(collect_list(struct("position", "value")))["value"].alias("rare")
        )
        .select(struct("doc_id", "text_hash").alias("row"), "rare")
    )
    common_ids = _lookup_and_concat(
        doc_words, word_table.common, missing=b"\xff" * id_type.itemsize
    )
    # Force a sort-merge join: the rare ids grow with the corpus, and broadcasting them would put
    # both Python steps in one task, requiring a second Python worker per core.
    joined = common_ids.join(
        checkpoint_to_storage(rare_ids, "rare-ids").hint("merge"), "row", "left"
    )
    joined = joined.select("row.doc_id", "joined", "rare")
    return map_batches(
        joined, partial(_fill_gaps, id_type), "doc_id long, ids array<int>"
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep_ids: bool = False
) -> DataFrame:
    """Decode the `ids` column into a `decoded` text column, matching the tokenizer's output.

    The piece table is bounded by the vocabulary size, so it is broadcast to avoid a shuffle.
    Special tokens are kept, unknown and null ids are skipped, and a null or empty array decodes to
    an empty string. Other columns are preserved, but an existing `decoded` column is overwritten.
    """
    pieces, separator = vocabulary.pieces()
    piece_table = pa.table(
        {
            "id": pa.array(pieces, pa.int32()),
            "piece": [separator + p for p in pieces.values()],
        }
    )
    passthrough = row_as_struct(encoded if keep_ids else encoded.drop("ids"))
    rows = encoded.select(
        passthrough.withField("decoded", lit(False)).alias("row"),
        col("ids").alias("items"),
    )
    joined = _lookup_and_concat(
        rows, encoded.sparkSession.createDataFrame(piece_table), missing=b""
    )
    text = make_valid_utf8(substr("joined", lit(len(separator) + 1)).cast("string"))
    return joined.select(col("row").withField("decoded", text).alias("row")).select(
        "row.*"
    )


def compute_digests(
    encoded: DataFrame, vocabulary: Vocabulary, keep_ids: bool = False
) -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256 columns computed from `ids`.

    These allow comparing two runs or tokenizers without transferring the ids. ids_sha256 hashes
    the space-separated decimal ids, and decoded_sha256 hashes the decoded text.
    """
    ids_string = concat_ws(" ", col("ids").cast("array<string>"))
    summary_columns = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(ids_string, 256),
    }
    decoded = decode(encoded.withColumns(summary_columns), vocabulary, keep_ids)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def _lookup_and_concat(
    df: DataFrame, lookup_table: DataFrame, missing: bytes
) -> DataFrame:
    """Look up each row's items in a small (item, bytes) table and concatenate their values.

    Maps (row, items) to (row, joined). A broadcast join keeps a row's items contiguous, so they
    can be reassembled in a streaming pass, whereas a groupBy would sort and shuffle every item in
    the corpus. Sending a row to Python costs far more than a join, so items are processed in
    chunks, with one join per lane.
    """
    last_chunk = floor((greatest(size("items"), lit(1)) - 1) / NUM_LANES).cast("int")
    chunks = df.select("*", explode(sequence(lit(0), last_chunk)).alias("position"))
    chunks = chunks.selectExpr(
        "if(position = 0, row, null) AS row",
        "position",
        *(
            f"get(items, position * {NUM_LANES} + {n}) AS item{n}"
            for n in range(NUM_LANES)
        ),
    )
    for n in range(NUM_LANES):
        lane_lookup = broadcast(lookup_table.toDF(f"key{n}", f"part{n}"))
        chunks = chunks.join(lane_lookup, col(f"item{n}") == col(f"key{n}"), "left")
    values = (
        expr(f"coalesce(part{n}, if(item{n} IS NULL, X'', X'{missing.hex()}'))")
        for n in range(NUM_LANES)
    )
    parts = chunks.select("row", "position", concat(*values).alias("part"))
    schema = StructType([parts.schema["row"]]).add("joined", BinaryType())
    return map_batches(parts, _concatenate, schema)


def _concatenate(batches: Batches) -> Batches:
    """Concatenate each row's parts, buffering the last row because it may span batches."""
    rows: list[pa.Array] = []
    values: list[bytearray] = []
    buffered_bytes, last_position = 0, -2

    def flush_rows(count: int) -> pa.RecordBatch:
        buffered_rows = pa.concat_arrays(rows)
        columns = {
            "row": buffered_rows[:count],
            "joined": pa.array(values[:count], pa.binary()),
        }
        rows[:], values[:] = [buffered_rows[count:]], values[count:]
        return pa.record_batch(columns)

    for batch in filter(len, batches):
        positions = batch["position"].to_numpy()
        if np.any((np.diff(positions, prepend=last_position) != 1) & (positions != 0)):
            raise RuntimeError("the join did not keep the items of a row in order")
        last_position = positions[-1]
        row_starts = np.flatnonzero(positions == 0)
        offsets, content = _flatten_binaries(batch["part"], np.dtype("u1"))
        bounds = [*offsets[row_starts].tolist(), len(content)]
        if values:
            values[-1] += content[: bounds[0]].data
        values.extend(
            bytearray(content[start:end].data) for start, end in zip(bounds, bounds[1:])
        )
        rows.append(batch["row"].take(row_starts))
        buffered_bytes += len(content) + len(row_starts)
        if buffered_bytes > SLICE_BYTES and len(values) > 1:
            buffered_bytes = 0
            yield flush_rows(len(values) - 1)
    if values:
        yield flush_rows(len(values))


def _fill_gaps(id_type: np.dtype, batches: Batches) -> Batches:
    """Replace each placeholder with the token ids of the corresponding rare word."""
    placeholder = np.iinfo(id_type).max
    for batch in (
        full_batch[part]
        for full_batch in batches
        for part in slices(full_batch["joined"])
    ):
        offsets, common_ids = _flatten_binaries(batch["joined"], id_type)
        rare_offsets, rare_ids = _flatten_binaries(batch["rare"].flatten(), id_type)
        repeats = np.ones(len(common_ids), np.int32)
        repeats[common_ids == placeholder] = np.diff(rare_offsets)
        ids = np.repeat(common_ids, repeats)
        ids[ids == placeholder] = rare_ids
        list_offsets = np.concatenate(([0], np.cumsum(repeats)))[offsets].astype(
            np.int32
        )
        id_lists = pa.ListArray.from_arrays(list_offsets, ids.astype(np.int32))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})


def _pack_ids(id_type: np.dtype, ids: list[list[int]]) -> pa.Array:
    """Pack each id list into a binary value, which is much smaller to shuffle than an array."""
    content = np.fromiter(chain.from_iterable(ids), id_type)
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32) * np.int32(
        id_type.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _flatten_binaries(
    values: pa.Array, item_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary array into (offsets, items), with offsets measured in items."""
    if not len(values):
        return np.zeros(1, np.int32), np.empty(0, item_type)
    values = values.cast(pa.binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    items = np.frombuffer(content[int(offsets[0]) : int(offsets[-1])], item_type)
    return (offsets - offsets[0]) // item_type.itemsize, items
