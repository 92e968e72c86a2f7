"""Count the tokens in each document without materializing its token ids."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from settlebook.llm.runtime import (
    make_arrow_udf,
    checkpoint_to_storage,
    select_doc_texts,
)
from settlebook.llm.vocabulary import MAX_COMMON_WORDS, Vocabulary, WordTable


def count_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each (doc_id, text) row, matching the tokenizer.

    Each distinct pre-token is encoded once, and its token count is joined to the per-document
    pre-token frequencies. Common pre-tokens use a broadcast join and are aggregated map-side, so
    only rare ones are shuffled.

    Null text is treated as empty (zero tokens), and long texts are not truncated. Duplicate rows,
    duplicate ids and null ids each produce their own output row. Other columns are ignored. Empty
    input produces empty output.
    """
    texts_df = select_doc_texts(docs_df)
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pre_tokens(text: str) -> tuple[list[str], list[int]]:
        counts = Counter(broadcast_vocab.value.pre_tokens(text))
        return list(counts), list(counts.values())

    pre_token_counts = make_arrow_udf(
        count_pre_tokens, "word array<string>, frequency array<int>"
    )(col("text"))
    frequencies_df = texts_df.select(doc_key, pre_token_counts.alias("tally")).select(
        "document", "tally.frequency", posexplode("tally.word").alias("index", "word")
    )
    frequency = col("frequency")[col("index")].cast("long")
    frequencies_df = frequencies_df.select(
        "document", "word", frequency.alias("frequency")
    )
    word_table = WordTable.of(
        frequencies_df, vocabulary, _count_token_ids, "int", common_words
    )

    token_count = (col("frequency") * col("value")).alias("tokens")
    rare_word = when(col("value").isNull(), col("word")).alias("word")
    partial_sums_df = (
        frequencies_df.join(broadcast(word_table.common), "word", "left")
        .groupBy("document.doc_id", "document.text_hash", rare_word)
        .agg(F.sum("frequency").alias("frequency"), F.sum(token_count).alias("tokens"))
    )
    partial_sums_df = checkpoint_to_storage(partial_sums_df, "token-sums").withColumn(
        "document", struct("doc_id", "text_hash")
    )
    common_counts_df = partial_sums_df.filter(col("word").isNull()).select(
        "document", "tokens"
    )
    rare_counts_df = partial_sums_df.join(word_table.rare, "word").select(
        "document", token_count
    )

    # Rows with the same id and text were aggregated together, so divide the sum by their row count.
    sizes_df = texts_df.select(
        doc_key, octet_length("text").cast("long").alias("n_bytes")
    )
    sizes_df = checkpoint_to_storage(sizes_df, "text-sizes")
    totals_df = (
        sizes_df.unionByName(
            common_counts_df.union(rare_counts_df), allowMissingColumns=True
        )
        .groupBy("document")
        .agg(expr("coalesce(sum(tokens), 0) div count(n_bytes)").alias("n_tokens"))
    )
    return sizes_df.join(totals_df, "document").select(
        "document.doc_id", "n_bytes", "n_tokens"
    )


def _count_token_ids(ids: list[list[int]]) -> pa.Array:
    return pa.array(map(len, ids), pa.int32())
