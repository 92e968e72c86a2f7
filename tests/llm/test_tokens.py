"""Compare token counts, encoding and decoding with the reference tokenizer run on full texts."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from settlebook.llm import bpe, token_counts
from settlebook.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from settlebook.llm.vocabulary import Vocabulary, WordTable
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　᠎́'.<|1é٣²Σİ🙂",
    "  ",
    "'s",
    "ll",
    "Word",
    "<|endoftext|>",
]


def generate_random_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))


ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_random_text(n), "s") for n in range(1_500)),
]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, ENCODING_TOKENIZER])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.read(request.param)


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


def get_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("common_words", [0, 300])
def test_token_counts_match_reference_tokenizer(
    spark, vocabulary, tokenizer, common_words
):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    expected = [
        (doc_id, len((text or "").encode()), len(get_token_ids(tokenizer, text)))
        for doc_id, text, _ in ROWS
    ]
    assert sort_rows(
        token_counts.count_tokens(docs_df, vocabulary, common_words)
    ) == sort_rows(expected)


@pytest.mark.parametrize("common_words", [0, 300, 10**6])
def test_encode_and_decode_match_reference_tokenizer(
    spark, vocabulary, tokenizer, common_words
):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    decoded_df = bpe.decode(
        bpe.encode(docs_df, vocabulary, common_words), vocabulary, keep_ids=True
    )
    expected_ids = [
        (doc_id, get_token_ids(tokenizer, text)) for doc_id, text, _ in ROWS
    ]
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    id_arrays_sql = "array(), null, array(158, 224), array(172, 253, 64, 128), array(999999, 5, null)"
    encoded_df = spark.sql(
        f"SELECT 1 AS row, 2 AS items, 3 AS decoded, explode(array({id_arrays_sql})) AS ids"
    )
    for row in bpe.decode(encoded_df, vocabulary, keep_ids=True).collect():
        non_null_ids = [token_id for token_id in row.ids or [] if token_id is not None]
        assert row == (
            1,
            2,
            tokenizer.decode(non_null_ids, skip_special_tokens=False),
            row.ids,
        )


def test_pre_tokenization_matches_reference_across_code_points():
    vocabulary = Vocabulary.read(COUNTING_TOKENIZER)
    pre_tokenizer = Tokenizer.from_str(vocabulary.definition).pre_tokenizer
    for start in range(0, 0x40000, 0x800):
        text = "".join(
            f"a{chr(n)}1{chr(n)}."
            for n in range(start, start + 0x800)
            if start != 0xD800
        )
        expected = [
            text[begin:end] for _, (begin, end) in pre_tokenizer.pre_tokenize_str(text)
        ]
        assert vocabulary.pre_tokens(text) == expected


def test_word_table_broadcast_size_is_bounded(spark, vocabulary):
    word_col = when(col("id") < 500, "hot").when(col("id") < 1_000, "long" * 10)
    words_df = spark.range(3_000).select(
        word_col.otherwise(col("id").cast("string")).alias("word")
    )
    table = WordTable.of(
        words_df, vocabulary, token_counts._count_token_ids, "int", common_words=100
    )
    assert [row.word for row in table.common.collect()] == ["hot"]
    assert table.rare.count() == 2_001


def test_rejects_tokenizer_that_merges_across_word_boundaries():
    config = json.loads(Vocabulary.read(COUNTING_TOKENIZER).definition)
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError):
        Vocabulary(json.dumps(config))


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs_df = documents(spark, [])
    assert token_counts.count_tokens(docs_df, vocabulary).count() == 0
    assert bpe.compute_digests(bpe.encode(docs_df, vocabulary), vocabulary).count() == 0
