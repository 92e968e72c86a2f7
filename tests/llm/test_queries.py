"""Tests for the corpus queries on sample data against SQL or Python reference implementations."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from settlebook.catalog import public_functions, sql_of
from settlebook.llm import queries
from settlebook.llm.vocabulary import Vocabulary
from tests.comparing import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_secret_scan import scan_with_regex

QUERIES_WITH_SQL = [
    query for query in public_functions(queries).values() if sql_of(query)
]


@pytest.fixture(scope="module")
def tables(data_root) -> dict[str, pa.Table]:
    """Load the sample tables and append edge-case documents and duplicate pages."""
    docs, pages, embeddings, labels = (
        pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "pages", "embeddings", "labels")
    )
    short_texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 1_000]
    edge_cases = [
        {"doc_id": -1 - n, "text": text} for n, text in enumerate(short_texts * 2)
    ]
    duplicates = [
        {**page, "page_id": -1 - n} for n, page in enumerate(pages[:9].to_pylist() * 2)
    ]
    return {
        "documents": pa.concat_tables(
            [docs, pa.Table.from_pylist(edge_cases, docs.schema)]
        ),
        "pages": pa.concat_tables(
            [pages, pa.Table.from_pylist(duplicates, pages.schema)]
        ),
        "embeddings": embeddings.sort_by("vec_id"),
        "labels": labels,
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"].to_pylist()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, data_dir, query):
    conn = duckdb.connect()
    for name, table in tables.items():
        conn.register(name, table)
    expected = conn.sql(sql_of(query)).to_arrow_table()
    assert_tables_equal(
        query(spark, data_dir).toArrow().select(expected.column_names), expected
    )


def test_quality_policy_matches_labels(spark, tables, data_dir):
    labels = {
        row["doc_id"]: bool(row["quality"]) for row in tables["labels"].to_pylist()
    }
    rows = queries.quality_verdicts(spark, data_dir).filter("n_words >= 50").collect()
    is_correct = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_all_shards_are_used_and_resharding_only_moves_rows_to_new_shard(
    spark, data_dir, texts
):
    rows = queries.shard_placements(spark, data_dir).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}


def test_each_source_meets_target_word_count_exactly(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).dropna(subset="source").collect()
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    assert words_by_source == {row.source: round(row.target) for row in rows}


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, tables, data_dir):
    vectors = np.array(tables["embeddings"]["embedding"].to_pylist())
    expected = {
        (q, n)
        for q in range(0, len(vectors), 100)
        for n in find_exact_neighbours(vectors, q)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_secret_spans_and_digests_match_regex_reference(spark, data_dir, texts):
    expected_spans = {
        n: ",".join(":".join(map(str, s)) for s in scan_with_regex(text))
        for n, text in texts.items()
    }
    rows = queries.secret_findings(spark, data_dir).collect()
    assert any(expected_spans.values())
    assert {row.doc_id: (row.spans, row.base_sha256) for row in rows} == {
        doc_id: (spans, sha256(spans)) for doc_id, spans in expected_spans.items()
    }


def test_token_counts_and_digests_match_reference_tokenizers(spark, data_dir, texts):
    counting_tokenizer, encoding_tokenizer = (
        Tokenizer.from_str(Vocabulary.read(name).definition)
        for name in (queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER)
    )
    counts, digests = set(), set()
    for doc_id, text in texts.items():
        n_tokens = len(counting_tokenizer.encode(text, add_special_tokens=False))
        counts.add((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
        ids = encoding_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = encoding_tokenizer.decode(ids, skip_special_tokens=False)
        digests.add(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert set(map(tuple, queries.token_counts(spark, data_dir).collect())) == counts
    assert set(map(tuple, queries.bpe_round_trip(spark, data_dir).collect())) == digests
