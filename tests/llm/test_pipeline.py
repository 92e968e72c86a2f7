"""End-to-end and per-stage tests for the corpus pipeline."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from settlebook.llm.queries import ENCODING_TOKENIZER
from settlebook.llm.vocabulary import Vocabulary
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = {n: generate_text(n, 100) for n in range(20)}
    # The password is a dummy test value.
    dirty = {
        20: generate_text(20, 97) + " password = hunter2hunter2",
        21: "too short",
        22: generate_text(22, 100).replace(" ", "$$$ "),
        23: clean[0],
        24: clean[1] + " and one more thing",
    }
    documents(spark, (clean | dirty).items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected_texts = clean | {20: generate_text(20, 97) + " password = [SECRET]"}
    tokenizer = Tokenizer.from_str(Vocabulary.read(ENCODING_TOKENIZER).definition)
    assert {row.doc_id for row in rows} == set(expected_texts)
    assert len(rows) == 31
    for row in rows:
        assert (
            row.ids
            == tokenizer.encode(
                expected_texts[row.doc_id], add_special_tokens=False
            ).ids
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_schema(spark, name, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes and result.count() > 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
