"""Tests for the quality ledger, filtering policies and rule ablations."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

# Synthetic low-quality texts, keyed by the rule they violate.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": " ".join([generate_text(0, 30).replace("\n", " ")] * 2),
    "symbols": generate_text(0).replace(" ", "## "),
    "odd_word_length": generate_text(0).replace(" ", "abcdefghijk "),
    "bullet_lines": "- " + generate_text(0).replace("\n", "\n- "),
    "ellipsis_lines": generate_text(0).replace(".", "..."),
    "letterless_words": generate_text(0) + "".join(f" {n}" for n in range(1000, 1040)),
    "shouting": generate_text(0).upper(),
    "one_word_dominates": generate_text(0).replace(" ", " home "),
}


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k for n, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(database=None, deadline=None)
@given(st.text("ab #é🙂\n\r\x1c ", max_size=60))
def test_metrics_match_reference(text):
    assert quality.measure(text.encode())[:5] == compute_reference_metrics(text)


def test_computes_metrics_for_all_edge_case_rows(spark):
    ledger = quality.build_ledger(make_edge_case_documents(spark))
    expected = [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sort_rows(ledger.select(ledger.columns[:6])) == sort_rows(expected)


def test_rules_reject_low_quality_text_and_keep_clean_text(spark):
    texts = [generate_text(0, 50), *LOW_QUALITY_TEXTS.values()]
    results = quality.apply_policy(
        quality.build_ledger(documents(spark, enumerate(texts)))
    )
    clean, *low_quality_rows = results.orderBy("doc_id").collect()
    assert (clean.kept, clean.failure_bits, clean.rejected_by) == (True, 0, "")
    for rule, row in zip(LOW_QUALITY_TEXTS, low_quality_rows):
        assert not row.kept and rule in row.rejected_by.split(",")


def test_saved_ledger_supports_all_policies_and_ablations(spark, tmp_path):
    footer = generate_text(9, 60) + "\nback to top" * 5
    docs = documents(
        spark, enumerate([generate_text(0), footer, *LOW_QUALITY_TEXTS.values()])
    )
    quality.build_ledger(docs, str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))

    def get_accepted_ids(policy):
        return {
            row.doc_id
            for row in quality.apply_policy(ledger, policy).filter("kept").collect()
        }

    assert get_accepted_ids(quality.CURRENT_POLICY) == {0, 1}
    assert (
        1
        not in get_accepted_ids(quality.WEB_POLICY)
        < get_accepted_ids(quality.BASE_POLICY)
    )

    rules = list(quality.RULES)
    failures = [
        {r for r in rules if row.failure_bits >> rules.index(r) & 1}
        for row in ledger.collect()
    ]
    ablations = quality.compute_ablations(ledger).collect()
    assert len(ablations) == len(rules) * len(quality.POLICIES)
    for row in ablations:
        enforced = set(quality.POLICIES[row.policy_version - 1].rules)
        assert row.enforced == (row.rule in enforced)
        assert row.broken_by == sum(row.rule in names for names in failures)
        assert row.kept == sum(not names & enforced for names in failures)
        assert row.kept_if_toggled == sum(
            not names & (enforced ^ {row.rule}) for names in failures
        )


def test_filter_preserves_row_contents_and_matches_ledger(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = quality.filter_by_policy(docs)
    expected_df = quality.apply_policy(quality.build_ledger(docs)).filter("kept")
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        expected_df.select("doc_id")
    )
    assert set(sort_rows(filtered_df)) < set(sort_rows(docs))


def test_empty_input_returns_no_rows(spark):
    ledger = quality.build_ledger(documents(spark, []))
    assert (
        quality.apply_policy(ledger).count()
        == quality.compute_ablations(ledger).count()
        == 0
    )
