"""Tests for source mixing with subset-sum budget fitting."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from settlebook.llm.mixing import cyclic_weights, fit_budget, mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    make_edge_case_documents,
    split_words,
)


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_matches_brute_force_optimum(histogram, fraction):
    lengths, counts = map(np.array, zip(*sorted(histogram.items(), reverse=True)))
    budget = int(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    min_error = min(
        abs(lengths @ c - budget) for c in product(*(range(n + 1) for n in counts))
    )
    assert (selected >= 0).all() and (selected <= counts).all()
    assert abs(lengths @ selected - budget) == min_error


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(20_000, 0, -1)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3 + 1
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget
    assert selected / counts == pytest.approx(1 / 3, rel=1e-3)


def test_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(0)
    rows = []
    for source, remaining in {"B": 1_000, "a": 4_000, "é": 6_000, None: 5_000}.items():
        while remaining:
            n_words = min(remaining, rng.randint(1, 60))
            rows.append((len(rows), "w " * n_words, source))
            remaining -= n_words
    docs = documents(spark, rows)
    plan = plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), 1.25, 2).collect()
    # Of 20,000 words, the two weight-5 sources are capped at 12,000 total. The rest is split 2:1.
    targets = {"B": 2_000, "a": 16_000 / 3, "é": 8_000 / 3, None: 10_000}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )

    shuffled = documents(spark, rows[::-1], 7)
    weights = cyclic_weights(shuffled, (5, 2, 1))
    assert sort_rows(plan_mix(shuffled, weights, 1.25, 2)) == sort_rows(plan)
    assert sort_rows(plan_mix(shuffled, weights, 1.25, 2, seed=1)) != sort_rows(plan)


def test_plan_covers_edge_case_rows_and_mix_matches_plan(spark):
    docs = make_edge_case_documents(spark)
    weights = cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights, 1.5, 2).collect()
    expected = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)

    mixed = mix(docs, weights, 1.5, 2)
    assert mixed.columns == docs.columns
    actual = Counter(
        (row.doc_id, row.source, len(split_words(row.text))) for row in mixed.collect()
    )
    assert actual == Counter(row[:3] for row in plan for _ in range(row.copies))


def test_upsamples_duplicate_ids_evenly_and_preserves_columns(spark):
    rows = [(7, "same two")] * 9_000 + [(7, f"other {n}") for n in range(1_000)]
    docs = documents(spark, rows).withColumn("tags", create_map(lit("text"), "text"))
    mixed = mix(docs, cyclic_weights(docs, (1,)), 1.5, 2).collect()
    copies = Counter(row.text for row in mixed)
    assert len(mixed) == 15_000 and len(copies) == 1_001
    assert 9_000 <= copies.pop("same two") <= 18_000 and set(copies.values()) <= {1, 2}
    assert all(row.tags == {"text": row.text} for row in mixed)


def test_source_without_weight_is_excluded_even_if_budget_is_unmet(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c d e", "y"), (3, None, "z")])
    weights = spark.sql("VALUES ('x', 1), ('z', 1) AS t(source, weight)")
    plan = plan_mix(docs, weights, 10, 3).select("doc_id", "target", "taken")
    assert sort_rows(plan) == [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, (1,)), 1.5, 2).count() == 0
