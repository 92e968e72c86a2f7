"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from settlebook.llm.jaccard import JaccardJoin, remove_near_duplicates
from settlebook.llm.shingles import choose_required_matches, profiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(lowercase_ascii(text))
    offsets = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[n : n + width]) for n in offsets)


def cluster_brute_force(rows, threshold=0.75, width=5):
    """Return (doc_id, n_shingles, component_id) rows and edges between distinct shingle sets."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in sorted(rows)}
    class_ids = {}
    for doc_id, shingle_set in shingle_sets.items():
        class_ids.setdefault(shingle_set, doc_id)
    component_ids, edges = {doc_id: doc_id for doc_id in shingle_sets}, set()
    for (a, x), (b, y) in combinations(shingle_sets.items(), 2):
        if x and Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold)):
            if x != y:
                edges.add(tuple(sorted((class_ids[x], class_ids[y]))))
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                d: low if c == high else c for d, c in component_ids.items()
            }
    return [(d, len(shingle_sets[d]), component_ids[d]) for d in shingle_sets], edges


def generate_near_duplicates(
    seed: int, count: int, max_words: int
) -> list[tuple[int, str]]:
    """Generate near-duplicates with random IDs by applying small edits to earlier texts."""
    rng = random.Random(seed)
    texts = [
        split_words(generate_text(seed + n, rng.randint(3, max_words)))
        for n in range(8)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 4)] = rng.choices(
                "a b C c d".split(), k=rng.randint(0, 4)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity, width, longest", [(0.75, 5, 90), (0.6, 1, 90), (0.9, 2, 250)]
)
def test_edges_and_components_match_brute_force(spark, similarity, width, longest):
    rows = generate_near_duplicates(width, 220, longest)
    join = JaccardJoin(
        documents(spark, rows), similarity, width, home_bytes=4_000, holders_per_slice=3
    )
    components, edges = cluster_brute_force(rows, similarity, width)
    assert len(edges) > 50
    assert sort_rows(join.links().select("class_id", "other_class_id")) == sort_rows(
        edges
    )
    assert sort_rows(join.components()) == sort_rows(components)


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    words = [f"w{n}" for n in range(104)]
    extra = [
        (100, " ".join(words)),
        (101, "\n".join(words[:79]).upper()),
        (102, " ".join(words[26:])),
        (103, "ONE"),
        (104, ""),
        (105, generate_text(1, 59_000)),
        (106, generate_text(6)),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra))
    texts = dict(
        sorted(
            (row[0], row[1] or "")
            for row in EDGE_CASE_ROWS + extra
            if row[0] is not None
        )
    )
    expected, _ = cluster_brute_force(texts.items())
    component_ids = {doc_id: component_id for doc_id, _, component_id in expected}
    assert [component_ids[n] for n in range(101, 107)] == [100, 102, 3, 104, 11, 106]
    assert sort_rows(JaccardJoin(docs).components()) == sort_rows(expected)

    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = deduped_df.collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        [(n,) for n in {*component_ids.values()}] + [(None,)] * 3
    )
    assert all(
        (row.text or "") == texts[row.doc_id] for row in rows if row.doc_id is not None
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = split_words(generate_text(0, 200))
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(1_500)
    ]
    candidate_counts = []
    verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        candidate_counts.append(pairs.count())
        return verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert sort_rows(components_df.groupBy("component_id").count()) == [(0, 1_500)]
    assert sum(candidate_counts) < 10 * len(rows)


def test_prefix_extension_stops_at_frequent_shingles():
    assert choose_required_matches(np.array([2] * 40), base=30, size=400) == 8
    assert (
        choose_required_matches(np.array([2] * 32 + [100_000] * 8), base=30, size=400)
        == 3
    )
    assert (
        choose_required_matches(np.array([2] * 30 + [100_000] * 10), base=30, size=400)
        == 1
    )
    assert choose_required_matches(np.array([2]), base=1, size=1) == 1


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().count() == 0


def test_skewed_id_is_deduplicated_before_shingling(spark, monkeypatch):
    shingled_rows = []

    def profiles_spy(texts_df, *args):
        shingled_rows.extend(texts_df.collect())
        return profiles(texts_df, *args)

    monkeypatch.setattr("settlebook.llm.jaccard.profiles", profiles_spy)
    max_text = "z " + generate_text(1)
    rows = [
        *((5, f"a {n}") for n in range(3_000)),
        (5, max_text),
        (9, max_text),
        (None, max_text),
    ]
    deduped_df = remove_near_duplicates(documents(spark, rows)).select("doc_id", "text")
    assert sort_rows(shingled_rows) == [(5, max_text), (9, max_text)]
    assert sort_rows(deduped_df) == [(5, max_text), (None, max_text)]
