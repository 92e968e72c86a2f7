"""Tests for fuzzy license notice matching against brute-force edit distance over word spans."""

from __future__ import annotations

import random
import re

import pytest

from settlebook.llm.licenses import NOTICES, Notice, find_notices, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    lowercase_ascii,
    make_edge_case_documents,
)


def tokenize_notice(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for n, y in enumerate(b):
            row.append(min(prev_row[n] + (x != y), prev_row[n + 1] + 1, row[n] + 1))
    return row[-1]


def test_seed_filter_finds_all_matches_within_max_edits():
    rng = random.Random(0)
    for _ in range(1_200):
        notice = rng.choice(NOTICES)
        # Deliberately corrupt the notice with random edits.
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "aei lé", k=rng.randint(0, 1)
            )
        text = f"so {''.join(chars)} it"
        words = tokenize_notice(text)
        spans = (
            " ".join(words[a:b])
            for a in range(len(words))
            for b in range(a + 1, len(words) + 1)
        )
        candidates = (
            s for s in spans if abs(len(s) - len(notice.phrase)) <= notice.max_edits
        )
        min_edits = min(
            (edit_distance(s, notice.phrase) for s in candidates), default=99
        )
        actual = [match.edits for match in find_notices((notice,), text)[1]]
        assert actual == ([min_edits] if min_edits <= notice.max_edits else []), text


def test_match_offsets_refer_to_original_text(spark):
    text = "Ünï 🙂 (CC-BY-NC) cc\nby; ALL rigths  reserved! Emcc by. General Public Licence."
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [
        (m.label, text[m.start : m.end], m.first_word, m.edits) for m in row.matches
    ] == [
        ("cc-by", "CC-BY", 2, 0),
        ("cc-by-nc", "CC-BY-NC", 2, 0),
        ("cc-by", "cc\nby", 5, 0),
        ("reserved", "ALL rigths  reserved", 7, 2),
        ("gpl", "General Public Licence", 12, 1),
    ]
    assert (row.n_words, row.labels, row.score) == (
        15,
        "cc-by,cc-by-nc,gpl,reserved",
        1.0,
    )


def test_finds_all_repeated_and_overlapping_exact_matches():
    assert len(find_notices(NOTICES, "all rights reserved, " * 5_000)[1]) == 5_000
    assert len(find_notices((Notice("echo", "la la", 1),), "la la la la")[1]) == 3


def test_edge_case_rows_have_word_counts_and_no_labels(spark):
    result = scan_licenses(make_edge_case_documents(spark))
    assert sort_rows(result) == sort_rows(
        (n, len(tokenize_notice(text)), [], "", 0.0) for n, text, _ in EDGE_CASE_ROWS
    )


def test_handles_empty_input_and_rejects_invalid_notices(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Notice("any", "ab", 2)])
