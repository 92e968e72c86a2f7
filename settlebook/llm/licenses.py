"""Detect short licence notices in text, using fuzzy matching to tolerate misspellings.

A notice that allows `k` edits is split into `k + 1` seeds, so by the pigeonhole principle at least
one seed matches exactly. A single Aho-Corasick pass finds the seeds of all notices, and the much
slower fuzzy matcher runs only on the words around each hit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)

from settlebook.llm.runtime import make_arrow_udf, select_doc_texts


class Notice(NamedTuple):
    """A phrase that identifies a licence, with its maximum allowed edit distance."""

    label: str
    phrase: str
    max_edits: int


# Phrases that name or declare common licences. Short phrases require an exact match, since even
# one edit would cause false positives on ordinary words.
CORE_NOTICES = (
    Notice("cc-by", "cc by", 0),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
)
NOTICES = (
    *CORE_NOTICES,
    Notice("agpl", "affero general public license", 2),
    Notice("apache-2.0", "apache license version 2", 2),
    Notice("apache-2.0", "spdx license identifier apache 2", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0", 0),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license", 0),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "alle rechte vorbehalten", 2),
    Notice("reserved", "todos los derechos reservados", 3),
    Notice("reserved", "tous droits réservés", 2),
)

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class Match(NamedTuple):
    """A matched notice spanning code points [start, end), starting at word index `first_word`."""

    start: int
    end: int
    first_word: int
    label: str
    phrase: str
    edits: int


_MATCH_SCHEMA = "struct<start long, end long, first_word long, label string, phrase string, edits int>"


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return (doc_id, n_words, matches, labels, score) for each (doc_id, text) row.

    Notices match on word boundaries after lowercasing A-Z and collapsing separators to one space.
    All exact matches are reported; among overlapping fuzzy matches, only the closest is kept.
    `labels` lists the sorted distinct labels. `score` is the fraction of correct characters in the
    best match, or 0 if there is no match.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with
    duplicate or null doc_ids are preserved. Other columns are ignored, and empty input returns an
    empty result.
    """
    notices = tuple(
        dict.fromkeys(n._replace(phrase=_normalize_text(n.phrase)) for n in notices)
    )
    if any(not 0 <= notice.max_edits < len(notice.phrase) for notice in notices):
        raise ValueError("a notice needs more characters than it allows edits")
    scan_udf = make_arrow_udf(
        partial(find_notices, notices), f"n_words long, matches array<{_MATCH_SCHEMA}>"
    )
    scanned = select_doc_texts(docs).select(
        "doc_id", scan_udf(col("text")).alias("scan")
    )
    match_scores = transform(
        "matches", lambda match: 1 - match.edits / length(match.phrase)
    )
    return scanned.select("doc_id", "scan.*").withColumns(
        {
            "labels": format_labels(col("matches")),
            "score": coalesce(array_max(match_scores), lit(0.0)),
        }
    )


def format_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def find_notices(notices: tuple[Notice, ...], text: str) -> tuple[int, list[Match]]:
    """Return the text's word count and its matches, sorted by start offset."""
    normalized = _normalize_text(text)
    candidates = {
        (notice, end_index - seed_end + 1)
        for end_index, seeds in (
            _build_seed_automaton(notices).iter(normalized) if notices else ()
        )
        for notice, seed_end in seeds
    }
    n_words = normalized.count(" ") + bool(normalized)
    if not candidates:
        return n_words, []

    word_starts = [0, *accumulate(len(word) + 1 for word in normalized.split(" "))]
    hits = {
        hit
        for notice, start in candidates
        for hit in _verified(notice, normalized, word_starts, start)
    }
    word_spans = [word.span() for word in _WORD.finditer(text)] if hits else []
    matches, covered_words = [], defaultdict(set)
    for edits, first_word, end_word, notice in sorted(hits):
        if not edits or covered_words[notice].isdisjoint(range(first_word, end_word)):
            covered_words[notice].update(range(first_word, end_word))
            span = word_spans[first_word][0], word_spans[end_word - 1][1]
            matches.append(Match(*span, first_word, notice.label, notice.phrase, edits))
    return n_words, sorted(matches)


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def _verified(
    notice: Notice, normalized: str, word_starts: list[int], start: int
) -> list[tuple[int, int, int, Notice]]:
    """Return (edits, first word, exclusive end word, notice) for matches starting near `start`."""
    max_edits, hits = notice.max_edits, []

    def find_words_near(offset: int) -> range:
        return range(
            bisect_left(word_starts, offset - max_edits),
            bisect_right(word_starts, offset + max_edits),
        )

    for first_word in find_words_near(start):
        for end_word in find_words_near(
            word_starts[first_word] + len(notice.phrase) + 1
        ):
            candidate = normalized[word_starts[first_word] : word_starts[end_word] - 1]
            edits = max_edits + 1
            # The matcher accepts any alignment within the bound, so tighten it to find the minimum.
            while edits and (
                match := _compile_fuzzy_pattern(notice.phrase, edits - 1).fullmatch(
                    candidate
                )
            ):
                edits = sum(match.fuzzy_counts)
            if edits <= max_edits:
                hits.append((edits, first_word, end_word, notice))
    return hits


@cache
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")


@cache
def _build_seed_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to its (notice, end offset in the phrase) pairs."""
    seeds = defaultdict(list)
    for notice in notices:
        n_seeds = notice.max_edits + 1
        bounds = [len(notice.phrase) * n // n_seeds for n in range(n_seeds + 1)]
        for start, end in zip(bounds, bounds[1:]):
            seeds[notice.phrase[start:end]].append((notice, end))
    automaton = ahocorasick.Automaton()
    for seed, occurrences in seeds.items():
        automaton.add_word(seed, occurrences)
    automaton.make_automaton()
    return automaton
