"""Document quality rules, evaluated once and stored in a ledger for reuse across policies.

The ledger holds each document's metrics and a bitmask of the rules it fails. A policy is a bitmask
of the rules it enforces. Applying policies, comparing them and running rule ablations therefore
need only bitwise operations and never reread the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from settlebook.llm.runtime import (
    make_arrow_udf,
    checkpoint_to_storage,
    text_or_empty,
    row_as_struct,
)

_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = (b"...", "…".encode())
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Non-ASCII characters count as letters to avoid penalising non-Latin scripts.
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class QualityMetrics(NamedTuple):
    """Inputs to the quality rules. Words are split on ASCII whitespace and lines on line feeds."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters among # * $ % & | < >
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated word trigram
    n_lines: int  # non-blank lines
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_letterless_words: int
    n_capitals: int  # characters from A to Z
    top_word_count: int  # occurrences of the most frequent word


def measure(text: bytes) -> QualityMetrics:
    """Compute quality metrics over a full UTF-8 encoded text."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = set()
    if len(trigram_counts) < len(trigrams):
        starts = (
            start
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
        )
        repeated_positions = {start + offset for start in starts for offset in range(3)}
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(b"".join(words).translate(None, _CONTINUATION_BYTES)),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_letterless_words=len(words)
        - sum(map(word_counts.get, filter(_LETTER.search, word_counts))),
        n_capitals=len(text) - len(text.translate(None, _CAPITALS)),
        top_word_count=max(word_counts.values(), default=0),
    )


# Failure condition for each rule. A rule's position determines its bit. Stored ledgers depend on
# this, so never modify or reorder rules: append a new rule to change a threshold.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines AND n_bullet_lines > 2",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines AND n_ellipsis_lines > 2",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
}
_RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the enforced rules."""
        return sum(_RULE_BITS[name] for name in set(self.rules))

    def broken(self) -> Column:
        """Return a ledger row's failure bits, restricted to the rules this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return self.broken() == 0


# Length and repetition only. Every later version includes these rules.
BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
_FORMAT_RULES = (
    "symbols",
    "odd_word_length",
    "bullet_lines",
    "ellipsis_lines",
    "letterless_words",
)
# Thresholds from Rae et al., "Scaling Language Models", 2021.
WEB_POLICY = Policy(2, (*BASE_POLICY.rules, *_FORMAT_RULES, "some_repeated_lines"))
# Allows good prose with a repeated footer, and rejects mostly uppercase text and lists of links.
CURRENT_POLICY = Policy(
    3,
    (
        *BASE_POLICY.rules,
        *_FORMAT_RULES,
        "mostly_repeated_lines",
        "shouting",
        "one_word_dominates",
    ),
)
POLICIES = (BASE_POLICY, WEB_POLICY, CURRENT_POLICY)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return doc_id, quality metrics and failure_bits for each (doc_id, text) row.

    Writes to the new directory `path`, or to scratch storage by default. Null text is treated as
    empty and fails `too_short`; long text is not truncated. Duplicate rows, duplicate ids and null
    ids are preserved. Other columns are ignored. Empty input produces empty output.
    """
    ledger = _evaluate_rules(docs, col("doc_id").cast("long").alias("doc_id"))
    if path is None:
        return checkpoint_to_storage(ledger, "quality-ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add kept, policy_version and rejected_by (the enforced rules that failed) to the ledger."""
    failed_rules = (
        when(policy.broken().bitwiseAND(bit) != 0, name)
        for name, bit in _RULE_BITS.items()
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "rejected_by": concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each rule, with one row per (policy_version, rule).

    `broken_by` counts the documents that fail the rule. `kept` and `kept_words` count the documents
    and words the policy retains. The `_if_toggled` columns give the same counts with the rule
    removed if it is `enforced`, or added otherwise. The ledger is scanned once and aggregated by
    failure bitmask.
    """
    variants = array(
        *(
            struct(
                lit(policy.version).alias("policy_version"),
                lit(name).alias("rule"),
                lit(bool(policy.mask & bit)).alias("enforced"),
                lit(policy.mask).cast("long").alias("mask"),
                lit(bit).cast("long").alias("bit"),
            )
            for policy in policies
            for name, bit in _RULE_BITS.items()
        )
    )

    def sum_if(col_name: str, condition: str) -> Column:
        return F.sum(when(expr(condition), col(col_name)).otherwise(0))

    passes = "failure_bits & mask = 0"
    passes_if_toggled = "failure_bits & (mask ^ bit) = 0"
    return (
        ledger.groupBy("failure_bits")
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", inline(variants))
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            sum_if("documents", "failure_bits & bit != 0").alias("broken_by"),
            sum_if("documents", passes).alias("kept"),
            sum_if("words", passes).alias("kept_words"),
            sum_if("documents", passes_if_toggled).alias("kept_if_toggled"),
            sum_if("words", passes_if_toggled).alias("kept_words_if_toggled"),
        )
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of `docs` that pass the policy, preserving all columns.

    Rules are evaluated map-side, as in `build_ledger`, so no text is shuffled. Null and empty texts
    are dropped as too short. Only the text column affects the result.
    """
    return (
        _evaluate_rules(docs, row_as_struct(docs).alias("row"))
        .filter(policy.keeps())
        .select("row.*")
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics_schema = ", ".join(f"{name} long" for name in QualityMetrics._fields)
    metrics = make_arrow_udf(measure, metrics_schema)(text_or_empty().cast("binary"))
    metrics_df = docs.select(passthrough_col, metrics.alias("measured"))
    failure_bits = (
        expr(RULES[name]).cast("long") * bit for name, bit in _RULE_BITS.items()
    )
    return metrics_df.select(metrics_df.columns[0], "measured.*").withColumn(
        "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )
