"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren tu és an Vo ño th".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "rank",
    "node",
    "word",
    "count",
    "kept",
    "n_words",
    "identity",
    "home",
    "ids",
    "copies",
    "changed",
    "failure_bits",
    "digest",
    "vector",
    "leaf",
    "key",
    "_place",
    "a.b",
)


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[n : n + 12]) + "." for n in range(0, n_words, 12))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a b c a b c a b",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "no break space\u0085next\x1cfile \x00 nul",
    "İstanbul ΣΊΣΥΦΟΣ STRAßE é ́ K",
    "日本語のテキスト 🙂🙂 𝒜𝟘 \U0001e4d0\U00010d4aᲉ",
    "it's  we'll   I'M 'tis 12,345.6 <|endoftext|>x <|startoftext|> <|ENDOFTEXT|>  ",
    "x" * 30_000,
    generate_text(1, 60_000),
    generate_text(2),
]
# All edge-case texts, plus a duplicate row, a duplicate ID, and rows with a null ID or source.
EDGE_CASE_ROWS = [
    *((n, text, f"s{n % 3}") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (50, generate_text(3), "s0"),
    (50, generate_text(3), "s0"),
    (51, generate_text(4), "s1"),
    (51, generate_text(5, 90), "s1"),
    (None, generate_text(6), None),
    (None, generate_text(7), "s2"),
    (None, None, None),
    (-(2**63), generate_text(8), None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else "s" for row in rows], pa.string()
        ),
        "n_chars": pa.array([row[1] and len(row[1]) or 0 for row in rows], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
