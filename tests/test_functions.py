"""Test column expressions against plain Python reference implementations."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType

from settlebook.functions import documents, times
from settlebook.functions.exact import rounded_ratio
from settlebook.functions.text import normalize_text, row_hash
from settlebook.instants import (
    HOUR,
    TICK,
    UTC,
    ceil_instant,
    floor_instant,
    months_before,
)
from settlebook.model import BOOLEAN, DOUBLE
from tests.building import NOON, columns, corrupt_texts, records, values
from tests.odd_tables import METADATA

PII_KEYS = ("cpf", "holder_name")
# Synthetic test data; several documents are intentionally malformed.
JSON_DOCUMENTS = [
    *METADATA,
    '{"cpf":1,"big":123456789012345678901234567890123456789012.10,"tiny":1E-400,"one":1.0}',
    '\n{\t"é\\"}": "\\\\",\r\n"holder_name" : {"a": [1, {"b": ",]"}]} , "z": [[],{}] }\n',
    '{"memo": "' + 'long \\" ✓ ' * 20_000 + '", "cpf": 1}',
    '{"list": [' + "1," * 20_000 + '1], "cpf": 1}',
    '{"\\u0043P\\u0066": 1}',
    '{"a": "\\\\", "x": {"cpf": 1}}',
    '{"_end": {"cpf": 2}}',
    '{"cpf": NaN}',
    '{"cpf": 1,}',
    '{"cpf": 01}',
    '{"cpf": "raw\ttab"}',
    '{"cpf": "\\x"}',
    '{"cpf": 1}{"cpf": 2}',
    '{"cpf": 1},{"cpf": 2}',
    '{"cpf": 1}]',
    '"cpf"',
]


def members(text: str) -> list | None:
    """Return a JSON object's key-value pairs with numbers verbatim, or None for any other input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    hooks = {
        "parse_int": str.encode,
        "parse_float": str.encode,
        "parse_constant": reject_constant,
    }
    try:
        value = json.loads(text, object_pairs_hook=tuple, **hooks)
    except ValueError:
        return None
    return list(value) if isinstance(value, tuple) else None


def all_keys(value) -> set[str]:
    if isinstance(value, tuple):
        return {key for name, child in value for key in {name} | all_keys(child)}
    return set().union(*map(all_keys, value)) if isinstance(value, list) else set()


def test_json_functions_match_strict_parser(spark):
    short_docs = [text for text in JSON_DOCUMENTS if 0 < len(text) < 200]
    result_df = columns(
        spark,
        text=JSON_DOCUMENTS + corrupt_texts(short_docs, '{}[]",:\\ \n0-.e', 5_000),
    ).select(
        "text",
        documents.is_object("text").alias("is_object"),
        documents.has_key_at_any_depth("text", PII_KEYS).alias("mentions"),
        documents.has_top_level_key("text", PII_KEYS).alias("on_top"),
        documents.top_level_keys("text").alias("keys"),
        documents.drop_top_level_keys("text", PII_KEYS).alias("scrubbed"),
    )
    for row in records(result_df):
        parsed, snippet = members(row["text"]), row["text"][:80]
        assert row["is_object"] == (parsed is not None), snippet
        assert row["on_top"] == any(key in PII_KEYS for key, _ in parsed or []), snippet
        if parsed is not None:
            assert row["keys"] == sorted({key for key, _ in parsed}), snippet
            has_pii_key = any(
                key.lower() in PII_KEYS for key in all_keys(tuple(parsed))
            )
            assert row["mentions"] == has_pii_key, snippet
        if row["on_top"]:
            assert members(row["scrubbed"]) == [
                m for m in parsed if m[0] not in PII_KEYS
            ], snippet
        else:
            assert row["scrubbed"] == row["text"], snippet


def test_member_requires_matching_json_type(spark):
    texts = [
        json.dumps({"k": value}) for value in (1.5, "1.5", "NaN", True, "true")
    ] + ['{"K": 1}']
    result_df = columns(spark, text=texts).select(
        documents.member("text", "k", DOUBLE).alias("number"),
        documents.member("text", "k", BOOLEAN).alias("flag"),
    )
    assert values(result_df.dropna(how="all")) == [(None, True), (1.5, None)]


def test_rounded_ratio_is_exact_at_and_near_rounding_ties(spark):
    rng = Random(0)
    cases = [
        (rng.randint(-(10**17), 10**17), rng.randint(10, 10**9)) for _ in range(200)
    ]
    cases += [
        (sign * (5 * 10**14 + offset), 10**17)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    df = columns(spark, n=(n for n, _ in cases), d=(d for _, d in cases))
    for n, d, actual in values(
        df.withColumn("q", rounded_ratio("n", "d", DecimalType(22, 2)))
    ):
        cents = int(abs(Fraction(n, d)) * 100 + Fraction(1, 2))
        assert actual == Decimal(cents if n > 0 else -cents).scaleb(-2)


def test_rounded_ratio_returns_null_for_zero_denominator(spark):
    ratio = rounded_ratio(lit(1), lit(0), DecimalType(5, 2))
    assert spark.range(1).select(ratio).first()[0] is None


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    midnights = [
        datetime(*day, tzinfo=UTC) for day in ((1970, 1, 1), (2025, 3, 9), (2024, 3, 1))
    ]
    timestamps = [
        midnight + offset
        for midnight in midnights
        for offset in (-TICK, 0 * TICK, 6 * HOUR)
    ]
    result_df = columns(spark, at=timestamps).select(
        "at",
        times.utc_day("at").alias("day"),
        times.utc_month("at").alias("month"),
        times.utc_hour("at").alias("hour"),
        times.time_bucket("at", HOUR).alias("bucket"),
    )
    assert values(result_df) == sorted(
        (ts, ts.date(), ts.date().replace(day=1), ts.hour, floor_instant(ts, HOUR))
        for ts in timestamps
    )


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2025, 8, 31), 6, date(2025, 2, 28)),
        (date(2024, 2, 29), 24, date(2022, 2, 28)),
        (date(2025, 1, 15), 1, date(2024, 12, 15)),
    ],
)
def test_months_before_clamps_to_month_end(day, months, expected):
    assert months_before(day, months) == expected


def test_floor_and_ceil_preserve_bucket_boundaries():
    assert floor_instant(NOON, HOUR) == ceil_instant(NOON, HOUR) == NOON
    assert ceil_instant(NOON + TICK, HOUR) == NOON + HOUR


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(spark):
    result_df = columns(spark, text=["  PiX ", "\tÉİ K"]).select(
        normalize_text("text").alias("text")
    )
    assert values(result_df, "text") == ["\tÉİ k", "pix"]


def test_row_hash_distinguishes_null_positions(spark):
    df = columns(spark, a=[None, "x", "x", ""], b=["x", None, "", "x"])
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4
