"""Column functions for JSON documents stored as strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_overlap,
    concat,
    encode,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType

from settlebook.functions import ColumnOrName, as_column
from settlebook.model import build_schema

# By default, Spark's JSON parser accepts single quotes and NaN, which are not valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Most metadata is a flat object of unescaped strings, which a regex validates faster than a parser.
SIMPLE_MEMBER_PATTERN = r'"[^"\\\x00-\x1f]*+": ?"[^"\\\x00-\x1f]*+"'
SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{(?:{SIMPLE_MEMBER_PATTERN}(?:, ?{SIMPLE_MEMBER_PATTERN})*+)?\}}\z"
)

# Matches a quoted string, a run of non-structural characters, or a single bracket or comma.
JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"{}\[\],]++|.'


def is_object(document: ColumnOrName) -> Column:
    """Check whether the string is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the string is
    wrapped in an array with a sentinel, which must parse as the second and last element.
    """
    document = as_column(document)
    sentinel = octet_length(document)
    wrapped = concat(
        lit("["), document, lit(',{"_end":'), sentinel.cast("string"), lit("}]")
    )
    end_values = from_json(wrapped, "array<struct<_end:string>>", STRICT_JSON_OPTIONS)[
        "_end"
    ]
    has_valid_sentinel = F.slice(end_values, 2, 2).eqNullSafe(
        array(sentinel.cast("string"))
    )
    parses_as_object = document.rlike(r"^\s*\{") & has_valid_sentinel
    return document.isNotNull() & (
        document.rlike(SIMPLE_OBJECT_PATTERN) | parses_as_object
    )


def member(document: ColumnOrName, key: str, value_type: DataType) -> Column:
    """Extract a top-level number or boolean by key; return null if missing or of another type."""
    value = from_json(document, build_schema(**{key: value_type}), STRICT_JSON_OPTIONS)[
        key
    ]
    return when(has_key_at_any_depth(document, [key]) & is_object(document), value)


def top_level_keys(document: ColumnOrName) -> Column:
    """Return the distinct top-level keys in code point order, or null if not a JSON object."""
    return when(
        is_object(document), sort_array(array_distinct(json_object_keys(document)))
    )


def has_key_at_any_depth(document: ColumnOrName, keys: Sequence[str]) -> Column:
    """Check whether a well-formed document contains any of the keys at any depth, ignoring case.

    Quotes inside a JSON string are escaped, so a quoted word between a brace or comma and a colon
    can only be a key. No parsing is needed, which makes this a cheap guard for the other checks.
    """
    keys_pattern = "|".join("".join(map(_json_char_pattern, key)) for key in keys)
    return as_column(document).rlike(rf'(?i)[{{,]\s*+"(?:{keys_pattern})"\s*+:')


def has_top_level_key(document: ColumnOrName, keys: Sequence[str]) -> Column:
    """Check whether the string is a JSON object with any given top-level key (case-sensitive)."""
    return (
        has_key_at_any_depth(document, keys)
        & is_object(document)
        & _has_any_key(document, keys)
    )


def drop_top_level_keys(document: ColumnOrName, keys: Sequence[str]) -> Column:
    """Remove the given top-level keys from a JSON object; return any other input unchanged.

    The remaining members are copied verbatim. A round trip through a map or a variant would
    reformat numbers, lose precision and reject duplicate keys.
    """
    document = as_column(document)
    retained = F.filter(
        _split_members(document),
        lambda text: ~_has_any_key(_wrap_in_braces(text), keys),
    )
    return when(
        has_top_level_key(document, keys), _wrap_in_braces(array_join(retained, ", "))
    ).otherwise(document)


def _json_char_pattern(character: str) -> str:
    """Build a regex that matches one key character, either literally or as a Unicode escape."""
    cases = sorted({character.lower(), character.upper()})
    return (
        "(?:"
        + "|".join([re.escape(character), *(rf"\\u{ord(c):04x}" for c in cases)])
        + ")"
    )


def _has_any_key(document: ColumnOrName, keys: Sequence[str]) -> Column:
    return arrays_overlap(json_object_keys(document), lit(list(keys)))


def _wrap_in_braces(text: Column) -> Column:
    return concat(lit("{"), text, lit("}"))


def _split_members(document: Column) -> Column:
    """Split a JSON object on its top-level commas into `"key": value` strings."""
    encoded = encode(document, "UTF-8")

    def build_state(
        depth: Column, start: Column, position: Column, members: Column
    ) -> Column:
        return struct(
            depth.alias("depth"),
            start.alias("start"),
            position.alias("position"),
            members.alias("members"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        ends_member = (acc.depth == 1) & token.isin(",", "}")
        text = substring(encoded, acc.start, acc.position - acc.start).cast("string")
        return build_state(
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int"),
            when(ends_member | (acc.depth == 0), acc.position + 1).otherwise(acc.start),
            acc.position + octet_length(token),
            when(ends_member, array_append(acc.members, trim(text))).otherwise(
                acc.members
            ),
        )

    initial_state = build_state(lit(0), lit(1), lit(1), array().cast("array<string>"))
    return aggregate(
        regexp_extract_all(document, lit(JSON_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
    ).members
