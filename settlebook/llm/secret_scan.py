"""Detection and redaction of credentials in text.

Three regex patterns report possible secrets without validation. Other long base64 or hex strings
are mostly harmless, so they are decoded and reported only if they parse as a private key or a
signed token.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from settlebook.llm.key_formats import from_base64, is_signed_token, detect_private_key
from settlebook.llm.runtime import (
    make_arrow_udf,
    text_or_empty,
    select_doc_texts,
    row_as_struct,
)

MASK = "[SECRET]"
# Finding kinds detected by regex alone, in the order they are reported at the same offset.
PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_LOWER_HEX = re.compile(r"[0-9a-f]{24,}")

# Prefilter: all findings except assignments lie in or start with such a run, which is rare in prose.
_CANDIDATE_RUN = re.compile(r"[A-Za-z0-9+/_.-]{20}")
_JWT = re.compile(r"(?<![\w-])(?=(e[wy][\w-]{8,}+)\.([\w-]++)\.([\w-]++))", re.ASCII)
_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
# Lines of a key may be separated by literal newlines or, inside JSON, by escaped ones.
_LINE_BREAK = r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
_BASE64_LINE = re.compile(r"(?:\\[rn])?+([\w+/-]{40,}+={0,2})", re.ASCII)
_NEXT_LINE = re.compile(rf"(?<!=)(?:{_LINE_BREAK}|\x20)([\w+/-]++={{0,2}})", re.ASCII)
# Upper bound on a base64-encoded key's length; a 16,384-bit RSA key takes 12,500 characters.
_MAX_KEY_LENGTH = 1 << 15
# Base64 prefixes of a DER sequence, an OpenSSH key, a PEM file, JSON and a signed token.
_BASE64_SECRET_PREFIXES = ("M", "b3BlbnNzaC1r", "LS0tLS1CRUdJ", "ey", "ew", "ZXlK")


class Finding(NamedTuple):
    """A match spanning code points [start, end). The secret itself begins at `secret_start`."""

    kind: str
    start: int
    end: int
    secret_start: int
    confirmed: bool


_FINDINGS_SCHEMA = "array<struct<kind string, start int, end int, secret_start int, confirmed boolean>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return (doc_id, findings) for each (doc_id, text) row; see `find_secrets`.

    Null text is treated as empty, and long text is not truncated. Duplicate rows, duplicate ids and
    null ids are preserved. Other columns are ignored. Empty input produces empty output.
    """
    findings = make_arrow_udf(find_secrets, _FINDINGS_SCHEMA)(col("text"))
    return select_doc_texts(docs).select("doc_id", findings.alias("findings"))


def redact_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every secret in `text` with `mask`, preserving all rows and columns of `docs`.

    Only the value of an assignment is redacted. If an `n_chars` column exists, it is updated for
    redacted rows. Null text, empty text and text without secrets pass through unchanged.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in find_secrets(text)
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redacted_text = make_arrow_udf(redact, "string")(text_or_empty())
    row = col("row").withField("text", coalesce("changed", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("changed").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    df = docs.select(row_as_struct(docs).alias("row"), redacted_text.alias("changed"))
    return df.select(row.alias("row")).select("row.*")


def find_secrets(text: str) -> list[Finding]:
    """Return possibly overlapping findings sorted by start, with pattern kinds first on ties.

    - assign: a name such as password or api_key, set to a value of six characters or more.
    - access: an access key id, AKIA followed by sixteen characters or more.
    - hex: 24 lower-case hex digits or more.
    - Confirmed kinds: signed_token, and private keys labelled by their encoding.
    """
    lowered = text.encode().lower().decode()
    findings = [
        Finding("assign", *match.span(), match.start(2), False)
        for match in _ASSIGNMENT.finditer(lowered if "=" in text or ":" in text else "")
        if len(match[2]) >= _MIN_VALUE_LENGTH
    ]
    if first_candidate := _CANDIDATE_RUN.search(text):
        for kind, pattern in (("access", _ACCESS_KEY), ("hex", _LOWER_HEX)):
            spans = (
                match.span()
                for match in pattern.finditer(text, first_candidate.start())
            )
            findings += [
                Finding(kind, start, end, start, False) for start, end in spans
            ]
        findings += [
            Finding(kind, start, end, start, True)
            for kind, start, end in _find_confirmed_secrets(text)
        ]
    return sorted(findings, key=lambda finding: finding.start)


def _find_confirmed_secrets(
    text: str, unwrap: bool = True
) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each candidate that parses as a signed token or private key."""
    for match in _JWT.finditer(text) if ".e" in text else ():
        if is_signed_token(*match.groups()):
            yield "signed_token", match.start(), match.end(3)
    # Replace the dashes around PEM labels, which would otherwise match as URL-safe base64.
    text, cursor = text.replace("-----", "#####"), 0
    while line := _BASE64_LINE.search(text, cursor):
        start, cursor = line.span(1)
        for match in _HEX.finditer(text, start, cursor):
            if key := detect_private_key(
                bytes.fromhex(match[0][: len(match[0]) // 2 * 2])
            ):
                yield key[0], match.start(), match.start() + 2 * key[1]
        if text.startswith(_BASE64_SECRET_PREFIXES, start) and (
            key := _detect_base64_secret(text, start, cursor, unwrap)
        ):
            kind, cursor = key
            yield kind, start, cursor


def _detect_base64_secret(
    text: str, start: int, end: int, unwrap: bool
) -> tuple[str, int] | None:
    """Return (kind, end) if `text[start:end]` is the first line of a base64 secret, else None.

    A key encodes its own length, so trailing words are excluded from the span. With `unwrap`,
    decoded content such as a PEM file embedded in a config is also scanned, one level deep.
    """
    line_spans = [(start, end)]
    line_width = end - start
    while end - line_spans[-1][0] >= line_width and end - start < _MAX_KEY_LENGTH:
        if not (next_line := _NEXT_LINE.match(text, end)):
            break
        line_spans.append(next_line.span(1))
        end = next_line.end()
    encoded = "".join(
        text[line_start:line_end] for line_start, line_end in line_spans
    ).rstrip("=")
    decoded = from_base64(encoded[:-1] if len(encoded) % 4 == 1 else encoded)
    if key := detect_private_key(decoded):
        kind, length = key[0], math.ceil(key[1] * 4 / 3)
    elif unwrap and (
        nested := next(
            _find_confirmed_secrets(decoded.decode("latin-1"), unwrap=False), None
        )
    ):
        kind, length = nested[0], len(encoded)
    else:
        return None
    end = (
        next(
            islice(
                (offset for span in line_spans for offset in range(*span)),
                length - 1,
                None,
            )
        )
        + 1
    )
    return kind, end + len(text[end : end + 2]) - len(text[end : end + 2].lstrip("="))
