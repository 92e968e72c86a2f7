"""Tests for secret detection and redaction. All credentials are synthetic and grant no access."""

from __future__ import annotations

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm.key_formats import detect_private_key
from settlebook.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    make_edge_case_documents,
    generate_text,
)

random_bytes = random.Random(0).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_fields(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def token(header: dict, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


# Structurally valid private keys with random bytes as key material.
DER_ALGORITHM_ID = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
SAMPLE_KEYS = {
    "rsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(129)) for _ in range(8)),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        DER_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_fields(random_bytes(51), b"abcdabcd" + random_bytes(128)),
}


def confirmed(text: str) -> list[tuple[str, str]]:
    return [(f.kind, text[f.start : f.end]) for f in find_secrets(text) if f.confirmed]


def scan_with_regex(text: str) -> list[tuple[str, int, int]]:
    keyword_pattern = "(?ai:(password|passwd|secret|token|api_?key))"
    assignments = re.finditer(
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    findings = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "ſecret",
    "toKen",
    "=",
    ": ",
    "'",
    "AKIA",
    "Z" * 8,
    "0a" * 6,
    "é",
    " ",
    "x",
]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_findings_match_reference_regexes(text):
    assert [finding[:3] for finding in find_secrets(text)] == scan_with_regex(text)


@pytest.mark.parametrize("kind", SAMPLE_KEYS)
def test_detects_exact_private_key_span_in_every_encoding(kind):
    lines = textwrap.wrap(encode_base64(SAMPLE_KEYS[kind]), 64)
    base64_variants = [
        separator.join(lines) for separator in ("", "\n", "\r\n   ", "\\n", " ")
    ]
    for encoded_key in [
        *base64_variants,
        SAMPLE_KEYS[kind].hex(),
        SAMPLE_KEYS[kind].hex().upper(),
    ]:
        for prefix, suffix in (
            ("é ", " and more"),
            ("KEY-----\\n", "\nwords"),
            ("KEY-----", "-----END"),
        ):
            assert confirmed(prefix + encoded_key + suffix) == [(kind, encoded_key)]
    encoded_pem = encode_base64(
        f"-----BEGIN KEY-----\n{base64_variants[1]}\n-----END KEY-----\n".encode()
    )
    assert confirmed(f"data: {encoded_pem}") == [(kind, encoded_pem)]


def test_malformed_keys_public_keys_and_random_bytes_are_not_confirmed():
    rsa_key = SAMPLE_KEYS["rsa_private_key"]
    public_key = encode_der(0x30, DER_ALGORITHM_ID, encode_der(3, random_bytes(64)))
    for data in (
        rsa_key[:-9],
        rsa_key[:9] + b"\x03" + rsa_key[10:],
        public_key,
        b"0" + random_bytes(600),
        random_bytes(600),
    ):
        assert confirmed(encode_base64(data)) == confirmed(data.hex()) == []
    assert (
        confirmed(
            encode_base64(
                SAMPLE_KEYS["openssh_private_key"].replace(b"abcdabcd", b"abcdabce")
            )
        )
        == []
    )


def test_corrupted_keys_do_not_raise():
    rng = random.Random(1)
    for _ in range(20_000):
        data = bytearray(rng.choice(list(SAMPLE_KEYS.values())))
        for _ in range(rng.randint(1, 3)):
            data[rng.randrange(24)] = rng.choice(
                [0, 1, 2, 4, 6, 0x30, 0x80, 0x84, 0xFF]
            )
        detect_private_key(bytes(data))


def test_jwt_requires_known_algorithm_and_matching_signature_length():
    signed_token = token({"alg": "HS256", "typ": "JWT"}, 32)
    assert confirmed(f"Bearer {signed_token}. Next") == [("signed_token", signed_token)]
    for header, signature_bytes in (
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 32),
        ({"alg": []}, 32),
        ({"a": 12}, 32),
    ):
        assert confirmed(token(header, signature_bytes)) == []


def test_redaction_masks_all_secrets_and_preserves_other_text(spark):
    rows = [
        (1, f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}.'),
        (
            2,
            f"{generate_text(0, 50_000)} {encode_base64(SAMPLE_KEYS['ec_private_key'])} end",
        ),
    ]
    redacted_df = redact_secrets(documents(spark, rows))
    expected = [
        'é token = "[SECRET]" and [SECRET].',
        f"{generate_text(0, 50_000)} [SECRET] end",
    ]
    assert sort_rows(redacted_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected, 1)
    ]
    assert sort_rows(scan_secrets(redacted_df)) == [(1, []), (2, [])]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    assert sort_rows(scan_secrets(docs_df)) == sort_rows(
        (row[0], []) for row in EDGE_CASE_ROWS
    )
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert sort_rows(redact_secrets(docs_df)) == sort_rows(docs_df)
    assert scan_secrets(documents(spark, [])).count() == 0
