"""Detect private keys and signed tokens by validating their structure."""

from __future__ import annotations

import base64
import json
import re

# ASN.1 field tag patterns for each private key format: RFC 8017, 5958 and 5915, plus OpenSSL's
# DSA format. 02 is INTEGER, 04 is OCTET STRING, 30 is SEQUENCE and 06 is OBJECT IDENTIFIER.
_DER_KEYS = {
    "rsa_private_key": rb"\x02{9}\x30?",
    "dsa_private_key": rb"\x02{6}",
    "pkcs8_private_key": rb"\x02\x30\x04\xa0?\x81?",
    "ec_private_key": rb"\x02\x04\xa0?\xa1?",
    "encrypted_private_key": rb"\x30\x04",
}
# OID prefixes for PKCS #5 and PKCS #12, under which private key ciphers are registered.
_KEY_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
_IDENTIFIER, _SEQUENCE, _CONSTRUCTED = 0x06, 0x30, 0x20
_MAX_DEPTH = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each algorithm in RFC 7518 and 8037.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with optional padding. Return empty bytes if invalid."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), "-_", validate=True)
    except ValueError:
        return b""


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of `data`, or None.

    Public keys and certificates are ignored because they are not secrets. Truncated keys are
    rejected.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_private_key", _openssh_length(data)
        if data[0] == _SEQUENCE:
            _, start, end = _parse_der_header(data, 0, len(data))
            if key_type := _der_key_kind(_parse_der_fields(data, start, end)):
                return key_type, end
    except (ValueError, IndexError):
        pass
    return None


def is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Check whether the segments form a JWT with a valid signature size for its algorithm."""
    try:
        algorithm = json.loads(from_base64(header))["alg"]
        has_claims = isinstance(json.loads(from_base64(claims)), dict)
        return has_claims and len(from_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _parse_der_header(data: bytes, offset: int, limit: int) -> tuple[int, int, int]:
    """Return (tag, content start, content end) for the DER element at `offset`."""
    tag = data[offset]
    length = data[offset + 1]
    start = offset + 2
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[offset + 2 : start])
        if length < 0x80:
            raise ValueError("not the shortest form of the length")
    if start + length > limit:
        raise ValueError("an element is longer than what holds it")
    return tag, start, start + length


def _parse_der_fields(
    data: bytes, offset: int, end: int, depth: int = 0
) -> list[tuple[int, bytes | list]]:
    """Recursively parse DER elements into (tag, content) pairs. They must fill the range exactly."""
    if depth > _MAX_DEPTH:
        raise ValueError("nested deeper than any key")
    fields = []
    while offset < end:
        tag, start, offset = _parse_der_header(data, offset, end)
        is_constructed = tag & _CONSTRUCTED
        fields.append(
            (
                tag,
                (
                    _parse_der_fields(data, start, offset, depth + 1)
                    if is_constructed
                    else data[start:offset]
                ),
            )
        )
    return fields


def _der_key_kind(fields: list[tuple[int, bytes | list]]) -> str | None:
    tags = bytes(tag for tag, _ in fields)
    key_type = next(
        (name for name, pattern in _DER_KEYS.items() if re.fullmatch(pattern, tags)),
        None,
    )
    if key_type is None:
        return None
    (first_tag, first_value), (_, second_value) = fields[:2]
    if first_tag == _SEQUENCE:
        tag, cipher_oid = first_value[0]
        return (
            key_type
            if tag == _IDENTIFIER and cipher_oid.startswith(_KEY_CIPHERS)
            else None
        )
    is_algorithm_valid = (
        key_type != "pkcs8_private_key" or second_value[0][0] == _IDENTIFIER
    )
    return key_type if first_value in (b"\0", b"\1") and is_algorithm_valid else None


def _openssh_length(data: bytes) -> int:
    """Return an OpenSSH key's length by parsing its cipher, KDF, public keys and private section."""
    offset = len(_OPENSSH_MAGIC)

    def read_bytes(length: int) -> bytes:
        nonlocal offset
        offset += length
        if offset > len(data):
            raise ValueError("a field is longer than the key")
        return data[offset - length : offset]

    def read_field() -> bytes:
        return read_bytes(int.from_bytes(read_bytes(4)))

    cipher, _, _ = read_field(), read_field(), read_field()
    public_keys = [read_field() for _ in range(int.from_bytes(read_bytes(4)))]
    private = read_field()
    # An unencrypted private section starts with two identical check integers.
    if (
        not public_keys
        or len(private) < 8
        or (cipher == b"none" and private[:4] != private[4:8])
    ):
        raise ValueError("the private part is missing or broken")
    return offset
