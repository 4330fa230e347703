"""Secrets in texts: assigned credentials, access keys and long hexadecimal runs, with structural confirmation.

A pattern only proposes a candidate. What is reported beyond the plain patterns has been decoded
and parsed: private keys must be whole encodings whose nested lengths add up (or whole cipher blocks, if their header lines name a cipher), and
signed tokens must open with a JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
ANY_CASE_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
ARMOURED = re.compile(r"(?<=PRIVATE KEY-----)(?:[^-]|-(?!----))++(?=-----END)")
HEADER = re.compile(r"^[^:\n]+:.*$", re.MULTILINE)
CIPHER = re.compile(r"^[ \t]*DEK-Info:[^,\n]+,[ \t]*((?:[0-9A-Fa-f]{16}){1,2})[ \t\r]*$", re.MULTILINE)  # with its initial vector
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
PASSWORD_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))  # object identifiers of PKCS #5 and #12
KINDS = ("assign", "access", "hex", "signed", "key")


def unbase64(text: str) -> bytes | None:
    """The bytes of base64 text in either alphabet, padded or not; None if it isn't base64."""
    text = re.sub(r"\s+", "", text).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the first two parts of a dotted token decode to JSON objects and the header names an algorithm."""
    try:
        parts = [json.loads(unbase64(p) or b"") for p in (header, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag and contents of each DER element in ``data``; None unless their lengths fill it exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: an OpenSSH key, or a DER sequence with exactly the fields of a known kind of key.

    These are the nine numbers of an RSA key, the six of a DSA key, the version and octets of an elliptic-curve key, a wrapper that names the
    algorithm and holds one of these or bare octets, and a password-based cipher with the encrypted contents.
    """
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") < 100
    outer = der_elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:  # encrypted: the cipher, then the contents
        cipher = der_elements(inner[0][1])
        return bool(cipher and inner[1][1]) and cipher[0][0] == 0x06 and cipher[0][1].startswith(PASSWORD_CIPHERS)
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1 or inner[0][1][0] > 1 or not all(value for _, value in inner):
        return False
    tags = [tag for tag, _ in inner]
    if tags[:9] == [0x02] * 9 or tags == [0x02] * 6:
        return tags[9:] in ([], [0x30])  # an RSA key may have more than two primes
    optional = {0xA0, 0xA1, 0x81}  # attributes, curve and public key
    if tags[1] == 0x04:
        return inner[0][1][0] == 1 and len(inner[1][1]) >= 16 and optional.issuperset(tags[2:])
    if tags[1:3] != [0x30, 0x04] or not optional.issuperset(tags[3:]):
        return False
    algorithm, held = der_elements(inner[1][1]), der_elements(inner[2][1])
    if not algorithm or algorithm[0][0] != 0x06 or not held or len(held) != 1:
        return False
    tag, value = held[0]
    return tag == 0x04 and len(value) >= 32 or tag == 0x02 and len(value) >= 16 or tag == 0x30 and is_private_key(inner[2][1])


def is_armoured_key(block: str) -> bool:
    """Whether the text between the first and last line of an armoured key is one; line breaks may be written as escapes."""
    lines = re.sub(r"\\+[nr]", "\n", block).replace("\\", "")
    data, cipher = unbase64(HEADER.sub("", lines)), CIPHER.search(lines)
    if data and cipher:
        return len(data) % (len(cipher[1]) // 2) == 0
    return bool(data) and is_private_key(data)


def spans_of(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every finding in code points, sorted; kinds are positions in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    keys = {m.span() for runs in (HEX, ANY_CASE_HEX) for m in runs.finditer(text) if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))}
    if "ey" in text and "." in text:
        found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    armoured = [m.span() for m in ARMOURED.finditer(text) if is_armoured_key(m[0])] if "PRIVATE KEY-----" in text else []
    for m in UNBROKEN.finditer(text):
        if (data := unbase64(m[0])) and is_private_key(data) and not any(a <= m.start() < b for a, b in armoured):
            keys.add(m.span())
    return sorted(found + [(start, 4, end) for start, end in keys.union(armoured)])


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: counts per pattern, a digest of the pattern findings, and all findings.

    Columns: the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the pattern findings as
    ``kind:start:end``, by start and then kind, comma-joined), ``spans`` (all findings, written likewise) and ``n_confirmed``
    (findings that were decoded and parsed). Offsets are code points, ends exclusive. Null texts count as empty,
    repeated rows are scanned one by one, other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = spans_of(text or "")
                base = [s for s in spans if s[1] < 3]
                kinds = [s[1] for s in base]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(written(base).encode()).hexdigest(), written(spans), len(spans) - len(base)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_column, "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_confirmed"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(scan, f"{id_column} {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long")
