"""Secret scan: patterns find candidates, and decoding them confirms keys and tokens.

Three plain patterns report assignments of secrets, access key ids and long hex strings.
Encoded keys and signed tokens are reported only when their structure holds: the text
decodes, DER lengths nest exactly, and a token's header is JSON that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "der_key", "signed_token")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGNED_CHARS = 6

_PEM = re.compile(r"-----BEGIN ([A-Z ]{0,40})PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END \1PRIVATE KEY-----")
# The first line of a DER value; it may follow a line end written as backslash and letter, as in JSON strings.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))M[A-Za-z0-9+/]{39,}")
_NEXT_LINE = re.compile(r"(?:\\+[nr]|[ \t]*[\r\n])+[ \t]*([A-Za-z0-9+/]+)")
_PADDING = re.compile(r"={0,2}")
_ESCAPED_END = re.compile(r"\\+[nr]")
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{38,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

_INTEGER, _OCTETS, _BITS, _OBJECT, _SEQUENCE = 0x02, 0x04, 0x03, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER values that fill ``data`` exactly, or None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at : at + n], "big"), at + n
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence laid out as a private or public key."""
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE or not (parts := _fields(outer[0][1])):
        return False
    tags = [tag for tag, _ in parts]
    numbers = len(parts) >= 6 and set(tags) == {_INTEGER}
    curve = tags[:2] == [_INTEGER, _OCTETS]
    wrapped = tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and _names_algorithm(parts[1][1])
    public = tags == [_SEQUENCE, _BITS] and _names_algorithm(parts[0][1])
    return numbers or curve or wrapped or public


def _names_algorithm(data: bytes) -> bool:
    parts = _fields(data)
    return bool(parts) and parts[0][0] == _OBJECT


def _is_openssh_key(data: bytes) -> bool:
    """Whether the length-prefixed names of cipher and key derivation follow the magic bytes."""
    if not data.startswith(_OPENSSH):
        return False
    at = len(_OPENSSH)
    for _ in range(3):
        size = int.from_bytes(data[at : at + 4], "big")
        if at + 4 + size > len(data):
            return False
        at += 4 + size
    return True


def _decoded(text: str, url: bool = False) -> bytes:
    """Base64 text without its padding rules; empty if it is none."""
    text = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if url else None, validate=True)
    except binascii.Error:
        return b""


def _der_key_end(text: str, start: int, end: int) -> int | None:
    """End of the base64 key whose first line is ``text[start:end]``, or None if there is none.

    The length that the DER value states tells how many characters belong to it, so lines
    are joined only as far as the key goes.
    """
    head = _decoded(text[start : start + 8])
    n = head[1] & 0x7F if head[1] >= 0x80 else 0
    if head[0] != _SEQUENCE or n > 4:
        return None
    size = 2 + n + (int.from_bytes(head[2 : 2 + n], "big") if n else head[1])
    lines, missing = [text[start:end]], (size * 4 + 2) // 3 - (end - start)
    while missing > 0 and (m := _NEXT_LINE.match(text, end)):
        lines.append(m[1])
        missing, end = missing - len(m[1]), m.end()
    if missing or not is_der_key(_decoded("".join(lines))):
        return None
    return _PADDING.match(text, end).end()


def _is_signed_token(header: str, body: str) -> bool:
    try:
        head, claims = (json.loads(_decoded(x, url=True)) for x in (header, body))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every secret in ``text``, in characters."""
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= _ASSIGNED_CHARS:
            yield m.start(), 0, m.end()
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()
    if "PRIVATE KEY-----" in text:
        for m in _PEM.finditer(text):
            data = _decoded(_ESCAPED_END.sub("", m[2]))
            if is_der_key(data) or _is_openssh_key(data):
                yield m.start(), 3, m.end()
    for m in _BASE64.finditer(text):
        if end := _der_key_end(text, m.start(), m.end()):
            yield m.start(), 4, end
    for m in _HEX_DER.finditer(text):
        if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            yield m.start(), 4, m.end()
    if "eyJ" in text:
        for m in _TOKEN.finditer(text):
            if _is_signed_token(m[1], m[2]):
                yield m.start(), 5, m.end()


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``secrets``: array of (kind, start, end), by start, then kind.

    Positions count characters, the end is exclusive. The whole text is searched; a
    null or empty text has none. Spans of different kinds may overlap. Other columns
    pass through, except that an own column ``secrets`` is replaced. No shuffle.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(find_secrets(x.as_py() or ""))]
                 for x in texts]
        return pa.array(found, pa.list_(span))

    return docs.withColumn("secrets", scan(F.col(text)))
