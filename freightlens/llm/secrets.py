"""Secrets in texts: literal patterns, and encoded keys and tokens confirmed by their structure.

Three literal kinds are reported as they stand: ``assign`` (a password-like name with a value),
``access`` (cloud access key ids) and ``hex`` (long hexadecimal strings). Two more kinds are
reported only after decoding a candidate and reading what it holds:

* ``key``: base64 or hexadecimal text whose bytes are a private key: DER (a sequence whose nested
  lengths add up and whose fields are those of an RSA, DSA, PKCS#8 or SEC 1 key), the OpenSSH format
  (a magic string and length-prefixed fields), or a whole key file that holds one of these;
* ``token``: a signed web token whose first part decodes to a JSON object naming an algorithm.

Offsets count code points; ends are exclusive. A null text has no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.frames import free_name

#: The literal kinds: pattern, the group whose length counts and its least length.
LITERALS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*LITERALS, "key", "token"]

#: DER sequences begin with the byte 0x30, OpenSSH keys with their magic string and key files with dashes.
#: Lines may be indented, or joined by escaped line breaks as in JSON.
BASE64_START = re.compile(r"(?=(?:M[A-P]|b3BlbnNzaC1r|LS0tLS1CRUdJTi)[A-Za-z0-9+/]{30})")
HEX_START = re.compile(r"(?=(?:30|6[fF]70656[eE]737368)[0-9a-fA-F]{60})")
LINE_BREAK = r"(?:[ \t]*(?:[\r\n]|\\+[rn]))+[ \t]*"
KEY_LINE = re.compile(rf"(?:{LINE_BREAK})?([A-Za-z0-9+/]+)")
HEX_DIGITS = re.compile(r"[0-9a-fA-F]+")
KEY_FILE = re.compile(rb"(?:-----BEGIN [^-]+-----.+?-----END [^-]+-----\s*)+", re.DOTALL)
#: No key or key file is longer, in bytes.
LONGEST_KEY = 1 << 18
#: Nor is a line break with its indentation, in characters.
LONGEST_GAP = 256
SIGNED_TOKEN = re.compile(r"ey[JA][A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

OPENSSH = b"openssh-key-v1\x00"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
REPLACEMENT = "[REDACTED]"


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """``(tag, start, end)`` of the DER element at ``at``; None where its length is malformed."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        wide = size & 0x7F
        if not 1 <= wide <= 4 or start + wide > len(data):
            return None
        size, start = int.from_bytes(data[start : start + wide], "big"), start + wide
    return tag, start, start + size


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``data[at:end]`` exactly, or None."""
    out = []
    while at < end:
        found = _element(data, at)
        if found is None or found[2] > end:
            return None
        out.append(found)
        at = found[2]
    return out


def _der_key(data: bytes) -> int:
    """Length of the DER private key that ``data`` begins with, or 0."""
    outer = _element(data, 0)
    if outer is None or outer[0] != SEQUENCE or outer[2] > len(data):
        return 0
    parts = _elements(data, outer[1], outer[2])
    if not parts:
        return 0
    tags = [tag for tag, _, _ in parts]

    def names_algorithm(part: tuple[int, int, int]) -> bool:
        inner = _elements(data, part[1], part[2])
        return bool(inner) and inner[0][0] == OBJECT_ID

    # RSA keys hold nine integers, DSA keys six.
    numbers = tags[:9] == [INTEGER] * 9 or tags == [INTEGER] * 6
    sec1 = tags[:2] == [INTEGER, OCTETS] and data[parts[0][1] : parts[0][2]] == b"\x01"
    pkcs8 = tags[:3] == [INTEGER, SEQUENCE, OCTETS] and names_algorithm(parts[1])
    encrypted = tags == [SEQUENCE, OCTETS] and names_algorithm(parts[0])
    return outer[2] if numbers or sec1 or pkcs8 or encrypted else 0


def _openssh_key(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with, or 0."""
    if not data.startswith(OPENSSH):
        return 0
    at = len(OPENSSH)

    def skip(at: int) -> int:
        return at + 4 + int.from_bytes(data[at : at + 4], "big") if at + 4 <= len(data) else len(data) + 1

    for _ in range(3):  # cipher, key derivation and its options
        at = skip(at)
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    if not 1 <= keys <= 64:
        return 0
    for _ in range(keys + 1):  # the public keys, then the private part
        at = skip(at)
    return at if at <= len(data) else 0


def _key_file(data: bytes) -> int:
    """Length of the key files that ``data`` begins with, or 0 if they hold no private key."""
    found = KEY_FILE.match(data)
    return found.end() if found and _base64_keys(found[0].decode("latin-1")) else 0


def _private_key(data: bytes) -> int:
    return _der_key(data) or _openssh_key(data) or _key_file(data)


def _expected(head: bytes) -> int:
    """How many bytes have to be read for the key that begins with ``head``, or 0 if none does."""
    outer = _element(head, 0)
    size = outer[2] if outer and outer[0] == SEQUENCE else 0 if head[0] == SEQUENCE else LONGEST_KEY
    return size if size <= LONGEST_KEY else 0


def _base64_keys(text: str) -> list[tuple[int, int]]:
    """Places of base64 keys; one may begin anywhere, also in a line or block of other base64 text."""
    out, end = [], 0
    for found in BASE64_START.finditer(text):
        start = found.start()
        wanted = _expected(base64.b64decode(text[start : start + 8])) if start >= end else 0
        digits, lines, at = "", [], start
        while (missing := -(-wanted * 8 // 6) - len(digits)) > 0 and (line := KEY_LINE.match(text, at, at + max(missing, LONGEST_GAP))):
            lines.append((len(digits), line.start(1)))
            digits, at = digits + line[1][:missing], line.end()
        digits += "A" if len(digits) % 4 == 1 else ""
        size = _private_key(base64.b64decode(digits + "=" * (-len(digits) % 4)))
        if size:
            last = -(-size * 8 // 6)
            before, begin = max(line for line in lines if line[0] < last)
            end = begin + last - before
            while text[end : end + 1] == "=":
                end += 1
            out.append((start, end))
    return out


def _hex_keys(text: str) -> list[tuple[int, int]]:
    out, end = [], 0
    for found in HEX_START.finditer(text):
        start = found.start()
        wanted = _expected(binascii.unhexlify(text[start : start + 12])) if start >= end else 0
        digits = HEX_DIGITS.match(text, start, start + 2 * wanted) if wanted else None
        size = _private_key(binascii.unhexlify(digits[0][: len(digits[0]) // 2 * 2])) if digits else 0
        if size:
            end = start + 2 * size
            out.append((start, end))
    return out


def _names_algorithm(token: str) -> bool:
    head = token.partition(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the secrets in a text, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    spans = []
    for kind, (pattern, group, least) in LITERALS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    spans += [("key", *s) for s in sorted({*_base64_keys(text), *_hex_keys(text)})]
    spans += [("token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if _names_algorithm(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None) -> str | None:
    """The text with every stretch covered by secrets replaced by ``REPLACEMENT``."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("stop", T.IntegerType()))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """``find_secrets`` over a text column."""
    return pd.Series([[{"kind": k, "start": a, "stop": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """``redact`` over a text column."""
    return pd.Series([redact(t) for t in texts], dtype=object)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document its secrets as ``kind:start:stop`` text, counts of the literal kinds and their hash.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the literal spans), spans (all).
    """
    found = docs.select("doc_id", secret_spans("text").alias("found"))
    literal = F.filter("found", lambda s: s["kind"].isin(*LITERALS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in LITERALS]
    return found.select("doc_id", *counts, F.sha2(_written(literal), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced; ``n_chars``, where present, follows the new text.

    Rows without secrets stay exactly as they are.
    """
    clean = free_name(docs, "clean_text")
    out = docs.withColumn(clean, redacted("text"))
    changed = ~F.col(clean).eqNullSafe(F.col("text"))
    new = {"text": F.col(clean), "n_chars": F.when(changed, F.length(clean).cast("long")).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None}
    return out.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])
