"""Find secrets in texts and confirm encoded ones by their structure.

Three written patterns find assigned passwords and tokens, cloud access keys and
long hex strings.  Encoded secrets have no telling words around them, so every
base64 or hex string that starts like a key or a signed token is decoded and
parsed: nested lengths must fit to the last byte, and the parts must be those of
a private key or of a token with a signature.  Certificates, public keys and
strings that only look alike are not reported.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITTEN = ("assign", "access", "hex")
CONFIRMED = ("private_key", "signed_token")
KINDS = WRITTEN + CONFIRMED  # order of spans with one start

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

# A key starts as a DER sequence (0x30) or with the name of the OpenSSH format.
OPENSSH = b"openssh-key-v1\0"
# The patterns open with a letter, by which texts are searched fast, and look behind it afterwards.
KEY_BASE64 = [
    re.compile(r"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\nM))[A-P][A-Za-z0-9+/]{2}"),
    re.compile(r"b3BlbnNzaC1rZXktdjEA"),
]
KEY_HEX = [
    re.compile(r"30(?<![0-9A-Fa-f]30)[0-9A-Fa-f]{60,}"),
    re.compile(r"6[Ff]70656[Ee]7373682[Dd][0-9A-Fa-f]{60,}"),
]
LINE_BREAK = re.compile(r"(?:\s|\\[rn])+")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/]+")
PADDING = re.compile(r"={0,2}")
LARGEST_KEY = 1 << 16  # bytes: lengths of private keys fit two bytes

SIGNED_TOKEN = re.compile(r"(e(?<![A-Za-z0-9_-]e)[wy][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

INTEGER, BITS, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30

SPANS = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: where each secret starts and ends, in code points.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Texts are read whole.
    A null or empty text has no spans, and repeated rows are each reported.  Spans
    are ordered by start, then kind; an encoded key may lie inside an assignment.
    """
    return docs.select("doc_id", "text").mapInArrow(_scanned, SPANS)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each written kind every document holds, and where all secrets are."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in WRITTEN],
        F.sha2(_listed(_of_kinds(*WRITTEN)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def _of_kinds(*kinds):
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in one text."""
    found, lower = [], text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):  # much faster than the pattern, which most texts then skip
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("private_key", *span) for span in _keys(text)]
    found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if _is_signed(m[1], m[2])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(text.as_py() or "")] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, of)], names=["doc_id", "spans"])


# -- encoded keys ---------------------------------------------------------
def _keys(text: str) -> Iterator[tuple[int, int]]:
    """Where private keys lie that are written in base64, also over several lines, or in hex."""
    for m in chain(*(pattern.finditer(text) for pattern in KEY_BASE64)):
        if not _may_fit(binascii.a2b_base64(m[0][:4])):
            continue
        data, _ = _base64_at(text, m.start(), LARGEST_KEY * 4 // 3)
        if size := private_key_size(data):
            _, end = _base64_at(text, m.start(), -(-size * 4 // 3))
            yield m.start(), PADDING.match(text, end).end()
    for m in chain(*(pattern.finditer(text) for pattern in KEY_HEX)):
        digits = m[0][: 2 * LARGEST_KEY]
        if size := private_key_size(bytes.fromhex(digits[: len(digits) // 2 * 2])):
            yield m.start(), m.start() + 2 * size


def _may_fit(head: bytes) -> bool:
    """Whether the first three bytes can open a key: a short, one-byte or two-byte length."""
    return head[0] != SEQUENCE or head[1] in (0x81, 0x82) or 0x20 <= head[1] < 0x80


def _base64_at(text: str, start: int, most: int) -> tuple[bytes, int]:
    """Up to ``most`` base64 characters from ``start`` on, decoded, and where they end; line breaks are passed over."""
    runs, at, end = [], start, start
    while most > 0 and (run := BASE64_RUN.match(text, at, at + most)):
        runs.append(run[0])
        most -= len(run[0])
        at = end = run.end()
        if gap := LINE_BREAK.match(text, at):
            at = gap.end()
    digits = "".join(runs)
    if len(digits) % 4 == 1:
        digits = digits[:-1]
    return binascii.a2b_base64(digits + "=" * (-len(digits) % 4)), end


def private_key_size(data: bytes) -> int | None:
    """How many bytes from the start of ``data`` are one private key; None if they are none."""
    return _openssh_size(data) if data.startswith(OPENSSH) else _der_key_size(data)


def _openssh_size(data: bytes) -> int | None:
    """Cipher, derivation and its options, then as many public keys as counted, then the private part."""
    at = len(OPENSSH)
    left = 3
    counted = False
    while left:
        if at + 4 > len(data):
            return None
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        left -= 1
        if not left and not counted:
            keys = int.from_bytes(data[at : at + 4], "big")
            if not 1 <= keys <= 16:
                return None
            at, left, counted = at + 4, keys + 1, True
    return at if at <= len(data) else None


def _der_key_size(data: bytes) -> int | None:
    outer = _der_item(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE:
        return None
    parts = _der_items(data, outer[1], outer[2])
    tags = [tag for tag, _, _ in parts or ()]
    rsa = tags[:9] == [INTEGER] * 9
    dsa = tags == [INTEGER] * 6
    curve = tags[:2] == [INTEGER, OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}
    wrapped = tags[:3] == [INTEGER, SEQUENCE, OCTETS] and _names_method(data, parts[1])
    locked = tags == [SEQUENCE, OCTETS] and _names_method(data, parts[0])
    return outer[2] if rsa or dsa or curve or wrapped or locked else None


def _names_method(data: bytes, part: tuple[int, int, int]) -> bool:
    inner = _der_items(data, part[1], part[2])
    return bool(inner) and inner[0][0] == OBJECT_ID


def _der_item(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the value at ``at``; None if its length does not fit before ``end``."""
    if at + 2 > end:
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        more = size - 0x80
        if not 1 <= more <= 2 or start + more > end:
            return None
        size, start = int.from_bytes(data[start : start + more], "big"), start + more
    return (data[at], start, start + size) if start + size <= end else None


def _der_items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The values that fill ``at`` to ``end`` exactly; None if they do not."""
    items = []
    while at < end:
        item = _der_item(data, at, end)
        if not item:
            return None
        items.append(item)
        at = item[2]
    return items


# -- signed tokens --------------------------------------------------------
def _is_signed(header: str, payload: str) -> bool:
    """Whether the header names a signature method and the payload is an object."""
    head, body = _json_part(header), _json_part(payload)
    return isinstance(body, dict) and isinstance(head, dict) and isinstance(head.get("alg"), str) and head["alg"].lower() != "none"


def _json_part(part: str):
    try:
        return json.loads(binascii.a2b_base64(part.replace("-", "+").replace("_", "/") + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
