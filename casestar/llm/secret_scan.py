"""Secrets in texts: one pass finds keywords, patterns are tried only there, checksums confirm tokens.

An Aho-Corasick automaton reads a text once, whatever the number of keywords.  Only where it
reports one is the kind's pattern tried, anchored at that place, which finds the same leftmost
matches as searching the whole text.  Tokens that carry a checksum count only if it is right.
Kinds without a keyword of their own, such as long hexadecimal runs, are read through a view
of the text in which all their characters look the same, so that a run is a keyword too.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm.batches import values
from casestar.session import read_table

# Views of a text's bytes: letters in lower case, and hexadecimal digits all as 0.
FOLDED = bytes(range(256)).lower()
HEX_DIGITS = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

_BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE_58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def access_token_checksum(body: bytes) -> bytes:
    """The six characters that end a ``gh?_`` token: the CRC-32 of those before, in base 62."""
    rest, digits = zlib.crc32(body), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE_62[digit] + digits
    return digits.encode()


def _checked_base_58(value: bytes) -> bool:
    """Whether the last four bytes of a base-58 key are the double SHA-256 of the others."""
    number = 0
    for c in value.decode():
        number = number * 58 + _BASE_58.index(c)
    raw = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@dataclass(frozen=True)
class Kind:
    """One kind of secret.

    Every match of ``pattern`` begins with one of the ``keywords``, as seen through ``view``;
    no keyword of a kind contains another, so hits come in the order of their places.
    A match that ``confirm`` rejects is dropped, and the search goes on behind it.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    confirm: Callable[[re.Match[bytes]], bool]
    view: bytes = FOLDED


# Kinds known by their form.
BASE_KINDS = (
    Kind(
        "assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", ("0" * 24,), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 24, HEX_DIGITS),
)
# Kinds that carry a checksum: access tokens of code hosts and extended private keys of wallets.
CHECKED_KINDS = (
    Kind(
        "host_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(rb"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
        lambda m: access_token_checksum(m[1]) == m[2],
    ),
    Kind(
        "wallet_key", ("xprv",),
        re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])"),
        lambda m: _checked_base_58(m[0]),
    ),
)
KINDS = BASE_KINDS + CHECKED_KINDS


@cache
def _automata() -> list[tuple[bytes, ahocorasick.Automaton]]:
    """One automaton per view; a hit gives the place of its kind in KINDS and the keyword's length."""
    found = {}
    for place, kind in enumerate(KINDS):
        automaton = found.setdefault(kind.view, ahocorasick.Automaton())
        for keyword in kind.keywords:
            automaton.add_word(keyword, (place, len(keyword)))
    for automaton in found.values():
        automaton.make_automaton()
    return list(found.items())


def secrets_in(text: bytes) -> list[tuple[str, int, int]]:
    """The secrets of a UTF-8 text as (kind, start, end) in code points, by start and then as KINDS lists them."""
    found, ends = [], [0] * len(KINDS)
    for view, automaton in _automata():
        for last, (place, length) in automaton.iter(text.translate(view).decode("latin-1")):
            start = last - length + 1
            if start >= ends[place]:
                match = KINDS[place].pattern.match(text, start)
                if match:
                    ends[place] = match.end()
                    if KINDS[place].confirm(match):
                        found.append((start, place, match.end()))
    found.sort()
    at = _code_points(text, {x for start, _, end in found for x in (start, end)})
    return [(KINDS[place].name, at[start], at[end]) for start, place, end in found]


def _code_points(text: bytes, places: set[int]) -> dict[int, int]:
    """For each byte offset in ``places``, the number of code points before it."""
    at, done, count = {}, 0, 0
    for place in sorted(places):
        count += len(text[done:place].decode())
        at[place] = count
        done = place
    return at


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of spans (kind, start, end), for every row of ``docs`` (doc_id, text).

    Offsets count code points, the end is exclusive.  Spans of one kind are leftmost and don't
    overlap; spans of different kinds may.  A null or empty text has none.  Rows that repeat a
    document each get their own result; other columns are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in secrets_in(text or b"")]
                for text in values(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "secrets"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""

    def of(*kinds: Kind) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin([k.name for k in kinds]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
