"""Secrets left in texts: assigned passwords and keys, access-key ids, long hex strings and vendor tokens.

One pass of an Aho-Corasick automaton finds the keywords of every kind. Regular expressions then run anchored
at those hits only, never over the whole text. Vendor tokens carry a checksum of their own, which must hold.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.documents import map_texts, read_documents
from churnlens.llm.spans import count_kind, spans_text

#: Kinds in the order that breaks ties between spans starting together.
KINDS = ["assign", "access", "hex", "vendor"]

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_VENDOR = re.compile(r"(?:gh[oprsu]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

_KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "vendor": ["gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"],
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The six characters that end a vendor token: the CRC-32 of its body in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


# The expression tried at a kind's hits, and what its match must also satisfy.
_RULES = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (_ACCESS, lambda m: len(m[0]) >= 18),
    "hex": (_HEX, lambda m: len(m[0]) >= 16),
    "vendor": (_VENDOR, lambda m: token_checksum(m[1]) == m[2]),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Keywords in lower case; four hex digits in a row are the keyword of a hex string."""
    words: dict[str, list[str]] = {}
    for kind, keywords in _KEYWORDS.items():
        for word in keywords:
            words.setdefault(word, []).append(kind)
    for digits in product("0123456789abcdef", repeat=4):
        words.setdefault("".join(digits), []).append("hex")
    found = ahocorasick.Automaton()
    for word, kinds in words.items():
        found.add_word(word, (len(word) - 1, kinds))
    found.make_automaton()
    return found


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then kind; the matches of a kind do not overlap."""
    low = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only: positions stay
    ends, out = dict.fromkeys(KINDS, 0), []
    for last, (before, kinds) in _automaton().iter(low):
        start = last - before
        for kind in kinds:
            if start >= ends[kind]:
                pattern, holds = _RULES[kind]
                if match := pattern.match(text, start):
                    ends[kind] = match.end()
                    if holds(match):
                        out.append((kind, start, match.end()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id` and `spans`, an array of (kind, start, end) in code points, end exclusive.

    Texts that are NULL, empty or without secrets have no spans.
    """

    def work(texts: list[str]) -> dict[str, list]:
        return {"spans": [[{"kind": k, "start": a, "end": b} for k, a, b in secrets_in(t)] for t in texts]}

    return map_texts(docs, work, "spans array<struct<kind: string, start: bigint, end: bigint>>")


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    spans = F.col("spans")
    base = KINDS[:3]
    return find_secrets(read_documents(spark, source)).select(
        "doc_id",
        *[count_kind(spans, k).alias(f"n_{k}") for k in base],
        F.sha2(spans_text(spans, base), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
        count_kind(spans, "vendor").alias("n_vendor"),
    )
