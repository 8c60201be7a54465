"""Vectorised word hashing for whole texts: words, and shingles of consecutive words, as 64-bit numbers.

A word's hash is a polynomial over its bytes modulo 2^64, taken from prefix sums, so one NumPy pass over a
text gives every word without a Python loop. Equal words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_NOT_LETTER = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: Texts are hashed in one pass up to this many bytes; the powers of longer ones are made when they come.
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 2 * len(_powers))
        base = np.full(size, _BASE, dtype=np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def word_spans(data: bytes, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; words are runs of bytes that are not marked in `between`."""
    solid = np.concatenate(([False], ~between[np.frombuffer(data, dtype=np.uint8)], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def word_hashes(text: str | None, letters_only: bool = False) -> np.ndarray:
    """One hash per word of the text with A-Z in lower case; empty without words.

    White space ends a word; with `letters_only`, ASCII punctuation does, too.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)
    starts, ends = word_spans(data, _NOT_LETTER if letters_only else _SPACE)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    _grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of `length` words, in order; with fewer words, the whole sequence is the only run."""
    length = min(length, len(words))
    if not length:
        return np.empty(0, dtype=np.uint64)
    last = len(words) - length + 1
    out = np.full(last, length, dtype=np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(_BASE) + words[k : k + last])
    return out
