"""Word shingles of a text as 64-bit hashes, computed with numpy inside Spark tasks.

Words are runs of bytes other than space and tab to carriage return, with A-Z lower-cased.
A text of ``width`` words or more has one hash per run of ``width`` words; a shorter text has
one hash for its whole sequence; a text without words has none.  Hashes are stable across
machines, processes and runs.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_SEGMENT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C55)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C55, -1, 1 << 64))
_IN_WORD = np.ones(258, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b)])) for b in (_BASE, _BASE_INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segment_words(data: bytes) -> np.ndarray:
    """Each word's bytes as digits of a number in the base, modulo 2 ** 64, from running sums."""
    raw = np.frombuffer(data, np.uint8)
    in_word = np.zeros(len(raw) + 2, bool)
    np.take(_IN_WORD, raw, out=in_word[1:-1], mode="clip")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(16, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * power[:len(raw)], out=sums[1:])
    ends = sums[edges]
    return mix((ends[1::2] - ends[::2]) * inverse[edges[::2]])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order, with A-Z lower-cased."""
    return exact_word_hashes((text or "").encode("utf-8", "surrogatepass").lower())


def exact_word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of unchanged bytes.  Long texts are hashed in segments cut at white space."""
    parts, start = [], 0
    while start < len(data):
        gap = _SPACE.search(data, start + _SEGMENT)
        end = gap.start() if gap else len(data)
        parts.append(_segment_words(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Distinct shingle hashes of ``text`` in ascending order."""
    words = word_hashes(text)
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, np.uint64(span))
    for k in range(span):
        total = total * _BASE + words[k:len(words) - span + 1 + k]
    return distinct(mix(total))
