"""Words of whole texts as 64-bit hashes, a column of texts at a time.

The texts of an Arrow array lie behind one another in one buffer, so numpy
finds and hashes the words of all of them in a few passes; no Python object is
made for a word.  A word is a run of UTF-8 bytes that a `WordRule` lets through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class WordRule:
    """`keep[b]` tells whether byte b belongs to a word; `fold[b]` is the byte it counts as."""

    keep: np.ndarray
    fold: np.ndarray


def _rule(separators: list[int]) -> WordRule:
    keep, fold = np.ones(256, bool), np.arange(256, dtype=np.uint8)
    keep[separators] = False
    fold[ord("A"):ord("Z") + 1] += 32
    return WordRule(keep, fold)


#: Runs of anything but white space (U+0020, U+0009 to U+000D); A-Z counts as a-z.
SPACED = _rule([0x20, *range(0x09, 0x0E)])
#: Runs of a-z, 0-9 and everything beyond ASCII; A-Z counts as a-z.
ALPHANUMERIC = _rule([b for b in range(0x80) if not chr(b).isalnum()])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits, so that their order looks random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and where each text begins and ends (NULL: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, size: int = 1 << 21) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``size`` bytes, which bounds the memory that their
    words need; a longer text is a run of its own."""
    _, at = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


@dataclass
class Words:
    """All words of some texts: text i has the words first[i] to first[i+1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words_of(texts: pa.Array, rule: WordRule) -> Words:
    """The words of every text, with byte positions in the joined buffer."""
    data, at = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = rule.keep[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word may end where a text ends and the next one begins without a separator.
    cut = at[(at > 0) & (at < len(data))]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])
    opens[cut] = closes[cut] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(start, at)
    value = powers(_BASE, len(data))
    value *= rule.fold[data].astype(np.uint64) + np.uint64(1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    hashes = (total[end] - total[start]) * powers(_INVERSE, len(data) + 1)[start]
    hashes += (end - start).astype(np.uint64)
    return Words(mix(hashes), first, start, end)


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words at each word, and whether they lie in one text."""
    h, size = words.hashes, len(words.hashes)
    if size < n:
        return np.zeros(size, np.uint64), np.zeros(size, bool)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out[:size - n + 1] *= np.uint64(_BASE)
        out[:size - n + 1] += h[k:size - n + 1 + k]
    last = np.repeat(words.first[1:], words.counts())
    return mix(out), np.arange(size) + n <= last
