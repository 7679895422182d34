"""64-bit hashes of words and of word shingles, computed for whole batches with numpy.

Words are runs of bytes other than the six ASCII blanks; A-Z count as a-z.
A word's hash joins two polynomials of its bytes, each read off a running sum,
so a batch needs no loop over words.  They are taken modulo a prime: modulo a
power of two, long words that only swap two letters in a certain pattern have
equal hashes in every base.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from arrivalcep.llm.documents import in_parts, utf8_of

BLANKS = b" \t\n\v\f\r"
BASE = 0x9E3779B97F4A7C15
#: The prime and the two bases of the hashes of words.
PRIME = (1 << 31) - 1
WORD_BASES = (1_013_904_242, 528_734_635)
#: Bytes hashed in one step; it bounds memory, not the length of a text.
SLAB = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values() -> np.ndarray:
    """A value above 0 for each byte, the same for both cases of a letter."""
    lower = np.arange(1, 257, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return lower


@cache
def is_blank() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(BLANKS)] = True
    return table


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64 for ``i < n``."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@cache
def _prime_powers(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo ``PRIME`` for ``i < n``, where ``n`` is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out.astype(np.uint32)


def _polynomials(letters: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    """For each word from ``first`` to ``last``, the polynomial of its letters modulo ``PRIME``."""
    n, prime = max(SLAB, 1 << (len(letters) - 1).bit_length()), np.uint64(PRIME)
    total = letters * _prime_powers(base, n)[: len(letters)]
    total = (total & prime) + (total >> np.uint64(31))  # the same modulo the prime, and small enough to sum
    np.cumsum(total, out=total)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    return (total[last] - before) % prime * _prime_powers(pow(base, -1, PRIME), n)[first] % prime


def _cuts(blank: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slabs that end behind a blank or a text, so that none cuts a word."""
    at, total = 0, len(blank)
    while at < total:
        end = min(at + SLAB, total)
        if end < total:
            behind = np.flatnonzero(blank[at:end])
            last = int(bounds[np.searchsorted(bounds, end, "right") - 1])
            cut = max(last, at + int(behind[-1]) + 1 if len(behind) else 0)
            if cut <= at:  # one word fills the slab: go on to its end
                cut = int(bounds[np.searchsorted(bounds, end, "right")])
                for step in range(end, cut, SLAB):
                    if (found := np.flatnonzero(blank[step : min(step + SLAB, cut)])).size:
                        cut = step + int(found[0]) + 1
                        break
            end = cut
        yield at, end
        at = end


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and where each text's words begin (with the end of the last)."""
    blank = is_blank()[data]
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in _cuts(blank, bounds):
        solid = ~blank[a:b]
        breaks = np.zeros(b - a + 1, bool)
        breaks[bounds[np.searchsorted(bounds, a) : np.searchsorted(bounds, b, "right")] - a] = True
        breaks[0] = breaks[-1] = True
        begin = solid.copy()
        begin[1:] &= ~solid[:-1] | breaks[1:-1]
        end = solid
        end[:-1] &= ~solid[1:] | breaks[1:-1]
        first, last = np.flatnonzero(begin), np.flatnonzero(end)
        letters = byte_values()[data[a:b]]
        one, two = (_polynomials(letters, first, last, base) for base in WORD_BASES)
        hashes.append(mix(one << np.uint64(31) | two))
        starts.append(first + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each shingle of ``size`` words in order, and where each text's shingles begin.

    A text with fewer words has one shingle, its whole sequence; without words it has none.
    """
    counts = np.diff(at)
    out = np.maximum(counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(out)])
    text = np.repeat(np.arange(len(counts)), out)
    first = np.arange(bounds[-1]) - bounds[text] + at[text]
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = first + k
        inside = word < at[text + 1]
        value = np.where(inside, mix(value + np.uint64(k + 1) + words[np.minimum(word, len(words) - 1)]), value)
    return value, bounds


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    for part in in_parts(column):
        values, at = shingle_hashes(*word_hashes(*utf8_of(part)), size)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield np.unique(values[a:b])
