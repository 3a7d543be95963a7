"""Vectorised text features: hashed character n-grams and hashed word shingles.

Every function takes one text and works on whole arrays, so a task pays a few numpy calls
per text instead of Python work per character. Texts are never cut.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case letter of each code point, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x32400):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def letters_only(codes: np.ndarray) -> np.ndarray:
    """Lower-case letters with runs of anything else folded to one 0, padded by a 0 at
    each end; empty if there is no letter."""
    low = _letters()[codes]
    if not low.any():
        return low[:0]
    low = np.concatenate(([0], low, [0])).astype(np.uint32)
    keep = low != 0
    keep[1:] |= low[:-1] != 0
    keep[0] = True
    return low[keep]


def hashed_ngrams(codes: np.ndarray, dims: int, orders: tuple[int, ...]) -> np.ndarray:
    """Counts of the n-grams of ``codes`` in ``dims`` hash buckets, scaled so that the
    vector of square roots has length one; all zero for too short inputs. ``dims`` must be
    a power of two."""
    shift = np.uint64(64 - (dims.bit_length() - 1))
    counts = np.zeros(dims)
    for start in range(0, max(len(codes), 1), _BLOCK):
        block = codes[start:start + _BLOCK + max(orders) - 1].astype(np.uint64)
        for n in orders:
            size = min(_BLOCK, len(block) - n + 1)
            if size <= 0:
                continue
            h = np.full(size, n, np.uint64)
            for k in range(n):
                h = (h + block[k:k + size]) * _ODD
                h ^= h >> np.uint64(29)
            counts += np.bincount(((h * _ODD) >> shift).astype(np.int64), minlength=dims)
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of ``width`` words, white space folded.

    A text of fewer words has one shingle made of all of them; a null or blank text has
    none.
    """
    return shingle_hashes(" ".join((text or "").split()).encode("utf-8", "replace"), width)


def shingle_hashes(data: bytes, width: int) -> np.ndarray:
    """Like :func:`word_shingles`, for words that are parted by one blank each. Each window is
    hashed in constant time as a difference of running sums."""
    if not data:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    up, down = _powers(1 << max(12, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=sums[1:])
    gaps = np.flatnonzero(raw == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(raw)]))
    if len(starts) > width:
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(mix((sums[ends] - sums[starts]) * down[starts]))
