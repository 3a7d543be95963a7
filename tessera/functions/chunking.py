"""Chunk shapes: explicit lengths and the balanced choice under a byte limit."""

from __future__ import annotations

import math

DEFAULT_BLOCK_SIZE_LIMIT = 100_000_000  # bytes per chunk that balanced chunking aims under


def balanced_chunk_shape(shape: tuple[int, ...], item_bytes: int,
                         limit: float = DEFAULT_BLOCK_SIZE_LIMIT) -> tuple[int, ...]:
    """Even chunk lengths whose byte size stays under ``limit``.

    Start with one chunk per dimension. While a chunk is too large and some length
    exceeds 1, add one chunk along the dimension with the longest length (the first on
    ties) and set that length to ``ceil(size / count)``. Splitting the longest side keeps
    chunks near-cubic, and ``ceil(size / count)`` spreads the remainder over all chunks
    instead of leaving one tiny chunk at the end.
    """
    sizes = [max(int(s), 1) for s in shape]
    counts = [1] * len(sizes)
    lengths = list(sizes)
    while lengths and math.prod(lengths) * item_bytes > limit and max(lengths) > 1:
        longest = max(lengths)
        i = lengths.index(longest)
        counts[i] += 1
        lengths[i] = math.ceil(sizes[i] / counts[i])
    return tuple(lengths)


def chunk_counts(shape: tuple[int, ...], chunks: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(max(1, math.ceil(s / c)) for s, c in zip(shape, chunks))


def explicit_chunk_shape(dims: tuple[str, ...], shape: tuple[int, ...], spec: dict[str, int | str],
                         item_bytes: int = 8, limit: float = DEFAULT_BLOCK_SIZE_LIMIT) -> tuple[int, ...]:
    """Lengths from ``{dim: length}``. ``-1`` or an absent dimension means whole; dimensions
    given as ``"auto"`` are balanced so that a chunk stays under ``limit``."""
    out = []
    for dim, size in zip(dims, shape):
        length = spec.get(dim, -1)
        if length is None or length in (-1, "auto"):
            length = max(size, 1)
        if int(length) <= 0:
            raise ValueError(f"chunk length for {dim!r} must be positive or -1, got {length}")
        out.append(min(int(length), max(size, 1)))
    free = [i for i, dim in enumerate(dims) if spec.get(dim) == "auto"]
    fixed = math.prod(n for i, n in enumerate(out) if i not in free)
    for i, length in zip(free, balanced_chunk_shape(tuple(shape[i] for i in free), item_bytes * fixed, limit)):
        out[i] = length
    return tuple(out)
