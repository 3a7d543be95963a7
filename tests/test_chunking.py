"""Balanced chunk shapes follow the documented rule."""

import pytest

from tessera.functions.chunking import balanced_chunk_shape, explicit_chunk_shape


@pytest.mark.parametrize("shape, item, limit, expected", [
    ((101,), 8, 400, (34,)),
    ((30, 150, 5), 8, 16000, (15, 25, 5)),
    ((500, 64), 4, 16000, (63, 32)),
    ((30, 150, 5), 8, 100_000_000, (30, 150, 5)),
    ((), 8, 10, ()),
    ((0, 4), 8, 16, (1, 2)),
])
def test_balanced(shape, item, limit, expected):
    assert balanced_chunk_shape(shape, item, limit) == expected


def test_balanced_respects_limit_and_evenness():
    shape = (55_499, 300, 15)
    chunks = balanced_chunk_shape(shape, 8, 1e8)
    assert chunks[0] * chunks[1] * chunks[2] * 8 <= 1e8
    # the last chunk along time is not tiny: remainders spread over all chunks
    count = -(-shape[0] // chunks[0])
    assert shape[0] - (count - 1) * chunks[0] > chunks[0] // 2


def test_explicit():
    assert explicit_chunk_shape(("t", "x"), (10, 4), {"t": 3}) == (3, 4)
    assert explicit_chunk_shape(("t", "x"), (10, 4), {"t": -1, "x": 8}) == (10, 4)
    with pytest.raises(ValueError):
        explicit_chunk_shape(("t",), (10,), {"t": 0})


def test_automatic_lengths():
    assert explicit_chunk_shape(("t", "x"), (100, 100), {"t": "auto", "x": 10}, 8, 800) == (10, 10)
    assert explicit_chunk_shape(("t", "x"), (100, 100), {"t": "auto", "x": "auto"}, 8, 800) == balanced_chunk_shape(
        (100, 100), 8, 800)
