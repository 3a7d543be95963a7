"""Document fingerprints by one-permutation MinHash, in DataFrame expressions only.

Every run of five words is hashed once. The top bits of the hash choose one of 128 bins,
and each bin keeps its smallest hash. An empty bin borrows from a bin that is not empty,
tried in an order fixed by a hash of the empty bin's number. The fingerprint holds the low
8 bits of each bin as hexadecimal digits. Everything happens within a row: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 5
BINS = 128
BITS = 8
_TRIES = 10


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - (BINS.bit_length() - 1)).cast("int")


def _smallest(text: Column) -> Column:
    """Smallest shingle hash of each bin that has any, in order of the bins."""
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), r"\s+")

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - WIDTH, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *(F.get(h, i + k) for k in range(WIDTH))))

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), shingles)
    return _let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; a null counts as an empty text. Letter case and the kind
    of white space make no difference. Texts of fewer than five words have one shingle."""

    def fill(found: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(found, _bin), found)

        def values(m: Column) -> Column:
            def value(b: Column) -> Column:
                tries = [m[F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int")] for t in range(_TRIES)]
                rest = F.array_min(F.transform(found, lambda x: F.struct(
                    F.xxhash64(b, _bin(x)).alias("order"), x.alias("hash"))))
                return F.coalesce(m[b], *tries, rest["hash"])

            return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.lpad(
                F.hex(value(b).bitwiseAND(F.lit((1 << BITS) - 1))), BITS // 4, "0"))

        return _let(by_bin, values)

    return F.lower(F.array_join(_let(_smallest(F.coalesce(text, F.lit(""))), fill), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints, from 0 to 1.

    Different hashes agree in their low bits once in 2^BITS, which is taken off. Null if
    either fingerprint is null."""
    step = BITS // 4
    same = F.aggregate(F.sequence(F.lit(1), F.lit(BINS * step), F.lit(step)), F.lit(0), lambda n, i: n + (
        F.substr(a, i, F.lit(step)) == F.substr(b, i, F.lit(step))).cast("int"))
    chance = 1 / (1 << BITS)
    return F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
