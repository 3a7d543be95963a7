"""Decoding and encoding of stored values, as built-in Column expressions.

* mask and scale: a stored value equal to the fill value or the missing value is missing,
  NaN is missing, otherwise ``raw * scale_factor + add_offset`` (absent scale 1, absent
  offset 0);
* times: a number with ``units: "<unit> since <epoch>"`` becomes a timestamp without zone.
  A bare duration unit such as ``days`` stays a number.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import dtypes

TIME_UNITS = "microseconds since 1970-01-01 00:00:00"

# Unit words of "<unit> since <epoch>" and the timestampadd unit each maps to.
_UNIT_WORDS = {
    "microseconds": "MICROSECOND", "microsecond": "MICROSECOND", "us": "MICROSECOND",
    "milliseconds": "MILLISECOND", "millisecond": "MILLISECOND", "ms": "MILLISECOND",
    "seconds": "SECOND", "second": "SECOND", "s": "SECOND",
    "minutes": "MINUTE", "minute": "MINUTE", "min": "MINUTE",
    "hours": "HOUR", "hour": "HOUR", "h": "HOUR",
    "days": "DAY", "day": "DAY", "d": "DAY",
}

_SINCE = re.compile(r"^\s*(\w+)\s+since\s+(.+?)\s*$", re.IGNORECASE)


def parse_time_units(units: str | None) -> tuple[str, str] | None:
    """``(timestampadd unit, epoch literal)`` for a time unit string, else None."""
    if not units:
        return None
    m = _SINCE.match(units)
    if not m or m.group(1).lower() not in _UNIT_WORDS:
        return None
    epoch = m.group(2).replace("T", " ")
    if len(epoch) == 10:
        epoch += " 00:00:00"
    return _UNIT_WORDS[m.group(1).lower()], epoch


def is_time_units(units: str | None) -> bool:
    return parse_time_units(units) is not None


def decode_time(col: Column, units: str) -> Column:
    """Stored offsets to ``timestamp_ntz``; integer offsets are exact."""
    unit, epoch = parse_time_units(units)
    return F.timestamp_add(unit, col.cast("long"), F.lit(epoch).cast("timestamp_ntz"))


def encode_time(col: Column, units: str = TIME_UNITS) -> Column:
    """``timestamp_ntz`` to whole offsets in ``units``."""
    unit, epoch = parse_time_units(units)
    return F.timestamp_diff(unit, F.lit(epoch).cast("timestamp_ntz"), col)


def _present(value) -> bool:
    return value is not None and not (isinstance(value, float) and math.isnan(value))


def decode_values(col: Column, *, scale_factor=None, add_offset=None, fill_value=None,
                  missing_value=None, out_dtype: str | None = None) -> Column:
    """Mask sentinel values and apply the linear packing.

    Integers are widened to double before scaling so that ANSI arithmetic cannot
    overflow; NaN becomes NULL because Spark treats NaN as a value that sorts above every
    number and poisons sums.
    """
    sentinels = [v for v in (fill_value, missing_value) if _present(v)]
    masked = col
    cond = col.isNull()
    for v in sentinels:
        cond = cond | (col == F.lit(v))
    packed = _present(scale_factor) or _present(add_offset)
    if packed:
        value = col.cast("double")
        if _present(scale_factor):
            value = value * F.lit(float(scale_factor))
        if _present(add_offset):
            value = value + F.lit(float(add_offset))
        masked = value
    out = F.when(cond, F.lit(None)).otherwise(masked)
    if out_dtype is not None:
        out = out.cast(dtypes.spark_type(out_dtype))
    if out_dtype in ("float32", "float64") or packed:
        out = F.when(F.isnan(out), F.lit(None)).otherwise(out)
    return out


def decoded_dtype(stored: str, encoding: dict) -> str:
    """Element type after decoding: packed integers become float64, times timestamps."""
    if is_time_units(encoding.get("units")):
        return "datetime64[us]"
    if _present(encoding.get("scale_factor")) or _present(encoding.get("add_offset")):
        return "float64"
    return stored
