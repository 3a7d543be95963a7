"""Element types: stored array types and the Spark types that carry them.

Stored types use numpy names (``float64``, ``int16``, ``str``, ``datetime64[us]``).
Each maps to one Spark type, to a Zarr v3 ``data_type`` and to the fill value that
marks a missing element on disk.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import types as T

# Stored element type -> Spark type of the decoded column.
SPARK_TYPES: dict[str, T.DataType] = {
    "bool": T.BooleanType(),
    "int8": T.ByteType(),
    "int16": T.ShortType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "uint8": T.ShortType(),
    "uint16": T.IntegerType(),
    "uint32": T.LongType(),
    "float32": T.FloatType(),
    "float64": T.DoubleType(),
    "str": T.StringType(),
    "datetime64[us]": T.TimestampNTZType(),
}

# Spark type -> stored element type, for cubes built from tables.
_FROM_SPARK: dict[type, str] = {
    T.BooleanType: "bool",
    T.ByteType: "int8",
    T.ShortType: "int16",
    T.IntegerType: "int32",
    T.LongType: "int64",
    T.FloatType: "float32",
    T.DoubleType: "float64",
    T.StringType: "str",
    T.TimestampNTZType: "datetime64[us]",
    T.TimestampType: "datetime64[us]",
}

# Stored element type -> Zarr v3 data_type name.
ZARR_TYPES: dict[str, str] = {
    "bool": "bool",
    "int8": "int8",
    "int16": "int16",
    "int32": "int32",
    "int64": "int64",
    "uint8": "uint8",
    "uint16": "uint16",
    "uint32": "uint32",
    "float32": "float32",
    "float64": "float64",
    "str": "string",
}

ITEM_BYTES_OF_STRING = 64  # a string element is counted as 64 bytes when sizing chunks


def dtype_of_spark(dt: T.DataType) -> str:
    for cls, name in _FROM_SPARK.items():
        if isinstance(dt, cls):
            return name
    raise TypeError(f"no stored element type for Spark type {dt.simpleString()}")


def spark_type(dtype: str) -> T.DataType:
    try:
        return SPARK_TYPES[dtype]
    except KeyError:
        raise TypeError(f"unsupported element type {dtype!r}") from None


def item_bytes(dtype: str) -> int:
    if dtype == "str":
        return ITEM_BYTES_OF_STRING
    if dtype.startswith("datetime64"):
        return 8
    return np.dtype(dtype).itemsize


def default_fill(dtype: str):
    """Fill value written for missing elements of a stored type."""
    if dtype.startswith("float"):
        return math.nan
    if dtype == "bool":
        return False
    if dtype == "str":
        return ""
    if dtype.startswith("int"):
        return int(np.iinfo(np.dtype(dtype)).min)
    if dtype.startswith("uint"):
        return int(np.iinfo(np.dtype(dtype)).max)
    raise TypeError(f"no fill value for {dtype!r}")


def fill_to_json(value, dtype: str):
    if dtype.startswith("float") and value is not None and math.isnan(value):
        return "NaN"
    return value


def fill_from_json(value, dtype: str):
    if dtype.startswith("float") and isinstance(value, str):
        return float(value)
    return value
