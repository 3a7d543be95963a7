"""Inexact label lookups: pad, backfill and nearest, as distributed as-of joins.

A request table is resolved against an axis without any range or nested-loop join. The axis
is cut into runs of equally many labels, and each request goes to the run that holds its
answer. Where many requests fall into one run, they are split at random and the run is copied
to each part. In a part, a window carries the last axis entry forward over the requests
(``last(..., ignorenulls)``). So no task holds more than about two runs of rows, however few
labels an axis has and however the requests crowd.

Value-space rules: ``floor`` is the largest label at or below the want and ``ceil`` the
smallest at or above it. On an ascending axis ``pad`` is floor and ``backfill`` ceil; on
a descending axis they swap, because both follow axis order. ``nearest`` takes the closer
of floor and ceil, the larger label on a tie, and clamps beyond the ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.cube import Axis, broadcast_if_small

METHODS = {"pad": "pad", "ffill": "pad", "backfill": "backfill", "bfill": "backfill",
           "nearest": "nearest"}
ROWS_PER_BUCKET = 50_000


def normalise_method(method: str | None) -> str | None:
    if method is None:
        return None
    try:
        return METHODS[method]
    except KeyError:
        raise ValueError(f"unknown lookup method {method!r}; expected one of "
                         f"{', '.join(sorted(METHODS))}") from None


def axis_order(axis: Axis) -> str | None:
    """'asc' or 'desc' when labels strictly increase or decrease along the axis, else
    None. Known for axes built here; otherwise one equi-join of the axis with itself
    shifted by one position decides it."""
    if axis.order is not None:
        return axis.order
    if axis.size <= 1:
        return "asc"
    a = axis.labels().select(F.col("_pos"), F.col(axis.dim).alias("_a"))
    b = axis.labels().select((F.col("_pos") - 1).alias("_pos"), F.col(axis.dim).alias("_b"))
    row = a.join(b, "_pos").agg(F.bool_and(F.col("_b") > F.col("_a")).alias("up"),
                                F.bool_and(F.col("_b") < F.col("_a")).alias("down")).first()
    if row["up"]:
        return "asc"
    if row["down"]:
        return "desc"
    return None


def order_key(col: Column, dtype: str) -> Column:
    """A key that orders like the labels and, unless they are text, measures distance."""
    if dtype.startswith("datetime64"):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                               col).cast("double")
    return col if dtype == "str" else col.cast("double")


def _wanted(requests: DataFrame, want: str, label: T.DataType) -> Column:
    """The wanted labels, comparable with those of an axis. Numbers keep their own type, so
    that 10.5 is not taken for the whole number 10."""
    if isinstance(label, T.NumericType) and isinstance(requests.schema[want].dataType, T.NumericType):
        return F.col(want)
    return F.col(want).cast(label)


def _run_of(bounds: list, below: bool):
    """Number of the run that holds the answer to a key; ``bounds`` are the first keys of all runs."""
    # Text stays Python strings: a fixed width would cut longer labels short.
    ascending = np.array(bounds if below else bounds[::-1], object if isinstance(bounds[0], str) else None)

    @F.pandas_udf("long")
    def run(keys: pd.Series) -> pd.Series:
        keys = keys.fillna(ascending[0]).to_numpy(ascending.dtype)
        found = (np.searchsorted(ascending, keys, "right") if below
                 else len(ascending) - np.searchsorted(ascending, keys, "left"))
        return pd.Series(np.maximum(found - 1, 0))

    return run


def _match(axis_k: DataFrame, req_k: DataFrame, size: int, below: bool, ascending: bool) -> DataFrame:
    """For each request (_rid, _k): the axis entry (_k, _pos) with the largest key up to _k, or
    the smallest from _k on, as struct column ``_m`` (NULL when there is none)."""
    rank = F.col("_pos") if below == ascending else F.lit(size - 1) - F.col("_pos")
    entries = axis_k.withColumn("_rank", rank)
    run = F.lit(0).cast("long")
    if size > ROWS_PER_BUCKET:
        # One key per run of the axis.
        firsts = entries.where(F.col("_rank") % ROWS_PER_BUCKET == 0).orderBy("_rank").select("_k").collect()
        run = _run_of([r["_k"] for r in firsts], below)(F.col("_k"))
    asked = req_k.select("_rid", "_k", run.alias("_b"))
    parts = F.broadcast(asked.groupBy("_b").agg(F.ceil(F.count("*") / ROWS_PER_BUCKET).cast("int").alias("_n")))
    a = (entries.select("_k", F.floor(F.col("_rank") / ROWS_PER_BUCKET).cast("long").alias("_b"),
                        F.struct("_k", "_pos").alias("_e")).join(parts, "_b")
         .select("_b", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_s"), "_k", F.lit(0).alias("_t"), "_e"))
    r = asked.join(parts, "_b").select("_b", F.pmod(F.xxhash64("_rid"), F.col("_n")).cast("int").alias("_s"),
                                       "_k", F.lit(1).alias("_t"), "_rid")
    order = F.col("_k").asc() if below else F.col("_k").desc()
    w = Window.partitionBy("_b", "_s").orderBy(order, "_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = a.unionByName(r, allowMissingColumns=True).withColumn("_m", F.last("_e", ignorenulls=True).over(w))
    return found.where("_t = 1").select("_rid", F.when(F.col("_k").isNotNull(), F.col("_m")).alias("_m"))


def resolve(axis: Axis, requests: DataFrame, want: str, method: str | None, key: str) -> DataFrame:
    """``requests`` with ``_pos`` and ``_label``: the matched axis position and label, NULL
    where nothing matches. ``key`` is a column unique per request. ``method`` None is an
    exact equi-join on the label."""
    method = normalise_method(method)
    label = axis.dim
    axis_labels = axis.labels()
    if method is None:
        matched = axis_labels.select(F.col("_pos"), F.col(label).alias("_label"))
        req = requests.withColumn("_wk", _wanted(requests, want, axis_labels.schema[label].dataType))
        return req.join(matched, req["_wk"] == matched["_label"], "left").drop("_wk")
    order = axis_order(axis)
    if order is None:
        raise ValueError(f"method {method!r} needs a monotonic axis with unique labels; "
                         f"axis {label!r} is neither increasing nor decreasing")
    if method == "nearest" and axis.dtype == "str":
        raise TypeError(f"method 'nearest' needs a distance; labels of {label!r} are text")
    req = requests.withColumn("_rid", F.col(key))
    akey = axis_labels.select(F.col("_pos"), order_key(F.col(label), axis.dtype).alias("_k"))
    rkey = req.select("_rid", order_key(
        _wanted(req, want, axis_labels.schema[label].dataType), axis.dtype).alias("_k"))
    want_floor = method == "nearest" or (method == "pad") == (order == "asc")
    want_ceil = method == "nearest" or not want_floor
    parts = {}
    for wanted, name in ((want_floor, "_f"), (want_ceil, "_c")):
        if wanted:
            parts[name] = _match(akey, rkey, axis.size, name == "_f", order == "asc").withColumnRenamed("_m", name)
    matches = None
    for frame in parts.values():
        matches = frame if matches is None else matches.join(frame, "_rid")
    if method == "nearest":
        rk = rkey.select("_rid", F.col("_k").alias("_want_k"))
        matches = matches.join(rk, "_rid")
        pick_floor = F.col("_c").isNull() | (
            F.col("_f").isNotNull()
            & ((F.col("_want_k") - F.col("_f._k")) < (F.col("_c._k") - F.col("_want_k"))))
        chosen = F.when(pick_floor, F.col("_f._pos")).otherwise(F.col("_c._pos"))
    else:
        chosen = F.col("_f._pos") if want_floor else F.col("_c._pos")
    matches = matches.select("_rid", chosen.alias("_pos"))
    labels = axis_labels.select(F.col("_pos"), F.col(label).alias("_label"))
    labels = broadcast_if_small(labels, axis.size)
    return req.join(matches, "_rid", "left").join(labels, "_pos", "left").drop("_rid")


def resolve_values(axis: Axis, values: list, method: str | None) -> DataFrame:
    """Resolve a short driver-side list of wanted labels: rows ``(pick, want, _pos,
    _label)`` in request order."""
    spark = axis.frame.sparkSession
    field = axis.frame.schema[axis.dim].dataType
    if isinstance(field, (T.TimestampNTZType, T.TimestampType)):
        import pandas as pd
        values = [pd.Timestamp(v).to_pydatetime() for v in values]
        field = T.TimestampNTZType()
    elif isinstance(field, (T.DoubleType, T.FloatType)):
        values = [float(v) for v in values]
    elif isinstance(field, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if method is None and any(float(v) != int(v) for v in values):
            field = T.DoubleType()
            values = [float(v) for v in values]
        elif method is None:
            values = [int(v) for v in values]
        else:
            field = T.DoubleType()
            values = [float(v) for v in values]
    schema = T.StructType([T.StructField("pick", T.IntegerType()),
                           T.StructField("want", field)])
    req = spark.createDataFrame(list(enumerate(values)), schema)
    return resolve(axis, req, "want", method, "pick")
