"""Selection by label: ``sel(cube, indexers, method=None)``.

Each indexer turns one axis into a position selection, which is then applied to the cells:

* a scalar label picks one position and drops the dimension, keeping the matched label
  as a scalar coordinate;
* a list picks labels in request order, repeats included; its new positions are the
  places in the list (an equi-join, never ``isin``, which would lose order and repeats);
* a ``slice(a, b, step)`` of labels keeps the inclusive range in axis order, with an
  optional positional step; bounds need not be labels on a monotonic axis;
* a date string such as ``'2024-01-15'`` on a time axis means its whole period, alone or
  as a slice bound;
* a :class:`Mask` keeps the positions where it is true.

Unmatched scalar or list labels raise ``KeyError``; the check is a small job on the axis
and never scans cells. A method (pad, backfill, nearest) applies to scalars and lists
only; combined with a slice it is refused.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.cube import BROADCAST_AXIS_ROWS, Axis, Cube, Variable, pos_col
from tessera.operators import lookup


@dataclass(frozen=True)
class Mask:
    """A boolean vector along one axis: a DataFrame with ``_pos`` and ``keep``."""

    frame: DataFrame


@dataclass
class DimSelection:
    """How one dimension is selected, in positions of the current axis."""

    dim: str
    kind: str  # 'scalar', 'slice' or 'map'
    pos: int | None = None  # scalar
    label: Any = None  # scalar: the matched label
    start: int | None = None  # slice: first position
    stop: int | None = None  # slice: last position, inclusive
    step: int = 1
    mapping: DataFrame | None = None  # map: _old -> _new
    size: int = 0  # length of the new axis (0 for scalar)

    def bounds(self) -> tuple[int, int] | None:
        """Inclusive range of current positions that can be selected (for pruning)."""
        if self.kind == "scalar":
            return self.pos, self.pos
        if self.kind == "slice":
            if self.size == 0:
                return None
            last = self.start + (self.size - 1) * self.step
            return min(self.start, last), max(self.start, last)
        return None


_PERIOD = re.compile(r"^\d{4}(-\d{2}(-\d{2})?)?$")


def _period(text: str) -> tuple[dt.datetime, dt.datetime] | None:
    """[start, next start) of a date string naming a year, month or day."""
    if not isinstance(text, str) or not _PERIOD.match(text.strip()):
        return None
    parts = [int(p) for p in text.strip().split("-")]
    if len(parts) == 1:
        return dt.datetime(parts[0], 1, 1), dt.datetime(parts[0] + 1, 1, 1)
    if len(parts) == 2:
        y, m = parts
        return dt.datetime(y, m, 1), dt.datetime(y + (m == 12), m % 12 + 1, 1)
    start = dt.datetime(*parts)
    return start, start + dt.timedelta(days=1)


def _as_label(value, axis: Axis):
    if axis.dtype.startswith("datetime64"):
        return pd.Timestamp(value).to_pydatetime()
    if isinstance(value, np.generic):
        return value.item()
    return value


def _scalar(axis: Axis, value, method: str | None) -> DimSelection:
    if axis.dtype.startswith("datetime64") and method is None:
        period = _period(value)
        if period is not None:
            return _label_slice(axis, slice(value, value), None)
    if method is None:
        want = _as_label(value, axis)
        rows = axis.labels().filter(F.col(axis.dim) == F.lit(want)).select("_pos").limit(2) \
            .collect()
        if not rows:
            raise KeyError(f"{value!r} is not a label of dimension {axis.dim!r}")
        if len(rows) > 1:  # every match, in axis order
            mapping = lookup_numbering(axis.labels().filter(F.col(axis.dim) == F.lit(want)).select(
                F.col("_pos").alias("_old")))
            return DimSelection(axis.dim, "map", mapping=mapping, size=mapping.count())
        return DimSelection(axis.dim, "scalar", pos=int(rows[0]["_pos"]), label=want)
    resolved = lookup.resolve_values(axis, [value], method).first()
    if resolved["_pos"] is None:
        raise KeyError(f"no label of dimension {axis.dim!r} matches {value!r} "
                       f"by method {method!r}")
    return DimSelection(axis.dim, "scalar", pos=int(resolved["_pos"]), label=resolved["_label"])


def _list(axis: Axis, values, method: str | None) -> DimSelection:
    resolved = lookup.resolve_values(axis, list(values), method)
    missing = resolved.filter(F.col("_pos").isNull()).select("want").limit(20).collect()
    if missing:
        raise KeyError(f"labels {[r['want'] for r in missing]!r} of dimension {axis.dim!r} "
                       f"not found")
    if axis.order is None and resolved.count() > len(values):
        raise KeyError(f"a list cannot select from dimension {axis.dim!r}: its labels repeat")
    mapping = resolved.select(F.col("_pos").alias("_old"), F.col("pick").cast("long").alias("_new"))
    return DimSelection(axis.dim, "map", mapping=mapping, size=len(values))


def _bound_value(axis: Axis, value, upper: bool):
    """A slice bound as a label and whether it is inclusive."""
    if axis.dtype.startswith("datetime64"):
        period = _period(value)
        if period is not None:
            return (period[1], False) if upper else (period[0], True)
    return _as_label(value, axis), True


def _label_slice(axis: Axis, sl: slice, method: str | None) -> DimSelection:
    if method is not None:
        raise ValueError(f"method {method!r} cannot be combined with a slice of "
                         f"{axis.dim!r}; select the range and the labels in two calls")
    step = 1 if sl.step is None else int(sl.step)
    if step == 0:
        raise ValueError("slice step cannot be zero")
    order = lookup.axis_order(axis)
    col = F.col(axis.dim)
    labels = axis.labels()
    first_bound, last_bound = sl.start, sl.stop
    if step < 0:  # a negative step runs the range backwards
        first_bound, last_bound = sl.stop, sl.start
    if order is None:
        return _unsorted_slice(axis, first_bound, last_bound, step)
    # In axis order the range starts at the first bound and ends at the last one.
    conds = []
    ascending = order == "asc"
    if first_bound is not None:
        v, incl = _bound_value(axis, first_bound, upper=not ascending)
        if ascending:
            conds.append(col >= F.lit(v))
        else:
            conds.append(col <= F.lit(v) if incl else col < F.lit(v))
    if last_bound is not None:
        v, incl = _bound_value(axis, last_bound, upper=ascending)
        if ascending:
            conds.append(col <= F.lit(v) if incl else col < F.lit(v))
        else:
            conds.append(col >= F.lit(v))
    inside = labels
    for c in conds:
        inside = inside.filter(c)
    row = inside.agg(F.min("_pos").alias("lo"), F.max("_pos").alias("hi")).first()
    if row["lo"] is None:
        return DimSelection(axis.dim, "slice", start=0, stop=-1, step=1, size=0)
    lo, hi = int(row["lo"]), int(row["hi"])
    if step > 0:
        size = (hi - lo) // step + 1
        return DimSelection(axis.dim, "slice", start=lo, stop=hi, step=step, size=size)
    size = (hi - lo) // (-step) + 1
    return DimSelection(axis.dim, "slice", start=hi, stop=lo, step=step, size=size)


def _unsorted_slice(axis: Axis, first, last, step: int) -> DimSelection:
    """On an unsorted axis both bounds must be labels; the range runs between their
    positions."""
    def position(bound, upper):
        if bound is None:
            return None
        v, _ = _bound_value(axis, bound, upper)
        rows = axis.labels().filter(F.col(axis.dim) == F.lit(v)).agg(
            F.min("_pos").alias("lo"), F.max("_pos").alias("hi")).first()
        if rows["lo"] is None:
            raise KeyError(f"slice bound {bound!r} is not a label of unsorted dimension "
                           f"{axis.dim!r}")
        return int(rows["hi"] if upper else rows["lo"])
    lo = position(first, False)
    hi = position(last, True)
    lo = 0 if lo is None else lo
    hi = axis.size - 1 if hi is None else hi
    if hi < lo:
        return DimSelection(axis.dim, "slice", start=0, stop=-1, step=1, size=0)
    if step > 0:
        return DimSelection(axis.dim, "slice", start=lo, stop=hi, step=step,
                            size=(hi - lo) // step + 1)
    return DimSelection(axis.dim, "slice", start=hi, stop=lo, step=step,
                        size=(hi - lo) // (-step) + 1)


def _mask(axis: Axis, mask: Mask) -> DimSelection:
    kept = mask.frame.filter(F.col("keep")).select(F.col("_pos").alias("_old"))
    mapping = lookup_numbering(kept)
    size = mapping.count()
    return DimSelection(axis.dim, "map", mapping=mapping, size=size)


def lookup_numbering(kept: DataFrame) -> DataFrame:
    """Kept positions renumbered 0.. in axis order."""
    from tessera.cube import number_axis
    numbered = number_axis(kept, "_old")
    return numbered.select(F.col("_old"), F.col("_pos").alias("_new"))


def resolve_indexers(cube: Cube, indexers: dict, method: str | dict | None = None
                     ) -> list[DimSelection]:
    """Position selections for ``indexers``. ``method`` applies to every dimension, or is
    a mapping from dimension to method for lookups that differ per dimension."""
    methods = method if isinstance(method, dict) else {d: method for d in indexers}
    out = []
    for dim, value in indexers.items():
        method = lookup.normalise_method(methods.get(dim))
        if dim not in cube.axes:
            raise KeyError(f"no dimension {dim!r}; dimensions are {list(cube.dims)}")
        axis = cube.axes[dim]
        if isinstance(value, Mask):
            out.append(_mask(axis, value))
        elif isinstance(value, slice):
            out.append(_label_slice(axis, value, method))
        elif isinstance(value, np.ndarray) and value.dtype == bool:
            if len(value) != axis.size:
                raise IndexError(f"mask of length {len(value)} for dimension {dim!r} of "
                                 f"size {axis.size}")
            spark = axis.frame.sparkSession
            frame = spark.createDataFrame([(i, bool(v)) for i, v in enumerate(value)],
                                          "_pos long, keep boolean")
            out.append(_mask(axis, Mask(frame)))
        elif isinstance(value, (list, tuple, np.ndarray)):
            out.append(_list(axis, value, method))
        else:
            out.append(_scalar(axis, value, method))
    return out


def _apply_to_frame(frame: DataFrame, column: str, sel: DimSelection) -> DataFrame:
    p = F.col(column)
    if sel.kind == "scalar":
        return frame.filter(p == F.lit(sel.pos))
    if sel.kind == "slice":
        if sel.size == 0:
            return frame.filter(F.lit(False))
        lo, hi = sel.bounds()
        kept = frame.filter(p.between(lo, hi))
        if abs(sel.step) != 1:
            kept = kept.filter(((p - F.lit(sel.start)) % F.lit(abs(sel.step))) == 0)
        new = ((p - F.lit(sel.start)) / F.lit(sel.step)).cast("long")
        return kept.withColumn(column, new)
    mapping = sel.mapping.withColumnRenamed("_old", column)
    if sel.size <= BROADCAST_AXIS_ROWS:
        mapping = F.broadcast(mapping)
    return frame.join(mapping, column).drop(column).withColumnRenamed("_new", column)


def apply_selections(cube: Cube, selections: list[DimSelection]) -> Cube:
    """The cube with every selection applied to its axes and cells."""
    dims = list(cube.dims)
    axes = dict(cube.axes)
    tables = dict(cube.tables)
    scalars = dict(cube.scalars)
    variables = dict(cube.variables)
    for sel in selections:
        axis = axes[sel.dim]
        new_tables = {}
        for key, table in tables.items():
            if sel.dim not in key:
                new_tables[key] = table
                continue
            table = _apply_to_frame(table, pos_col(sel.dim), sel)
            if sel.kind == "scalar":
                table = table.drop(pos_col(sel.dim))
                key = tuple(d for d in key if d != sel.dim)
            new_tables[key] = table
        tables = new_tables
        if sel.kind == "scalar":
            dims.remove(sel.dim)
            del axes[sel.dim]
            scalars[sel.dim] = (sel.label, Variable(sel.dim, (), axis.dtype, dict(axis.attrs)))
            for coord in axis.coords:
                value = axis.frame.filter(F.col("_pos") == sel.pos).select(coord.name).first()
                scalars[coord.name] = (value[0] if value else None,
                                       Variable(coord.name, (), coord.dtype, dict(coord.attrs)))
            variables = {n: replace(v, dims=tuple(d for d in v.dims if d != sel.dim))
                         for n, v in variables.items()}
        else:
            frame = _apply_to_frame(axis.frame, "_pos", sel)
            order = axis.order
            if sel.kind == "map":
                order = None
            elif sel.step < 0 and order is not None:
                order = "desc" if order == "asc" else "asc"
            axes[sel.dim] = replace(axis, size=sel.size, frame=frame, order=order)
    return replace(cube, dims=tuple(dims), axes=axes, tables=tables, scalars=scalars,
                   variables=variables)


def sel(cube: Cube, indexers: dict, method: str | dict | None = None) -> Cube:
    """Select by label; see the module documentation for the indexer forms."""
    if not indexers:
        return cube
    return apply_selections(cube, resolve_indexers(cube, indexers, method))
