"""The labelled-grid data model on Spark.

A :class:`Cube` is an immutable bundle of ordinary DataFrames:

* one **axis** DataFrame per dimension, ``(_pos, <dim>, <coords along dim>...)``. Positions
  are explicit because a DataFrame has no order, while an axis may run in either
  direction;
* one **cell table** per distinct dimension tuple, holding a ``_p_<dim>`` position column
  per dimension and one column per data variable. Cell tables are sparse: a cell that is
  absent has every variable missing, so a mostly empty grid costs only its observed cells;
* a descriptor: element types, attributes, encodings and chunk shapes of the variables.

``to_df`` joins the labels on and hands back a plain DataFrame for any further Spark work.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import dtypes
from tessera.workspace import checkpoint_root

# An axis with at most this many labels is broadcast when joined to cells; its size is
# always known exactly from the descriptor.
BROADCAST_AXIS_ROWS = 2_000_000


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """``frame`` marked for broadcast if its ``rows`` of fixed width take 64 MB at most. Spark
    measures and decides itself where there is text, whose width is unknown."""
    widths = [16 if isinstance(f.dataType, (T.NumericType, T.DatetimeType, T.BooleanType)) else math.inf
              for f in frame.schema]
    return F.broadcast(frame) if rows <= 10_000 or rows * sum(widths) <= 1 << 26 else frame


def pos_col(dim: str) -> str:
    return f"_p_{dim}"


def any_true(conds: list[Column]) -> Column:
    """OR of boolean columns; false for an empty list."""
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


@dataclass(frozen=True)
class Variable:
    """A data variable or coordinate: element type, dimensions, attributes, encoding."""

    name: str
    dims: tuple[str, ...]
    dtype: str
    attrs: dict = field(default_factory=dict)
    encoding: dict = field(default_factory=dict)
    chunks: tuple[int, ...] | None = None


@dataclass(frozen=True)
class Axis:
    """One dimension: its size, label frame and label order."""

    dim: str
    size: int
    frame: DataFrame  # _pos bigint, <dim> label, then coordinates along this dim
    dtype: str
    attrs: dict = field(default_factory=dict)
    order: str | None = "asc"  # 'asc', 'desc' or None (unsorted or repeated labels)
    coords: tuple[Variable, ...] = ()
    chunks: int | None = None

    def labels(self) -> DataFrame:
        return self.frame.select("_pos", self.dim)


@dataclass(frozen=True)
class Cube:
    dims: tuple[str, ...]
    axes: dict[str, Axis]
    variables: dict[str, Variable]
    tables: dict[tuple[str, ...], DataFrame]
    scalars: dict[str, tuple[Any, Variable]] = field(default_factory=dict)
    attrs: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        for table in self.tables.values():
            return table.sparkSession
        return next(iter(self.axes.values())).frame.sparkSession

    @property
    def sizes(self) -> dict[str, int]:
        return {d: self.axes[d].size for d in self.dims}

    def table_of(self, var: str) -> DataFrame:
        return self.tables[self.variables[var].dims]

    def with_changes(self, **kw) -> "Cube":
        return replace(self, **kw)

    def select_vars(self, names: list[str]) -> "Cube":
        """Cube restricted to the named data variables."""
        missing = [n for n in names if n not in self.variables]
        if missing:
            raise KeyError(f"no data variables {missing}")
        variables = {n: self.variables[n] for n in names}
        tables = {}
        for key, table in self.tables.items():
            keep = [n for n in names if variables[n].dims == key]
            if keep:
                tables[key] = table.select(*[pos_col(d) for d in key], *keep)
        used = {d for v in variables.values() for d in v.dims}
        dims = tuple(d for d in self.dims if d in used) or self.dims
        return replace(self, dims=dims, axes={d: self.axes[d] for d in dims},
                       variables=variables, tables=tables)

    def to_df(self, positions: bool = False, dense: bool = False) -> DataFrame:
        """Cells as a plain DataFrame: dimension labels, coordinates along them, scalar
        coordinates, then variables. Only cells with a non-missing variable are returned
        unless ``dense``, which yields every label combination (see :func:`dense_cells`)."""
        key = max(self.tables, key=len) if self.tables else self.dims
        table = dense_cells(self, key) if dense else self.tables[key]
        others = [k for k in self.tables if k != key]
        for other in others:  # variables over fewer dimensions join on their positions
            table = table.join(self.tables[other], [pos_col(d) for d in other], "left")
        out = table
        for dim in key:
            axis = self.axes[dim]
            frame = axis.frame.withColumnRenamed("_pos", pos_col(dim))
            out = out.join(broadcast_if_small(frame, axis.size), pos_col(dim), "inner")
        cols: list[Column] = []
        for dim in key:
            cols.append(F.col(dim))
            cols.extend(F.col(c.name) for c in self.axes[dim].coords)
        for name, (value, var) in self.scalars.items():
            cols.append(F.lit(value).cast(dtypes.spark_type(var.dtype)).alias(name))
        var_names = [n for n in self.variables]
        cols.extend(F.col(n) for n in var_names)
        if positions:
            cols.extend(F.col(pos_col(d)) for d in key)
        if not dense and var_names:
            out = out.filter(any_true([F.col(n).isNotNull() for n in var_names]))
        return out.select(*cols)


def dense_cells(cube: Cube, key: tuple[str, ...]) -> DataFrame:
    """Every position combination of the dimensions in ``key`` with the stored values,
    missing where a cell is absent. The combinations come from ``spark.range`` over the
    product of the sizes, split into positions arithmetically, so no cross join runs."""
    spark = cube.spark
    sizes = [cube.axes[d].size for d in key]
    total = 1
    for s in sizes:
        total *= s
    grid = spark.range(total)
    stride = total
    for dim, size in zip(key, sizes):
        stride //= size
        grid = grid.withColumn(pos_col(dim), (F.col("id") / F.lit(stride)).cast("long") % size)
    grid = grid.drop("id")
    return grid.join(cube.tables[key], [pos_col(d) for d in key], "left")


def number_axis(labels: DataFrame, dim: str, descending: bool = False) -> DataFrame:
    """Distinct labels of ``labels[dim]`` numbered 0.. in sorted order, as ``(_pos, dim)``.

    The sort is range-partitioned across tasks and checkpointed so that partition
    contents are stable; each label's position is the count of earlier partitions plus
    its place within its partition. No step runs in a single task.
    """
    order = F.col(dim).desc() if descending else F.col(dim).asc()
    distinct = labels.select(dim).filter(F.col(dim).isNotNull()).distinct()
    checkpoint_root(labels.sparkSession)
    ranked = distinct.orderBy(order).checkpoint(eager=True)
    ranked = ranked.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    counts = sorted(
        (r["_pid"], r["n"]) for r in ranked.groupBy("_pid").agg(F.count("*").alias("n")).collect())
    offsets: dict[int, int] = {}
    running = 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return ranked.select(F.lit(0).cast("long").alias("_pos"), F.col(dim)).limit(0)
    offset_map = F.create_map(*[x for pid, off in offsets.items()
                                for x in (F.lit(pid), F.lit(off).cast("long"))])
    pos = F.element_at(offset_map, F.col("_pid")) + (
        F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    return ranked.select(pos.alias("_pos"), F.col(dim))


def axis_from_labels(labels: DataFrame, dim: str, descending: bool = False,
                     attrs: dict | None = None) -> Axis:
    frame = number_axis(labels, dim, descending)
    size = frame.count()
    dtype = dtypes.dtype_of_spark(frame.schema[dim].dataType)
    return Axis(dim=dim, size=size, frame=frame, dtype=dtype, attrs=dict(attrs or {}),
                order="desc" if descending else "asc")


def _refuse_bad_keys(df: DataFrame, dims: list[str]) -> None:
    null = any_true([F.col(d).isNull() for d in dims])
    bad = df.groupBy(*dims).agg(F.count("*").alias("n")).agg(
        F.sum(F.when(null, F.col("n"))).alias("nulls"),
        F.count(F.when(~null & (F.col("n") > 1), 1)).alias("repeated")).first()
    if bad["nulls"] or bad["repeated"]:
        raise ValueError(f"the table is no grid over {dims}: {bad['nulls'] or 0} rows lack a label and "
                         f"{bad['repeated']} label combinations repeat")


def from_table(df: DataFrame, dims: list[str], variables: list[str], *,
               descending: tuple[str, ...] = (), axes: dict[str, Axis] | None = None,
               var_attrs: dict[str, dict] | None = None,
               coord_attrs: dict[str, dict] | None = None,
               attrs: dict | None = None, trusted: bool = False) -> Cube:
    """Admit a table with one row per cell as a cube over ``dims``.

    Keys must be non-NULL and unique; a table that breaks this raises a ``ValueError`` with the
    numbers of bad rows. ``trusted`` skips that check, which is an aggregation by key, for
    tables whose keys were just made unique. Axes are the distinct labels, ascending unless
    named in ``descending``, or the given ``axes``. Absent combinations are holes: they
    stay absent from the cell table and read as missing.
    """
    var_attrs = var_attrs or {}
    coord_attrs = coord_attrs or {}
    axes = dict(axes or {})
    if dims and not trusted:
        _refuse_bad_keys(df, dims)
    for dim in dims:
        if dim not in axes:
            axes[dim] = axis_from_labels(df, dim, dim in descending, coord_attrs.get(dim))
    cells = df.filter(~any_true([F.col(d).isNull() for d in dims])) if dims else df
    for dim in dims:
        frame = axes[dim].labels().withColumnRenamed("_pos", pos_col(dim))
        cells = cells.join(broadcast_if_small(frame, axes[dim].size), dim, "inner")
    cells = cells.select(*[pos_col(d) for d in dims], *variables)
    var_map = {}
    for name in variables:
        dt = dtypes.dtype_of_spark(df.schema[name].dataType)
        var_map[name] = Variable(name, tuple(dims), dt, dict(var_attrs.get(name, {})))
    return Cube(dims=tuple(dims), axes=axes, variables=var_map,
                tables={tuple(dims): cells}, attrs=dict(attrs or {}))
