"""Writing cubes to chunked stores.

``write_cube`` runs one Spark job per group of arrays that share dimensions and chunk
shape: cells get a chunk key and an offset inside the chunk, are packed into lists by chunk,
shuffled once on the chunk key, and each group of the shuffle becomes one chunk file per array
(``groupBy(chunk).applyInArrow``). Only observed cells travel. A chunk with few of them lists
them, so that a mostly empty grid costs no more than its cells; holes of other chunks are filled
inside the task, and a chunk with nothing observed is not written at all (absent chunks read as
missing). The driver writes the small metadata documents after the jobs succeed.

Modes:

``w``   overwrite: the store then holds the new arrays and nothing else. A store read lazily by
        the same job is not disturbed, since no file of it is touched.
``w-``  create: fails if the target exists.
``a``   override variables that exist and create those that do not; other variables
        are kept. Shared dimensions must have equal sizes and take the incoming labels.
``a-``  append along ``append_dim``; without it, acts as ``a``. Only the last partial
        chunk and new chunks are written.
``r+``  modify values only: variables, dimensions and labels must match the store; the
        metadata documents are left byte for byte. :func:`modify_cells` does the same for a
        few cells and rewrites only the chunks that hold them.

Each write becomes visible at once, by one document (see :mod:`tessera.sources.manifest`). A write
that stops before leaves the store as it was.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.cube import Axis, Cube, Variable, any_true, pos_col
from tessera.functions import dtypes
from tessera.functions.chunking import (DEFAULT_BLOCK_SIZE_LIMIT, balanced_chunk_shape,
                                        explicit_chunk_shape)
from tessera.functions.encoding import TIME_UNITS, encode_time
from tessera.sources import manifest, storage
from tessera.sources import zarr_format as zf
from tessera.shipping import ship

_DONE = "chunks long, cells long, masked array<string>, listed array<string>"
PACK_ROWS = 1 << 20  # cells that a task holds while it packs them by chunk
OPEN_BYTES = 1 << 22  # squeezed cells that a task opens at once while it writes a chunk
MODES = ("w", "w-", "a", "a-", "r+")


@dataclass
class _Array:
    """One array to write: where its cells come from and how it is stored."""

    name: str
    dims: tuple[str, ...]
    shape: tuple[int, ...]
    chunks: tuple[int, ...]
    dtype: str  # stored element type
    attrs: dict
    fill: object
    frame: DataFrame | None  # cells with _p_<dim>...; arrays of one table share the object
    column: Column | None = None  # stored value of a cell, named after the array
    scalar: object = None  # value of a 0-d array
    may_list: bool = True  # whether its document may say that chunks list their cells

    def meta(self) -> dict:
        return zf.array_meta(self.shape, self.chunks, self.dtype, self.dims, self.attrs,
                             self.fill)


def check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {', '.join(MODES)}")


def write_cube(cube: Cube, path: str, *, mode: str = "w", group: str | None = None,
               consolidated: bool = True, chunks: dict[str, int] | None = None,
               append_dim: str | None = None,
               block_size_limit: float = DEFAULT_BLOCK_SIZE_LIMIT) -> dict:
    """Write ``cube`` to the store at ``path`` (or its ``group``) in one of the five modes.

    ``chunks`` gives explicit lengths per dimension (``-1`` is whole) and is kept as
    given; otherwise each variable gets :func:`balanced_chunk_shape` under
    ``block_size_limit``. Returns a summary with the arrays and chunks written.
    """
    check_mode(mode)
    fs, root = storage.resolve(path)
    node = storage.join(root, group) if group else root
    present = manifest.is_present(fs, root, group)
    if mode == "w-" and present:
        raise FileExistsError(f"a store already exists at {node}")
    if mode == "r+" and not present:
        raise FileNotFoundError(f"no store at {node} to modify")
    if mode == "a-" and append_dim is None:
        mode = "a"
    if mode in ("w", "w-") or not present:
        return _write_new(cube, fs, root, node, group, consolidated, chunks, block_size_limit)
    if mode == "a":
        return _write_upsert(cube, fs, node, consolidated, chunks, block_size_limit)
    if mode == "a-":
        return _write_append(cube, fs, node, append_dim)
    return _write_modify(cube, fs, node)


# -- planning ---------------------------------------------------------------------------

def _stored(dtype: str, attrs: dict) -> tuple[str, dict]:
    """Stored type and attributes: times become numbers with a units attribute."""
    if dtype.startswith("datetime64"):
        out = dict(attrs)
        out.setdefault("units", TIME_UNITS)
        out.setdefault("calendar", "proleptic_gregorian")
        return "int64", out
    return dtype, dict(attrs)


def _value_col(name: str, dtype: str, attrs: dict):
    col = F.col(name)
    if dtype.startswith("datetime64"):
        return encode_time(col, attrs.get("units", TIME_UNITS)).alias(name)
    return col


def _plan_arrays(cube: Cube, chunks: dict | None, limit: float,
                 stored_chunks: dict[str, tuple] | None = None) -> list[_Array]:
    arrays: list[_Array] = []
    sizes = cube.sizes

    def choose(name, dims, shape, dtype):
        if stored_chunks and name in stored_chunks:
            return tuple(stored_chunks[name])
        if chunks is not None and chunks != "auto":
            return explicit_chunk_shape(dims, shape, chunks, dtypes.item_bytes(dtype), limit)
        return balanced_chunk_shape(shape, dtypes.item_bytes(dtype), limit)

    coord_names = []
    for dim in cube.dims:
        axis: Axis = cube.axes[dim]
        dtype, attrs = _stored(axis.dtype, axis.attrs)
        frame = axis.frame.withColumnRenamed("_pos", pos_col(dim))
        arrays.append(_Array(dim, (dim,), (sizes[dim],), choose(dim, (dim,), (sizes[dim],), dtype),
                             dtype, attrs, dtypes.default_fill(dtype), frame,
                             _value_col(dim, axis.dtype, attrs)))
        for coord in axis.coords:
            cdtype, cattrs = _stored(coord.dtype, coord.attrs)
            arrays.append(_Array(coord.name, (dim,), (sizes[dim],),
                                 choose(coord.name, (dim,), (sizes[dim],), cdtype), cdtype,
                                 cattrs, dtypes.default_fill(cdtype), frame,
                                 _value_col(coord.name, coord.dtype, cattrs)))
            coord_names.append(coord.name)
    for name, (value, var) in cube.scalars.items():
        sdtype, sattrs = _stored(var.dtype, var.attrs)
        if var.dtype.startswith("datetime64"):
            value = int((np.datetime64(value, "us") - np.datetime64(0, "us")).astype(np.int64))
        arrays.append(_Array(name, (), (), (), sdtype, sattrs, dtypes.default_fill(sdtype),
                             None, scalar=value))
        coord_names.append(name)
    for name, var in cube.variables.items():
        vdtype, vattrs = _stored(var.dtype, var.attrs)
        if coord_names:
            vattrs["coordinates"] = " ".join(coord_names)
        shape = tuple(sizes[d] for d in var.dims)
        arrays.append(_Array(name, var.dims, shape, choose(name, var.dims, shape, vdtype),
                             vdtype, vattrs, dtypes.default_fill(vdtype), cube.tables[var.dims],
                             _value_col(name, var.dtype, vattrs)))
    return arrays


# -- the chunk job ------------------------------------------------------------------------

def _squeeze(cells: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, cells.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(cells)
    return sink.getvalue().to_pybytes()


def _expand(packs: pa.ChunkedArray) -> pa.Table:
    """Squeezed cells as lists, a row for each pack."""
    parts = [pa.ipc.open_stream(p.as_buffer()).read_next_batch() for p in packs]
    return pa.table({n: pa.chunked_array([pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b.column(n))
                                          for b in parts]) for n in parts[0].schema.names})


def _opener(packs: pa.ChunkedArray) -> Callable[[], Iterable[pa.Table]]:
    """Function that gives squeezed cells as lists, time and again. Few are opened once, many in pieces."""
    step = max(1, len(packs) * OPEN_BYTES // max(packs.nbytes, 1))
    if step >= len(packs):
        pieces = [_expand(packs)]
        return lambda: pieces
    return lambda: (_expand(packs.slice(i, step)) for i in range(0, len(packs), step))


def pack_by_chunk(cells: DataFrame, keys: list[str], squeeze: bool = False) -> DataFrame:
    """One row per value of ``keys`` and task, or per million cells of it; every other column becomes
    a list. A chunk of many million cells then reaches its writer as a few compact rows. With
    ``squeeze``, one column ``cells`` holds the others compressed, as the task that writes a chunk
    has to sort all of its rows."""
    others = [n for n in cells.columns if n not in keys]

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        group, groups = np.zeros(table.num_rows, np.int64), 1
        for key in keys:
            coded = table.column(key).combine_chunks().dictionary_encode()
            if groups * len(coded.dictionary) >= 1 << 62:
                group, groups = np.unique(group, return_inverse=True)[1], table.num_rows
            group = group * len(coded.dictionary) + coded.indices.to_numpy()
            groups *= len(coded.dictionary)
        order = np.argsort(group, kind="stable")
        table, group = table.take(order), group[order]
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        if squeeze:
            held = table.select(others).combine_chunks().to_batches()[0]
            bounds = np.append(starts, len(group)).tolist()
            packs = pa.array([_squeeze(held.slice(a, b - a)) for a, b in zip(bounds, bounds[1:])], pa.binary())
            return pa.record_batch([*(table.column(n).combine_chunks().take(pa.array(starts)) for n in keys), packs],
                                   [*keys, "cells"])
        ends = pa.array(np.append(starts, len(group)), pa.int32())
        return pa.record_batch([table.column(n).combine_chunks().take(pa.array(starts)) if n in keys else
                                pa.ListArray.from_arrays(ends, table.column(n).combine_chunks())
                                for n in table.column_names], table.column_names)

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PACK_ROWS:
                yield pack(held)
                held, rows = [], 0
        if rows:
            yield pack(held)

    if squeeze:
        return cells.mapInArrow(run, T.StructType([*(cells.schema[n] for n in keys), T.StructField("cells", T.BinaryType())]))
    return cells.mapInArrow(run, T.StructType([
        f if f.name in keys else T.StructField(f.name, T.ArrayType(f.dataType)) for f in cells.schema]))


def _values(pieces: Iterable[pa.Table], name: str, dtype: str) -> Iterator[manifest.Listed]:
    """Cells of one array that hold a value, piece by piece."""
    for piece in pieces:
        at, column = pc.list_flatten(piece.column("_o")).to_numpy(), pc.list_flatten(piece.column(name))
        if column.null_count:
            at, column = at[column.is_valid().to_numpy()], column.drop_null()
        yield manifest.Listed(at, np.array(column.to_pylist(), object) if dtype == "str" else column.to_numpy())


def write_chunk_arrays(fs, cells: Callable[[], Iterable[pa.Table]], index: tuple[int, ...], chunk_shape: tuple[int, ...],
                       specs: list[dict], merge_below: tuple[int, int] | None = None) -> tuple[int, list[str], list[str]]:
    """Write one chunk of each array in ``specs`` from packed cells, which ``cells`` gives in pieces each
    time it is called (columns ``_o``, the flat offset inside the chunk, and one column per array). An
    array with no value in the chunk gets no file unless stored cells are merged, those below a limit
    along an axis. Returns the number of files written, the arrays that needed a validity mask and those
    whose chunk lists its cells."""
    counts = dict.fromkeys((s["name"] for s in specs), 0)
    for piece in cells():
        for name in counts:
            counts[name] += pc.count(pc.list_flatten(piece.column(name))).as_py()
    written, masked, listed = 0, [], []
    for spec in specs:
        held = spec["old"].cells(index) if merge_below is not None else None
        count, parts = counts[spec["name"]], _values(cells(), spec["name"], spec["dtype"])
        if held is None and not count:
            continue
        if held is not None:
            axis, limit = merge_below
            place = held.at // math.prod(chunk_shape[axis + 1:]) % chunk_shape[axis]
            keep = place + index[axis] * chunk_shape[axis] < limit
            count, parts = count + int(keep.sum()), chain([manifest.Listed(held.at[keep], held.values[keep])], parts)
        mask, lists = manifest.write_cells(fs, spec["dir"], spec["meta"], index, chunk_shape, parts, count, spec["may_list"])
        masked += [spec["name"]] * mask
        listed += [spec["name"]] * lists
        written += 1
    return written, masked, listed


def _chunk_writer(fs, specs: list[dict], dims: tuple[str, ...],
                  chunk_shape: tuple[int, ...], merge_below: tuple[int, int] | None):
    """Function run per chunk group: builds each array's full chunk and writes it. ``fs``
    is the store's file system, pickled to the executors with the function."""

    def write_group(table: pa.Table) -> pa.Table:
        index = tuple(int(table.column(f"_c_{d}")[0].as_py()) for d in dims)
        opened = _opener(table.column("cells"))
        written, masked, listed = write_chunk_arrays(fs, opened, index, chunk_shape, specs, merge_below)
        cells = sum(pc.sum(pc.list_value_length(piece.column("_o"))).as_py() for piece in opened())
        return pa.table({"chunks": pa.array([written], pa.int64()), "cells": pa.array([cells], pa.int64()),
                         "masked": pa.array([masked], pa.list_(pa.string())),
                         "listed": pa.array([listed], pa.list_(pa.string()))})

    return write_group


def _run_chunk_job(arrays: list[_Array], dirs: dict[str, str], fs,
                   shift: dict[str, int] | None = None,
                   merge_below: tuple[str, int] | None = None, old: dict | None = None) -> dict:
    """One scan and one shuffle of each cell table for all its arrays of equal chunk shape. ``old``
    reads the stored chunks that are merged."""
    groups: dict[tuple, list[_Array]] = {}
    for arr in arrays:
        if arr.frame is not None:
            groups.setdefault((arr.dims, arr.chunks, id(arr.frame)), []).append(arr)
    totals = {"chunks": 0, "cells": 0, "masked": set(), "listed": set()}
    for (dims, chunk_shape, _), members in groups.items():
        ship(members[0].frame.sparkSession)
        frame = members[0].frame.select(*(pos_col(d) for d in dims), *(a.column for a in members))
        frame = frame.filter(any_true([F.col(a.name).isNotNull() for a in members]))
        offset = F.lit(0).cast("long")
        stride = 1
        cols = []
        for i in reversed(range(len(dims))):
            p = F.col(pos_col(dims[i])) + F.lit((shift or {}).get(dims[i], 0))
            cols.insert(0, (p / F.lit(chunk_shape[i])).cast("long").alias(f"_c_{dims[i]}"))
            offset = offset + (p % F.lit(chunk_shape[i])) * F.lit(stride)
            stride *= chunk_shape[i]
        frame = frame.select(*cols, offset.alias("_o"), *[a.name for a in members])
        specs = [{"name": a.name, "dtype": a.dtype, "fill": a.fill, "meta": a.meta(),
                  "dir": dirs[a.name], "old": (old or {}).get(a.name), "may_list": a.may_list} for a in members]
        merge = None
        if merge_below is not None and merge_below[0] in dims:
            merge = (dims.index(merge_below[0]), merge_below[1])
        func = _chunk_writer(fs, specs, dims, chunk_shape, merge)
        keys = [f"_c_{d}" for d in dims]
        packs = pack_by_chunk(frame, keys, squeeze=True)
        if any(n > c for n, c in zip(members[0].shape, chunk_shape)):
            # Small packs may mean many files, so every core gets chunks however few bytes they take.
            packs = packs.repartition(4 * packs.sparkSession.sparkContext.defaultParallelism, *keys)
        done = packs.groupBy(*(keys or [F.lit(0).alias("_c")])).applyInArrow(func, _DONE)
        row = done.agg(F.sum("chunks").alias("chunks"), F.sum("cells").alias("cells"), *(
            F.array_distinct(F.flatten(F.collect_set(n))).alias(n) for n in ("masked", "listed"))).first()
        totals["chunks"] += int(row["chunks"] or 0)
        totals["cells"] += int(row["cells"] or 0)
        for note in ("masked", "listed"):
            totals[note] |= set(row[note] or [])
    return totals


def _write_scalar(fs, arr: _Array, directory: str) -> None:
    np_dtype = object if arr.dtype == "str" else np.dtype(arr.dtype)
    value = arr.fill if arr.scalar is None else arr.scalar
    manifest.write_chunk(fs, directory, arr.meta(), (), np.array(value, dtype=np_dtype).reshape(()),
                         np.array(arr.scalar is not None))


# -- modes ------------------------------------------------------------------------------

def _write_arrays(fs, node: str, arrays: list[_Array]) -> tuple[dict[str, dict], dict]:
    """Write whole arrays beside what the node holds, each to a folder without any files yet.
    Returns their documents with the placement, and totals."""
    version = manifest.new_version()
    folders = {a.name: storage.join(version, a.name) if storage.exists(fs, storage.join(node, a.name)) else a.name
               for a in arrays}
    dirs = {n: storage.join(node, f) for n, f in folders.items()}
    totals = _run_chunk_job(arrays, dirs, fs)
    for arr in arrays:
        if arr.frame is None:
            _write_scalar(fs, arr, dirs[arr.name])
    masked, listed = totals.pop("masked"), totals.pop("listed")
    return {a.name: (zf.as_sparse(a.meta()) if a.name in listed else a.meta()) | {manifest.PLACED: {"layers": [{"dir": folders[a.name]}], "masked": a.name in masked}}
            for a in arrays}, totals


def _ensure_parent_groups(fs, root: str, group: str | None) -> None:
    """Intermediate groups of a nested node get a group document if they lack one."""
    if not group:
        return
    parts = group.strip("/").split("/")
    for i in range(len(parts)):
        path = storage.join(root, *parts[:i]) if i else root
        doc = storage.join(path, zf.ZARR_JSON)
        if not storage.exists(fs, doc):
            storage.write_json(fs, doc, zf.group_meta({}, {}))


def _write_new(cube, fs, root, node, group, consolidated, chunks, limit) -> dict:
    arrays = _plan_arrays(cube, chunks, limit)
    fresh = not storage.exists(fs, node)
    metas, totals = _write_arrays(fs, node, arrays)
    _ensure_parent_groups(fs, root, group)
    manifest.publish(fs, node, cube.attrs, metas, consolidated, fresh=fresh,
                     epoch=None if fresh else manifest.new_version(), within=manifest.parents(fs, root, group))
    return {"node": node, "arrays": [a.name for a in arrays], **totals}


def _existing(fs, node: str) -> tuple[dict, dict[str, dict]]:
    from tessera.sources.read import node_metadata
    return node_metadata(fs, node)


def _republish(fs, node: str, group_doc: dict, metas: dict[str, dict], consolidated: bool) -> None:
    named = group_doc.get(manifest.NAMED, {})
    manifest.publish(fs, node, group_doc.get("attributes", {}), metas, consolidated, fresh=False,
                     epoch=named.get("epoch"), within=named.get("within"))


def _stored_sizes(arrays: dict[str, dict]) -> dict[str, int]:
    sizes = {}
    for meta in arrays.values():
        for dim, size in zip(zf.dims_of(meta), meta["shape"]):
            sizes.setdefault(dim, size)
    return sizes


def _check_sizes(cube: Cube, stored: dict[str, int], skip: str | None = None) -> None:
    for dim in cube.dims:
        if dim == skip or dim not in stored:
            continue
        if stored[dim] != cube.sizes[dim]:
            raise ValueError(f"size of dimension {dim!r} differs: the store has {stored[dim]}, "
                             f"the incoming data {cube.sizes[dim]}")


def _write_upsert(cube, fs, node, consolidated, chunks, limit) -> dict:
    group_doc, stored = _existing(fs, node)
    _check_sizes(cube, _stored_sizes(stored))
    arrays = _plan_arrays(cube, chunks, limit)
    written, totals = _write_arrays(fs, node, arrays)
    metas = stored | written
    added_coords = [a.name for a in arrays if a.name not in cube.variables
                    and a.name not in stored and (a.dims != (a.name,))]
    if added_coords:  # data variables learn of coordinates added beside them
        for name, meta in metas.items():
            if name in cube.variables or name in added_coords or zf.dims_of(meta) == (name,):
                continue
            attrs = dict(meta.get("attributes", {}))
            listed = (attrs.get("coordinates") or "").split()
            attrs["coordinates"] = " ".join(listed + [c for c in added_coords if c not in listed])
            metas[name] = dict(meta, attributes=attrs)
    _republish(fs, node, group_doc, metas, consolidated)
    return {"node": node, "arrays": [a.name for a in arrays], **totals}


def _check_labels(cube: Cube, fs, node: str, stored: dict[str, dict], planned: list[_Array]) -> None:
    """Refuse a cube whose labels differ from the stored ones."""
    from tessera.sources.read import scan_arrays
    for arr in planned:
        if arr.name in cube.dims and arr.name in stored:
            at, meta = pos_col(arr.name), stored[arr.name]
            value = _value_col(arr.name, cube.axes[arr.name].dtype, meta.get("attributes", {}))
            new = arr.frame.select(at, value.alias("_new"))
            old = scan_arrays(cube.spark, fs, node, arr.dims, {arr.name: meta})
            if not old.join(new, at).where(~F.col(arr.name).eqNullSafe(F.col("_new"))).isEmpty():
                raise ValueError(f"labels of dimension {arr.name!r} differ from the store")


def _write_append(cube, fs, node, append_dim) -> dict:
    group_doc, stored = _existing(fs, node)
    sizes = _stored_sizes(stored)
    if append_dim not in sizes:
        raise ValueError(f"the store has no dimension {append_dim!r} to append along")
    _check_sizes(cube, sizes, skip=append_dim)
    old = sizes[append_dim]
    planned = _plan_arrays(cube, None, DEFAULT_BLOCK_SIZE_LIMIT,
                           stored_chunks={n: zf.chunk_shape(m) for n, m in stored.items()})
    arrays = []
    for arr in planned:
        if append_dim not in arr.dims:
            continue  # variables without the append dimension keep their stored values
        if arr.name not in stored:
            raise ValueError(f"cannot append new variable {arr.name!r}; write it in mode 'a'")
        meta = stored[arr.name]
        if tuple(zf.dims_of(meta)) != arr.dims:
            raise ValueError(f"dimensions of {arr.name!r} differ from the store")
        i = arr.dims.index(append_dim)
        shape = list(meta["shape"])
        shape[i] = old + arr.shape[i]
        arr.shape = tuple(shape)
        arr.chunks = zf.chunk_shape(meta)
        arr.dtype = zf.stored_dtype(meta)
        arr.fill = zf.fill_value(meta)
        arr.attrs = meta.get("attributes", {})
        arr.may_list = "codecs" in meta
        arrays.append(arr)
    version = manifest.new_version()
    totals = _run_chunk_job(arrays, {a.name: storage.join(node, version, a.name) for a in arrays}, fs,
                            shift={append_dim: old}, merge_below=(append_dim, old),
                            old={a.name: manifest.Chunks(fs, node, a.name, stored[a.name]) for a in arrays})
    masked, listed = totals.pop("masked"), totals.pop("listed")
    metas = dict(stored)
    for arr in arrays:
        placed, axis = manifest.placement(arr.name, stored[arr.name]), arr.dims.index(append_dim)
        start = old // arr.chunks[axis]
        document = zf.as_sparse(stored[arr.name]) if arr.name in listed else stored[arr.name]
        metas[arr.name] = document | {"shape": list(arr.shape), manifest.PLACED: {
            "layers": [*placed["layers"], {"dir": storage.join(version, arr.name), "axis": axis, "start": start}],
            "masked": placed["masked"] or arr.name in masked}}
    _republish(fs, node, group_doc, metas, "consolidated_metadata" in group_doc)
    return {"node": node, "arrays": [a.name for a in arrays], "appended": cube.sizes[append_dim],
            **totals}


def _write_modify(cube, fs, node) -> dict:
    _, stored = _existing(fs, node)
    sizes = _stored_sizes(stored)
    for name, var in cube.variables.items():
        if name not in stored:
            raise ValueError(f"mode 'r+' cannot add variable {name!r}")
        if tuple(zf.dims_of(stored[name])) != var.dims:
            raise ValueError(f"mode 'r+' cannot change the dimensions of {name!r}")
    for dim in cube.dims:
        if dim not in sizes:
            raise ValueError(f"mode 'r+' cannot add dimension {dim!r}")
    _check_sizes(cube, sizes)
    planned = _plan_arrays(cube, None, DEFAULT_BLOCK_SIZE_LIMIT,
                           stored_chunks={n: zf.chunk_shape(m) for n, m in stored.items()})
    _check_labels(cube, fs, node, stored, planned)
    arrays = []
    for arr in planned:
        if arr.name not in cube.variables:
            continue
        meta = stored[arr.name]
        arr.dtype, arr.fill = zf.stored_dtype(meta), zf.fill_value(meta)
        arr.chunks, arr.attrs = zf.chunk_shape(meta), meta.get("attributes", {})
        arr.may_list = zf.is_sparse(meta)
        arrays.append(arr)
    version = manifest.new_version()
    totals = _run_chunk_job(arrays, {a.name: storage.join(node, version, a.name) for a in arrays}, fs)
    masked, _ = totals.pop("masked"), totals.pop("listed")
    metas = stored | {a.name: stored[a.name] | {manifest.PLACED: {
        "layers": [{"dir": storage.join(version, a.name)}], "masked": a.name in masked}} for a in arrays}
    manifest.publish_values(fs, node, metas)
    return {"node": node, "arrays": [a.name for a in arrays], **totals}


def _change_writer(fs, node: str, version: str, dims: tuple[str, ...], chunk_shape: tuple[int, ...], metas: dict[str, dict]):
    """Function run per chunk: lays the changes over the stored chunk of each array they concern."""
    old = {n: manifest.Chunks(fs, node, n, m) for n, m in metas.items()}

    def change_group(table: pa.Table) -> pa.Table:
        index = tuple(int(table.column(f"_c_{d}")[0].as_py()) for d in dims)
        offsets = table.column("_o").to_numpy()
        names, keys, masks = [], [], []
        for name, meta in metas.items():
            column = table.column(name).combine_chunks()
            hit = column.is_valid().to_numpy(zero_copy_only=False)
            if not hit.any():
                continue
            dtype = zf.stored_dtype(meta)
            np_dtype = object if dtype == "str" else np.dtype(dtype)
            held = old[name].cells(index) or manifest.Listed(np.zeros(0, np.int64), np.zeros(0, np_dtype))
            new = column.field("value").filter(pa.array(hit))
            given = new.is_valid().to_numpy(zero_copy_only=False)
            at = offsets[hit]
            keep = ~np.isin(held.at, at)
            mask, _ = manifest.write_cells(fs, storage.join(node, version, name), meta, index, chunk_shape, [
                manifest.Listed(held.at[keep], held.values[keep]),
                manifest.Listed(at[given], np.array(new.drop_null().to_pylist(), np_dtype))],
                int(keep.sum() + given.sum()), zf.is_sparse(meta))
            masks.append(mask)
            names.append(name)
            keys.append(zf.chunk_key(meta, index))
        return pa.table({"name": pa.array(names, pa.string()), "key": pa.array(keys, pa.string()),
                         "masked": pa.array(masks, pa.bool_())})

    return change_group


def modify_cells(path: str, changes: DataFrame, variables: list[str], *, group: str | None = None) -> dict[str, int]:
    """Change single cells of the store at ``path`` and rewrite only the chunks that hold them.

    ``changes`` has one row per cell, with its position along each dimension (``_p_<dim>``) and, for
    each of ``variables``, a struct with the new ``value``: a null struct leaves the variable as it
    is, a null ``value`` sets it missing. Values are stored ones, not decoded. All changes become
    visible at once. Returns the number of chunks rewritten per variable.
    """
    ship(changes.sparkSession)
    fs, root = storage.resolve(path)
    node = storage.join(root, group) if group else root
    _, stored = _existing(fs, node)
    unknown = [v for v in variables if v not in stored]
    if unknown:
        raise ValueError(f"the store has no variables {unknown} to modify")
    version = manifest.new_version()
    layouts: dict[tuple, dict[str, dict]] = {}
    for name in variables:
        layouts.setdefault((zf.dims_of(stored[name]), zf.chunk_shape(stored[name])), {})[name] = stored[name]
    metas, counts = dict(stored), dict.fromkeys(variables, 0)
    for (dims, shape), members in layouts.items():
        offset, stride, keys = F.lit(0).cast("long"), 1, []
        for dim, length in reversed(list(zip(dims, shape, strict=True))):
            at = F.col(pos_col(dim))
            keys.insert(0, F.floor(at / length).cast("long").alias(f"_c_{dim}"))
            offset = offset + at % length * stride
            stride *= length
        cells = changes.where(any_true([F.col(n).isNotNull() for n in members])).select(*keys, offset.alias("_o"), *members)
        # One row per rewritten chunk: a part of the manifest.
        done = cells.groupBy(*(f"_c_{d}" for d in dims)).applyInArrow(
            _change_writer(fs, node, version, dims, shape, members), "name string, key string, masked boolean").collect()
        for name, meta in members.items():
            chunks = sorted(r["key"] for r in done if r["name"] == name)
            if chunks:
                placed = manifest.placement(name, meta)
                masked = placed["masked"] or any(r["masked"] for r in done if r["name"] == name)
                metas[name] = meta | {manifest.PLACED: placed | {"masked": masked, "layers": [
                    *placed["layers"], {"dir": storage.join(version, name), "chunks": chunks}]}}
                counts[name] = len(chunks)
    if any(counts.values()):
        manifest.publish_values(fs, node, metas)
    return counts


__all__ = ["write_cube", "modify_cells", "check_mode", "MODES", "Variable"]
