"""Reading chunked stores as cubes.

The driver reads only metadata documents (consolidated when present, else one per
array). Everything else is a Spark job: ``spark.range`` enumerates the read blocks, a
filter keeps the blocks that a selection touches, and ``mapInArrow`` turns each block into
rows on an executor, reading every stored chunk that overlaps it. Each task holds whole
blocks, so cells are never shuffled by the scan, and only cells with a non-missing value
are emitted, in bounded Arrow batches. Decoding (mask, scale, times) is a projection of
built-in Column expressions on the scan's output.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import OrderedDict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.cube import Axis, Cube, Variable, pos_col
from tessera.functions import dtypes
from tessera.functions.encoding import decode_time, decode_values, decoded_dtype, is_time_units
from tessera.operators.select import apply_selections, resolve_indexers
from tessera.sources import manifest, storage
from tessera.sources import zarr_format as zf
from tessera.shipping import ship

EMIT_ROWS = 1 << 20  # rows per Arrow batch emitted by a read task
KEEP_BYTES = 1 << 28  # decoded chunks that a read task keeps for its next blocks


def node_metadata(fs, node: str) -> tuple[dict, dict[str, dict]]:
    """Group document and the documents of its arrays (consolidated metadata when the
    group carries it, else the per-array documents)."""
    doc = storage.read_json(fs, storage.join(node, zf.ZARR_JSON))
    if doc is None:
        return _node_metadata_v2(fs, node)
    if doc.get("node_type") == "array":
        raise ValueError(f"{node} is an array, not a group")
    consolidated = doc.get("consolidated_metadata")
    if consolidated and consolidated.get("metadata") is not None:
        return doc, manifest.load(fs, node, doc, {
            name: meta for name, meta in consolidated["metadata"].items()
            if "/" not in name and meta.get("node_type") == "array"})
    if manifest.NAMED in doc:
        return doc, manifest.load(fs, node, doc, None)
    arrays = {}
    for name in storage.list_dirs(fs, node):
        if name.startswith("."):
            continue
        meta = storage.read_json(fs, storage.join(node, name, zf.ZARR_JSON))
        if meta is not None and meta.get("node_type") == "array":
            arrays[name] = meta
    return doc, manifest.load(fs, node, doc, arrays)


def _node_metadata_v2(fs, node: str) -> tuple[dict, dict[str, dict]]:
    if storage.read_bytes(fs, storage.join(node, ".zgroup")) is None:
        raise FileNotFoundError(f"no store at {node}")
    attrs = storage.read_json(fs, storage.join(node, ".zattrs")) or {}
    arrays = {}
    consolidated = storage.read_json(fs, storage.join(node, ".zmetadata"))
    names = storage.list_dirs(fs, node)
    for name in names:
        if consolidated:
            meta = consolidated["metadata"].get(f"{name}/.zarray")
            arr_attrs = consolidated["metadata"].get(f"{name}/.zattrs", {})
        else:
            meta = storage.read_json(fs, storage.join(node, name, ".zarray"))
            arr_attrs = storage.read_json(fs, storage.join(node, name, ".zattrs")) or {}
        if meta is None:
            continue
        meta = dict(meta)
        meta["attributes"] = arr_attrs
        arrays[name] = meta
    return {"attributes": attrs}, arrays


def _arrow_type(dtype: str) -> pa.DataType:
    return {"bool": pa.bool_(), "int8": pa.int8(), "int16": pa.int16(), "int32": pa.int32(),
            "int64": pa.int64(), "uint8": pa.int16(), "uint16": pa.int32(),
            "uint32": pa.int64(), "float32": pa.float32(), "float64": pa.float64(),
            "str": pa.string()}[dtype]


def _overlapping(lo: list[int], extent: tuple[int, ...], chunks: tuple[int, ...]):
    """Indices of the chunks that a block overlaps."""
    first = [a // c for a, c in zip(lo, chunks, strict=True)]
    last = [(a + e - 1) // c for a, e, c in zip(lo, extent, chunks, strict=True)]
    for step in np.ndindex(*[b - a + 1 for a, b in zip(first, last, strict=True)]):
        yield tuple(a + o for a, o in zip(first, step, strict=True))


def _block_reader(fs, node: str, dims: tuple[str, ...], shape: tuple[int, ...],
                  block: tuple[int, ...], specs: list[dict], emit_all: bool, log: tuple | None = None):
    """mapInArrow function: block ids in, cell rows out. ``fs`` is the store's file
    system, pickled to the executors with the function. With ``log``, a file system and a folder,
    each task leaves a file there that names the chunks it asked for."""
    n_blocks = [max(1, math.ceil(s / b)) for s, b in zip(shape, block)]

    def run(batches):
        held: OrderedDict[tuple, tuple | None] = OrderedDict()
        files = {s["name"]: manifest.Chunks(fs, node, s["name"], s["meta"]) for s in specs}
        asked = set()

        def chunk(spec, index):
            key = spec["name"], index
            if key in held:
                held.move_to_end(key)
                return held[key]
            asked.add(key)
            held[key] = found = files[spec["name"]].load(index)
            while len(held) > 2 * len(specs) or len(held) > 1 and sum(x.nbytes for c in held.values() for x in c or ()) > KEEP_BYTES:
                held.popitem(last=False)
            return found

        def listed(lo, extent):
            """Flat offsets of the cells of a block that hold a value, and every array's values there,
            if all its chunks list their cells; else None."""
            found = {}
            for spec in specs:
                parts = []
                for index in _overlapping(lo, extent, spec["chunks"]):
                    data = chunk(spec, index)
                    if data is None:
                        continue
                    if not isinstance(data, manifest.Listed):
                        return None
                    if spec["chunks"] == extent and all(i * c == a for i, c, a in zip(index, extent, lo, strict=True)):
                        parts.append(data)  # the chunk is the block
                        continue
                    at = [p + i * c - a for p, i, c, a in zip(
                        np.unravel_index(data.at, spec["chunks"]), index, spec["chunks"], lo, strict=True)]
                    inside = np.logical_and.reduce([(p >= 0) & (p < e) for p, e in zip(at, extent, strict=True)])
                    parts.append((np.ravel_multi_index([p[inside] for p in at], extent), data.values[inside]))
                found[spec["name"]] = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 2
            flat = np.unique(np.concatenate([at for at, _ in found.values()]))
            values = {}
            for spec in specs:
                at, held = found[spec["name"]]
                out = np.full(len(flat), manifest.default_value(spec["dtype"]),
                              object if spec["dtype"] == "str" else np.dtype(spec["dtype"]))
                miss = np.ones(len(flat), bool)
                place = np.searchsorted(flat, at)
                out[place], miss[place] = held, False
                values[spec["name"]] = out, miss
            return flat, values

        def emit(lo, extent, flat, values, pick):
            """Rows of the cells ``flat``, whose values ``pick`` finds from their first and last place."""
            for start in range(0, len(flat), EMIT_ROWS):
                sel = flat[start:start + EMIT_ROWS]
                coords = np.unravel_index(sel, extent) if extent else ()
                cols = {pos_col(d): pa.array(coords[i] + lo[i], pa.int64()) for i, d in enumerate(dims)}
                at = pick(start, start + EMIT_ROWS)
                for spec in specs:
                    out, miss = values[spec["name"]]
                    vals, mask = out.ravel()[at], miss.ravel()[at]
                    if spec["dtype"] == "str":
                        cols[spec["name"]] = pa.array(vals.tolist(), pa.string(), mask=mask)
                    else:
                        cols[spec["name"]] = pa.array(vals, _arrow_type(spec["dtype"]), mask=mask)
                yield pa.RecordBatch.from_pydict(cols)

        for batch in batches:
            for block_id in batch.column(0).to_pylist():
                idx = []
                rest = int(block_id)
                for n in reversed(n_blocks):
                    idx.insert(0, rest % n)
                    rest //= n
                lo = [i * b for i, b in zip(idx, block)]
                hi = [min(s, l + b) for s, l, b in zip(shape, lo, block)]
                extent = tuple(h - l for l, h in zip(lo, hi))
                if any(e <= 0 for e in extent):
                    continue
                cells = None if emit_all or not extent else listed(lo, extent)
                if cells is not None:
                    yield from emit(lo, extent, *cells, slice)
                    continue
                values = {}
                present = np.zeros(extent, dtype=bool)
                for spec in specs:
                    dtype, fill, cs = spec["dtype"], spec["fill"], spec["chunks"]
                    np_dtype = object if dtype == "str" else np.dtype(dtype)
                    out = np.full(extent, fill if fill is not None else 0, dtype=np_dtype)
                    there = np.zeros(extent, dtype=bool)
                    for cindex in _overlapping(lo, extent, cs):
                        data = manifest.whole(chunk(spec, cindex), cs, dtype)
                        if data is None:
                            continue
                        src, dst = [], []
                        for d, ci in enumerate(cindex):
                            c0 = ci * cs[d]
                            a = max(lo[d], c0)
                            b = min(hi[d], c0 + cs[d])
                            src.append(slice(a - c0, b - c0))
                            dst.append(slice(a - lo[d], b - lo[d]))
                        out[tuple(dst)] = data[0][tuple(src)]
                        there[tuple(dst)] = data[1][tuple(src)]
                    miss = ~there
                    values[spec["name"]] = (out, miss)
                    present |= ~miss
                if emit_all:
                    present[...] = True
                present = present.ravel()
                for first in range(0, present.size, EMIT_ROWS):
                    flat = np.flatnonzero(present[first:first + EMIT_ROWS]) + first
                    yield from emit(lo, extent, flat, values, lambda start, stop, flat=flat: flat[start:stop])
        if log and asked:
            lines = "".join(json.dumps({"variable": name, "chunk": index}) + "\n" for name, index in sorted(asked))
            storage.write_bytes(log[0], storage.join(log[1], f"{uuid.uuid4().hex}.json"), lines.encode())

    return run


def decode_column(name: str, meta: dict) -> tuple:
    """Decoded Column and element type of a stored array."""
    attrs = meta.get("attributes", {})
    stored = zf.stored_dtype(meta)
    encoding = {k: attrs.get(k) for k in ("scale_factor", "add_offset", "missing_value", "units")}
    col = F.col(name)
    if any(encoding.get(k) is not None for k in ("scale_factor", "add_offset", "missing_value")):
        col = decode_values(col, scale_factor=encoding.get("scale_factor"),
                            add_offset=encoding.get("add_offset"),
                            missing_value=encoding.get("missing_value"))
    dtype = decoded_dtype(stored, encoding)
    if is_time_units(encoding.get("units")):
        col = decode_time(col, encoding["units"])
    return col.alias(name), dtype


def _visible_attrs(meta: dict) -> dict:
    attrs = dict(meta.get("attributes", {}))
    attrs.pop("coordinates", None)
    attrs.pop("_ARRAY_DIMENSIONS", None)
    return attrs


def _decoded_size(metas: dict[str, dict], cells: int) -> int:
    """Bytes at most of ``cells`` positions of the arrays; chunks that list their cells hold few."""
    return sum(cells * dtypes.item_bytes(zf.stored_dtype(m)) // (manifest.SPARSE_SHARE if zf.is_sparse(m) else 1)
               for m in metas.values())


def _tasks(spark: SparkSession, size: int) -> int:
    """Tasks for ``size`` bytes of decoded chunks: 128 MB each, but from two to 16 per core. A task reads
    one block after the other, so more blocks take it no more memory."""
    cores = spark.sparkContext.defaultParallelism
    return max(2 * cores, min(-(-size // (1 << 27)), 16 * cores), 1)


def _scan(ids: DataFrame, reader, schema: T.StructType, size: int) -> DataFrame:
    """Rows that tasks read for block ids. Spark knows the size of the ids only and would copy even a
    large store to every machine to join it; the hint keeps it from that."""
    rows = ids.mapInArrow(reader, schema)
    return rows.hint("merge") if size > 1 << 26 else rows


def scan_arrays(spark: SparkSession, fs, node: str, dims: tuple[str, ...],
                metas: dict[str, dict], *, block: tuple[int, ...] | None = None,
                allowed: dict[str, list[int]] | None = None,
                emit_all: bool = False, log: tuple | None = None) -> DataFrame:
    """Cells of arrays that share ``dims``: ``_p_<dim>`` columns and the raw stored values
    (missing as NULL), one task per group of whole read blocks."""
    names = list(metas)
    shape = tuple(int(s) for s in metas[names[0]]["shape"])
    if block is None:
        block = tuple(min(zf.chunk_shape(m)[i] for m in metas.values()) for i in range(len(dims)))
    block = tuple(max(1, min(b, max(s, 1))) for b, s in zip(block, shape))
    n_blocks = [max(1, math.ceil(s / b)) for s, b in zip(shape, block)]
    total = math.prod(n_blocks)
    specs = [{"name": n, "dtype": zf.stored_dtype(m), "fill": zf.fill_value(m),
              "chunks": zf.chunk_shape(m), "meta": m} for n, m in metas.items()]
    fields = [T.StructField(pos_col(d), T.LongType()) for d in dims]
    fields += [T.StructField(s["name"], dtypes.spark_type(s["dtype"]) if s["dtype"] not in
                             ("uint8", "uint16", "uint32") else
                             {"uint8": T.ShortType(), "uint16": T.IntegerType(),
                              "uint32": T.LongType()}[s["dtype"]]) for s in specs]
    schema = T.StructType(fields)
    parallelism = _tasks(spark, _decoded_size(metas, total * math.prod(block)))
    if any(s == 0 for s in shape):
        return spark.createDataFrame([], schema)
    ids = spark.range(0, total, 1, numPartitions=max(1, min(total, parallelism)))
    selected = total
    if allowed:
        cond = None
        stride = total
        for d, n in zip(dims, n_blocks):
            stride //= n
            if d in allowed:
                index = (F.col("id") / F.lit(stride)).cast("long") % F.lit(n)
                c = index.isin([int(x) for x in allowed[d]])
                cond = c if cond is None else cond & c
                selected = selected // n * len(allowed[d])
        if cond is not None:
            ids = ids.filter(cond)
            ids = ids.repartitionByRange(max(1, min(selected, parallelism)), "id") \
                .sortWithinPartitions("id")
    ship(spark)
    reader = _block_reader(fs, node, dims, shape, block, specs, emit_all, log)
    return _scan(ids, reader, schema, _decoded_size(metas, selected * math.prod(block)))


def scan_stores(spark: SparkSession, fs, parts: list[tuple[str, str, dict[str, dict]]],
                dims: tuple[str, ...], key_col: str, *, emit_all: bool = False) -> DataFrame:
    """Cells of several stores in one scan: ``parts`` are ``(key, node, metas)`` whose
    arrays share ``dims``. Rows carry ``key_col``, the ``_p_<dim>`` columns and the raw
    stored values; an array absent from a store is NULL there.

    Every read block of every store is one id of a single range, so the blocks of all
    stores spread over the same tasks and the plan does not grow with the number of
    stores.
    """
    names: dict[str, str] = {}
    layouts = []
    offset = size = 0
    for key, node, metas in parts:
        specs = [{"name": n, "dtype": zf.stored_dtype(m), "fill": zf.fill_value(m),
                  "chunks": zf.chunk_shape(m), "meta": m} for n, m in metas.items()]
        for s in specs:
            names.setdefault(s["name"], s["dtype"])
        shape = tuple(int(s) for s in next(iter(metas.values()))["shape"])
        block = tuple(max(1, min(min(s["chunks"][i] for s in specs), max(shape[i], 1)))
                      for i in range(len(dims)))
        total = 0 if any(s == 0 for s in shape) else math.prod(
            max(1, math.ceil(s / b)) for s, b in zip(shape, block))
        layouts.append((key, node, specs, shape, block, offset))
        size += _decoded_size(metas, total * math.prod(block))
        offset += total

    def spark_of(dtype: str) -> T.DataType:
        unsigned = {"uint8": T.ShortType(), "uint16": T.IntegerType(), "uint32": T.LongType()}
        return unsigned.get(dtype) or dtypes.spark_type(dtype)

    schema = T.StructType([T.StructField(key_col, T.StringType())]
                          + [T.StructField(pos_col(d), T.LongType()) for d in dims]
                          + [T.StructField(n, spark_of(t)) for n, t in names.items()])
    if offset == 0:
        return spark.createDataFrame([], schema)
    parallelism = _tasks(spark, size)
    ids = spark.range(0, offset, 1, numPartitions=max(1, min(offset, parallelism)))
    starts = np.array([layout[5] for layout in layouts], dtype=np.int64)
    name_types = dict(names)

    def run(batches):
        for batch in batches:
            block_ids = batch.column(0).to_numpy()
            owner = np.searchsorted(starts, block_ids, side="right") - 1
            for p in np.unique(owner):
                key, node, specs, shape, block, start = layouts[int(p)]
                local = pa.RecordBatch.from_pydict(
                    {"id": pa.array(block_ids[owner == p] - start, pa.int64())})
                reader = _block_reader(fs, node, dims, shape, block, specs, emit_all)
                present = {s["name"] for s in specs}
                for rb in reader([local]):
                    n = rb.num_rows
                    cols = {key_col: pa.array([key] * n, pa.string())}
                    for d in dims:
                        cols[pos_col(d)] = rb.column(pos_col(d))
                    for name, dtype in name_types.items():
                        cols[name] = (rb.column(name) if name in present
                                      else pa.nulls(n, _arrow_type(dtype)))
                    yield pa.RecordBatch.from_pydict(cols)

    ship(spark)
    return _scan(ids, run, schema, size)


def _allowed_blocks(selections, block_of: dict[str, int]) -> dict[str, list[int]]:
    allowed = {}
    for sel in selections:
        length = block_of.get(sel.dim)
        if length is None or sel.kind == "scalar" and sel.pos is None:
            continue
        if sel.kind == "map":
            rows = sel.mapping.select((F.col("_old") / F.lit(length)).cast("long").alias("b")) \
                .distinct().collect()
            allowed[sel.dim] = sorted(int(r["b"]) for r in rows)
            continue
        bounds = sel.bounds()
        if bounds is None:
            allowed[sel.dim] = []
            continue
        allowed[sel.dim] = list(range(bounds[0] // length, bounds[1] // length + 1))
    return allowed


def read_cube(spark: SparkSession, path: str, *, group: str | None = None,
              variables: list[str] | None = None, chunks: dict[str, int] | None = None,
              indexers: dict | None = None, method: str | None = None, read_log: str | None = None) -> Cube:
    """Open the store at ``path`` (or its ``group``) as a cube; the schema, dimensions and
    attributes come from the store's metadata.

    ``indexers`` and ``method`` select at load time (see :func:`tessera.operators.select.sel`);
    only the read blocks that hold selected positions are read. ``chunks`` sets the read
    block length per dimension (``-1`` whole); values never depend on it.

    ``read_log`` names a folder for JSON lines of ``variable`` and ``chunk``: the chunks of data
    variables that tasks asked the store for. A task that runs twice names its chunks twice.
    """
    fs, root = storage.resolve(path)
    log = storage.resolve(read_log) if read_log else None
    if log:  # so that the folder is there even if no chunk is read
        storage.write_bytes(log[0], storage.join(log[1], "start.json"), b"")
    node = storage.join(root, group) if group else root
    if group and not manifest.is_present(fs, root, group):
        raise FileNotFoundError(f"no group {group!r} in {root}")
    doc, arrays = node_metadata(fs, node)
    coord_names: set[str] = set()
    for meta in arrays.values():
        coord_names.update((meta.get("attributes", {}).get("coordinates") or "").split())
    dim_order: list[str] = []
    for name, meta in arrays.items():
        for d in zf.dims_of(meta):
            if d not in dim_order:
                dim_order.append(d)
    data_names = [n for n, m in arrays.items() if n not in coord_names and not (
        zf.dims_of(m) == (n,))]
    if variables is not None:
        unknown = [v for v in variables if v not in data_names]
        if unknown:
            raise KeyError(f"no data variables {unknown} in {node}")
        data_names = [n for n in data_names if n in variables]
    sizes: dict[str, int] = {}
    for meta in arrays.values():
        for d, s in zip(zf.dims_of(meta), meta["shape"]):
            sizes.setdefault(d, int(s))
    used_dims = [d for d in dim_order if any(d in zf.dims_of(arrays[n]) for n in data_names)]
    axes = {}
    for dim in used_dims:
        coords_along = [n for n in coord_names if n in arrays and zf.dims_of(arrays[n]) == (dim,)]
        if dim in arrays and zf.dims_of(arrays[dim]) == (dim,):
            raw = scan_arrays(spark, fs, node, (dim,), {dim: arrays[dim]}, emit_all=True)
            col, dtype = decode_column(dim, arrays[dim])
            frame = raw.select(F.col(pos_col(dim)).alias("_pos"), col)
            attrs = _visible_attrs(arrays[dim])
            chunk_len = zf.chunk_shape(arrays[dim])[0]
        else:
            frame = spark.range(sizes[dim]).select(F.col("id").alias("_pos"),
                                                   F.col("id").alias(dim))
            dtype, attrs, chunk_len = "int64", {}, None
        coords = []
        for cname in sorted(coords_along):
            craw = scan_arrays(spark, fs, node, (dim,), {cname: arrays[cname]}, emit_all=True)
            ccol, cdtype = decode_column(cname, arrays[cname])
            frame = frame.join(craw.select(F.col(pos_col(dim)).alias("_pos"), ccol), "_pos",
                               "left")
            coords.append(Variable(cname, (dim,), cdtype, _visible_attrs(arrays[cname])))
        axes[dim] = Axis(dim=dim, size=sizes[dim], frame=frame, dtype=dtype, attrs=attrs,
                         order=None, coords=tuple(coords), chunks=chunk_len)
    scalars = {}
    for cname in sorted(coord_names):
        meta = arrays.get(cname)
        if meta is None or zf.dims_of(meta) != () or meta["shape"]:
            continue
        held = manifest.Chunks(fs, node, cname, meta).read(())
        value = zf.fill_value(meta) if held is None else held[0].reshape(())[()]
        value = value.item() if isinstance(value, np.generic) else value
        units = meta.get("attributes", {}).get("units")
        dtype = zf.stored_dtype(meta)
        if is_time_units(units):
            value = spark.range(1).select(decode_time(F.lit(value), units)).first()[0]
            dtype = "datetime64[us]"
        scalars[cname] = (value, Variable(cname, (), dtype, _visible_attrs(meta)))
    frame_cube = Cube(dims=tuple(used_dims), axes=axes, variables={}, tables={},
                      scalars=scalars, attrs=dict(doc.get("attributes", {})))
    selections = resolve_indexers(frame_cube, indexers or {}, method) if indexers else []
    groups: dict[tuple, dict[str, dict]] = {}
    for name in data_names:
        groups.setdefault(zf.dims_of(arrays[name]), {})[name] = arrays[name]
    tables = {}
    var_map = {}
    for key, metas in groups.items():
        block = None
        if chunks:
            block = tuple(sizes[d] if chunks.get(d, None) == -1 else int(chunks[d]) if d in chunks
                          else min(zf.chunk_shape(m)[i] for m in metas.values())
                          for i, d in enumerate(key))
        block_len = {d: (block[i] if block else min(zf.chunk_shape(m)[i] for m in metas.values()))
                     for i, d in enumerate(key)}
        allowed = _allowed_blocks([s for s in selections if s.dim in key], block_len)
        raw = scan_arrays(spark, fs, node, key, metas, block=block, allowed=allowed, log=log)
        cols = [F.col(pos_col(d)) for d in key]
        for name, meta in metas.items():
            col, dtype = decode_column(name, meta)
            cols.append(col)
            var_map[name] = Variable(name, key, dtype, _visible_attrs(meta),
                                     chunks=zf.chunk_shape(meta))
        tables[key] = raw.select(*cols)
    cube = Cube(dims=tuple(used_dims), axes=axes,
                variables={n: var_map[n] for n in data_names}, tables=tables, scalars=scalars,
                attrs=dict(doc.get("attributes", {})))
    return apply_selections(cube, selections) if selections else cube


def store_summary(path: str, group: str | None = None) -> list[dict]:
    """Per data variable: dimensions, shape, chunk shape, stored type and attributes."""
    fs, root = storage.resolve(path)
    node = storage.join(root, group) if group else root
    _, arrays = node_metadata(fs, node)
    coord_names = set()
    for meta in arrays.values():
        coord_names.update((meta.get("attributes", {}).get("coordinates") or "").split())
    out = []
    for name, meta in arrays.items():
        if name in coord_names or zf.dims_of(meta) == (name,):
            continue
        out.append({"variable": name, "dims": list(zf.dims_of(meta)),
                    "shape": [int(s) for s in meta["shape"]],
                    "chunks": [int(c) for c in zf.chunk_shape(meta)],
                    "dtype": zf.stored_dtype(meta), "attrs": meta.get("attributes", {})})
    return out
