"""The on-disk layout: Zarr v3 metadata documents and chunk codecs.

Written stores use a regular chunk grid, ``/``-separated chunk keys, little-endian
bytes compressed with zstd, and variable-length UTF-8 for strings. Reading also accepts
Zarr v2 arrays that are uncompressed or compressed with zlib, gzip or zstd.

A chunk with few values may list them instead: ``SPARSE``, their number, and zstd-compressed offsets
and values. Arrays with such chunks name the codec ``SPARSE_CODEC`` last, so that a reader without it
refuses them. Their other chunks are stored as always.
"""

from __future__ import annotations

import gzip
import math
import struct
import zlib

import numpy as np
import zstandard

from tessera.functions.dtypes import ZARR_TYPES, fill_from_json, fill_to_json

ZARR_JSON = "zarr.json"
ZSTD_LEVEL = 3
SPARSE = b"cells\x01"
SPARSE_CODEC = "tessera.listed_cells"


def array_meta(shape, chunks, dtype: str, dims, attrs: dict, fill) -> dict:
    if dtype.startswith("datetime64"):
        raise TypeError("times are stored as numbers with a units attribute")
    codecs = [{"name": "vlen-utf8"}] if dtype == "str" else [
        {"name": "bytes", "configuration": {"endian": "little"}}]
    codecs.append({"name": "zstd", "configuration": {"level": ZSTD_LEVEL, "checksum": False}})
    return {
        "zarr_format": 3,
        "node_type": "array",
        "shape": [int(s) for s in shape],
        "data_type": ZARR_TYPES[dtype],
        "chunk_grid": {"name": "regular",
                       "configuration": {"chunk_shape": [int(c) for c in chunks]}},
        "chunk_key_encoding": {"name": "default", "configuration": {"separator": "/"}},
        "fill_value": fill_to_json(fill, dtype),
        "codecs": codecs,
        "attributes": dict(attrs),
        "dimension_names": list(dims),
    }


def group_meta(attrs: dict, consolidated: dict | None) -> dict:
    doc = {"zarr_format": 3, "node_type": "group", "attributes": dict(attrs)}
    if consolidated is not None:
        doc["consolidated_metadata"] = {"kind": "inline", "must_understand": False,
                                        "metadata": consolidated}
    return doc


def is_sparse(meta: dict) -> bool:
    """Whether chunks of the array may list their cells."""
    return any(c["name"] == SPARSE_CODEC for c in meta.get("codecs", []))


def as_sparse(meta: dict) -> dict:
    """The array document for an array with chunks that list their cells."""
    return meta if is_sparse(meta) else meta | {"codecs": [*meta["codecs"], {"name": SPARSE_CODEC}]}


def stored_dtype(meta: dict) -> str:
    """Element type name of an array document (v3 or v2)."""
    if meta.get("zarr_format") == 2:
        np_dt = np.dtype(meta["dtype"])
        if np_dt.kind in "OUS":
            return "str"
        return np_dt.name
    name = meta["data_type"]
    return "str" if name == "string" else name


def chunk_shape(meta: dict) -> tuple[int, ...]:
    if meta.get("zarr_format") == 2:
        return tuple(meta["chunks"])
    return tuple(meta["chunk_grid"]["configuration"]["chunk_shape"])


def fill_value(meta: dict):
    return fill_from_json(meta.get("fill_value"), stored_dtype(meta))


def dims_of(meta: dict) -> tuple[str, ...]:
    if meta.get("zarr_format") == 2:
        return tuple(meta.get("attributes", {}).get("_ARRAY_DIMENSIONS", ()))
    return tuple(meta.get("dimension_names") or ())


def chunk_key(meta: dict, index: tuple[int, ...]) -> str:
    if meta.get("zarr_format") == 2:
        sep = meta.get("dimension_separator", ".")
        return sep.join(str(i) for i in index) if index else "0"
    enc = meta.get("chunk_key_encoding", {"name": "default"})
    sep = enc.get("configuration", {}).get("separator", "/")
    if enc["name"] == "v2":
        return sep.join(str(i) for i in index) if index else "0"
    return sep.join(["c", *(str(i) for i in index)])


# -- strings ---------------------------------------------------------------------------

def _encode_vlen_utf8(values: np.ndarray) -> bytes:
    items = [("" if v is None else str(v)).encode("utf-8") for v in values.ravel()]
    parts = [struct.pack("<I", len(items))]
    for item in items:
        parts.append(struct.pack("<I", len(item)))
        parts.append(item)
    return b"".join(parts)


def _decode_vlen_utf8(buf: bytes, count: int) -> np.ndarray:
    (n,) = struct.unpack_from("<I", buf, 0)
    if n != count:
        raise ValueError(f"string chunk holds {n} items, expected {count}")
    out = np.empty(n, dtype=object)
    off = 4
    for i in range(n):
        (length,) = struct.unpack_from("<I", buf, off)
        off += 4
        out[i] = buf[off:off + length].decode("utf-8")
        off += length
    return out


# -- chunks ----------------------------------------------------------------------------

def encode_chunk(values: np.ndarray, dtype: str) -> bytes:
    """Bytes of one full chunk, ``values`` already shaped as the chunk."""
    if dtype == "str":
        raw = _encode_vlen_utf8(values)
    else:
        raw = np.ascontiguousarray(values, dtype=np.dtype(dtype).newbyteorder("<")).reshape(-1).view(np.uint8)
    return zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress(raw)


def encode_cells(at: np.ndarray, values: np.ndarray, dtype: str) -> bytes:
    """Bytes of a chunk that lists its values and their flat offsets."""
    raw = _encode_vlen_utf8(values) if dtype == "str" else values.astype(np.dtype(dtype).newbyteorder("<")).tobytes()
    return SPARSE + struct.pack("<Q", len(at)) + zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress(
        at.astype("<i8").tobytes() + raw)


def decode_cells(buf: bytes, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Flat offsets and values of a chunk that lists them."""
    (n,) = struct.unpack_from("<Q", buf, len(SPARSE))
    raw = zstandard.ZstdDecompressor().decompress(buf[len(SPARSE) + 8:])
    at = np.frombuffer(raw, "<i8", n).astype(np.int64)
    if dtype == "str":
        return at, _decode_vlen_utf8(raw[8 * n:], n)
    return at, np.frombuffer(raw, np.dtype(dtype).newbyteorder("<"), n, 8 * n).astype(np.dtype(dtype))


def decode_chunk(buf: bytes, meta: dict) -> np.ndarray:
    """Array of the chunk's shape from the stored bytes."""
    shape = chunk_shape(meta)
    count = int(np.prod(shape)) if shape else 1
    dtype = stored_dtype(meta)
    if meta.get("zarr_format") == 2:
        raw = _v2_decompress(buf, meta.get("compressor"))
        if dtype == "str":
            raise ValueError("Zarr v2 string arrays are not supported")
        arr = np.frombuffer(raw, dtype=np.dtype(meta["dtype"]))
        order = meta.get("order", "C")
        return arr.reshape(shape, order=order).astype(arr.dtype.newbyteorder("="))
    raw = buf
    names = [c["name"] for c in meta["codecs"]]
    for name in reversed(names[1:]):
        if name == "zstd":
            raw = zstandard.ZstdDecompressor().decompress(raw)
        elif name == "gzip":
            raw = gzip.decompress(raw)
        elif name != SPARSE_CODEC:
            raise ValueError(f"unsupported codec {name!r}")
    if names[0] == "vlen-utf8":
        arr = _decode_vlen_utf8(raw, count)
    elif names[0] == "bytes":
        endian = meta["codecs"][0].get("configuration", {}).get("endian", "little")
        np_dt = np.dtype(dtype).newbyteorder("<" if endian == "little" else ">")
        arr = np.frombuffer(raw, dtype=np_dt).astype(np.dtype(dtype), copy=False)
    else:
        raise ValueError(f"unsupported array-to-bytes codec {names[0]!r}")
    return arr.reshape(shape)


def _v2_decompress(buf: bytes, compressor: dict | None) -> bytes:
    if compressor is None:
        return buf
    cid = compressor.get("id")
    if cid == "zstd":
        return zstandard.ZstdDecompressor().decompress(buf)
    if cid == "zlib":
        return zlib.decompress(buf)
    if cid == "gzip":
        return gzip.decompress(buf)
    raise ValueError(f"unsupported Zarr v2 compressor {cid!r}")
