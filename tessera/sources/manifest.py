"""Which files hold a store's chunks, and how a change becomes visible in one write.

A new store has the plain Zarr layout: the chunks of array ``t`` lie under ``t/c``. Later writes
never touch those files. Their chunks go to a fresh folder ``.v/<id>/<array>``, and a small
document, the chunk manifest, says which folder holds which chunks of each array. Publishing is
one write of one document:

* values only: the manifest is replaced, and the metadata documents stay byte for byte;
* anything else: the group document is replaced, which names a new manifest.

No directory is moved, so object stores serve as well as local disks. A stopped write leaves
files that no document names, and a reader that opened the store before keeps its own state.

In memory the placement travels with an array's metadata under ``PLACED``: ``layers``, oldest
first, and ``masked``. A layer has ``dir`` and may hold every chunk, those from ``start`` on along
``axis``, or the listed ``chunks``; a chunk counts from the newest layer that has it. ``masked`` tells that chunks may have a validity mask beside
them, under ``valid``: it marks the cells that hold a value where some value equals the fill value.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import zstandard

from tessera.sources import storage
from tessera.sources import zarr_format as zf

PLACED = "_placed"
NAMED = "chunk_manifest"
DEFAULT = "chunks.json"
# A chunk of at least so many cells lists its values if fewer than one cell in so many has one.
SPARSE_FROM, SPARSE_SHARE = 1 << 16, 16


def new_version() -> str:
    """A folder, relative to its node, that no earlier write used."""
    return f".v/{uuid.uuid4().hex[:12]}"


def plain(meta: dict) -> dict:
    """Array document without its placement."""
    return {k: v for k, v in meta.items() if k != PLACED}


def placement(name: str, meta: dict) -> dict:
    return meta.get(PLACED) or {"layers": [{"dir": name}], "masked": False}


def load(fs, node: str, doc: dict, arrays: dict[str, dict] | None) -> dict[str, dict]:
    """Array documents with their placement. ``arrays`` are those of the group document, or None
    where the manifest names them."""
    manifest = storage.read_json(fs, storage.join(node, doc.get(NAMED, {}).get("path", DEFAULT))) or {}
    placed = manifest.get("arrays", {})
    if arrays is None:
        arrays = {n: storage.read_json(fs, storage.join(node, p["doc"])) for n, p in placed.items() if "doc" in p}
    return {n: m | {PLACED: placed[n]} if n in placed else m for n, m in arrays.items()}


def publish_values(fs, node: str, metas: dict[str, dict]) -> None:
    """Make new chunks visible while all metadata documents stay as they are."""
    doc = storage.read_json(fs, storage.join(node, zf.ZARR_JSON))
    path = storage.join(node, doc.get(NAMED, {}).get("path", DEFAULT))
    storage.write_json(fs, path, {"arrays": {n: placement(n, m) for n, m in metas.items()}})


def publish(fs, node: str, attrs: dict, metas: dict[str, dict], consolidated: bool, *,
            fresh: bool, epoch: str | None = None, within: list | None = None) -> None:
    """Make arrays and chunks visible by the group document. ``fresh`` is a node that had no files
    before; ``epoch`` and ``within`` tie nested groups to the parents they were written in."""
    placed = {n: dict(placement(n, m)) for n, m in metas.items()}
    for name, meta in metas.items():
        path = storage.join(placed[name]["layers"][0]["dir"], zf.ZARR_JSON)
        if not consolidated:
            # Documents of a store without consolidated metadata are never rewritten either.
            path = path if fresh else storage.join(new_version(), name, zf.ZARR_JSON)
            placed[name]["doc"] = path
        if not consolidated or not storage.exists(fs, storage.join(node, path)):
            storage.write_json(fs, storage.join(node, path), plain(meta))
    doc = zf.group_meta(attrs, {n: plain(m) for n, m in metas.items()} if consolidated else None)
    trivial = fresh and consolidated and not any(p["masked"] for p in placed.values())
    if not trivial or epoch or within:
        path = DEFAULT if fresh else f"{new_version()}/{DEFAULT}"
        storage.write_json(fs, storage.join(node, path), {"arrays": placed})
        doc[NAMED] = {"must_understand": False, "path": path, "epoch": epoch, "within": within}
    storage.write_json(fs, storage.join(node, zf.ZARR_JSON), doc)


def parents(fs, root: str, group: str | None) -> list | None:
    """States of the groups around ``group``; each changes when that group is overwritten."""
    parts = group.strip("/").split("/") if group else []
    docs = [storage.read_json(fs, storage.join(root, *parts[:i], zf.ZARR_JSON)) for i in range(len(parts))]
    epochs = [(d or {}).get(NAMED, {}).get("epoch") for d in docs]
    return epochs if any(epochs) else None


def is_present(fs, root: str, group: str | None = None) -> bool:
    """Whether there is a store at ``root``, or the group in it, that no later overwrite replaced."""
    doc = storage.read_json(fs, storage.join(root, group or "", zf.ZARR_JSON))
    return doc is not None and (not group or doc.get(NAMED, {}).get("within") == parents(fs, root, group))


class Listed(NamedTuple):
    """Ascending flat offsets and values of the cells of a chunk that hold one."""

    at: np.ndarray
    values: np.ndarray


class Chunks:
    """Reads the chunks of one array, each from the newest layer that has it."""

    def __init__(self, fs, node: str, name: str, meta: dict) -> None:
        self.fs, self.node, self.meta = fs, node, meta
        placed = placement(name, meta)
        self.masked = placed["masked"]
        self.layers = [(layer["dir"], layer.get("axis"), layer.get("start"), set(layer["chunks"])
                        if layer.get("chunks") is not None else None) for layer in reversed(placed["layers"])]
        self.dtype, self.fill = zf.stored_dtype(meta), zf.fill_value(meta)

    def _find(self, index: tuple[int, ...], key: str) -> tuple[str, bytes] | None:
        """Folder and bytes of a chunk. An append leaves out chunks that got no new cell, so an older
        layer may hold them."""
        for folder, axis, start, chunks in self.layers:
            if chunks is not None and key in chunks or chunks is None and (axis is None or index[axis] >= start):
                raw = storage.read_bytes(self.fs, storage.join(self.node, folder, key))
                if raw is not None:
                    return storage.join(self.node, folder), raw
        return None

    def load(self, index: tuple[int, ...]) -> Listed | tuple[np.ndarray, np.ndarray] | None:
        """A chunk as it is stored: its listed cells, or all values and which of them are there. None
        if nothing was stored."""
        key = zf.chunk_key(self.meta, index)
        found = self._find(index, key)
        if found is None:
            return None
        folder, raw = found
        if raw.startswith(zf.SPARSE):
            return Listed(*zf.decode_cells(raw, self.dtype))
        values = zf.decode_chunk(raw, self.meta)
        mask = storage.read_bytes(self.fs, storage.join(folder, "valid", key)) if self.masked else None
        if mask is not None:
            bits = np.frombuffer(zstandard.ZstdDecompressor().decompress(mask), np.uint8)
            return values, np.unpackbits(bits, count=values.size).astype(bool).reshape(values.shape)
        return values, ~missing(values, self.dtype, self.fill)

    def read(self, index: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray] | None:
        """Values of a chunk and which of them are there; None if nothing was stored."""
        return whole(self.load(index), zf.chunk_shape(self.meta), self.dtype)

    def cells(self, index: tuple[int, ...]) -> Listed | None:
        """The cells of a chunk that hold a value; None if nothing was stored."""
        held = self.load(index)
        if held is None or isinstance(held, Listed):
            return held
        at = np.flatnonzero(held[1])
        return Listed(at, held[0].ravel()[at])


def whole(held, shape: tuple[int, ...], dtype: str) -> tuple[np.ndarray, np.ndarray] | None:
    """A loaded chunk as all its values and which of them are there."""
    return _laid_out([held], shape, dtype) if isinstance(held, Listed) else held


def _laid_out(parts: Iterable[Listed], shape: tuple[int, ...], dtype: str) -> tuple[np.ndarray, np.ndarray]:
    values = np.full(math.prod(shape), default_value(dtype), object if dtype == "str" else np.dtype(dtype))
    valid = np.zeros(values.size, bool)
    for part in parts:
        values[part.at], valid[part.at] = part.values, True
    return values.reshape(shape), valid.reshape(shape)


def missing(values: np.ndarray, dtype: str, fill) -> np.ndarray:
    """Cells without a value, as far as the values tell. Booleans have no value to spare."""
    if dtype.startswith("float"):
        return np.isnan(values)
    if dtype == "str":
        return values == ("" if fill is None else fill)
    if fill is None or dtype == "bool":
        return np.zeros(values.shape, dtype=bool)
    return values == fill


def write_chunk(fs, folder: str, meta: dict, index: tuple[int, ...], values: np.ndarray, valid: np.ndarray) -> bool:
    """Write one whole chunk; true if it needed a validity mask. ``values`` gets the fill value where
    it is not valid."""
    dtype, fill, key = zf.stored_dtype(meta), zf.fill_value(meta), zf.chunk_key(meta, index)
    values[~valid] = fill if fill is not None else default_value(dtype)
    unclear = not dtype.startswith("float") and bool((missing(values, dtype, fill) == valid).any())
    if unclear:
        mask = zstandard.ZstdCompressor(level=zf.ZSTD_LEVEL).compress(np.packbits(valid.ravel()).tobytes())
        storage.write_bytes(fs, storage.join(folder, "valid", key), mask)
    storage.write_bytes(fs, storage.join(folder, key), zf.encode_chunk(values, dtype))
    return unclear


def write_cells(fs, folder: str, meta: dict, index: tuple[int, ...], shape: tuple[int, ...], parts: Iterable[Listed],
                count: int, may_list: bool) -> tuple[bool, bool]:
    """Write a chunk from its ``count`` cells, given in parts and in any order; of equal offsets the last
    counts. A chunk with many cells takes one part at a time. Tells whether it needed a validity mask and
    whether it lists its cells, which takes ``may_list``."""
    dtype, size = zf.stored_dtype(meta), math.prod(shape)
    if may_list and size >= SPARSE_FROM and count * SPARSE_SHARE < size:
        at, values = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(at, kind="stable")
        at = at[order]
        last = np.append(at[1:] != at[:-1], True) if len(at) else np.zeros(0, bool)
        storage.write_bytes(fs, storage.join(folder, zf.chunk_key(meta, index)),
                            zf.encode_cells(at[last], values[order][last], dtype))
        return False, True
    return write_chunk(fs, folder, meta, index, *_laid_out(parts, shape, dtype)), False


def default_value(dtype: str):
    return "" if dtype == "str" else 0
