import numpy as np
import pyarrow as pa

from tessera.functions import dtypes
from tessera.sources import manifest, storage, write
from tessera.sources import zarr_format as zf

PACKS, CELLS = 8, 300_000


def test_a_full_chunk_is_written_from_a_few_packs_at_a_time(scratch, monkeypatch):
    values, places = np.random.default_rng(1).random(PACKS * CELLS), np.arange(PACKS * CELLS)
    packs = pa.array([write._squeeze(pa.record_batch([places[p::PACKS], values[p::PACKS]], ["_o", "v"])) for p in range(PACKS)])
    opened, expand = [], write._expand
    monkeypatch.setattr(write, "_expand", lambda some: opened.append(len(some)) or expand(some))
    fs, node = storage.resolve(scratch)
    meta = zf.array_meta((len(values),), (len(values),), "float64", ("t",), {}, dtypes.default_fill("float64"))
    spec = {"name": "v", "dtype": "float64", "fill": None, "meta": meta, "dir": storage.join(node, "v"), "old": None, "may_list": True}
    done = write._chunk_writer(fs, [spec], ("t",), (len(values),), None)(
        pa.table({"_c_t": pa.array([0] * PACKS), "cells": packs}))
    assert done.column("cells").to_pylist() == [PACKS * CELLS]
    assert max(opened) <= 2
    stored, valid = manifest.Chunks(fs, node, "v", meta).read((0,))
    assert valid.all() and (stored == values).all()
