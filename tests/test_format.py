"""The on-disk format: chunk codecs, and reading stores assembled by hand."""

import json
import os
import zlib

import numpy as np
import zstandard

from tessera.sources import zarr_format as zf
from tessera.sources.read import read_cube


def test_chunk_round_trip_numeric_and_text():
    for dtype, values in [("float64", np.array([[1.5, np.nan], [3.0, 4.0]])),
                          ("int16", np.array([1, -32768, 7], dtype=np.int16)),
                          ("str", np.array(["a", "", "ünï"], dtype=object))]:
        meta = zf.array_meta(values.shape, values.shape, dtype, ["d"] * values.ndim, {}, None)
        back = zf.decode_chunk(zf.encode_chunk(values, dtype), meta)
        if dtype == "float64":
            np.testing.assert_array_equal(np.isnan(back), np.isnan(values))
        else:
            assert back.tolist() == values.tolist()


def _write(path, doc):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        json.dump(doc, fh)


def test_read_hand_built_v3_store(spark, scratch):
    """A store written without the library: little-endian float64 chunks with zstd, a
    time coordinate in hours, one chunk file left out (it reads as missing)."""
    store = os.path.join(scratch, "hand.zarr")
    _write(os.path.join(store, "zarr.json"), {"zarr_format": 3, "node_type": "group",
                                               "attributes": {}})
    time_meta = zf.array_meta((4,), (4,), "int64", ["time"],
                              {"units": "hours since 2024-01-01"}, None)
    _write(os.path.join(store, "time", "zarr.json"), time_meta)
    os.makedirs(os.path.join(store, "time", "c"), exist_ok=True)
    with open(os.path.join(store, "time", "c", "0"), "wb") as fh:
        fh.write(zstandard.ZstdCompressor().compress(np.arange(4, dtype="<i8").tobytes()))
    v_meta = zf.array_meta((4,), (2,), "float64", ["time"], {"units": "K"}, float("nan"))
    _write(os.path.join(store, "v", "zarr.json"), v_meta)
    os.makedirs(os.path.join(store, "v", "c"), exist_ok=True)
    with open(os.path.join(store, "v", "c", "0"), "wb") as fh:
        fh.write(zstandard.ZstdCompressor().compress(np.array([1.0, np.nan], "<f8").tobytes()))
    rows = read_cube(spark, store).to_df().orderBy("time").collect()
    assert [(r["time"].hour, r["v"]) for r in rows] == [(0, 1.0)]


def test_read_hand_built_v2_store_with_zlib(spark, scratch):
    store = os.path.join(scratch, "v2.zarr")
    _write(os.path.join(store, ".zgroup"), {"zarr_format": 2})
    _write(os.path.join(store, "x", ".zarray"), {
        "zarr_format": 2, "shape": [3], "chunks": [3], "dtype": "<i4", "order": "C",
        "fill_value": -1, "compressor": {"id": "zlib", "level": 1}, "filters": None})
    _write(os.path.join(store, "x", ".zattrs"), {"_ARRAY_DIMENSIONS": ["x"]})
    with open(os.path.join(store, "x", "0"), "wb") as fh:
        fh.write(zlib.compress(np.array([10, 20, 30], "<i4").tobytes()))
    _write(os.path.join(store, "y", ".zarray"), {
        "zarr_format": 2, "shape": [3], "chunks": [3], "dtype": "<f8", "order": "C",
        "fill_value": "NaN", "compressor": None, "filters": None})
    _write(os.path.join(store, "y", ".zattrs"), {"_ARRAY_DIMENSIONS": ["x"]})
    with open(os.path.join(store, "y", "0"), "wb") as fh:
        fh.write(np.array([0.5, np.nan, 2.5], "<f8").tobytes())
    rows = sorted(tuple(r) for r in read_cube(spark, store).to_df().collect())
    assert rows == [(10, 0.5), (30, 2.5)]


def test_written_chunks_are_plain_arrays(spark, scratch):
    """Inspect a written chunk with NumPy alone: holes hold the fill value."""
    from tessera.cube import from_table
    from tessera.sources.write import write_cube
    df = spark.createDataFrame([(0, 1.0), (2, 3.0)], "t long, v double")
    store = os.path.join(scratch, "w.zarr")
    write_cube(from_table(df, ["t"], ["v"]), store)
    meta = json.load(open(os.path.join(store, "v", "zarr.json")))
    assert meta["shape"] == [2] and meta["data_type"] == "float64"
    raw = open(os.path.join(store, "v", "c", "0"), "rb").read()
    values = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), "<f8")
    assert values.tolist() == [1.0, 3.0]
