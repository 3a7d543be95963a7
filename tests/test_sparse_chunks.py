"""Mostly empty grids: chunks list the few cells that hold a value."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tessera.cube import from_table
from tessera.sources import manifest, storage
from tessera.sources.read import _scan, node_metadata, read_cube
from tessera.sources.write import _expand, pack_by_chunk, write_cube

SIDE = 1000


def _diagonal(spark, first, last):
    """One cell per label of t; values of v miss at every seventh, and the three types differ in chunk shape."""
    return spark.createDataFrame([(t, t % SIDE, None if t % 7 == 0 else float(t), t % 100, f"n{t}") for t in range(first, last)],
                                 "t long, x long, v double, small short, name string")


def _rows(spark, store, **kw):
    return sorted(map(tuple, read_cube(spark, store, **kw).to_df().collect()))


@pytest.fixture()
def sparse(spark, scratch):
    store = f"{scratch}/s"
    write_cube(from_table(_diagonal(spark, 0, SIDE), ["t", "x"], ["v", "small", "name"]), store, block_size_limit=1_000_000)
    return store


def test_few_values_are_listed(spark, sparse):
    fs, node = storage.resolve(sparse)
    _, arrays = node_metadata(fs, node)
    held = manifest.Chunks(fs, node, "v", arrays["v"]).load((0, 0))
    assert isinstance(held, manifest.Listed) and len(held.at) < SIDE
    # Whoever doesn't know such chunks must refuse the array instead of misreading it.
    assert arrays["v"]["codecs"][-1]["name"] == "tessera.listed_cells"
    assert len(arrays["t"]["codecs"]) == 2
    assert _rows(spark, sparse) == sorted(map(tuple, _diagonal(spark, 0, SIDE).collect()))
    assert _rows(spark, sparse, indexers={"t": slice(400, 402)}) == [(t, t, None if t % 7 == 0 else float(t), t % 100, f"n{t}")
                                                                      for t in (400, 401, 402)]


def test_cells_of_a_chunk_travel_in_one_row(spark):
    cells = spark.range(0, 30_000, 1, 1).select((F.col("id") % 3).alias("_c_t"), F.col("id").alias("_o"))
    packed = pack_by_chunk(cells, ["_c_t"]).collect()
    assert {r["_c_t"]: sorted(r["_o"]) for r in packed} == {c: list(range(c, 30_000, 3)) for c in range(3)}
    assert len(packed) == 3


def test_squeezed_cells_take_a_fraction_and_come_back(spark):
    cells = spark.range(0, 30_000, 1, 1).select((F.col("id") % 3).alias("_c_t"), F.col("id").alias("_o"), F.when(
        F.col("id") % 5 > 0, F.concat(F.lit("n"), F.col("id") % 7)).alias("name"))
    packed = pack_by_chunk(cells, ["_c_t"], squeeze=True).toArrow()
    assert packed.num_rows == 3
    assert packed.column("cells").nbytes < 30_000 * 8 / 2
    table = _expand(packed.column("cells"))
    assert sorted(zip(*(pc.list_flatten(table.column(n)).to_pylist() for n in ("_o", "name")), strict=True)) == [
        (i, f"n{i % 7}" if i % 5 else None) for i in range(30_000)]


def test_large_scans_are_not_broadcast(spark):
    """A scan starts from a few block ids, so Spark takes it for small."""
    ids, cells = spark.range(3), spark.range(1000).withColumnRenamed("id", "_p_t")
    schema = cells.schema
    for size, copied in ((1 << 20, True), (1 << 30, False)):
        scan = _scan(ids, lambda batches: batches, schema, size)
        plan = cells.join(scan, "_p_t", "left")._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == copied
