"""The five write modes on a small store: a(t=3, x=2) double and b(x=2) long, chunked
by 2 along t so that the last chunk is partial. A refused write leaves every file."""

import os

import pytest

from tessera.cube import any_true, from_table
from tessera.operators.select import sel
from tessera.sources import storage
from tessera.sources.read import read_cube
from tessera.sources.write import modify_cells, write_cube


def _cube(spark, t_values, a_offset=0.0, b_values=(100, 200), with_b=True, name="a"):
    a = spark.createDataFrame([(t, x, float(t * 10 + x) + a_offset)
                               for t in t_values for x in range(2)], f"t long, x long, {name} double")
    cube = from_table(a, ["t", "x"], [name])
    if not with_b:
        return cube
    b = spark.createDataFrame(list(zip(range(2), b_values)), "x long, b long")
    bcube = from_table(b, ["x"], ["b"], axes={"x": cube.axes["x"]})
    return cube.with_changes(variables={**cube.variables, **bcube.variables},
                             tables={**cube.tables, **bcube.tables})


def _values(spark, path, var, group=None):
    cube = read_cube(spark, path, group=group, variables=[var])
    return sorted(tuple(r) for r in cube.to_df().collect())


@pytest.fixture()
def store(spark, scratch):
    path = os.path.join(scratch, "s.zarr")
    write_cube(_cube(spark, range(3)), path, chunks={"t": 2, "x": -1})
    return path


def _snapshot(path):
    fs, root = storage.resolve(path)
    return storage.snapshot(fs, root)


def test_overwrite_replaces_everything(spark, store):
    write_cube(_cube(spark, range(2), with_b=False, name="c"), store, mode="w")
    cube = read_cube(spark, store)
    assert list(cube.variables) == ["c"]


def test_overwrite_with_selection_of_itself(spark, store):
    write_cube(sel(read_cube(spark, store), {"t": slice(1, 2)}), store, mode="w")
    assert _values(spark, store, "a") == [(1, 0, 10.0), (1, 1, 11.0), (2, 0, 20.0), (2, 1, 21.0)]


def test_group_leaves_root(spark, store):
    write_cube(_cube(spark, range(2), with_b=False, name="c"), store, mode="w", group="g")
    assert set(read_cube(spark, store).variables) == {"a", "b"}
    assert set(read_cube(spark, store, group="g").variables) == {"c"}


def test_create_fails_on_existing(spark, store, scratch):
    before = _snapshot(store)
    with pytest.raises(FileExistsError):
        write_cube(_cube(spark, range(3)), store, mode="w-")
    assert _snapshot(store) == before
    write_cube(_cube(spark, range(3)), os.path.join(scratch, "new.zarr"), mode="w-")


def test_upsert_replaces_and_adds(spark, store):
    incoming = _cube(spark, range(3), a_offset=0.5, with_b=False)
    c = _cube(spark, range(3), a_offset=1000, with_b=False, name="c")
    incoming = incoming.with_changes(variables={**incoming.variables, **c.variables},
                                     tables={incoming.dims: incoming.tables[incoming.dims].join(
                                         c.tables[c.dims], ["_p_t", "_p_x"])})
    write_cube(incoming, store, mode="a")
    assert _values(spark, store, "a")[0] == (0, 0, 0.5)
    assert _values(spark, store, "c")[0] == (0, 0, 1000.0)
    assert _values(spark, store, "b") == [(0, 100), (1, 200)]


def test_upsert_size_mismatch_changes_nothing(spark, store):
    before = _snapshot(store)
    with pytest.raises(ValueError, match="size"):
        write_cube(_cube(spark, range(4), with_b=False), store, mode="a")
    assert _snapshot(store) == before


def test_append_along_t(spark, store):
    write_cube(_cube(spark, [3, 4], b_values=(7, 8)), store, mode="a-", append_dim="t")
    cube = read_cube(spark, store)
    assert cube.sizes["t"] == 5
    assert len(_values(spark, store, "a")) == 10
    assert _values(spark, store, "a")[-1] == (4, 1, 41.0)
    assert _values(spark, store, "b") == [(0, 100), (1, 200)]


def test_append_without_dim_acts_as_upsert(spark, store):
    write_cube(_cube(spark, range(3), a_offset=0.25, with_b=False), store, mode="a-")
    assert _values(spark, store, "a")[0] == (0, 0, 0.25)


def test_modify_keeps_metadata(spark, store):
    fs, root = storage.resolve(store)
    docs = {n: storage.read_bytes(fs, storage.join(root, n, "zarr.json")) for n in ("a", "b", "")}
    write_cube(_cube(spark, range(3), a_offset=0.5, with_b=False), store, mode="r+")
    assert _values(spark, store, "a")[0] == (0, 0, 0.5)
    assert {n: storage.read_bytes(fs, storage.join(root, n, "zarr.json")) for n in docs} == docs


@pytest.mark.parametrize("incoming", ["new_variable", "new_shape"])
def test_modify_refuses_changes(spark, store, incoming):
    before = _snapshot(store)
    cube = (_cube(spark, range(3), with_b=False, name="c") if incoming == "new_variable"
            else _cube(spark, range(4), with_b=False))
    with pytest.raises(ValueError):
        write_cube(cube, store, mode="r+")
    assert _snapshot(store) == before


def test_modify_needs_a_store(spark, scratch):
    with pytest.raises(FileNotFoundError):
        write_cube(_cube(spark, range(3)), os.path.join(scratch, "none.zarr"), mode="r+")


def test_unknown_mode(spark, store):
    before = _snapshot(store)
    with pytest.raises(ValueError, match="'x'"):
        write_cube(_cube(spark, range(3)), store, mode="x")
    assert _snapshot(store) == before


def test_store_addressed_by_uri_round_trips(spark, scratch):
    uri = "file://" + os.path.join(scratch, "u.zarr")
    write_cube(_cube(spark, range(3)), uri, chunks={"t": 2, "x": -1})
    assert _values(spark, uri, "a") == [(t, x, float(t * 10 + x)) for t in range(3) for x in range(2)]


def _line(spark, labels, values):
    return from_table(spark.createDataFrame(list(zip(labels, values, strict=True)), "t long, v double"), ["t"], ["v"])


def _cells(spark, store):
    return {r["t"]: r["v"] for r in read_cube(spark, store).to_df(dense=True).collect()}


def test_tables_with_bad_keys_are_refused(spark):
    with pytest.raises(ValueError, match="1 rows lack a label and 1 label"):
        _line(spark, [1, 1, None], [1.0, 2.0, 3.0])


def test_an_unfinished_append_leaves_no_values_behind(spark, scratch):
    store = f"{scratch}/s"
    write_cube(_line(spark, [0, 1], [1.0, 2.0]), store, chunks={"t": 2})
    before = {p: open(p, "rb").read() for p in (f"{store}/zarr.json", f"{store}/t/zarr.json", f"{store}/v/zarr.json")}
    write_cube(_line(spark, [2, 3], [8.0, 9.0]), store, mode="a-", append_dim="t")
    for path, data in before.items():  # as if the append had stopped before it wrote these
        with open(path, "wb") as file:
            file.write(data)
    write_cube(_line(spark, [4, 5], [None, None]), store, mode="a-", append_dim="t")
    assert _cells(spark, store) == {0: 1.0, 1: 2.0, 4: None, 5: None}


def test_upsert_brings_its_labels_and_modify_refuses_others(spark, scratch):
    store = f"{scratch}/s"
    write_cube(_line(spark, [1, 2], [1.0, 2.0]), store)
    with pytest.raises(ValueError, match="labels of dimension 't' differ"):
        write_cube(_line(spark, [7, 8], [3.0, 4.0]), store, mode="r+")
    write_cube(_line(spark, [1, 2], [5.0, 6.0]), store, mode="r+")
    assert _cells(spark, store) == {1: 5.0, 2: 6.0}
    write_cube(_line(spark, [7, 8], [3.0, 4.0]), store, mode="a")
    assert _cells(spark, store) == {7: 3.0, 8: 4.0}


def test_variables_of_a_table_are_written_without_joins(spark, scratch, monkeypatch):
    from tessera.sources import write
    plans = []
    monkeypatch.setattr(write, "any_true", lambda conds: plans.append(len(conds)) or any_true(conds))
    rows = spark.createDataFrame([(0, 1.0, 2.0, 3.0)], "t long, a double, b double, c double")
    write_cube(from_table(rows, ["t"], ["a", "b", "c"]), f"{scratch}/s")
    assert sorted(plans) == [1, 3]  # one job for the labels, one for all variables


def test_writes_add_files_and_replace_only_one_document(spark, scratch):
    """No file of an earlier state is touched but the one that publishes, so no directory moves."""
    store = f"{scratch}/s"
    write_cube(_line(spark, [0, 1, 2], [0.0, 1.0, 2.0]), store, chunks={"t": 2})
    for mode, labels, published in (("w", [5, 6, 7], "zarr.json"), ("a", [5, 6, 7], "zarr.json"),
                                    ("r+", [5, 6, 7], "chunks.json"), ("a-", [8], "zarr.json")):
        before = _snapshot(store)
        write_cube(_line(spark, labels, [x / 2 for x in labels]), store, mode=mode, append_dim="t")
        after = _snapshot(store)
        changed = {p for p in before if after.get(p) != before[p]}
        assert len(changed) == 1 and changed.pop().endswith(published)
    assert _cells(spark, store) == {5: 2.5, 6: 3.0, 7: 3.5, 8: 4.0}


def test_a_stopped_change_of_values_leaves_the_store(spark, store, monkeypatch):
    from tessera.sources import manifest
    before = _values(spark, store, "a")

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(manifest, "publish_values", stop)
    with pytest.raises(OSError, match="stopped"):
        write_cube(_cube(spark, range(3), a_offset=0.5, with_b=False), store, mode="r+")
    assert _values(spark, store, "a") == before


def test_changing_a_cell_rewrites_its_chunk_only(spark, scratch):
    store = f"{scratch}/s"
    write_cube(_line(spark, range(10), [float(x) for x in range(10)]), store, chunks={"t": 3})
    opened = read_cube(spark, store)
    before = _snapshot(store)
    changes = spark.createDataFrame([(4, (40.0,)), (5, (None,)), (0, None)], "_p_t long, v struct<value: double>")
    assert modify_cells(store, changes, ["v"]) == {"v": 1}
    after = _snapshot(store)
    assert {p: after[p] for p in before} == before
    assert [p for p in after if p not in before and "/c/" in p] == [p for p in after if p.endswith("/v/c/1") and p not in before]
    values = {x: float(x) for x in range(10)} | {4: 40.0, 5: None}
    assert _cells(spark, store) == values
    # A cube that was open before keeps what it saw.
    assert {r["t"]: r["v"] for r in opened.to_df().collect()} == {x: float(x) for x in range(10)}
    write_cube(_line(spark, [10], [10.0]), store, mode="a-", append_dim="t")
    assert _cells(spark, store) == values | {10: 10.0}


def test_every_value_of_a_type_survives(spark, scratch):
    """Empty texts, false, NULL and the extreme integers, in chunks with and without holes."""
    rows = [(0, "", False, -2**63, -128), (1, None, None, None, None), (2, "x", True, 2**63 - 1, 127),
            (3, "", None, 0, None), (5, None, False, None, -128), (6, "y", True, 1, 1), (7, "z", True, 2, 2)]
    schema = "t long, text string, flag boolean, big long, small byte"
    names = ["text", "flag", "big", "small"]
    store = f"{scratch}/s"
    write_cube(from_table(spark.createDataFrame(rows, schema), ["t"], names), store, chunks={"t": 2})
    assert sorted(map(tuple, read_cube(spark, store).to_df(dense=True).collect())) == rows
    changes = spark.createDataFrame([(6, ("",), (False,))], "_p_t long, text struct<value: string>, flag struct<value: boolean>")
    modify_cells(store, changes, ["text", "flag"])
    rows[6] = (7, "", False, 2, 2)
    write_cube(from_table(spark.createDataFrame([(9, "", False, -2**63, 0)], schema), ["t"], names), store,
               mode="a-", append_dim="t")
    assert sorted(map(tuple, read_cube(spark, store).to_df(dense=True).collect())) == [*rows, (9, "", False, -2**63, 0)]
