"""Label selection rules against small axes built in the test."""

import pytest
from pyspark.sql import functions as F

from tessera.cube import Axis, number_axis
from tessera.operators import lookup
from tessera.operators.select import _label_slice, _list, _scalar


def _axis(spark, labels, order="asc"):
    rows = [(i, float(v)) for i, v in enumerate(labels)]
    frame = spark.createDataFrame(rows, "_pos long, x double")
    return Axis("x", len(labels), frame, "float64", order=None)


WANTS = [-5, 4, 5, 10, 15, 25]
CASES = [
    ([0, 10, 20], None, [None, None, None, 10, None, None]),
    ([0, 10, 20], "nearest", [0, 0, 10, 10, 20, 20]),
    ([0, 10, 20], "pad", [None, 0, 0, 10, 10, 20]),
    ([0, 10, 20], "backfill", [0, 10, 10, 10, 20, None]),
    ([20, 10, 0], "nearest", [0, 0, 10, 10, 20, 20]),
    ([20, 10, 0], "pad", [0, 10, 10, 10, 20, None]),
    ([20, 10, 0], "backfill", [None, 0, 0, 10, 10, 20]),
]


@pytest.mark.parametrize("labels, method, expected", CASES)
def test_lookup_table(spark, labels, method, expected):
    axis = _axis(spark, labels)
    got = {r["pick"]: r["_label"] for r in lookup.resolve_values(axis, WANTS, method).collect()}
    assert [got[i] for i in range(len(WANTS))] == [None if e is None else float(e)
                                                   for e in expected]


@pytest.mark.parametrize("method", ["nearest", "pad", "backfill"])
def test_inexact_needs_monotonic_axis(spark, method):
    with pytest.raises(ValueError):
        lookup.resolve_values(_axis(spark, [10, 0, 20]), [5], method).collect()


def test_nearest_refuses_text(spark):
    frame = spark.createDataFrame([(0, "a"), (1, "b")], "_pos long, x string")
    axis = Axis("x", 2, frame, "str", order="asc")
    with pytest.raises(TypeError):
        lookup.resolve_values(axis, ["a"], "nearest")


@pytest.mark.parametrize("labels, bounds, expected", [
    ([0, 10, 20], (0, 10), [0, 10]),
    ([0, 10, 20], (5, 25), [10, 20]),
    ([0, 10, 20], (20, 10), []),
    ([20, 10, 0], (0, 10), []),
    ([20, 10, 0], (5, 25), []),
    ([20, 10, 0], (20, 10), [20, 10]),
    ([10, 0, 20], (0, 10), []),
])
def test_slices(spark, labels, bounds, expected):
    axis = _axis(spark, labels)
    sel = _label_slice(axis, slice(*bounds), None)
    got = [labels[sel.start + i * sel.step] for i in range(sel.size)]
    assert got == expected


def test_slice_bound_missing_on_unsorted_axis(spark):
    with pytest.raises(KeyError):
        _label_slice(_axis(spark, [10, 0, 20]), slice(5, 25), None)


def test_stepped_slices(spark):
    axis = _axis(spark, [0, 10, 20])
    up = _label_slice(axis, slice(0, 20, 2), None)
    assert [[0, 10, 20][up.start + i * up.step] for i in range(up.size)] == [0, 20]
    down = _label_slice(axis, slice(20, 0, -1), None)
    assert [[0, 10, 20][down.start + i * down.step] for i in range(down.size)] == [20, 10, 0]


def test_number_axis_is_dense_and_ordered(spark):
    # repeated and out-of-order labels, one NULL
    df = spark.createDataFrame([(v,) for v in [5, 3, None, 9, 3, 1, 9, 7]], "x long")
    rows = number_axis(df.repartition(4), "x").orderBy("_pos").collect()
    assert [(r["_pos"], r["x"]) for r in rows] == [(0, 1), (1, 3), (2, 5), (3, 7), (4, 9)]
    desc = number_axis(df, "x", descending=True).orderBy("_pos").collect()
    assert [r["x"] for r in desc] == [9, 7, 5, 3, 1]


def test_lookup_spread_over_many_buckets(spark, monkeypatch):
    """Requests whose nearest labels sit in other buckets still find them."""
    monkeypatch.setattr(lookup, "ROWS_PER_BUCKET", 2)
    labels = [0, 1, 2, 50, 51, 100]
    axis = _axis(spark, labels)
    wants = [-3, 0.5, 20, 26, 49, 75, 76, 99, 1000]
    res = {r["pick"]: r["_label"] for r in lookup.resolve_values(axis, wants, "nearest").collect()}

    def brute(w):
        return max(labels, key=lambda v: (-abs(v - w), v))
    assert [res[i] for i in range(len(wants))] == [float(brute(w)) for w in wants]
    pad = {r["pick"]: r["_label"] for r in lookup.resolve_values(axis, wants, "pad").collect()}
    assert [pad[i] for i in range(len(wants))] == [
        None if all(v > w for v in labels) else float(max(v for v in labels if v <= w))
        for w in wants]


def test_fractions_never_match_whole_labels(spark):
    frame = spark.createDataFrame([(0, 10), (1, 11), (2, 20)], "_pos long, x long")
    axis = Axis("x", 3, frame, "int64", order="asc")
    for method, want in ((None, [None, 11]), ("nearest", [11, 11]), ("pad", [10, 11]), ("backfill", [11, 11])):
        got = {r["pick"]: r["_label"] for r in lookup.resolve_values(axis, [10.9, 11], method).collect()}
        assert [got[0], got[1]] == want


@pytest.mark.parametrize("rows", [2, 50_000])
def test_text_labels_pad_and_backfill(spark, monkeypatch, rows):
    monkeypatch.setattr(lookup, "ROWS_PER_BUCKET", rows)
    frame = spark.createDataFrame(list(enumerate("bdfh")), "_pos long, x string")
    axis = Axis("x", 4, frame, "str", order="asc")
    for method, want in (("pad", [None, "b", "b", "h"]), ("backfill", ["b", "b", "d", None])):
        got = {r["pick"]: r["_label"] for r in lookup.resolve_values(axis, ["a", "b", "c", "z"], method).collect()}
        assert [got[i] for i in range(4)] == want


def test_text_wants_longer_than_the_labels(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_BUCKET", 2)
    wants = ["ca", "b", "bzzz", "é", "", "dd"]
    for labels in (list("abcde"), list("edcba"), ["a", "b", "bz", "bzzzz", "d"]):
        up = labels[0] < labels[-1]
        axis = Axis("x", 5, spark.createDataFrame(list(enumerate(labels)), "_pos long, x string"), "str",
                    order="asc" if up else "desc")
        for method in ("pad", "backfill"):
            got = {r["pick"]: r["_label"] for r in lookup.resolve_values(axis, wants, method).collect()}
            below = (method == "pad") == up
            assert [got[i] for i in range(len(wants))] == [
                max((x for x in labels if x <= w), default=None) if below else min((x for x in labels if x >= w), default=None)
                for w in wants]


def test_requests_of_a_tiny_axis_spread_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_BUCKET", 100)
    requests = spark.range(3000).select("id", (F.col("id") % 30).cast("double").alias("want"))
    axis = _axis(spark, [0, 10, 20])
    found = lookup.resolve(axis, requests, "want", "pad", "id")
    assert found.where("_label <> floor(want / 10) * 10 or _label is null").isEmpty()
    assert found.count() == 3000
    keys = axis.labels().select("_pos", F.col("x").alias("_k"))
    matched = lookup._match(keys, requests.select(F.col("id").alias("_rid"), F.col("want").alias("_k")), 3, True, True)
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert "_s" in plan.split("windowspecdefinition(")[1].split(",")[1]


def test_repeated_labels(spark):
    frame = spark.createDataFrame([(0, "a"), (1, "b"), (2, "a")], "_pos long, x string")
    axis = Axis("x", 3, frame, "str", order=None)
    assert _scalar(axis, "a", None).size == 2
    with pytest.raises(KeyError, match="repeat"):
        _list(axis, ["a"], None)
