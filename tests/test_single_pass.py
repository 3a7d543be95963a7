"""Large inputs are worked through once, however many axes and arrays come from them."""

import datetime as dt

import pytest

from sample_tables import tables_dir
from tessera.cube import from_table
from tessera.plans import datasets as ds
from tessera.plans import station_jobs
from tessera.sources.read import read_cube
from tessera.sources.write import write_cube


def _counted(frame):
    """``frame``, and a counter of the rows that tasks made for it."""
    seen = frame.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return frame.mapInArrow(count, frame.schema), seen


@pytest.mark.parametrize("job", [station_jobs.extend_station_store, station_jobs.add_qc_variable])
def test_latest_reports_are_chosen_once(spark, monkeypatch, job):
    counters, read = [], ds.read_table

    def counting(session, folder, name):
        frame = read(session, folder, name)
        if name != "observations":
            return frame
        frame, seen = _counted(frame)
        counters.append((seen, frame.count()))
        return frame

    choose, chosen = ds.latest_per_cell, []
    monkeypatch.setattr(ds, "read_table", counting)
    monkeypatch.setattr(ds, "latest_per_cell", lambda feed: chosen.append(feed) or choose(feed))
    job(spark, tables_dir()).collect()
    # One pass finds the bounds of the ranges, another deals the reports by them.
    assert sum(seen.value - rows for seen, rows in counters) <= 2 * counters[0][1]
    assert len(chosen) == 1


def test_latest_reports_of_a_task_are_close_in_time(spark):
    start = dt.datetime(2024, 1, 1)
    early, late = start + dt.timedelta(days=40), start + dt.timedelta(days=50)
    rows = [(i, i % 7, start + dt.timedelta(minutes=i // 7), "2m", early, i) for i in range(2100)]
    rows += [(9000, 0, start, "2m", late, -1), (9001, 0, start, "2m", None, -2), (8999, 0, start, "2m", late, -3)]
    feed = spark.createDataFrame(rows, "obs_id long, station_id long, time timestamp_ntz, level string, received_at timestamp_ntz, v int")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        tasks = [[r.asDict() for r in part] for part in ds.latest_per_cell(feed).rdd.glom().collect() if part]
    finally:
        spark.conf.unset(coalesce)
    assert sorted(r["v"] for part in tasks for r in part) == [-1, *range(1, 2100)]
    spans = sorted((min(r["time"] for r in part), max(r["time"] for r in part)) for part in tasks)
    assert len(spans) > 1 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_every_core_writes_chunks(spark, scratch):
    cells = spark.createDataFrame([(i, i % 50, float(i)) for i in range(2000)], "x long, y long, v double")
    cube = from_table(cells, ["x", "y"], ["v"])
    sc = spark.sparkContext
    sc.setJobGroup("chunks", "")
    try:
        write_cube(cube, f"{scratch}/s", chunks={"x": 20, "y": 50})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("chunks") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) >= 2 * sc.defaultParallelism
    assert read_cube(spark, f"{scratch}/s").to_df().count() == 2000
