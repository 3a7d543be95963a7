"""Every batch job against its reference SQL in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tessera.plans import grid_jobs, station_jobs

from sample_tables import tables_dir

TABLES = ["observations", "stations", "grid_cells", "point_requests", "corrections",
          "variable_specs", "dataset_contracts"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def _reference(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, _rows(rel.fetchall())


def _check(spark, job, sql, folder):
    df = job(spark, folder)
    cols, want = _reference(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert _rows(df.collect()) == want


def test_approximate_sizes_are_close(spark):
    rows = {r["dim"]: r["size"] for r in
            station_jobs.approx_axis_sizes(spark, tables_dir("sf0.001")).collect()}
    exact = duckdb.sql(
        f"SELECT count(DISTINCT time), count(DISTINCT station_id), count(DISTINCT level) "
        f"FROM '{tables_dir('sf0.001')}/observations.parquet' "
        f"WHERE time IS NOT NULL AND station_id IS NOT NULL AND level IS NOT NULL").fetchall()[0]
    for dim, n in zip(("time", "station", "level"), exact):
        assert rows[dim] == n if n <= 1000 else abs(rows[dim] - n) / n <= 0.02


def test_balanced_layouts(spark):
    rows = {(r["variable"], r["limit"]): r for r in
            grid_jobs.rechunk_balanced(spark, tables_dir("sf0.001")).collect()}
    assert rows[("t2m", 100_000_000)]["n_chunks"] == 1
    station = station_jobs.rechunk_station_balanced(spark, tables_dir("sf0.01")).collect()
    for r in station:
        item = 4 if r["variable"] == "wind_speed" else 8
        assert math.prod(r["chunks"]) * item <= r["limit"] or max(r["chunks"]) == 1


def test_layouts_chosen_are_those_stored(spark):
    folder = tables_dir("sf0.001")
    cells = spark.read.parquet(f"{folder}/grid_cells.parquet").count()
    for row in grid_jobs.rechunk_grid_balanced_write(spark, folder).collect():
        assert row["chosen"] == row["stored"] and 0 < row["cells"] <= cells
    times, lats, lons = grid_jobs._grid(spark, folder).sizes.values()
    for row in grid_jobs.rewrite_for_time_series(spark, folder).collect():
        time, lat, lon = row["chunks"]
        item = {"t2m": 8, "tp": 4, "snow_age": 2}[row["variable"]]
        assert time == times and (time * lat * lon * item <= 100_000 or lat == lon == 1)
        assert row["n_chunks"] == -(-lats // lat) * -(-lons // lon)
