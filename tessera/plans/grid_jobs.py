"""Jobs on the surface grid ``grid_surface`` (time, lat, lon).

Every job takes the session and the folder of input tables, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.cube import Cube, Variable, dense_cells, from_table, pos_col
from tessera.functions.chunking import DEFAULT_BLOCK_SIZE_LIMIT, chunk_counts
from tessera.operators import lookup
from tessera.operators.points import locate_points, select_points
from tessera.operators.rechunk import balanced_layout, block_layout
from tessera.operators.select import DimSelection, apply_selections, sel
from tessera.plans import datasets as ds
from tessera.plans import stores
from tessera.plans.stores import GRID_COLUMNS, GRID_SCHEMA, expect_refusal
from tessera.sources.point_read import read_points
from tessera.sources.read import read_cube, store_summary
from tessera.sources.write import write_cube
from tessera.workspace import run_dir


def _grid(spark, tables_dir, **kw) -> Cube:
    return read_cube(spark, stores.grid_store(spark, tables_dir), **kw)


def _cells(cube: Cube) -> DataFrame:
    return cube.to_df().select(*GRID_COLUMNS)


# -- build, scan and write ------------------------------------------------------------------

def ingest_grid_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the exported field and write it as the grid_surface store (overwrite mode,
    consolidated metadata, balanced chunks under 1e8 bytes); return the cells read back."""
    path = run_dir(spark, "grid_surface")
    write_cube(stores.grid_cube(spark, tables_dir), path, mode="w")
    return _cells(read_cube(spark, path))


def scan_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the whole grid store; names, types and attributes come from its metadata."""
    return _cells(_grid(spark, tables_dir))


def scan_chunked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read in blocks of eight time labels (whole lat and lon); each row carries its block."""
    cube = _grid(spark, tables_dir, chunks={"time": 8, "lat": -1, "lon": -1})
    return cube.to_df(positions=True).select(
        *GRID_COLUMNS, (F.col(pos_col("time")) / 8).cast("int").alias("time_block"))


def scan_grid_nearest_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-time lists of latitudes and longitudes resolved by nearest label; the outer
    product in request order, with the place of each entry in its list."""
    cube = _grid(spark, tables_dir,
                 indexers={"lat": [60.1, 75.0, 89.99, 75.01], "lon": [-178.3, -176.0, 0.0]},
                 method="nearest")
    return cube.to_df(positions=True).select(
        F.col(pos_col("lat")).cast("int").alias("lat_pick"),
        F.col(pos_col("lon")).cast("int").alias("lon_pick"), *GRID_COLUMNS)


def write_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a grid store with the first ten days selected from that same store."""
    path = run_dir(spark, "grid_overwrite")
    write_cube(stores.grid_cube(spark, tables_dir), path, mode="w")
    first_days = sel(read_cube(spark, path),
                     {"time": slice("2024-01-01 00:00", "2024-01-10 21:00")})
    write_cube(first_days, path, mode="w")
    return _cells(read_cube(spark, path))


def write_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a store of the cells before 16 January; a second create at the same path
    must fail and leave the first store intact."""
    path = run_dir(spark, "grid_create")
    specs = stores.specs_of(spark, tables_dir)
    decoded = ds.grid_decoded(ds.read_table(spark, tables_dir, "grid_cells"), specs)
    early = decoded.filter(F.col("time") < F.lit(dt.datetime(2024, 1, 16)))
    write_cube(ds.grid_cube(early, specs), path, mode="w-")
    try:
        write_cube(ds.grid_cube(decoded, specs), path, mode="w-")
    except FileExistsError:
        pass
    else:
        raise AssertionError("a second create at an existing path must fail")
    return _cells(read_cube(spark, path))


def _filled_tp(cube: Cube) -> DataFrame:
    """tp on every cell of the store's axes, missing values set to 0.0."""
    key = cube.variables["tp"].dims
    dense = dense_cells(cube.select_vars(["tp"]), key)
    return dense.select(*[pos_col(d) for d in key],
                        F.coalesce(F.col("tp"), F.lit(0.0).cast("float")).alias("tp"))


def write_upsert_vars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode 'a': replace tp with its zero-filled values and add the flag wet = tp > 0."""
    path = run_dir(spark, "grid_upsert")
    write_cube(stores.grid_cube(spark, tables_dir), path, mode="w")
    stored = read_cube(spark, path)
    filled = _filled_tp(stored).withColumn("wet", F.col("tp") > F.lit(0.0))
    key = stored.variables["tp"].dims
    incoming = stored.with_changes(
        variables={"tp": stored.variables["tp"],
                   "wet": Variable("wet", key, "bool", {})},
        tables={key: filled}, scalars={})
    write_cube(incoming, path, mode="a")
    return read_cube(spark, path).to_df().select(*GRID_COLUMNS, "wet")


def write_append_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first 124 time steps, then append the other 124 along time."""
    path = run_dir(spark, "grid_append")
    cube = stores.grid_cube(spark, tables_dir)
    half = cube.sizes["time"] // 2
    first = apply_selections(cube, [DimSelection("time", "slice", start=0, stop=half - 1,
                                                 step=1, size=half)])
    rest = cube.sizes["time"] - half
    second = apply_selections(cube, [DimSelection("time", "slice", start=half,
                                                  stop=cube.sizes["time"] - 1, step=1,
                                                  size=rest)])
    write_cube(first, path, mode="w")
    write_cube(second, path, mode="a-", append_dim="time")
    return _cells(read_cube(spark, path))


def write_modify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode 'r+': set missing precipitation to zero in place; shapes and metadata stay."""
    path = run_dir(spark, "grid_modify")
    write_cube(stores.grid_cube(spark, tables_dir), path, mode="w")
    stored = read_cube(spark, path)
    key = stored.variables["tp"].dims
    incoming = stored.with_changes(variables={"tp": stored.variables["tp"]},
                                   tables={key: _filled_tp(stored)}, scalars={})
    write_cube(incoming, path, mode="r+")
    return _cells(read_cube(spark, path))


def write_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write decoded 2 m temperature alone as one array; it reads back as a dataset."""
    path = run_dir(spark, "grid_t2m")
    write_cube(stores.grid_cube(spark, tables_dir).select_vars(["t2m"]), path, mode="w")
    return read_cube(spark, path).to_df().select("time", "lat", "lon", "t2m")


def write_mode_refused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unknown write mode is refused before any work; the store stays as it was."""
    path = run_dir(spark, "grid_refused")
    cube = stores.grid_cube(spark, tables_dir)
    write_cube(cube, path, mode="w")
    try:
        write_cube(cube, path, mode="x")
    except ValueError:
        pass
    else:
        raise AssertionError("mode 'x' must be refused")
    return _cells(read_cube(spark, path))


def write_unconsolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write without consolidated metadata; the reader finds everything per array."""
    path = run_dir(spark, "grid_unconsolidated")
    write_cube(stores.grid_cube(spark, tables_dir), path, mode="w", consolidated=False)
    return _cells(read_cube(spark, path))


def rechunk_rewrite_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the grid store to a new path with chunks of eight time labels."""
    path = run_dir(spark, "grid_rechunked")
    write_cube(_grid(spark, tables_dir), path, mode="w",
               chunks={"time": 8, "lat": -1, "lon": -1})
    return _cells(read_cube(spark, path))


# -- label lookups on one axis ----------------------------------------------------------------

def _lookup(spark, tables_dir, dim: str, want: str, method: str, out_type) -> DataFrame:
    axis = _grid(spark, tables_dir).axes[dim]
    requests = ds.read_table(spark, tables_dir, "point_requests") \
        .filter(F.col(want).isNotNull()).select("request_id", F.col(want).alias("want"))
    resolved = lookup.resolve(axis, requests, "want", method, "request_id")
    return resolved.select("request_id", F.col("want").cast(out_type),
                           F.col("_label").cast(out_type).alias(dim))


def sel_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested latitudes by pad on the north-to-south axis (axis order, not value order)."""
    return _lookup(spark, tables_dir, "lat", "lat", "pad", "double")


def sel_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested times by backfill: the exact label, else the next later one."""
    return _lookup(spark, tables_dir, "time", "at", "backfill", "timestamp_ntz")


def sel_backfill_lat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested latitudes by backfill on the descending axis."""
    return _lookup(spark, tables_dir, "lat", "lat", "backfill", "double")


def sel_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested longitudes by nearest label, ties to the larger, clamped at the ends."""
    return _lookup(spark, tables_dir, "lon", "lon", "nearest", "double")


def sel_nearest_lat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested latitudes by nearest label on the descending axis."""
    return _lookup(spark, tables_dir, "lat", "lat", "nearest", "double")


# -- selections ---------------------------------------------------------------------------

def sel_slice_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A latitude band in axis order (north to south), and the reversed slice, empty."""
    picks = []
    for pick, bounds in ((1, slice(89.9, 89.3)), (2, slice(89.3, 89.9))):
        cube = _grid(spark, tables_dir, indexers={"lat": bounds})
        picks.append(_cells(cube).select(F.lit(pick).alias("pick"), *GRID_COLUMNS))
    return picks[0].unionByName(picks[1])


def sel_slice_reverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time steps of 1 January by a slice with step -1, latest first."""
    cube = _grid(spark, tables_dir,
                 indexers={"time": slice("2024-01-02 00:00", "2024-01-01 00:00", -1)})
    return cube.to_df(positions=True).select(F.col(pos_col("time")).cast("int").alias("pos"),
                                             *GRID_COLUMNS)


def sel_slice_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fourth time step between two labels."""
    return _cells(_grid(spark, tables_dir,
                        indexers={"time": slice("2024-01-03 00:00", "2024-01-09 00:00", 4)}))


def sel_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole day by a date string, and a two-day range given as day strings."""
    a = _cells(_grid(spark, tables_dir, indexers={"time": "2024-01-15"}))
    b = _cells(_grid(spark, tables_dir, indexers={"time": slice("2024-01-02", "2024-01-03")}))
    return a.select(F.lit("A").alias("sel"), *GRID_COLUMNS).unionByName(
        b.select(F.lit("B").alias("sel"), *GRID_COLUMNS))


def sel_multi_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A box: two days, a latitude band in axis order and two longitudes."""
    return _cells(_grid(spark, tables_dir, indexers={
        "time": slice("2024-01-05", "2024-01-06"), "lat": slice(89.0, 85.0),
        "lon": [-179.875, -178.875]}))


def sel_nearest_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One time by nearest label, halfway between two steps; the dimension is dropped."""
    cube = _grid(spark, tables_dir, indexers={"time": "2024-01-15 04:30"}, method="nearest")
    return cube.to_df().select(*GRID_COLUMNS)


def sel_method_slice_refused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A slice combined with an inexact method is refused before cells are read."""
    return expect_refusal(spark, lambda: _grid(
        spark, tables_dir, indexers={"time": slice("2024-01-05 01:00", "2024-01-05 08:00")},
        method="pad"), (ValueError,), GRID_SCHEMA)


# -- encoding --------------------------------------------------------------------------------

def decode_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hour numbers as timestamps; the day-count variable stays a number."""
    specs = stores.specs_of(spark, tables_dir)["grid_surface"]
    cells = ds.read_table(spark, tables_dir, "grid_cells")
    snow = ds.decode_spec(F.col("snow_age"), specs["snow_age"])
    per_hour = cells.groupBy(F.col("time").alias("hours")).agg(F.max(snow).alias("max_snow_age"))
    return per_hour.select(F.col("hours").cast("long"),
                           ds.decode_spec(F.col("hours"), specs["time"]).alias("time"),
                           F.col("max_snow_age").cast("smallint"))


def drop_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored type and encoding of each variable after writing the decoded grid."""
    rows = [(r["variable"], r["dtype"],
             "scale_factor" in r["attrs"] or "add_offset" in r["attrs"],
             r["attrs"].get("units"))
            for r in store_summary(stores.grid_store(spark, tables_dir))]
    return spark.createDataFrame(rows, "variable string, dtype string, packed boolean, "
                                       "units string")


def store_metadata_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimensions, shape, chunk shape, stored type and units of each data variable."""
    rows = [(r["variable"], r["dims"], r["shape"], r["chunks"], r["dtype"],
             r["attrs"].get("units"))
            for r in store_summary(stores.grid_store(spark, tables_dir))]
    return spark.createDataFrame(rows, "variable string, dims array<string>, "
                                       "shape array<bigint>, chunks array<bigint>, "
                                       "dtype string, units string")


# -- chunk layouts ---------------------------------------------------------------------------

def rechunk_explicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks of 8 times, whole latitude and 5 longitudes: cells and t2m sum per block."""
    cube = stores.grid_cube(spark, tables_dir)
    layout = block_layout(cube, {"time": 8, "lat": -1, "lon": 5}, "t2m")
    return layout.select(F.col("time_chunk").cast("int"), F.col("lat_chunk").cast("int"),
                         F.col("lon_chunk").cast("int"), "n_cells",
                         F.col("t2m_sum").alias("t2m_sum"))


def rechunk_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced chunk shapes per grid variable under 1e8 and 1e6 bytes."""
    cube = stores.grid_cube(spark, tables_dir)
    return balanced_layout(cube, [DEFAULT_BLOCK_SIZE_LIMIT, 1_000_000])


def chunk_report(spark: SparkSession, path: str) -> DataFrame:
    """Per data variable of a store: the chunk lengths it records, how many chunks its chunk grid
    has, and the non-missing values read back."""
    cube, cells = read_cube(spark, path), {}
    for table in cube.tables.values():
        cells |= table.agg(*(F.count(v).alias(v) for v in cube.variables if v in table.columns)).first().asDict()
    rows = [(r["variable"], r["chunks"], math.prod(chunk_counts(r["shape"], r["chunks"])), cells[r["variable"]])
            for r in store_summary(path)]
    return spark.createDataFrame(rows, "variable string, chunks array<bigint>, n_chunks bigint, cells bigint")


def rewrite_for_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the grid store so that a place's whole time series is one chunk of about 100 kB."""
    path = run_dir(spark, "grid_series")
    write_cube(_grid(spark, tables_dir), path, chunks={"time": -1, "lat": "auto", "lon": "auto"}, block_size_limit=100_000)
    return chunk_report(spark, path)


def rechunk_grid_balanced_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the grid in balanced chunks under 4 MB: the lengths chosen beside those that the store records."""
    path, limit = run_dir(spark, "grid_balanced"), 4_000_000
    cube = stores.grid_cube(spark, tables_dir)
    write_cube(cube, path, mode="w", block_size_limit=limit)
    chosen = balanced_layout(cube, [limit]).select("variable", F.col("chunks").alias("chosen"))
    return chosen.join(chunk_report(spark, path), "variable").select(
        "variable", "chosen", F.col("chunks").alias("stored"), "n_chunks", "cells")


def scan_store_time_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read 16 January to 15 February from a store in chunks of 31 time labels. The read's own log
    tells how many chunks of each variable it opened."""
    run = run_dir(spark, "grid_month")
    write_cube(stores.grid_cube(spark, tables_dir), f"{run}/store", chunks={"time": 31})
    month = read_cube(spark, f"{run}/store", indexers={"time": slice("2024-01-16", "2024-02-15")}, read_log=f"{run}/reads")
    cells = month.to_df().agg(*(F.count(v).alias(v) for v in ds.GRID_VARS)).first()
    opened = dict(map(tuple, spark.read.schema("variable string, chunk array<bigint>").json(f"{run}/reads").distinct()
                      .groupBy("variable").count().collect()))
    rows = [(r["variable"], math.prod(chunk_counts(r["shape"], r["chunks"])), opened.get(r["variable"], 0), cells[r["variable"]])
            for r in store_summary(f"{run}/store")]
    return spark.createDataFrame(rows, "variable string, n_chunks bigint, opened bigint, cells bigint")


# -- grid holes ------------------------------------------------------------------------------

def fill_grid_holes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label combination, missing values where the export left a cell out."""
    return stores.grid_cube(spark, tables_dir).to_df(dense=True).select(*GRID_COLUMNS)


def grid_holes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label combinations (stored hour numbers) that the export left out."""
    cells = ds.read_table(spark, tables_dir, "grid_cells").select(
        "time", "lat", "lon", F.lit(True).alias("_present"))
    cube = from_table(cells, ["time", "lat", "lon"], ["_present"], descending=("lat",), trusted=True)
    return cube.to_df(dense=True).filter(F.col("_present").isNull()).select("time", "lat", "lon")


# -- point lookups ---------------------------------------------------------------------------

def extract_grid_at_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's nearest grid cell, for every grid time."""
    cube = _grid(spark, tables_dir)
    stations = ds.read_table(spark, tables_dir, "stations") \
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("station_id", "lat", "lon")
    points = locate_points(cube, stations, "station_id", {"lat": "lat", "lon": "lon"}, "nearest")
    n_time = cube.sizes["time"]
    per_time = points.select("station_id", pos_col("lat"), pos_col("lon"), "_l_lat", "_l_lon",
                             F.explode(F.sequence(F.lit(0).cast("long"),
                                                  F.lit(n_time - 1).cast("long")))
                             .alias(pos_col("time")))
    table = cube.tables[("time", "lat", "lon")]
    joined = per_time.join(table, [pos_col("time"), pos_col("lat"), pos_col("lon")], "left")
    times = cube.axes["time"].labels().withColumnRenamed("_pos", pos_col("time"))
    joined = joined.join(F.broadcast(times) if n_time <= 2_000_000 else times, pos_col("time"))
    return joined.select("station_id", "time", F.col("_l_lat").alias("grid_lat"),
                         F.col("_l_lon").alias("grid_lon"), *ds.GRID_VARS)


def answer_grid_requests(store: str, requests: DataFrame, time_method: str = "pad") -> tuple[DataFrame, DataFrame]:
    """Answer point requests from the grid store: the last time at or before ``at`` (or another
    method), nearest lat and lon, one cell per request. Returns the answered rows and the
    unanswered requests with the dimension that failed."""
    found, unanswered = select_points(
        store, requests.select("request_id", "at", F.col("lat").alias("_lat"), F.col("lon").alias("_lon")), "request_id",
        {"time": "at", "lat": "_lat", "lon": "_lon"}, list(ds.GRID_VARS),
        {"time": time_method, "lat": "nearest", "lon": "nearest"})
    return found.select("request_id", *(F.col(f"_l_{d}").alias(d) for d in ds.GRID_DIMS), *ds.GRID_VARS), unanswered


def grid_values_at_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point requests answered from the grid store, pointwise. The unanswered ones are listed in
    the table ``unanswered-grid-requests`` of this run's folder."""
    return _answers(spark, tables_dir, "pad")


def lookup_grid_requests_nearest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with the nearest time instead of the last one; a tie goes to the later time."""
    return _answers(spark, tables_dir, "nearest")


def _answers(spark: SparkSession, tables_dir: str, time_method: str) -> DataFrame:
    answers, unanswered = answer_grid_requests(
        stores.grid_store(spark, tables_dir), ds.read_table(spark, tables_dir, "point_requests"), time_method)
    unanswered.write.parquet(run_dir(spark, "unanswered-grid-requests"))
    return answers


def verify_grid_against_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the surface temperature at each station: every 2 m report against its nearest grid
    cell. How many reports found no grid value is noted in the table ``reports-off-grid``."""
    store = stores.grid_store(spark, tables_dir)
    grid = read_cube(spark, store)
    places = locate_points(grid, ds.read_table(spark, tables_dir, "stations").select(
        "station_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).where(
        "_lat is not null and _lon is not null"), "station_id", {"lat": "_lat", "lon": "_lon"}, "nearest")
    reports = read_cube(spark, stores.station_store(spark, tables_dir), variables=["air_temperature"],
                        indexers={"level": ["2m"]})
    # Labels are matched once each, not once a report.
    times = locate_points(grid, reports.axes["time"].labels().select(F.col("time").alias("_at")), "_at",
                          {"time": "_at"}, "nearest").select(F.col("_at").alias("time"), pos_col("time"))
    placed = (reports.to_df().where("air_temperature is not null").select("time", "station", "air_temperature")
              .join(places.select(F.col("station_id").alias("station"), pos_col("lat"), pos_col("lon")), "station")
              .join(times, "time"))
    pairs = read_points(store, placed, ["t2m"])
    error = F.col("t2m") - F.col("air_temperature")
    found = pairs.groupBy("station").agg(
        F.count("t2m").alias("reports"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.count_if(F.col("t2m").isNull()).alias("off_grid")).checkpoint()
    found.select("station", "off_grid").where("off_grid > 0").write.parquet(run_dir(spark, "reports-off-grid"))
    return found.where("reports > 0").drop("off_grid")
