"""Jobs on the station dataset ``station_obs`` (time, station, level).

Every job takes the session and the folder of input tables, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.cube import Cube, Variable, axis_from_labels, broadcast_if_small, from_table, pos_col
from tessera.functions.chunking import DEFAULT_BLOCK_SIZE_LIMIT
from tessera.operators import lookup
from tessera.operators.asof import last_within_key
from tessera.operators.points import exact_points, select_points
from tessera.operators.rechunk import balanced_layout
from tessera.operators.select import DimSelection, Mask, apply_selections, sel
from tessera.plans import datasets as ds
from tessera.plans import stores
from tessera.plans.stores import STATION_COLUMNS, STATION_SCHEMA, expect_refusal
from tessera.sources.point_read import read_points
from tessera.sources.read import read_cube
from tessera.sources.write import modify_cells, write_cube
from tessera.workspace import checkpoint_root, run_dir, stored_once

VARS = list(ds.STATION_VARS)
SCALAR_STATION = ["time", "level", "station", *VARS]


def _station(spark, tables_dir, **kw) -> Cube:
    return read_cube(spark, stores.station_store(spark, tables_dir), **kw)


def _cells(cube: Cube) -> DataFrame:
    return cube.to_df().select(*STATION_COLUMNS)


def _with_pick(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("pick", T.IntegerType()), *schema.fields])


# -- build and scan ---------------------------------------------------------------------------

def ingest_station_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the raw feed into the station_obs store (quarantine, latest message per cell,
    decoding, balanced chunks under 1e8 bytes) and return the cells read back."""
    path = run_dir(spark, "station_obs")
    write_cube(stores.station_cube(spark, tables_dir), path, mode="w")
    return _cells(read_cube(spark, path))


def scan_store_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations 10 and 20 over 1 to 3 January, selected at load time: only the chunks
    holding them are read."""
    cube = _station(spark, tables_dir, indexers={
        "station": [10, 20],
        "time": slice("2024-01-01 00:00:00", "2024-01-03 23:59:59.9")})
    return _cells(cube)


def station_window_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """8 to 14 January at the stations nearest to 14, 35 and 99999; only chunks touching
    the window and the matched stations are read."""
    cube = _station(spark, tables_dir, indexers={
        "time": slice("2024-01-08 00:00:00", "2024-01-14 00:00:00"),
        "station": [14, 35, 99999]}, method={"station": "nearest"})
    return _cells(cube)


def hot_mast_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tall mast's ten-level profile on 20 January, by a scalar station and a day."""
    cube = _station(spark, tables_dir, indexers={"station": 10, "time": "2024-01-20"})
    return cube.to_df().select(*SCALAR_STATION)


# -- selections ------------------------------------------------------------------------------

def sel_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station 10 by a scalar label; the station dimension becomes a scalar coordinate."""
    return _station(spark, tables_dir, indexers={"station": 10}).to_df().select(*SCALAR_STATION)


def sel_label_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations [10, 15]: 15 is no label, so the selection fails instead of returning 10."""
    return expect_refusal(spark, lambda: _station(spark, tables_dir,
                                                  indexers={"station": [10, 15]}),
                          (KeyError,), _with_pick(STATION_SCHEMA))


def sel_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels ['10m', '2m', '10m'] in request order, the repeat included."""
    cube = _station(spark, tables_dir, indexers={"level": ["10m", "2m", "10m"]})
    return cube.to_df(positions=True).select(
        F.col(pos_col("level")).cast("int").alias("pick"), *STATION_COLUMNS)


def sel_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report times from 10 January 06:00 to 18:00, both ends included."""
    return _cells(_station(spark, tables_dir, indexers={
        "time": slice("2024-01-10 06:00:00", "2024-01-10 18:00:00")}))


def sel_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mast-network stations, by a boolean vector along the station axis."""
    store = stores.station_store(spark, tables_dir)
    axis = read_cube(spark, store).axes["station"]
    stations = ds.read_table(spark, tables_dir, "stations").select(
        F.col("station_id").alias("station"), "network")
    mask = axis.labels().join(stations, "station", "left").select(
        "_pos", F.coalesce(F.col("network") == F.lit("mast"), F.lit(False)).alias("keep"))
    return _cells(read_cube(spark, store, indexers={"station": Mask(mask)}))


def sel_nearest_string_refused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels by the nearest method: text labels have no distance, so it fails."""
    return expect_refusal(spark, lambda: _station(spark, tables_dir,
                                                  indexers={"level": ["10m", "25m"]},
                                                  method="nearest"),
                          (TypeError, ValueError), _with_pick(STATION_SCHEMA))


def sel_nearest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested times resolved by the nearest report time."""
    axis = _station(spark, tables_dir).axes["time"]
    requests = ds.read_table(spark, tables_dir, "point_requests") \
        .filter(F.col("at").isNotNull()).select("request_id", F.col("at").alias("want"))
    resolved = lookup.resolve(axis, requests, "want", "nearest", "request_id")
    return resolved.select("request_id", "want", F.col("_label").alias("time"))


def sel_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cell per correction, pointwise by its (time, station, level) labels."""
    cube = _station(spark, tables_dir)
    corrections = ds.read_table(spark, tables_dir, "corrections").select(
        "correction_id", "time", F.col("station_id").alias("station"), "level")
    return exact_points(cube, corrections, "correction_id").select(
        "correction_id", *STATION_COLUMNS)


# -- layout and decoding ----------------------------------------------------------------------

def rechunk_station_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced chunk shapes per station variable under 1e8 and 1e6 bytes."""
    cube = stores.station_cube(spark, tables_dir)
    return balanced_layout(cube, [DEFAULT_BLOCK_SIZE_LIMIT, 1_000_000])


def decode_mask_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's packed and sentinel-coded values in physical units."""
    specs = stores.specs_of(spark, tables_dir)["station_obs"]
    obs = ds.read_table(spark, tables_dir, "observations")
    names = ["air_temperature", "relative_humidity", "air_pressure", "precipitation"]
    return obs.select("obs_id", *[ds.decode_spec(F.col(v), specs[v]).cast("double").alias(v)
                                  for v in names])


def report_rejected_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that do not reach the store: NULL labels, repeats and superseded rows."""
    return ds.rejected_observations(ds.read_table(spark, tables_dir, "observations"))


def approx_axis_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick axis-size estimates (HyperLogLog++ at 1% error); sizes estimated at 2000 or
    less are counted exactly in a second pass over those dimensions only."""
    obs = ds.read_table(spark, tables_dir, "observations").filter(
        ds.labelled(ds.read_table(spark, tables_dir, "observations")))
    labels = {"time": F.col("time"), "station": F.col("station_id"), "level": F.col("level")}
    est = obs.agg(*[F.approx_count_distinct(c, 0.01).alias(d) for d, c in labels.items()]).first()
    small = [d for d in labels if est[d] <= 2000]
    exact = {}
    if small:
        row = obs.agg(*[F.count_distinct(labels[d]).alias(d) for d in small]).first()
        exact = {d: row[d] for d in small}
    rows = [(d, float(exact.get(d, est[d]))) for d in labels]
    return spark.createDataFrame(rows, "dim string, size double")


# -- coordinates, groups and modes ------------------------------------------------------------

def attach_station_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station name, position and network as coordinates along the station dimension,
    written into the store beside the variables (mode 'a')."""
    path = run_dir(spark, "station_coords")
    write_cube(stores.station_cube(spark, tables_dir), path, mode="w")
    cube = read_cube(spark, path)
    axis = cube.axes["station"]
    stations = ds.read_table(spark, tables_dir, "stations").select(
        F.col("station_id").alias("station"), "name", "lat", "lon", "network")
    frame = axis.labels().join(stations, "station", "left")
    coords = (Variable("name", ("station",), "str"), Variable("lat", ("station",), "float64"),
              Variable("lon", ("station",), "float64"),
              Variable("network", ("station",), "str"))
    axis = axis.__class__(dim="station", size=axis.size, frame=frame, dtype=axis.dtype,
                          attrs=axis.attrs, order=axis.order, coords=coords)
    only_coords = Cube(dims=("station",), axes={"station": axis}, variables={}, tables={})
    write_cube(only_coords, path, mode="a")
    back = read_cube(spark, path).axes["station"].frame
    return back.select("station", "name", "lat", "lon", "network")


def write_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tall mast's profile (station 10) written into group 'mast' beside the root."""
    path = run_dir(spark, "station_group")
    write_cube(stores.station_cube(spark, tables_dir), path, mode="w")
    mast = read_cube(spark, path, indexers={"station": 10})
    write_cube(mast, path, mode="w", group="mast")
    return read_cube(spark, path, group="mast").to_df().select(*SCALAR_STATION)


def extend_station_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write reports before 20 January, then append the later ones along time."""
    path = run_dir(spark, "station_extend")
    specs = stores.specs_of(spark, tables_dir)
    cells = stored_once(ds.station_cells(ds.read_table(spark, tables_dir, "observations"), specs))
    cut = F.lit(dt.datetime(2024, 1, 20))
    shared = {d: axis_from_labels(cells, d, attrs=ds.attrs_of(specs["station_obs"][d])) for d in ("station", "level")}
    first = ds.station_cube(cells.filter(F.col("time") < cut), specs, axes=dict(shared))
    second = ds.station_cube(cells.filter(F.col("time") >= cut), specs, axes=dict(shared))
    write_cube(first, path, mode="w")
    write_cube(second, path, mode="a-", append_dim="time")
    return _cells(read_cube(spark, path))


# -- corrections ------------------------------------------------------------------------------

def _correction_plan(cube: Cube, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applicable winning corrections with cell positions, and the rejected ones."""
    known = F.col("variable").isin(VARS)
    located = exact_points(cube, corrections.select(
        "correction_id", "time", F.col("station_id").alias("station"), "level"),
        "correction_id", values=False)
    flagged = corrections.join(located.select("correction_id", *[pos_col(d) for d in cube.dims]),
                               "correction_id", "left")
    rejected = flagged.filter(~known | F.col(pos_col("time")).isNull()).select(
        "correction_id", F.when(~known, F.lit("unknown_variable"))
        .otherwise(F.lit("label_not_found")).alias("reason"))
    applicable = flagged.filter(known & F.col(pos_col("time")).isNotNull())
    cell = [pos_col(d) for d in cube.dims] + ["variable"]
    winners = applicable.groupBy(*cell).agg(F.max_by(
        F.struct("correction_id", "value"), F.struct("issued_at", "correction_id")).alias("_w"))
    winners = winners.select(*cell, F.col("_w.correction_id").alias("correction_id"),
                             F.col("_w.value").alias("value"))
    return winners, rejected


def correct_station_store(spark: SparkSession, path: str, corrections: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """Apply corrections to the store at ``path``, values only. Returns each corrected cell and
    variable with old value, new value and winning correction, and the rejected corrections with
    the reason. Only chunks with a corrected cell are read and written."""
    cube = read_cube(spark, path)
    winners, rejected = _correction_plan(cube, corrections)
    checkpoint_root(spark)
    pcols = [pos_col(d) for d in cube.dims]
    kinds = {v: cube.table_of(v).schema[v].dataType for v in VARS}
    cells = winners.groupBy(*pcols).agg(*(F.max(F.when(F.col("variable") == v, F.struct(
        F.col("value").cast(kinds[v]).alias("value"), "correction_id"))).alias(f"_new_{v}") for v in VARS)).checkpoint()
    # Read lazily, yet as of now: later writes leave the files of this state alone.
    before = read_points(path, cells, VARS)
    modify_cells(path, cells.select(*pcols, *(F.col(f"_new_{v}").alias(v) for v in VARS)), VARS)
    for dim in cube.dims:
        labels = cube.axes[dim].labels().withColumnRenamed("_pos", pos_col(dim))
        before = before.join(broadcast_if_small(labels, cube.axes[dim].size), pos_col(dim))
    changes = F.explode(F.array(*(F.struct(
        F.lit(v).alias("variable"), F.col(v).cast("double").alias("old_value"),
        F.col(f"_new_{v}.value").cast("double").alias("new_value"),
        F.col(f"_new_{v}.correction_id").alias("correction_id")) for v in VARS)))
    report = before.select(*cube.dims, changes.alias("_c")).select(*cube.dims, "_c.*").where("correction_id is not null")
    return report, rejected


def apply_station_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual corrections applied in place; one row per corrected cell. Rejected corrections are
    listed with the reason in the table ``rejected-corrections`` of this run's folder."""
    path = run_dir(spark, "station_corrected")
    write_cube(stores.station_cube(spark, tables_dir), path, mode="w")
    report, rejected = correct_station_store(spark, path, ds.read_table(spark, tables_dir, "corrections"))
    rejected.write.parquet(run_dir(spark, "rejected-corrections"))
    return report


def report_rejected_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that cannot be applied, with the reason."""
    cube = _station(spark, tables_dir)
    _, rejected = _correction_plan(cube, ds.read_table(spark, tables_dir, "corrections"))
    return rejected


def add_qc_variable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-cell quality flag added to the store in mode 'a'; the others stay."""
    path = run_dir(spark, "station_qc")
    specs = stores.specs_of(spark, tables_dir)
    latest = stored_once(ds.latest_per_cell(ds.read_table(spark, tables_dir, "observations").select(
        "time", "station_id", "level", "received_at", "obs_id", *VARS, "qc")))
    write_cube(ds.station_cube(ds.decoded_cells(latest, specs), specs), path, mode="w")
    stored = read_cube(spark, path)
    flags = latest.select("time", F.col("station_id").alias("station"), "level", "qc")
    incoming = from_table(flags, list(ds.STATION_DIMS), ["qc"], axes=dict(stored.axes), trusted=True)
    write_cube(incoming, path, mode="a")
    return read_cube(spark, path, variables=["qc"]).to_df().select(
        "time", "station", "level", "qc")


def lookup_station_requests_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point requests answered from the station store with the cell at their station and level at
    the last time label at or before ``at``. The unanswered ones are listed with the dimension that
    failed in the table ``unanswered-station-requests`` of this run's folder."""
    requests = ds.read_table(spark, tables_dir, "point_requests").select(
        "request_id", "at", F.col("station_id").alias("_station"), F.col("level").alias("_level"))
    found, unanswered = select_points(
        stores.station_store(spark, tables_dir), requests, "request_id",
        {"station": "_station", "level": "_level", "time": "at"}, VARS, {"time": "pad"})
    unanswered.write.parquet(run_dir(spark, "unanswered-station-requests"))
    return found.select("request_id", *(F.col(f"_l_{d}").alias(d) for d in ds.STATION_DIMS), *VARS)


def last_report_at_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point requests answered with the last report of their own station and level, however old.
    The unanswered ones are listed in the table ``requests-without-report`` of this run's folder."""
    cells = _cells(_station(spark, tables_dir))
    requests = ds.read_table(spark, tables_dir, "point_requests").select(
        "request_id", F.col("station_id").alias("station"), "level", F.col("at").cast("timestamp_ntz").alias("at"))
    found = last_within_key(cells, requests, ["station", "level"], "time", "at").checkpoint()
    found.where("time is null").select("request_id").write.parquet(run_dir(spark, "requests-without-report"))
    return found.where("time is not null").select("request_id", *STATION_COLUMNS)
