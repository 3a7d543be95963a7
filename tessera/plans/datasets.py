"""Building the two datasets from their raw tables.

``station_obs`` (time, station, level) comes from the station feed: rows with a NULL label
are quarantined, each cell keeps its latest received message (ties to the larger message
id), and packed or sentinel-coded values are decoded by the variable specifications.

``grid_surface`` (time, lat, lon) comes from the exported field: hour numbers become
timestamps, packed temperature is unpacked, fill values become missing, and latitude runs
north to south.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.cube import Cube, axis_from_labels, from_table
from tessera.functions.encoding import (decode_time, decode_values, decoded_dtype,
                                        is_time_units)
from tessera.workspace import stored_once

STATION_DIMS = ("time", "station", "level")
STATION_VARS = ("air_temperature", "relative_humidity", "air_pressure", "wind_speed",
                "precipitation")
GRID_DIMS = ("time", "lat", "lon")
GRID_VARS = ("t2m", "tp", "snow_age")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_specs(specs: DataFrame) -> dict[str, dict[str, dict]]:
    """dataset -> variable -> specification row, from the fixed-size specs table."""
    out: dict[str, dict[str, dict]] = {}
    for row in specs.collect():
        d = row.asDict()
        d["dims"] = list(d["dims"] or [])
        for k in ("scale_factor", "add_offset", "fill_value", "missing_value"):
            v = d.get(k)
            d[k] = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
        out.setdefault(d["dataset"], {})[d["variable"]] = d
    return out


def decode_spec(col: Column, spec: dict) -> Column:
    """Decode one raw column by its specification row."""
    if is_time_units(spec.get("units")):
        return decode_time(col, spec["units"])
    out_dtype = decoded_dtype(spec["dtype"], spec)
    return decode_values(col, scale_factor=spec.get("scale_factor"),
                         add_offset=spec.get("add_offset"), fill_value=spec.get("fill_value"),
                         missing_value=spec.get("missing_value"), out_dtype=out_dtype)


def attrs_of(spec: dict) -> dict:
    """Attributes kept on a variable: units (unless a time unit) and long name."""
    out = {}
    if spec.get("units") and not is_time_units(spec["units"]):
        out["units"] = spec["units"]
    if spec.get("long_name"):
        out["long_name"] = spec["long_name"]
    return out


# -- station_obs ----------------------------------------------------------------------------

def labelled(observations: DataFrame) -> Column:
    return (F.col("time").isNotNull() & F.col("station_id").isNotNull()
            & F.col("level").isNotNull())


def latest_per_cell(observations: DataFrame) -> DataFrame:
    """One row per (time, station_id, level): the latest received message, ties to the
    larger obs_id. Messages are dealt by ranges of their cell, so they are sorted once, and the
    rows of a task are close in time: they fall into few chunks of a store."""
    cell, order = ["time", "station_id", "level"], ["received_at", "obs_id"]
    payload = [c for c in observations.columns if c not in cell]
    kept = observations.filter(labelled(observations)).repartitionByRange(*cell)
    latest = F.max(F.struct(*order, *(c for c in payload if c not in order)))
    return kept.groupBy(*cell).agg(latest.alias("_row")).select(*cell, *(F.col(f"_row.{c}") for c in payload))


def station_cells(observations: DataFrame, specs: dict) -> DataFrame:
    """Decoded station cells: time, station, level and the five variables."""
    return decoded_cells(latest_per_cell(observations.select(
        "time", "station_id", "level", "received_at", "obs_id", *STATION_VARS)), specs)


def decoded_cells(latest: DataFrame, specs: dict) -> DataFrame:
    """Station cells from the latest message of each."""
    spec = specs["station_obs"]
    return latest.select(F.col("time"), F.col("station_id").alias("station"), F.col("level"),
                         *[decode_spec(F.col(v), spec[v]).alias(v) for v in STATION_VARS])


def rejected_observations(observations: DataFrame) -> DataFrame:
    """Every feed row that is not the kept row of its cell, with the reason."""
    w = Window.partitionBy("time", "station_id", "level").orderBy(
        F.col("received_at").desc(), F.col("obs_id").desc())
    ranked = observations.filter(labelled(observations)).withColumn("_rank", F.row_number().over(w)) \
        .withColumn("_kept_id", F.first("obs_id").over(w))
    others = ranked.filter(F.col("_rank") > 1).select(
        "obs_id", F.when(F.col("obs_id") == F.col("_kept_id"), F.lit("repeat"))
        .otherwise(F.lit("superseded")).alias("reason"), "received_at")
    nulls = observations.filter(~labelled(observations)).select(
        "obs_id", F.lit("null_label").alias("reason"), "received_at")
    return nulls.unionByName(others)


def station_cube(cells: DataFrame, specs: dict, axes: dict | None = None) -> Cube:
    spec = specs["station_obs"]
    coord_attrs = {"time": attrs_of(spec["time"]), "station": attrs_of(spec["station"]),
                   "level": attrs_of(spec["level"])}
    return from_table(cells, list(STATION_DIMS), list(STATION_VARS), axes=axes, trusted=True,
                      var_attrs={v: attrs_of(spec[v]) for v in STATION_VARS},
                      coord_attrs=coord_attrs)


def build_station_cube(observations: DataFrame, specs: dict) -> Cube:
    # Axes and each group of arrays read the cells again.
    return station_cube(stored_once(station_cells(observations, specs)), specs)


# -- grid_surface ---------------------------------------------------------------------------

def grid_decoded(grid_cells: DataFrame, specs: dict) -> DataFrame:
    """Decoded grid cells: time as timestamps, t2m unpacked, fill values missing."""
    spec = specs["grid_surface"]
    return grid_cells.select(decode_spec(F.col("time"), spec["time"]).alias("time"),
                             F.col("lat"), F.col("lon"),
                             *[decode_spec(F.col(v), spec[v]).alias(v) for v in GRID_VARS])


def grid_cube(decoded: DataFrame, specs: dict, axes: dict | None = None) -> Cube:
    spec = specs["grid_surface"]
    coord_attrs = {d: attrs_of(spec[d]) for d in GRID_DIMS}
    return from_table(decoded, list(GRID_DIMS), list(GRID_VARS), descending=("lat",), trusted=True,
                      axes=axes, var_attrs={v: attrs_of(spec[v]) for v in GRID_VARS},
                      coord_attrs=coord_attrs)


def build_grid_cube(grid_cells: DataFrame, specs: dict) -> Cube:
    return grid_cube(grid_decoded(grid_cells, specs), specs)


def grid_axes(decoded: DataFrame, specs: dict) -> dict:
    spec = specs["grid_surface"]
    return {"time": axis_from_labels(decoded, "time", attrs=attrs_of(spec["time"])),
            "lat": axis_from_labels(decoded, "lat", True, attrs_of(spec["lat"])),
            "lon": axis_from_labels(decoded, "lon", attrs=attrs_of(spec["lon"]))}
