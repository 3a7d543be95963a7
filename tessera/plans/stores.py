"""The two standard stores, built once per table set and workspace.

A store is complete once its group document exists: the writer builds it in a staging
folder and moves it into place last, so a stopped build leaves no store at the path and
the next call builds it again from scratch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.cube import Cube
from tessera.plans import datasets as ds
from tessera.sources import storage
from tessera.sources import zarr_format as zf
from tessera.sources.write import write_cube
from tessera.workspace import dataset_dir

STATION_TABLES = ["observations", "variable_specs"]
GRID_TABLES = ["grid_cells", "variable_specs"]


def specs_of(spark: SparkSession, tables_dir: str) -> dict:
    return ds.load_specs(ds.read_table(spark, tables_dir, "variable_specs"))


def station_cube(spark: SparkSession, tables_dir: str) -> Cube:
    return ds.build_station_cube(ds.read_table(spark, tables_dir, "observations"),
                                 specs_of(spark, tables_dir))


def grid_cube(spark: SparkSession, tables_dir: str) -> Cube:
    return ds.build_grid_cube(ds.read_table(spark, tables_dir, "grid_cells"),
                              specs_of(spark, tables_dir))


def _ensure(spark: SparkSession, path: str, build: Callable[[], Cube]) -> str:
    fs, node = storage.resolve(path)
    if not storage.exists(fs, storage.join(node, zf.ZARR_JSON)):
        write_cube(build(), path, mode="w")
    return path


def station_store(spark: SparkSession, tables_dir: str) -> str:
    """Path of the station_obs store of these tables, building it if needed."""
    path = dataset_dir(spark, "station_obs", tables_dir, STATION_TABLES)
    return _ensure(spark, path, lambda: station_cube(spark, tables_dir))


def grid_store(spark: SparkSession, tables_dir: str) -> str:
    """Path of the grid_surface store of these tables, building it if needed."""
    path = dataset_dir(spark, "grid_surface", tables_dir, GRID_TABLES)
    return _ensure(spark, path, lambda: grid_cube(spark, tables_dir))


STATION_COLUMNS = ["time", "station", "level", *ds.STATION_VARS]
GRID_COLUMNS = ["time", "lat", "lon", *ds.GRID_VARS]

STATION_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()), T.StructField("station", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("air_temperature", T.DoubleType()),
    T.StructField("relative_humidity", T.DoubleType()),
    T.StructField("air_pressure", T.DoubleType()), T.StructField("wind_speed", T.FloatType()),
    T.StructField("precipitation", T.DoubleType())])

GRID_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("t2m", T.DoubleType()),
    T.StructField("tp", T.FloatType()), T.StructField("snow_age", T.ShortType())])


def expect_refusal(spark: SparkSession, attempt: Callable[[], object],
                   errors: tuple[type[BaseException], ...], schema: T.StructType) -> DataFrame:
    """Run a request that must be refused. The refusal is the result: an empty frame of
    the requested shape. A request that is not refused is an error."""
    try:
        attempt()
    except errors:
        return spark.createDataFrame([], schema)
    raise AssertionError("the request was expected to be refused but succeeded")
