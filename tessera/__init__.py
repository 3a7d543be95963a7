"""Labelled multi-dimensional datasets as Spark DataFrames, stored as chunked Zarr."""

from tessera.cube import Axis, Cube, Variable, from_table
from tessera.operators.select import Mask, sel
from tessera.sources.read import read_cube
from tessera.sources.write import write_cube

__all__ = ["Axis", "Cube", "Variable", "from_table", "sel", "Mask", "read_cube", "write_cube"]
