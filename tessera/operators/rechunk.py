"""Repartitioning cells into chunks.

``rechunk`` gives each cell the index of its block (``pos div length`` per dimension) and
repartitions on it, so a block's cells sit together in one task, as the writer needs.
Values never change. ``block_layout`` reports cells and a sum per block, empty blocks
included, and ``balanced_layout`` the balanced chunk shape of each variable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.cube import Cube, pos_col
from tessera.functions import dtypes
from tessera.functions.chunking import (balanced_chunk_shape, chunk_counts,
                                        explicit_chunk_shape)


def chunk_col(dim: str) -> str:
    return f"{dim}_chunk"


def rechunk(cube: Cube, chunks: dict[str, int], var: str | None = None) -> DataFrame:
    """Cells of the table holding ``var`` (the largest table by default) with one
    ``<dim>_chunk`` column per dimension, each block in a partition of its own."""
    key = cube.variables[var].dims if var else max(cube.tables, key=len)
    shape = tuple(cube.sizes[d] for d in key)
    lengths = explicit_chunk_shape(key, shape, chunks)
    table = cube.tables[key]
    for dim, length in zip(key, lengths):
        table = table.withColumn(chunk_col(dim), (F.col(pos_col(dim)) / length).cast("long"))
    n_blocks = math.prod(chunk_counts(shape, lengths))
    number = F.lit(0)
    for dim, n in zip(key, chunk_counts(shape, lengths)):
        number = number * n + F.col(chunk_col(dim))
    return table.repartitionById(max(1, n_blocks), number.cast("int"))


def block_layout(cube: Cube, chunks: dict[str, int], var: str) -> DataFrame:
    """One row per block of the block grid, empty blocks included: the block's index per
    dimension, ``n_cells`` (cells present in the table) and ``<var>_sum``. The block grid
    comes from ``spark.range`` over the number of blocks."""
    key = cube.variables[var].dims
    shape = tuple(cube.sizes[d] for d in key)
    lengths = explicit_chunk_shape(key, shape, chunks)
    counts = chunk_counts(shape, lengths)
    cells = rechunk(cube, chunks, var)
    per_block = cells.groupBy(*[chunk_col(d) for d in key]).agg(
        F.count("*").alias("n_cells"), F.sum(var).alias(f"{var}_sum"))
    grid = cube.spark.range(math.prod(counts))
    stride = math.prod(counts)
    for dim, n in zip(key, counts):
        stride //= n
        grid = grid.withColumn(chunk_col(dim), (F.col("id") / stride).cast("long") % n)
    grid = grid.drop("id")
    out = grid.join(per_block, [chunk_col(d) for d in key], "left")
    return out.select(*[chunk_col(d) for d in key],
                      F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
                      F.col(f"{var}_sum"))


def balanced_layout(cube: Cube, limits: list[float],
                    item_bytes: dict[str, int] | None = None) -> DataFrame:
    """Balanced chunk shape of each data variable under each byte limit: ``variable,
    limit, chunks, n_chunks``. Sizes come from the axes; item bytes from the stored type
    unless given."""
    rows = []
    for name, var in cube.variables.items():
        shape = tuple(cube.sizes[d] for d in var.dims)
        size = (item_bytes or {}).get(name, dtypes.item_bytes(var.dtype))
        for limit in limits:
            lengths = balanced_chunk_shape(shape, size, limit)
            rows.append((name, int(limit), [int(x) for x in lengths],
                         int(math.prod(chunk_counts(shape, lengths)))))
    return cube.spark.createDataFrame(rows, "variable string, limit bigint, "
                                            "chunks array<bigint>, n_chunks bigint")
