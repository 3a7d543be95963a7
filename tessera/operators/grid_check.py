"""Does a table of cells form a grid?

A DataFrame guarantees nothing about keys, so the check is a job over its rows: keys
must be non-NULL and unique; holes (label combinations without a row) are counted from
the distinct label counts. Labels compare exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_grid(df: DataFrame, dims: list[str], name: str) -> DataFrame:
    """One row: table, rows, null_key_rows, repeated_keys, cells, holes, is_grid."""
    null_key = F.greatest(*[F.col(d).isNull() for d in dims], F.lit(False))
    totals = df.agg(F.count("*").alias("rows"),
                    F.sum(null_key.cast("long")).alias("null_key_rows"),
                    *[F.count_distinct(F.col(d)).alias(f"_n_{d}") for d in dims]).first()
    per_key = df.filter(~null_key).groupBy(*dims).agg(F.count("*").alias("n"))
    keys = per_key.agg(F.count("*").alias("keys"),
                       F.sum((F.col("n") > 1).cast("long")).alias("repeated")).first()
    cells = math.prod(int(totals[f"_n_{d}"]) for d in dims)
    n_keys = int(keys["keys"] or 0)
    repeated = int(keys["repeated"] or 0)
    null_rows = int(totals["null_key_rows"] or 0)
    row = (name, int(totals["rows"]), null_rows, repeated, cells, cells - n_keys,
           null_rows == 0 and repeated == 0)
    return df.sparkSession.createDataFrame(
        [row], "table string, rows bigint, null_key_rows bigint, repeated_keys bigint, "
               "cells bigint, holes bigint, is_grid boolean")
