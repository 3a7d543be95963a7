"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.workspace import run_dir


def kept(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table written once to the session's shared folder.

    Later steps start from the files, so a lost executor costs no more than its own tasks,
    nothing is computed twice, and Spark knows the table's size when it plans joins.
    """
    spark = frame.sparkSession
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
