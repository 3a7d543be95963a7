"""Where jobs keep the stores they build.

The folder comes from the session's ``spark.checkpoint.dir``, a location shared by the
whole cluster; on a cluster jobs never fall back to a machine-local temporary folder.
Only a session whose master is ``local`` (one machine, so every executor sees the same
disk) gets a fresh temporary folder when the setting is unset. Each run gets
its own sub-folder, and datasets built from one table set are kept under a key of that
set so later jobs in the same workspace can load them instead of rebuilding.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder, also made the checkpoint folder of ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared folder, for work that reads it several times."""
    path = run_dir(frame.sparkSession, "cells")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tables_key(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """Key of a table set: its location and the size and time of each table used, as the
    file system that holds them tells."""
    jvm = spark.sparkContext._jvm
    h = hashlib.sha256(tables_dir.rstrip("/").encode())
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        whole, status = files.getContentSummary(path), files.getFileStatus(path)
        h.update(f"{name}:{whole.getLength()}:{whole.getFileCount()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def dataset_dir(spark: SparkSession, dataset: str, tables_dir: str, names: list[str]) -> str:
    return f"{checkpoint_root(spark)}/tessera-datasets/{tables_key(spark, tables_dir, names)}/{dataset}"
