"""Making the package importable on executors.

Jobs that run Python on executors (chunk reads and writes) call :func:`ship` first. When
the package is not installed on the cluster, it is zipped once per Spark context into the
session's shared checkpoint folder and added with ``addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.relpath(full, os.path.dirname(root))
                    info = zipfile.ZipInfo(arc, date_time=(2024, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    from tessera.sources import storage
    from tessera.workspace import checkpoint_root
    data, digest = _package_zip()
    path = f"{checkpoint_root(spark)}/tessera-code/tessera-{digest}.zip"
    fs, inner = storage.resolve(path)
    if not storage.exists(fs, inner):
        storage.write_bytes(fs, inner, data)
    sc.addPyFile(path)
    _SHIPPED.add(key)
