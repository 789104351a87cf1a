"""Making the package importable by Python workers.

Grouped pandas functions run in worker processes on every executor.  The
first job that needs them zips this package into the session's shared
folder and registers the archive with ``addPyFile``, which Spark ships to
every executor; later calls in the same application reuse it.
"""
from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _archive() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("meterwise", os.path.relpath(full, root)))
    return buf.getvalue()


def ensure_workers_can_import(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    from meterwise.plans.storage import shared_root

    path = f"{shared_root(spark)}/meterwise/packages/meterwise-{uuid.uuid4().hex[:8]}.zip"
    jvm = sc._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(_archive()))
    out.close()
    sc.addPyFile(path)
    _SHIPPED.add(app)


def by_key(df, key: str):
    """Range-partition ``df`` by ``key`` into the session's shuffle partition count.

    Grouped model functions are CPU-bound per group while their inputs are
    small in bytes, so adaptive execution would merge them into a few
    tasks; an explicit partition count is left as it is.  Range bounds
    spread the keys evenly over the tasks, where hashing a few dozen keys
    would pile several onto one task.  The following ``groupBy(key)``
    reuses this partitioning; a cogroup needs :func:`by_key_hash`.
    """
    return df.repartitionByRange(_partitions(df), key)


def by_key_hash(df, key: str):
    """Hash-partition ``df`` by ``key``, for both sides of a cogroup, which then moves no row again."""
    return df.repartition(_partitions(df), key)


def _partitions(df) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
