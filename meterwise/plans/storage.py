"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder, so a job never
overwrites or removes anything it did not make in the same run.  When the
setting is absent (local sessions only) a private temporary folder is used.
"""
from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Bytes of Parquet that one task reads when it deals rows to others. In memory readings take about 20 times their
# size in a file, and a task keeps all that it read until they are dealt.
DEALT_BYTES = 32 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="meterwise-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{shared_root(spark)}/meterwise/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Tables written inside this block are read in parts of at most ``DEALT_BYTES``.

    Rows dealt to many tasks then fit in the memory of the task that read them,
    however large the table is, and need not be put down on disk in between.
    """
    name = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(name)
    number, unit = re.fullmatch(r"(\d+)([a-z]*)", usual.strip().lower()).groups()
    factor = 1024 ** "bkmgtp".index((unit or "b")[0])
    spark.conf.set(name, str(min(int(number) * factor, DEALT_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, which also cuts its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_small(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is small beside the readings it comes from, in few files, and return it read back.

    It keeps neither their many parts nor their order, so joins of such tables
    do not run, with all their sorts, once for every part of the readings.
    """
    return write_parquet(df.hint("rebalance"), run_folder(df.sparkSession, name))


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """As :func:`write_parquet`, with all rows of a key in one of ``buckets`` buckets.

    Joins, windows and groups by ``key`` then move no row again, and each of
    their tasks holds one bucket, however many rows the table has.  The table
    is known to the catalog only until it has been opened.
    """
    spark = df.sparkSession
    name = f"meterwise_{uuid.uuid4().hex}"
    df.write.format("parquet").option("compression", "zstd").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder.

    The written copy keeps the plan's partitioning and ordering, so per-key
    windows downstream of a checkpoint do not shuffle again, and a lost
    executor only costs a re-read, never a recomputation of the lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/meterwise/checkpoints")
    return df.checkpoint(eager=True)
