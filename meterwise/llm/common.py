"""Shared helpers of the corpus operators."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.plans import storage
from meterwise.runtime import ensure_workers_can_import


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written into a new folder of the shared storage and read back.

    Continuing from the written copy means that a lost executor costs a
    re-read, and that branches of a plan see the very same rows.
    """
    return storage.write_parquet(df, storage.run_folder(df.sparkSession, name))


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable in the Python workers."""
    ensure_workers_can_import(df.sparkSession)
    return df
