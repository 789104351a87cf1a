"""Merging later deliveries into the clean readings table.

The table is partitioned by reading date and only ever added to: a merge writes
the rows of its batch and nothing else.  Reading the table keeps the current
row per key (latest ``received_at``, then the larger value), so re-applying a
batch changes nothing, and batches may be applied in any split or order with
the same result.  :func:`compact` drops outdated rows of dates that have
gathered many files; run it in turn with merges, not beside them.
"""
from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.sources import files, ingest

READING_COLUMNS = ingest.READING_COLUMNS
KEY = ["meter_id", "timestamp"]
# A date with more files than this is rewritten when the table is compacted.
MOST_FILES = 32


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("reading_date", F.to_date("timestamp"))


def create_table(clean: DataFrame, path: str) -> None:
    """Write clean readings as a date-partitioned table at ``path``."""
    _by_date(_with_date(clean.select(*READING_COLUMNS))).write.mode("overwrite").partitionBy("reading_date").parquet(path)


def _by_date(rows: DataFrame) -> DataFrame:
    """Rows of a date together, so that few tasks write its folder; a date with very many rows is split."""
    return rows.hint("rebalance", "reading_date")


def append_rows(rows: DataFrame, path: str) -> None:
    """Add rows that have a ``reading_date`` to the table at ``path``."""
    _by_date(rows).write.mode("append").partitionBy("reading_date").parquet(path)


TABLE_SCHEMA = T.StructType(list(schemas.METER_READINGS.fields) + [T.StructField("reading_date", T.DateType())])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every key."""
    return current_rows(_deliveries(spark, path).select(*READING_COLUMNS))


def _deliveries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def current_rows(rows: DataFrame) -> DataFrame:
    """Current row per (meter_id, timestamp) by the ingestion rule, reduced map-side."""
    cols = [c for c in rows.columns]
    best = F.max_by(F.struct(*cols), ingest.current_row_key())
    return rows.groupBy(*KEY).agg(best.alias("r")).select("r.*")


def _overwrite_partitions(spark: SparkSession, stage: str, path: str) -> None:
    staged = spark.read.schema(_partitioned(spark.read.parquet(stage).schema)).parquet(stage)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reading_date").parquet(path)


def _partitioned(schema: T.StructType) -> T.StructType:
    """The schema with ``reading_date`` as the date it is, which folder names alone do not tell."""
    return T.StructType([f for f in schema if f.name != "reading_date"] + [T.StructField("reading_date", T.DateType())])


def replace_partitions(merged: DataFrame, path: str, staging_root: str) -> None:
    """Replace the ``reading_date`` partitions that ``merged`` holds in the table at ``path``.

    The new partitions are staged and a note of the stage is left beside them
    until they are in place, so a replacement that was cut off is finished by
    :func:`finish_replacement` before anything else reads the table.
    """
    spark = merged.sparkSession
    stage = f"{staging_root}/merge-{uuid.uuid4().hex[:12]}"
    _by_date(merged).write.partitionBy("reading_date").parquet(stage)
    note = f"{staging_root}/pending"
    files.write_note(spark, note, f"{stage}\n{path}")
    _overwrite_partitions(spark, stage, path)
    files.write_note(spark, note, "")


def finish_replacement(spark: SparkSession, staging_root: str) -> None:
    """Finish a replacement that was cut off; without one, nothing happens."""
    pending = files.read_note(spark, f"{staging_root}/pending")
    if pending:
        _overwrite_partitions(spark, *pending.split("\n"))


def compact(rows: DataFrame, path: str, staging_root: str, resolve: Callable[[DataFrame], DataFrame],
            most_files: int | None = None) -> int:
    """Rewrite the dates of the table at ``path`` with over ``most_files`` files; returns how many.

    ``rows`` is the table as read from its files, ``resolve`` keeps the rows
    of it that still count.
    """
    many = F.countDistinct("_metadata.file_path") > (MOST_FILES if most_files is None else most_files)
    dates = [r[0] for r in rows.groupBy("reading_date").agg(many.alias("many")).filter("many").collect()]
    if dates:
        replace_partitions(resolve(rows.filter(F.col("reading_date").isin(dates))), path, staging_root)
    return len(dates)


def compact_readings(spark: SparkSession, path: str, staging_root: str, most_files: int | None = None) -> int:
    """Drop outdated readings of dates with over ``most_files`` files; returns the number of dates rewritten."""
    finish_replacement(spark, staging_root)
    return compact(_deliveries(spark, path), path, staging_root, current_rows, most_files)


def merge_batch(spark: SparkSession, path: str, raw_batch: DataFrame, staging_root: str,
                quarantine_path: str | None = None) -> None:
    """Merge a batch of raw readings into the table at ``path``.

    Faulty rows (see :func:`meterwise.sources.ingest.split_readings`) go with
    their reason to ``quarantine_path``, by default ``quarantine`` under
    ``staging_root``; :func:`read_quarantine` lists them.
    """
    finish_replacement(spark, staging_root)
    valid, faulty = ingest.split_readings(raw_batch)
    faulty.write.mode("append").parquet(quarantine_path or f"{staging_root}/quarantine")
    append_rows(_with_date(valid), path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Faulty rows with their reason; a row that was delivered or merged again is listed once."""
    return spark.read.parquet(path).distinct()
