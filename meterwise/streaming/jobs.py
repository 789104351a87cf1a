"""Streaming ingestion, hourly feeder demand and feeder balance alerts.

All three read a readings stream and keep their progress in a checkpoint
folder, so a stopped job restarts where it left off.  A micro-batch only adds
rows to its tables, and reading them keeps the rows that count, so a batch
replayed after a failure changes nothing.  Every COMPACT_EVERY batches, dates
that have gathered many files are rewritten without outdated rows.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise.functions.columns import hour_floor, is_on_quarter_hour, nan_to_null
from meterwise.operators import balance
from meterwise.sources import files, upsert

HOURLY_KEY = ["feeder_id", "hour_ts"]
COMPACT_EVERY = 100


def _is_due(batch_id: int) -> bool:
    return batch_id % COMPACT_EVERY == COMPACT_EVERY - 1


def ingest_stream(stream: DataFrame, table_path: str, checkpoint: str, staging_root: str,
                  available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of raw readings into the clean table at ``table_path``.

    The table must exist (see :func:`meterwise.sources.upsert.create_table`);
    late rows replace older rows of their key whenever they arrive.  Faulty
    rows are kept under ``staging_root/quarantine``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_batch(batch.sparkSession, table_path, batch, staging_root)
        if _is_due(batch_id):
            upsert.compact_readings(batch.sparkSession, table_path, staging_root)

    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


FEED_KEY = ["delivery_id"]


def ingest_feed(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                staging_root: str) -> StreamingQuery:
    """Merge usable messages into the clean table and keep every faulty one, with its reason, in a quarantine table.

    A message delivered again, or a batch replayed after a failure, adds nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fault = F.when(F.col("meter_id").isNull() | F.col("timestamp").isNull(), F.lit("null_key")).when(
            ~is_on_quarter_hour("timestamp"), F.lit("off_grid"))
        faulty = batch.withColumn("reason", fault).filter("reason is not null").dropDuplicates(FEED_KEY)
        if files.path_exists(spark, quarantine_path):
            known = spark.read.parquet(quarantine_path).select(*FEED_KEY)
            faulty = faulty.join(known, FEED_KEY, "left_anti")
        faulty.write.mode("append").parquet(quarantine_path)
        upsert.merge_batch(spark, table_path, batch.filter(fault.isNull()), staging_root)
        if _is_due(batch_id):
            upsert.compact_readings(spark, table_path, staging_root)

    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def counting_rows(rows: DataFrame, max_delay_hours: int = 48) -> DataFrame:
    """Rows received at most ``max_delay_hours`` after their slot, by their own columns, NaN nulled."""
    delay = F.expr(f"INTERVAL {int(max_delay_hours)} HOURS")
    return rows.filter(F.col("received_at") <= F.col("timestamp") + delay).withColumn(
        "consumption_kwh", nan_to_null("consumption_kwh"))


def first_rows(rows: DataFrame) -> DataFrame:
    """The earliest received row per meter and slot; of equally early ones the largest value."""
    kwh = F.col("consumption_kwh")
    order = F.struct("received_at", kwh.isNull(), -kwh, "feeder_id")
    columns = ["meter_id", "timestamp", "feeder_id", "consumption_kwh", "received_at", "reading_date"]
    return rows.groupBy("meter_id", "timestamp").agg(F.min_by(F.struct(*columns), order).alias("r")).select("r.*")


def hourly_demand_stream(stream: DataFrame, out_root: str, checkpoint: str,
                         max_delay_hours: int = 48) -> StreamingQuery:
    """Keep ``out_root/hourly_demand`` equal to the totals of all counting rows that have arrived.

    Each micro-batch adds its counting rows to a table by date, and the totals
    of the hours that they fall in to another; the latest totals of an hour
    count.  So the result depends neither on the sizes of micro-batches nor on
    the order of arrival, and no late file is dropped.
    """
    first_path, hourly_path = f"{out_root}/first_readings", f"{out_root}/hourly_demand"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for path in (first_path, hourly_path):
            upsert.finish_replacement(spark, f"{path}-staging")
        rows = counting_rows(batch, max_delay_hours).filter("meter_id is not null").select(
            "meter_id", "timestamp", "feeder_id", "consumption_kwh", "received_at",
            F.to_date("timestamp").alias("reading_date"))
        touched = rows.select("reading_date", hour_floor("timestamp").alias("hour_ts")).distinct()
        dates = [r[0] for r in touched.select("reading_date").distinct().collect()]
        if not dates:
            return
        upsert.append_rows(rows, first_path)
        kwh = F.col("consumption_kwh")
        arrived = spark.read.parquet(first_path).filter(F.col("reading_date").isin(dates)).withColumn(
            "hour_ts", hour_floor("timestamp")).join(touched, ["reading_date", "hour_ts"], "left_semi").drop("hour_ts")
        hours = first_rows(arrived).groupBy("reading_date", "feeder_id", hour_floor("timestamp").alias("hour_ts")).agg(
            F.sum(kwh).alias("demand_kwh"), F.count(kwh).alias("readings"), F.lit(batch_id).cast("long").alias("batch"))
        upsert.append_rows(hours, hourly_path)
        if _is_due(batch_id):
            for path, resolve in ((first_path, first_rows), (hourly_path, latest_hours)):
                upsert.compact(spark.read.parquet(path), path, f"{path}-staging", resolve)

    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def latest_hours(hours: DataFrame) -> DataFrame:
    """The totals that the last batch of each hour wrote, once per feeder even if that batch was replayed.

    An hour is written anew for all feeders, since an earlier delivery can move a meter to another feeder.
    """
    last = hours.groupBy("reading_date", "hour_ts").agg(F.max("batch").alias("batch"))
    totals = F.max(F.struct("demand_kwh", "readings")).alias("r")
    return hours.join(last, ["reading_date", "hour_ts", "batch"], "left_semi").groupBy(
        "reading_date", *HOURLY_KEY, "batch").agg(totals).select("reading_date", *HOURLY_KEY, "r.*", "batch")


def read_hourly(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_hours(spark.read.parquet(f"{out_root}/hourly_demand")).select(*HOURLY_KEY, "demand_kwh", "readings")


def append_alerts(spark: SparkSession, out_root: str, supply_hours: DataFrame, closed_before=None) -> DataFrame:
    """Add the alerts of closed hours to ``out_root/balance_alerts`` and return the table.

    Hours before ``closed_before`` are closed, all of them where the input has
    ended (None).  Open hours raise no alert, since their demand still grows.
    """
    hours = read_hourly(spark, out_root)
    if closed_before is not None:
        hours = hours.filter(F.col("hour_ts") < F.lit(closed_before).cast("timestamp_ntz"))
    alerts = balance_alerts(hours, supply_hours)
    path = f"{out_root}/balance_alerts"
    if files.path_exists(spark, path):
        alerts = alerts.join(spark.read.parquet(path).select(*HOURLY_KEY), HOURLY_KEY, "left_anti")
    alerts.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def balance_alerts(hourly: DataFrame, supply_hours: DataFrame, threshold: float = 0.12) -> DataFrame:
    """Hours whose |gap| exceeds the threshold for the second joined hour running."""
    full = supply_hours.filter(F.col("slots") == 4).select("feeder_id", "hour_ts", "supply_kwh")
    j = hourly.filter(F.col("demand_kwh").isNotNull()).join(full.filter(F.col("supply_kwh").isNotNull()),
                                                             HOURLY_KEY, "inner")
    gap = (F.col("demand_kwh") - F.col("supply_kwh")) / F.greatest(F.abs(F.col("supply_kwh")), F.lit(0.001))
    staged = j.select("feeder_id", "hour_ts", "demand_kwh", "supply_kwh", gap.alias("gap_pct"))
    runs = balance.sustained_breaches(staged, threshold, 2).select(*HOURLY_KEY)
    return staged.join(runs, HOURLY_KEY, "left_semi")
