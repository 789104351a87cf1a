"""Streams, merges and rolling statistics against direct calculations on small rows."""
import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators.windows import rolling_stats
from meterwise.plans import storage
from meterwise.sources import upsert
from meterwise.streaming import jobs

NOON = dt.datetime(2025, 1, 1, 12)


def reading(meter, slot, kwh, delay_hours, feeder="F01"):
    at = NOON + slot * dt.timedelta(minutes=15)
    return meter, "Zone", feeder, "Residential", at, kwh, 0, "NORMAL", at + dt.timedelta(hours=delay_hours)


# Made-up deliveries: late ones, repeats, and corrections that arrive in a batch before the first delivery.
ROWS = [reading("a", 0, 5.0, 3), reading("a", 0, 1.0, 1), reading("a", 0, 2.0, 1), reading("a", 1, float("nan"), 1),
        reading("a", 2, 4.0, 49), reading("b", 0, None, 2), reading("b", 4, 7.0, 48), reading("b", 4, 9.0, 60)]


@pytest.mark.parametrize("batches", [1, 4])
def test_hourly_demand_ignores_batches(spark, batches):
    folder = storage.run_folder(spark, "stream_test")
    for i in range(batches):
        spark.createDataFrame(ROWS[i::batches], schemas.METER_READINGS).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schemas.METER_READINGS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
        jobs.hourly_demand_stream(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_hourly(spark, f"{folder}/out").collect())
    assert got == [("F01", NOON, 2.0, 1), ("F01", NOON + dt.timedelta(hours=1), 7.0, 1)]


def test_late_row_writes_only_itself(spark):
    folder = storage.run_folder(spark, "append_test")
    table, staging = f"{folder}/table", f"{folder}/staging"
    upsert.create_table(spark.createDataFrame(ROWS[:1] + ROWS[5:7], schemas.METER_READINGS), table)
    old = set(spark.read.parquet(table).inputFiles())
    late, faulty = reading("a", 0, 6.0, 70), (None, *ROWS[0][1:])
    for _ in range(2):  # merged again, a batch changes nothing
        upsert.merge_batch(spark, table, spark.createDataFrame([late, faulty], schemas.METER_READINGS), staging)
    assert old < set(spark.read.parquet(table).inputFiles())
    assert spark.read.parquet(*set(spark.read.parquet(table).inputFiles()) - old).count() == 2
    want = [("a", 6.0), ("b", None), ("b", 7.0)]
    current = lambda: sorted(((r.meter_id, r.consumption_kwh) for r in upsert.read_table(spark, table).collect()), key=str)
    assert current() == sorted(want, key=str)
    assert [r.reason for r in upsert.read_quarantine(spark, f"{staging}/quarantine").collect()] == ["null meter_id"]
    assert upsert.compact_readings(spark, table, staging) == 0
    assert upsert.compact_readings(spark, table, staging, most_files=1) == 1
    assert spark.read.parquet(table).count() == 3 and current() == sorted(want, key=str)


def test_streams_survive_compaction(spark, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    monkeypatch.setattr(upsert, "MOST_FILES", 1)
    test_hourly_demand_ignores_batches(spark, 4)


def test_earlier_delivery_moves_a_meter(spark):
    folder = storage.run_folder(spark, "move_test")
    for row in (reading("a", 0, 5.0, 3, "F01"), reading("a", 0, 1.0, 1, "F02")):
        spark.createDataFrame([row], schemas.METER_READINGS).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schemas.METER_READINGS).parquet(f"{folder}/in")
        jobs.hourly_demand_stream(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    assert [tuple(r) for r in jobs.read_hourly(spark, f"{folder}/out").collect()] == [("F02", NOON, 1.0, 1)]


@pytest.mark.parametrize("current", [True, False])
def test_rolling_statistics(spark, current):
    values = [((i * 37) % 11) * 1e3 for i in range(25)] + [0.3] * 20 + [None, 0.3, 0.5, None] + [0.1 * i for i in range(10)]
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, t int, v double")
    out = rolling_stats(df, "k", "t", "v", 7, 3, "mean", "std", include_current=current).orderBy("t").collect()
    for i, r in enumerate(out):
        end = i + current
        frame = [v for v in values[max(end - 7, 0):end] if v is not None]
        if len(frame) < 3:
            assert r["mean"] is None and r["std"] is None
        else:
            assert r["mean"] == pytest.approx(statistics.fmean(frame), rel=1e-12)
            assert r["std"] == (0 if len(set(frame)) == 1 else pytest.approx(statistics.stdev(frame), rel=1e-9))
    assert df.filter(F.col("v") == 0.3).count() > 7


def test_faulty_messages_are_kept_once(spark):
    folder = storage.run_folder(spark, "feed_test")
    table, quarantine = f"{folder}/table", f"{folder}/quarantine"
    upsert.create_table(spark.createDataFrame([], schemas.METER_READINGS), table)
    good, off = reading("a", 0, 1.0, 1), reading("a", 1, 2.0, 1)
    off = (*off[:4], off[4] + dt.timedelta(seconds=1), *off[5:])
    feed = [("1", *good), ("2", None, *good[1:]), ("3", *off), ("4", *good[:4], None, *good[5:]), ("2", None, *good[1:])]
    schema = schemas.T.StructType([schemas.T.StructField("delivery_id", schemas.T.StringType()), *schemas.METER_READINGS.fields])
    for part in (feed[:3], feed[3:]):  # the second start goes on from the checkpoint and gets one message again
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in")
        jobs.ingest_feed(stream, table, quarantine, f"{folder}/checkpoint", f"{folder}/staging").awaitTermination()
    kept = sorted((r.delivery_id, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert kept == [("2", "null_key"), ("3", "off_grid"), ("4", "null_key")]
    assert [r.meter_id for r in upsert.read_table(spark, table).collect()] == ["a"]
