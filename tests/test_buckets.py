"""Series written by meter: all rows stay, and work on whole meters neither moves them nor piles them into few tasks."""
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators import features
from meterwise.plans import models, storage, tables
from meterwise.sources import ingest


def test_work_by_key_moves_no_row(spark):
    rows = spark.range(4000).select(F.format_string("M%02d", F.col("id") % 40).alias("meter_id"), "id")
    written = storage.write_buckets(rows, storage.run_folder(spark, "buckets_test"), "meter_id", 5)
    assert sorted(written.collect()) == sorted(rows.collect())
    counts = written.groupBy("meter_id").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r["count"] for r in counts.collect()} == {100}


def test_tasks_on_whole_meters_grow_in_number_not_in_size(spark, small, monkeypatch):
    monkeypatch.setattr(tables, "READINGS_PER_TASK", 10_000)
    inputs = tables.Inputs(spark, small)
    made = features.detection_features(inputs.filled)
    assert made.rdd.getNumPartitions() == inputs.meter_groups > 1


def test_readings_are_dealt_from_small_parts(spark, monkeypatch):
    """A task that deals readings to others keeps all that it has read, so it must not read much, however large the table."""
    folder = storage.run_folder(spark, "parts_test")
    made = {"meter_id": F.format_string("M%02d", F.col("id") % 40), "consumption_kwh": F.rand(7), "locality": F.lit("Made-up Hill"),
            "timestamp": F.timestamp_seconds(F.col("id") * 900)}
    rows = spark.range(20_000).select(*(made.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in schemas.METER_READINGS.fields
                                        if f.name != "received_at"), made["timestamp"].cast("timestamp_ntz").alias("received_at"))
    rows.coalesce(1).write.parquet(ingest.table_path(folder, "meter_readings"))
    usual, setting = tables.Inputs(spark, folder).deliveries.rdd.getNumPartitions(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(storage, "DEALT_BYTES", 20_000)
    monkeypatch.setattr(tables.Inputs, "reused", lambda self, df, name: self.deliveries.rdd.getNumPartitions())
    assert tables.Inputs(spark, folder).interpolated > usual == 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == setting


def test_forests_are_fitted_scored_and_read_where_the_readings_lie(spark, small, monkeypatch):
    monkeypatch.setattr(tables, "READINGS_PER_TASK", 1_000)
    plans, write = {}, storage.write_buckets

    def noted(df, path, *args):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path, *args)

    monkeypatch.setattr(storage, "write_buckets", noted)
    inputs = tables.Inputs(spark, small)
    alerts = models.forest_alerts(inputs, storage.run_folder(spark, "forests_test"))
    assert alerts.count() == inputs.detection_features.dropna(subset=features.DETECTION_FEATURES).count() > 0
    for name in ("forest_models", "forest_scores", "forest_alerts"):
        assert "Exchange hashpartitioning" not in plans[name] and "Exchange rangepartitioning" not in plans[name]
