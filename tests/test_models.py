"""Invariants of the per-key models, on data built here."""
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.operators import boosting
from meterwise.plans import models

FEATS = ["a", "b"]


def _meter_rows(spark, n=400, outlier=True):
    rng = np.random.default_rng(3)
    t0 = dt.datetime(2025, 1, 1)
    rows = [("m1", t0 + dt.timedelta(minutes=15 * i), float(rng.normal()), float(rng.normal())) for i in range(n)]
    if outlier:
        rows.append(("m1", t0 + dt.timedelta(minutes=15 * n), 10.0 * max(r[2] for r in rows), 0.0))
    rows += [("short", t0 + dt.timedelta(minutes=15 * i), 0.0, 0.0) for i in range(50)]
    return spark.createDataFrame(rows, "meter_id string, timestamp timestamp_ntz, a double, b double")


def test_boosting_beats_the_mean(spark):
    rng = np.random.default_rng(5)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(400):
        a, b = float(rng.normal()), float(rng.normal())
        rows.append(("F01", t0 + dt.timedelta(hours=i), float(3 * a + np.sin(b)), a, b))
    df = spark.createDataFrame(rows, "feeder_id string, hour_ts timestamp_ntz, total_kwh double, a double, b double")
    models = boosting.fit_boosted_trees(df, FEATS, trees=60, depth=4).cache()
    m = models.first()
    assert m.train_rmse < np.std([r[2] for r in rows])
    pred = boosting.predict(df, models, FEATS).toPandas()
    assert len(pred) == 400


def test_boosting_skips_short_keys(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("F02", t0 + dt.timedelta(hours=i), 1.0, 0.0, 0.0) for i in range(150)]
    df = spark.createDataFrame(rows, "feeder_id string, hour_ts timestamp_ntz, total_kwh double, a double, b double")
    assert boosting.fit_boosted_trees(df, FEATS, trees=5).count() == 0


def test_quality_on_planted_faults(spark, small):
    rows = models.benchmark_detection(spark, small).collect()
    assert len({(r.peer_scope, r.anomaly_type) for r in rows}) == len(rows) == 8
    most = {"THEFT": 15, "TAMPERING": 10, "PEER_DEVIATION": 8}
    counts = {}
    for r in rows:
        assert r.recognised <= r.flagged <= r.meters <= most.get(r.anomaly_type, r.meters)
        assert not r.meters or r.recall == r.recognised / r.meters
        counts.setdefault(r.anomaly_type, set()).add((r.meters, r.flagged))
    assert sum(r.meters for r in rows) > 0 and all(len(c) == 1 for c in counts.values())
