"""Sketches stay within their error, table versions are compared whole, and samplers read keys only."""
import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from meterwise.operators import summaries
from meterwise.plans import queries
from meterwise.plans.tables import Inputs

COLUMNS = "meter_id string, status string, score int"


def exact_usage(readings, first, last):
    rows = readings.filter(F.to_date("timestamp").between(first, last)).select("feeder_id", "meter_id", "consumption_kwh").toPandas()
    return {feeder: (g["meter_id"].nunique(), np.sort(g["consumption_kwh"].dropna())) for feeder, g in rows.groupby("feeder_id")}


def within(values, rank, got):
    low, high = np.quantile(values, [max(rank - 0.02, 0), min(rank + 0.02, 1)])
    return low <= got <= high


def test_sketches_answer_any_period(spark, data_root):
    readings = Inputs(spark, f"{data_root}/sf0.01").current
    daily = summaries.daily_usage(readings).cache()
    checks = []
    for first, last in ((dt.date(2025, 1, 5), dt.date(2025, 1, 6)), (dt.date(2025, 2, 20), dt.date(2025, 3, 21))):
        exact = exact_usage(readings, first, last)
        got = summaries.merged_usage(daily.filter(F.col("date").between(first, last)), ["feeder_id"]).collect()
        assert {r.feeder_id for r in got} == set(exact)
        for r in got:
            meters, values = exact[r.feeder_id]
            assert r.readings == len(values) and abs(r.meters - meters) <= 0.05 * meters
            checks += [within(values, rank, r[name]) for name, rank in summaries.QUANTILES.items()]
    assert np.mean(checks) >= 0.95
    rolled = {(r.feeder_id, r.date): r for r in summaries.rolling_usage(daily).collect()}
    assert len(rolled) == daily.count() and all(rolled[r.feeder_id, last].readings == r.readings for r in got)


def test_days_without_values(spark):
    rows = [("a", "F01", dt.datetime(2025, 1, 1), None), ("b", "F01", dt.datetime(2025, 1, 2), 2.0)]
    readings = spark.createDataFrame(rows, "meter_id string, feeder_id string, timestamp timestamp_ntz, consumption_kwh double")
    got = sorted(tuple(r) for r in summaries.rolling_usage(summaries.daily_usage(readings)).collect())
    assert got == [("F01", dt.date(2025, 1, 1), 0, 1, None, None, None), ("F01", dt.date(2025, 1, 2), 1, 2, 2.0, 2.0, 2.0)]


def test_changed_rows_equal_a_full_comparison(spark):
    old = {f"m{i}": ("NORMAL", i % 7) for i in range(500)}
    new = {k: v for k, v in old.items() if k != "m3"} | {"m5": (None, 5), "m8": ("NORMAL", None), "new": ("FLAGGED", 1)}
    old["m9"] = new["m9"] = (None, None)

    def table(rows):
        return spark.createDataFrame([(k, *v) for k, v in rows.items()], COLUMNS)

    def changes(a, b):
        return {tuple(r) for r in summaries.changed_rows(table(a), table(b), "meter_id", ["status", "score"], buckets=50).collect()}

    assert changes(old, new) == {("m3", "removed", "NORMAL", None, 3, None), ("m5", "changed", "NORMAL", None, 5, 5),
                                 ("m8", "changed", "NORMAL", "NORMAL", 1, None), ("new", "added", None, "FLAGGED", None, 1)}
    assert changes(old, old) == set()
    assert {r[:2] for r in changes(new, old)} == {("m3", "added"), ("m5", "changed"), ("m8", "changed"), ("new", "removed")}


def test_samplers_scan_keys_only(spark, small):
    for job in (queries.sample_per_key, queries.stride_sample):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<meter_id:string,timestamp:timestamp_ntz>" in plan and "consumption_kwh" not in plan
