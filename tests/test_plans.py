"""Which tables jobs scan and move, and the jobs built on hand-worked rows."""
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterwise.operators import aggregates, cleaning, forecasting, views
from meterwise.operators.features import DETECTION_FEATURES
from meterwise.plans import models, queries
from meterwise.plans.tables import Inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["time_split", "calendar_features"])
def test_jobs_on_times_scan_only_keys(spark, small, job):
    plan = _plan(getattr(queries, job)(spark, small))
    assert "meter_readings" in plan
    assert "consumption_kwh" not in plan and "received_at" not in plan


def test_ingest_moves_readings_once(spark, small):
    assert _plan(Inputs(spark, small).current).count("Exchange ") == 1


def test_balance_rollup_counts_no_meters(spark):
    filled = spark.createDataFrame([], "feeder_id string, meter_id string, timestamp timestamp_ntz, consumption_kwh double")
    assert _plan(aggregates.hourly_load(filled)).count("Exchange ") == 1


def test_median_fills_only_what_is_missing(spark):
    rows = [("A", 1.0), ("A", 3.0), ("A", 8.0), ("A", None), ("B", 5.0), ("C", None), (None, None)]
    df = spark.createDataFrame(rows, "category string, consumption_kwh double")
    got = cleaning.fill_group_median(df).collect()
    assert sorted(((r.category or "", r.consumption_kwh or -1.0) for r in got)) == [
        ("", -1.0), ("A", 1.0), ("A", 3.0), ("A", 3.0), ("A", 8.0), ("B", 5.0), ("C", -1.0)]


def test_overview_uses_the_clock_hour_behind_a_slot(spark):
    at = dt.datetime
    window = spark.createDataFrame([("F1", 1, 10.0), ("F2", 1, 5.0), ("F1", 2, 20.0), ("F3", 2, 1.0)],
                                   "feeder_id string, hour int, predicted_kwh double")
    slots = spark.createDataFrame(
        [("F1", 1, at(2025, 3, 1, 7)), ("F2", 1, at(2025, 3, 1, 9)), ("F1", 2, at(2025, 3, 1, 8)),
         ("F3", 2, at(2025, 3, 1, 8))], "feeder_id string, hour int, hour_ts timestamp_ntz")
    backtest = spark.createDataFrame(
        [("F1", at(2025, 2, 1, 7), 2.0), ("F1", at(2025, 2, 2, 7), 4.0), ("F1", at(2025, 2, 1, 8), 9.0),
         ("F2", at(2025, 2, 1, 1), 6.0), ("F2", at(2025, 2, 1, 2), 8.0)],
        "feeder_id string, timestamp timestamp_ntz, baseline_kwh double")
    got = {r.hour: tuple(r)[1:] for r in views.system_overview_aligned(window, slots, backtest).collect()}
    # Slot 1: F1 at 7 o'clock has 3, F2 has no row at 9 and takes 7. Slot 2: F1 has 9, F3 has none at all.
    assert got == {1: (15.0, 10.0, 22.05), 2: (21.0, 9.0, 22.05)}


def test_skill_counts_shared_hours_only(spark):
    schema = "feeder_id string, timestamp timestamp_ntz, actual_kwh double, predicted_kwh double"
    hours = [dt.datetime(2025, 3, 1, h) for h in range(3)]
    model = spark.createDataFrame([("F1", hours[0], 10.0, 11.0), ("F1", hours[1], 10.0, 9.0), ("F1", hours[2], 1.0, 99.0)], schema)
    lagged = spark.createDataFrame([("F1", hours[0], 10.0, 12.0), ("F1", hours[1], 10.0, 8.0), ("F2", hours[1], 1.0, 1.0)], schema)
    [row] = forecasting.skill_over(model, lagged, "lag24").collect()
    assert (row.feeder_id, row.hours) == ("F1", 2)
    assert (row.rmse, row.rmse_lag24, row.improvement_pct_vs_lag24) == pytest.approx((1.0, 2.0, 50.0))


def test_real_peers_change_no_vote(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    results = models.detect_anomalies_cohort(spark, folder)
    peers = queries.peer_baseline_cohort(spark, folder).select("meter_id", F.col("peer_baseline_kwh").alias("want"))
    rows = results.join(peers, "meter_id", "left").collect()
    assert len(rows) == Inputs(spark, folder).roster.count()
    for r in rows:
        assert r.peer_baseline_kwh == (None if r.want is None else pytest.approx(r.want))
        assert r.flag_status == "FLAGGED" or r.shap_top_feature_1 is None


def test_results_do_not_keep_the_parts_of_the_readings(spark, small, monkeypatch):
    """With more parts than shuffles have, joins of meter tables used to run once for each part."""
    t = Inputs(spark, small)
    t.meter_groups = 40
    results = queries.detect_anomalies_zscore_frame(t)
    assert results.count() == t.roster.count() and results.rdd.getNumPartitions() <= 8
