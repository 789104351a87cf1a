"""Hand-worked cases for evaluation, peers, profiles, samples and planted faults."""
import datetime as dt
import math

import pytest

from meterwise.operators import aggregates, detection, forecasting, profiling, selection

T0 = dt.datetime(2025, 1, 6)  # a Monday
READINGS = "meter_id string, timestamp timestamp_ntz, consumption_kwh double"


def every(minutes, n, start=T0):
    return [start + dt.timedelta(minutes=minutes * i) for i in range(n)]


def test_forecast_errors_and_skill(spark):
    rows = [("F01", "L", 10.0, 8.0, 6.0), ("F01", None, 0.0, 0.0, 4.0)]
    back = spark.createDataFrame(rows, "feeder_id string, locality string, actual_kwh double, predicted_kwh double, baseline_kwh double")
    e, s = forecasting.forecast_errors(back).first(), forecasting.forecast_skill(back).first()
    assert (e.rmse, e.mae, e.mape) == pytest.approx((math.sqrt(2), 1.0, 10.0))
    assert (s.locality, s.rmse_baseline) == ("L", 4.0)
    assert s.improvement_pct_vs_baseline == pytest.approx(100 * (1 - math.sqrt(2) / 4))


def test_roster_alignment_fills_missing_votes(spark):
    roster = spark.createDataFrame([("a",), ("a",), ("b",)], "meter_id string")
    vote = lambda name: spark.createDataFrame([("a", True), ("gone", True)], f"meter_id string, {name} boolean")
    days = spark.createDataFrame([("a", 4)], "meter_id string, days_anomalous long")
    truth = spark.createDataFrame([("a", "THEFT")], "meter_id string, truth string")
    out = detection.align_to_roster(roster, vote("s1"), vote("s2"), vote("s3"), days, truth).orderBy("meter_id").collect()
    assert [tuple(r) for r in out] == [("a", True, True, True, 4, "THEFT"), ("b", False, False, False, 0, "NORMAL")]


def test_only_real_peers_show_a_deviation(spark):
    rows = [(m, "L", "R", v) for m, v in [("a", 1.0), ("b", 1.0), ("x", 4.0), ("x", 2.0)]] + [("lone", "M", "R", 5.0)]
    df = spark.createDataFrame(rows, "meter_id string, locality string, category string, consumption_kwh double")
    own = {r.meter_id: tuple(r)[1:] for r in aggregates.peer_baseline(df).collect()}
    real = {r.meter_id: tuple(r)[1:] for r in aggregates.peer_baseline_cohort(df).collect()}
    assert own["x"] == (3.0, 0.0, False) and own["lone"] == real["lone"] == (5.0, 0.0, False)
    assert real["x"] == (1.0, 200.0, True) and real["a"] == (2.0, -50.0, False)


def test_value_counts_count_meters_once(spark):
    roster = spark.createDataFrame([("a", "L", "R"), ("a", "L", "R"), ("b", "L", "C")], "meter_id string, locality string, category string")
    results = spark.createDataFrame([("a", "FLAGGED", "THEFT"), ("b", "NORMAL", "NORMAL")], "meter_id string, flag_status string, anomaly_type string")
    truth = spark.createDataFrame([("a", "THEFT"), ("b", "NORMAL")], "meter_id string, truth string")
    got = {tuple(r) for r in profiling.value_counts(roster, results, truth).collect()}
    assert got == {("locality", "L", 2), ("category", "R", 1), ("category", "C", 1), ("flagged_type", "THEFT", 1),
                   ("truth", "THEFT", 1), ("truth", "NORMAL", 1)}


def test_load_profile_groups_three_ways(spark):
    df = spark.createDataFrame([("m", T0, 1.0), ("m", T0 + dt.timedelta(days=1), 3.0), ("m", T0 + dt.timedelta(hours=1), None)], READINGS)
    got = {(r.grouping, r.hour, r.day_of_week, str(r.date)): (r.mean_kwh, r.readings) for r in profiling.load_profile(df).collect()}
    assert got == {
        ("hour", 0, None, "None"): (2.0, 2), ("hour", 1, None, "None"): (None, 0),
        ("day_of_week", None, 0, "None"): (1.0, 1), ("day_of_week", None, 1, "None"): (3.0, 1),
        ("date", None, None, "2025-01-06"): (1.0, 1), ("date", None, None, "2025-01-07"): (3.0, 1)}


def test_histogram_and_density(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 0.5, 1.0, 2.0, None)], "confidence_score double")
    bins = profiling.score_histogram(df, bins=2).orderBy("bin").collect()
    assert [tuple(r) for r in bins] == [(0, 0.0, 1.0, 2), (1, 1.0, 2.0, 2)]
    same = df.filter("confidence_score = 1")
    assert [(r.lower, r.upper, r["count"]) for r in profiling.score_histogram(same, bins=2).orderBy("bin").collect()] == [
        (0.5, 1.0, 0), (1.0, 1.5, 1)]
    curve = profiling.score_density(df).orderBy("point").collect()
    assert len(curve) == 200
    assert sum(r.density for r in curve) * (curve[1].x - curve[0].x) == pytest.approx(1, abs=0.01)
    assert profiling.score_density(same).collect() == []


def test_samples_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(m, t, 1.0) for m, n in (("a", 200), ("b", 5)) for t in every(15, n)], READINGS)
    draw = lambda d, seed=42: {(r.meter_id, r.timestamp) for r in selection.sample_per_key(d, n=80, seed=seed).collect()}
    assert draw(df) == draw(df.repartition(7)) != draw(df, 1)
    assert len(draw(df)) == 85


def test_trainable_rows_drop_nulls_before_counting(spark):
    rows = [("a", float(i)) for i in range(3)] + [("b", 1.0), ("b", 2.0), ("b", None)]
    got = selection.trainable_rows(spark.createDataFrame(rows, "k string, v double"), "k", ["v"], min_rows=3).collect()
    assert {r.k for r in got} == {"a"} and {r.rows for r in got} == {3}
