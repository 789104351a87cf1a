"""Hand-worked cases for the serving views, on small frames built here."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterwise.operators import views

T0 = dt.datetime(2025, 1, 1)
WINDOW = "feeder_id string, locality string, hour int, predicted_kwh double, risk_level string"
RESULTS = """meter_id string, flag_status string, confidence_score int, anomaly_type string, locality string, feeder_id string,
    explanation_text string, days_anomalous long, personal_baseline_kwh double, peer_baseline_kwh double, deviation_pct double"""


@pytest.fixture(scope="module")
def window(spark):
    return spark.createDataFrame([
        ("F01", "North", 1, 5.0, "LOW"), ("F01", "North", 2, 9.0, "HIGH"),
        ("F02", "North", 1, 9.0, "CRITICAL"), ("F02", "North", 2, 1.0, "LOW"),
        ("F03", "South", 1, 2.0, "LOW"), ("F03", "South", 2, 2.0, "MEDIUM")], WINDOW)


@pytest.fixture(scope="module")
def results(spark):
    return spark.createDataFrame([
        ("a", "FLAGGED", 100, "THEFT", "North", "F01", "text a", 3, 0.5, 0.25, 100.0),
        ("b", "FLAGGED", 60, "TAMPERING", "North", "F02", "text b", 0, 0.5, None, 0.0),
        ("c", "NORMAL", 60, "NORMAL", "South", "F03", None, 0, None, None, None),
        ("d", "NORMAL", 0, "NORMAL", "South", "F03", None, 0, None, None, None)], RESULTS)


def test_filters_ignore_case_and_normal_meters(results):
    def ids(**kw):
        return [r.meter_id for r in views.filter_anomalies(results, **kw).orderBy("meter_id").collect()]
    assert ids() == ["a", "b"]
    assert ids(locality="nOrTh", anomaly_type="theft") == ["a"] == ids(feeder_id="f01") == ids(min_confidence=61)
    assert ids(locality="South") == []


def test_peak_hour_ties_go_to_the_earlier_hour(window):
    got = {r.feeder_id: (r.peak_hour, r.peak_kwh, r.risk_level) for r in views.peak_hour(window).collect()}
    assert got == {"F01": (2, 9.0, "HIGH"), "F02": (1, 9.0, "CRITICAL"), "F03": (1, 2.0, "LOW")}


def test_zones(window, results):
    zones = views.zone_summary(window, results)
    got = {r.locality: tuple(r)[1:] for r in zones.collect()}
    # Equal peaks go to the feeder that comes first.
    assert got == {"North": (2, "CRITICAL", 6.0, 2), "South": (1, "MEDIUM", 2.0, 0)}
    assert [r.locality for r in views.critical_zones(zones).collect()] == ["North"]


def test_heatmap_is_dense(window):
    cells = {(r.locality, r.hour): (r.risk_level, r.predicted_kwh) for r in views.risk_heatmap(window, hours=3).collect()}
    assert len(cells) == 6
    assert cells["North", 1] == ("CRITICAL", 9.0) and cells["North", 2] == ("HIGH", 9.0)
    assert cells["North", 3] == cells["South", 3] == ("LOW", 0.0)


def test_feeder_forecast_is_ordered_and_keeps_feeders_without_accuracy(spark, window):
    skill = spark.createDataFrame([("F01", "North", 1.0, 1.0, 1.0, 2.0, 50.0)], """feeder_id string, locality string,
        rmse double, mae double, mape double, rmse_baseline double, improvement_pct_vs_baseline double""")
    got = {r.feeder_id: r for r in views.feeder_forecast(window, skill).collect()}
    assert [h.hour for h in got["F01"].hourly] == [1, 2] and got["F01"].accuracy.rmse == 1.0
    assert got["F02"].accuracy is None
    assert [r.feeder_id for r in views.feeder_forecast(window, skill, "1").collect()] == ["F01"]


def test_meter_detail(spark, results):
    roster = spark.createDataFrame([("a", "North", "F01", "Residential", 1.0, 2.0), ("z", "North", "F01", "Residential", 1.0, 2.0)],
                                   "meter_id string, locality string, feeder_id string, category string, lat double, lon double")
    recent = spark.createDataFrame([("a", T0 + dt.timedelta(hours=h), float(h), 0, "NORMAL") for h in (2, 0, 1)],
                                   "meter_id string, timestamp timestamp_ntz, consumption_kwh double, is_anomaly int, anomaly_type string")
    got = {r.meter_id: r for r in views.meter_detail(roster, results, recent).collect()}
    assert [x.consumption_kwh for x in got["a"].readings_last_7d] == [0.0, 1.0, 2.0]
    assert got["a"].anomaly.confidence_score == 100
    assert got["z"].anomaly is None and got["z"].readings_last_7d == []


def test_near_misses_rank_normal_meters(spark, results):
    readings = spark.createDataFrame([(m, T0 + dt.timedelta(hours=h), float(h)) for m in "abcd" for h in range(4)],
                                     "meter_id string, timestamp timestamp_ntz, consumption_kwh double")
    got = views.near_misses(results, readings, traces=1, last=2).orderBy("timestamp").collect()
    assert [(r.rank, r.meter_id, r.consumption_kwh) for r in got] == [(1, "c", 2.0), (1, "c", 3.0)]


def test_reports_and_their_merge(spark, results):
    roster = spark.createDataFrame([("a",), ("a",), ("b",), ("new",)], "meter_id string")
    reports = views.inspection_reports(roster, results, dt.datetime(2025, 4, 1))
    got = {r.meter_id: r for r in reports.collect()}
    assert {m: r.priority for m, r in got.items()} == {"a": "HIGH", "b": "MEDIUM", "new": "LOW"}
    assert got["a"].report_id == "RPT-a-20250401"
    assert got["a"].evidence == [
        "Deviation vs peer baseline: 100.0%", "Anomalous activity spread across ~3 distinct day(s)",
        "Personal baseline (interval mean): 0.500 kWh", "Peer cluster baseline: 0.250 kWh"]
    assert got["new"].evidence == ["Personal baseline (interval mean): 0.000 kWh", "Peer cluster baseline: 0.000 kWh"]

    saved = reports.limit(0).unionByName(reports.filter("meter_id = 'a'").withColumn("priority", F.lit("LOW")))
    old = saved.withColumns({"report_id": F.lit("RPT-old"), "generated_at": F.col("generated_at") - F.expr("interval 1 day")})
    older = old.withColumns({"generated_at": F.col("generated_at") - F.expr("interval 1 day"), "priority": F.lit("HIGH")})
    merged = views.merge_reports(saved.unionByName(old).unionByName(older), reports).orderBy("position").collect()
    assert [(r.report_id, r.source, r.priority) for r in merged] == [
        ("RPT-a-20250401", "new", "HIGH"), ("RPT-b-20250401", "new", "MEDIUM"), ("RPT-new-20250401", "new", "LOW"),
        ("RPT-old", "saved", "LOW")]


def test_dashboard(spark, window, results):
    summary = spark.createDataFrame([(1.0, 0.5, 0.75, 0.0)],
                                    "overall_precision double, overall_recall double, overall_f1 double, false_positive_rate double")
    roster = results.select("meter_id").union(results.select("meter_id"))
    zones, feeders = views.zone_summary(window, results), views.high_risk_feeders(window)
    r = views.dashboard_summary(roster, results, zones, feeders, summary, dt.datetime(2025, 4, 1)).first()
    assert (r.total_meters, r.flagged_count, r.critical_zones, r.recall) == (4, 2, ["North"], 0.5)
    assert r.high_risk_feeders == ["F02", "F01"]
    empty = views.dashboard_summary(roster.limit(0), results.limit(0), zones.limit(0), feeders.limit(0), summary, T0).first()
    assert (empty.total_meters, empty.critical_zones, empty.high_risk_feeders, empty.precision) == (0, [], [], None)
