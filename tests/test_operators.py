"""Hand-worked cases for the operators, on small frames built here."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterwise.functions.columns import format_half_up, normalize_feeder_key, risk_level_for
from meterwise.operators import aggregates, balance, cleaning, detection, selection, views
from meterwise.operators.windows import run_position

T0 = dt.datetime(2025, 1, 1)


def slots(n, minutes=15):
    return [T0 + dt.timedelta(minutes=minutes * i) for i in range(n)]


def test_interpolation_by_position(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    df = spark.createDataFrame([("m", t, v) for t, v in zip(slots(6), vals)],
                               "meter_id string, timestamp timestamp_ntz, consumption_kwh double")
    out = cleaning.interpolate_gaps(df).orderBy("timestamp").collect()
    assert [r.consumption_kwh for r in out] == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert [r.was_null for r in out] == [True, False, True, True, False, True]


def test_all_null_meter_takes_category_median(spark):
    rows = [("a", "Residential", t, None) for t in slots(3)]
    rows += [("b", "Residential", t, v) for t, v in zip(slots(4), [1.0, 2.0, 3.0, 10.0])]
    df = spark.createDataFrame(rows, "meter_id string, category string, timestamp timestamp_ntz, consumption_kwh double")
    out = cleaning.fill_group_median(cleaning.interpolate_gaps(df)).filter("meter_id = 'a'").collect()
    assert {r.consumption_kwh for r in out} == {2.5}


def test_feeder_key_rule(spark):
    raw = [" f3 ", "7", "feeder-12", "abc", "fxy", "123", "F07", None]
    df = spark.createDataFrame([(r,) for r in raw], "f string")
    got = [r[0] for r in df.select(normalize_feeder_key("f")).collect()]
    assert got == ["F03", "F07", "F12", "F01", "FXY", "F123", "F07", None]


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(x, 100.0) for x in (69.9, 70.0, 85.0, 95.0)] + [(1.0, None)], "load double, cap double")
    got = [r[0] for r in df.select(risk_level_for("load", "cap")).collect()]
    assert got == ["LOW", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL"]


def test_capacity_quantile(spark):
    df = spark.createDataFrame([("F01", float(i)) for i in range(101)], "feeder_id string, total_kwh double")
    assert aggregates.estimate_capacity(df).first().capacity_kwh == pytest.approx(172.5)


def test_peer_zscore_outlier_needs_seven_peers(spark):
    def z(n):
        rows = [(f"m{i}", T0, "L", "Residential", 1.0) for i in range(n - 1)] + [("x", T0, "L", "Residential", 5.0)]
        df = spark.createDataFrame(rows, "meter_id string, timestamp timestamp_ntz, locality string, category string, consumption_kwh double")
        return detection.peer_zscore(df).filter("meter_id = 'x'").first().z_peer
    assert z(6) == pytest.approx(2.449, abs=1e-3)
    assert z(7) == pytest.approx(2.646, abs=1e-3)


def test_longest_streak_breaks_on_a_low_day(spark):
    days = [T0.date() + dt.timedelta(days=i) for i in range(5)]
    df = spark.createDataFrame([("m", d, z) for d, z in zip(days, [3.0, 3.0, 2.5, 3.0, 3.0])],
                               "meter_id string, date date, daily_z double")
    assert detection.longest_streak(df).first().longest_run == 2


def test_sustained_breaches_example(spark):
    hours = slots(4, 60)
    df = spark.createDataFrame([("F01", h, g) for h, g in zip(hours, [0.13, -0.13, 0.12, 0.2])],
                               "feeder_id string, hour_ts timestamp_ntz, gap_pct double")
    out = balance.sustained_breaches(df).collect()
    assert [(r.hour_ts, r.run_position) for r in out] == [(hours[1], 2)]


def test_stride_sample_is_not_a_cap(spark):
    def kept(n):
        df = spark.range(n).select(F.lit("m").alias("meter_id"),
                                   (F.lit(T0) + F.make_dt_interval(mins=F.col("id") * 15)).alias("timestamp"))
        return selection.stride_sample(df).count()
    assert (kept(2500), kept(4999), kept(5760)) == (2500, 4999, 2880)


def test_recent_alert_vote_threshold(spark):
    def vote(alerts):
        ts = slots(2017)
        rows = [("m", t, -1.0, i < alerts) for i, t in enumerate(ts)]
        df = spark.createDataFrame(rows, "meter_id string, timestamp timestamp_ntz, if_score double, soft_alert boolean")
        return detection.recent_alert_vote(df, tail_days=21).first().s1
    assert vote(161) is False and vote(162) is True


def test_vote_table(spark):
    rows = []
    for s1 in (False, True):
        for s2 in (False, True):
            for s3 in (False, True):
                rows.append((f"{int(s1)}{int(s2)}{int(s3)}", s1, s2, s3))
    votes = spark.createDataFrame(rows, "meter_id string, s1 boolean, s2 boolean, s3 boolean")
    flags = spark.createDataFrame([], "meter_id string, high_vs_peer boolean, low_use boolean, volatile boolean")
    fused = {r.meter_id: r.flag_status for r in detection.fuse_votes(votes).collect()}
    conf = {r.meter_id: r.confidence_score for r in detection.confidence_score(votes).collect()}
    types = {r.meter_id: r.anomaly_type for r in detection.classify_anomaly(votes, flags).collect()}
    assert conf == {"000": 0, "001": 50, "010": 60, "100": 60, "011": 100, "101": 100, "111": 100, "110": 100}
    assert {k for k, v in fused.items() if v == "FLAGGED"} == {"011", "101", "111", "110"}
    assert types["011"] == types["101"] == types["111"] == "FEEDER_LOSS"
    assert types["110"] == "PEER_DEVIATION" and types["001"] == "NORMAL"


def test_mode_ties_go_alphabetically(spark):
    rows = [("F1", h, "LOW" if h <= 12 else "HIGH", 0.0, "Z") for h in range(1, 25)]
    rows += [("F2", h, "LOW" if h <= 12 else "MEDIUM", 0.0, "Z") for h in range(1, 25)]
    win = spark.createDataFrame(rows, "feeder_id string, hour int, risk_level string, predicted_kwh double, locality string")
    got = [(r.feeder_id, r.mode_risk) for r in views.high_risk_feeders(win).collect()]
    assert got == [("F1", "HIGH")]


def test_half_up_formatting_uses_the_exact_double(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(format_half_up("x", 2)).collect()] == ["0.13", "2.67", "-1.00", None]


def test_run_position_counts_within_runs(spark):
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate([1, 1, 0, 1, 1, 1])], "k string, o int, v int")
    out = run_position(df, "k", "o", F.col("v") == 1, "p").orderBy("o").collect()
    assert [r.p for r in out] == [1, 2, 0, 1, 2, 3]


def test_global_position_matches_a_full_sort(spark):
    from meterwise.operators.windows import global_position

    rows = [(f"r{i:03d}", (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, k int")
    got = {r.id: r.position for r in global_position(df, [F.col("k").desc(), F.col("id").asc()]).collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_loss_statement_sums_before_dividing(spark):
    from meterwise.operators.balance import loss_statement

    at = lambda month, hour: dt.datetime(2025, month, 1, hour)
    rows = [("F01", at(1, 0), 9.0, 10.0), ("F01", at(1, 1), 0.0, 90.0), ("F01", at(2, 0), 3.0, 2.0)]
    df = spark.createDataFrame(rows, "feeder_id string, hour_ts timestamp_ntz, total_kwh double, supply_kwh double")
    got = [tuple(r) for r in loss_statement(df).orderBy("month").collect()]
    assert got == [("F01", dt.date(2025, 1, 1), 2, 100.0, 9.0, 91.0, 91.0), ("F01", dt.date(2025, 2, 1), 1, 2.0, 3.0, -1.0, -50.0)]
