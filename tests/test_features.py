"""Features, explanations and documents against values worked out here."""
import datetime as dt
import json
import statistics

import pytest

from meterwise.operators import detection, features, views
from meterwise.operators.features import DETECTION_FEATURES, FORECAST_FEATURES
from meterwise.operators.windows import fill_edges
from meterwise.plans import queries

T0 = dt.datetime(2025, 1, 3)  # a Friday


def test_edges_take_the_nearest_value(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])] + [("b", 0, None)], "k string, t int, v double")
    for order, want in (("backward", [1, 1, 3, 3, 3, None]), ("forward", [1, 1, 1, 3, 3, None])):
        assert [r.v for r in fill_edges(df, "k", "t", ["v"], order).orderBy("k", "t").collect()] == want


def test_detection_features(spark):
    values = [1.0 + i % 7 for i in range(120)]
    rows = [("m", T0 + i * dt.timedelta(minutes=15), "Zone", "Residential", "F01", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "meter_id string, timestamp timestamp_ntz, locality string, category string, feeder_id string, consumption_kwh double")
    got = features.detection_features(df).orderBy("timestamp").collect()
    mean, sd = statistics.fmean(values), statistics.stdev(values)
    for i, r in enumerate(got):
        day, week = max(i, 11), max(i, 47)  # the first rows take the first value that there is
        want = (values[i], i % 96 / 4, 4 if i < 96 else 5, statistics.fmean(values[max(day - 95, 0):day + 1]),
                statistics.stdev(values[:week + 1]), (values[i] - mean) / sd)
        assert [r[c] for c in DETECTION_FEATURES] == pytest.approx(want)


def test_forecast_features(spark):
    loads = [10.0 + i % 5 for i in range(60)]
    hourly = spark.createDataFrame([("F01", T0 + i * dt.timedelta(hours=1), v) for i, v in enumerate(loads)],
                                   "feeder_id string, hour_ts timestamp_ntz, total_kwh double")
    dominant = spark.createDataFrame([("F01", "Mill"), ("F02", "Ash")], "feeder_id string, locality string")
    got = features.forecast_features(hourly, dominant).orderBy("hour_ts").collect()
    for i, r in enumerate(got):
        assert (r.hour_of_day, r.day_of_week, r.is_weekend, r.month, r.day_of_year) == (i % 24, 4 + i // 24, int(i >= 24), 1, 3 + i // 24)
        assert (r.locality, r.locality_enc, r.lag_168h) == ("Mill", 1, None)
        assert (r.lag_1h, r.lag_24h) == (loads[max(i, 1) - 1], loads[max(i, 24) - 24])
        last = max(i, 5)
        assert r.rolling_mean_24h == pytest.approx(statistics.fmean(loads[max(last - 23, 0):last + 1]))
    assert set(FORECAST_FEATURES) <= set(got[0].asDict())


def test_explanation_names_votes_and_mismatch(spark):
    df = spark.createDataFrame(
        [("m", "FLAGGED", True, False, True, 1.5, None, "Zone", None, "F01", -0.13), ("n", "NORMAL", False, None, False, None, 2.0, None, "Industrial", "F02", 0.5)],
        "meter_id string, flag_status string, s1 boolean, s2 boolean, s3 boolean, personal_baseline_kwh double, peer_baseline_kwh double, "
        "locality string, category string, first_feeder string, max_abs_gap double")
    assert [r[0] for r in df.select(detection.explanation_expr()).collect()] == [
        "Meter m is FLAGGED with votes forest/peer/feeder 1/0/1; personal baseline 1.50 kWh, peer baseline n/a; "
        "locality Zone, category n/a; feeder F01 energy mismatch up to 13%.",
        "Meter n is NORMAL with votes forest/peer/feeder 0/0/0; personal baseline n/a, peer baseline 2.00 kWh; locality n/a, category Industrial."]


def test_top_attributions_prefer_earlier_features(spark):
    phi = {"hour_of_day": [0.1, -0.3], "consumption_kwh": [-0.5, 0.5], "rolling_std_7d": [0.2, 0.2], "day_of_week": [-0.2, 0.2]}
    df = spark.createDataFrame([("m", f, v) for f, values in phi.items() for v in values], "meter_id string, feature string, phi double")
    assert tuple(queries.attribution_ranking(df).first()) == ("m", "consumption_kwh", "hour_of_day", "day_of_week")


def test_system_overview(spark):
    window = spark.createDataFrame([("F01", 1, 10.0), ("F02", 1, 30.0), ("F01", 2, 20.0)], "feeder_id string, hour int, predicted_kwh double")
    backtest = spark.createDataFrame([(T0 + dt.timedelta(hours=1), 6.0), (T0 + dt.timedelta(hours=25), 8.0), (T0, 1.0)],
                                     "timestamp timestamp_ntz, baseline_kwh double")
    got = sorted(tuple(r) for r in views.system_overview(window, backtest).collect())
    assert got == [(1, 40.0, 7.0, 42.0), (2, 20.0, 4.0, 42.0)]
