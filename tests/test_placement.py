"""Meters recorded on the wrong feeder, in series made up here."""
import datetime as dt

import numpy as np
import pytest

from meterwise.plans import queries

T0 = dt.datetime(2025, 1, 1)
DAYS = 30
COLUMNS = "meter_id string, feeder_id string, locality string, timestamp timestamp_ntz, consumption_kwh double"


@pytest.fixture(scope="module")
def series():
    """Three feeders with three meters each; every meter follows the day with noise of its own."""
    rng = np.random.default_rng(8)
    day = 2 + np.sin(np.arange(DAYS * 96) * 2 * np.pi / 96)
    return {f"{f}-{i}": (i + 1) * day * rng.uniform(0.7, 1.3, day.size) for f in ("F01", "F02", "F03") for i in range(3)}


def found(spark, series, recorded, localities=None):
    times = [T0 + dt.timedelta(minutes=15 * i) for i in range(DAYS * 96)]
    rows = [(m, recorded.get(m, m[:3]), (localities or {}).get(m, "north"), t, float(v)) for m, x in series.items() for t, v in zip(times, x)]
    supply = [(f, t, float(v)) for f in ("F01", "F02", "F03") for t, v in zip(times, 1.01 * sum(x for m, x in series.items() if m[:3] == f))]
    got = queries.find_misplaced_meters(spark.createDataFrame(rows, COLUMNS),
                                        spark.createDataFrame(supply, "feeder_id string, timestamp timestamp_ntz, total_kwh double"))
    return {tuple(r) for r in got.collect()}


def test_misplaced_meter_is_traced_to_its_feeder(spark, series):
    assert found(spark, series, {"F01-1": "F03"}) == {("F01-1", "F03", "F01")}


def test_rightly_placed_meters_are_left_alone(spark, series):
    assert found(spark, series, {}) == set()


def test_only_feeders_of_the_locality_are_named(spark, series):
    elsewhere = {m: "south" for m in series if m[:3] != "F01"} | {"F01-1": "south"}
    assert found(spark, series, {"F01-1": "F03"}, elsewhere) == set()
