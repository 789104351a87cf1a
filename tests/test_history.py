"""Feeder lookups, outages and change points on small made-up series, and on planted thefts."""
import datetime as dt
import os

from meterwise.operators import history
from meterwise.plans.tables import Inputs

T0 = dt.datetime(2025, 1, 1)
READINGS = "meter_id string, timestamp timestamp_ntz, feeder_id string, consumption_kwh double"


def at(slot):
    return T0 + dt.timedelta(minutes=15 * slot)


def test_meter_that_returns_to_a_feeder(spark):
    rows = [("m", at(i), f, None) for i, f in enumerate(["F01", "F01", "F02", "F01"])]
    runs = history.feeder_history(spark.createDataFrame(rows, READINGS))
    asked = spark.createDataFrame([("m", at(x)) for x in (-1, 0, 1.5, 2, 9, 9)] + [("new", at(1))], "meter_id string, at timestamp_ntz")
    got = {(r.meter_id, r.at): (r.feeder_id, r.valid_from, r.valid_to) for r in history.feeder_at(runs, asked).collect()}
    assert got == {
        ("m", at(-1)): (None, None, None), ("m", at(0)): ("F01", at(0), at(2)), ("m", at(1.5)): ("F01", at(0), at(2)),
        ("m", at(2)): ("F02", at(2), at(3)), ("m", at(9)): ("F01", at(3), None), ("new", at(1)): (None, None, None)}


def test_outages_that_touch_are_one_session(spark):
    def meter(name, lost, feeder="F01", missing=()):
        return [(name, at(i), feeder, None if i in lost else 1.0) for i in range(40) if i not in missing]

    rows = (meter("a", range(0, 4)) + meter("b", range(4, 9), missing=range(5, 8)) + meter("c", range(20, 23))
            + meter("d", range(30, 36)) + meter("e", range(33, 40), missing=range(38, 40)) + meter("f", range(31, 35), feeder="F02"))
    outages = history.meter_outages(spark.createDataFrame(rows, READINGS))
    got = sorted(tuple(r) for r in history.outage_sessions(outages).collect())
    assert got == [("F01", at(0), at(9), 2, 9, 1), ("F01", at(30), at(40), 2, 13, 2), ("F02", at(31), at(35), 1, 4, 1)]
