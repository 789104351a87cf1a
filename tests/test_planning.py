"""Day-ahead forecasts look at nothing after their origin, thresholds are judged as in separate runs, and looking back moves no reading."""
import datetime as dt
import math

from pyspark.sql import functions as F

from meterwise.operators import balance, day_ahead
from meterwise.plans.tables import Inputs
from meterwise.sources import ingest

T0 = dt.datetime(2025, 1, 1)


def loads(spark, days, later=1.0):
    """A made-up feeder whose weekends are low; ``later`` scales what comes after the 40th day."""
    rows = []
    for i in range(days * 24):
        ts = T0 + dt.timedelta(hours=i)
        load = (50 + 10 * math.sin(2 * math.pi * ts.hour / 24)) * (0.7 if ts.weekday() >= 5 else 1)
        rows.append(("F01", ts, load * (later if i >= 40 * 24 else 1)))
    return spark.createDataFrame(rows, "feeder_id string, hour_ts timestamp_ntz, total_kwh double")


def forecast(hourly, day):
    """Forecast of one day by a model of the days before it."""
    inputs = day_ahead.day_ahead_inputs(hourly, F.lit("2025-01-01").cast("timestamp_ntz"))
    start = F.lit((T0 + dt.timedelta(days=day)).isoformat(" ")).cast("timestamp_ntz")
    fitted = day_ahead.fit_linear(inputs.filter(F.col("hour_ts") < start))
    ahead = inputs.filter((F.col("hour_ts") >= start) & (F.col("hour_ts") < start + F.expr("INTERVAL 1 DAY")))
    return {r.hour_ts: (r.predicted_kwh, r.total_kwh) for r in day_ahead.predict_linear(ahead, fitted).collect()}


def test_day_ahead_knows_only_the_past(spark):
    usual, changed = forecast(loads(spark, 45), 40), forecast(loads(spark, 45, later=9.0), 40)
    assert len(usual) == 24 and all(math.isclose(usual[h][0], changed[h][0], rel_tol=1e-9) for h in usual)
    assert all(abs(p - load) < 0.15 * load for p, load in usual.values())


def test_next_hours_have_inputs(spark):
    hourly, origin = loads(spark, 3), F.lit("2025-01-04").cast("timestamp_ntz")
    rows = day_ahead.day_ahead_inputs(hourly.union(day_ahead.next_hours(hourly, origin)), origin).filter("total_kwh is null").collect()
    assert [r.hour_ts for r in sorted(rows, key=lambda r: r.hour_ts)] == [dt.datetime(2025, 1, 4, h) for h in range(24)]
    assert all(r[name] is not None for r in rows for name in day_ahead.INPUTS)


def test_earlier_readings_move_only_once(spark, small):
    t, moment = Inputs(spark, small), dt.datetime(2025, 2, 10)
    earlier = t.known_by(moment)
    for inputs in (earlier, t):
        assert "Exchange" not in inputs.current_by_meter._jdf.queryExecution().executedPlan().toString()
    came = t.deliveries.filter(F.col("received_at") < F.lit(moment.isoformat(" ")).cast("timestamp_ntz"))
    for got, want in ((earlier.current_by_meter, ingest.current_readings(came)), (t.current_by_meter, t.current)):
        assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
