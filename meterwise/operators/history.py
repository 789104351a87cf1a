"""What a meter's readings tell about the past: its feeder at a time, outages, and when its use changed for good.

Each question is answered from per-meter runs or days.  Where a feeder's
meters come together, rows are first summed per quarter hour, so that even the
largest feeder has no more of them than the span of the readings.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import weekday
from meterwise.operators.windows import ordered

SLOT = dt.timedelta(minutes=15)


def feeder_history(readings: DataFrame) -> DataFrame:
    """``meter_id, feeder_id, valid_from, valid_to``: one row per unbroken run of readings on one feeder.

    ``valid_to`` is the first reading after the run, null for the last run.
    """
    w = ordered("meter_id", "timestamp")
    rows = readings.select("meter_id", "feeder_id", "timestamp", F.lag("feeder_id").over(w).alias("_before"),
                           F.row_number().over(w).alias("_n"))
    starts = rows.filter((F.col("_n") == 1) | ~F.col("feeder_id").eqNullSafe(F.col("_before")))
    return starts.select("meter_id", "feeder_id", F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(w).alias("valid_to"))


def feeder_at(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``meter_id, at, feeder_id, valid_from, valid_to`` for each distinct row of ``asked`` (``meter_id, at``).

    Runs and questions are put in one order per meter, where each question
    takes the last run before it; all three are null before the first reading.
    """
    run = F.struct("feeder_id", "valid_from", "valid_to")
    runs = history.select("meter_id", F.col("valid_from").alias("at"), run.alias("run"), F.lit(0).alias("asks"))
    questions = asked.select("meter_id", "at").distinct().select(
        "meter_id", "at", F.lit(None).cast(runs.schema["run"].dataType).alias("run"), F.lit(1).alias("asks"))
    sweep = Window.partitionBy("meter_id").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = runs.union(questions).withColumn("run", F.last("run", ignorenulls=True).over(sweep))
    return found.filter("asks = 1").select("meter_id", "at", "run.*")


def meter_outages(readings: DataFrame, least_slots: int = 4) -> DataFrame:
    """``meter_id, feeder_id, start_ts, end_ts, slots``: runs of quarter hours in which a meter has no value.

    A slot is lost from the meter's first reading to the latest of all readings
    if its value is null or its row missing.  The outage belongs to the feeder
    of the meter's latest row at or before its first slot.
    """
    rows = readings.select("meter_id", "timestamp", "feeder_id", F.col("consumption_kwh").isNotNull().alias("_read"))
    # A slot before the first reading counts as read, so that a run of nulls may begin there.
    first = rows.groupBy("meter_id").agg(F.min("timestamp").alias("timestamp"), F.min_by("feeder_id", "timestamp").alias("feeder_id"))
    rows = rows.union(first.select("meter_id", F.col("timestamp") - SLOT, "feeder_id", F.lit(True)))
    w = ordered("meter_id", "timestamp")
    start = F.col("timestamp") + SLOT
    feeder = F.when(F.lead("timestamp").over(w) == start, F.lead("feeder_id").over(w)).otherwise(F.col("feeder_id"))
    known = rows.withColumn("_feeder", feeder).filter("_read")
    past_last = readings.agg(F.max("timestamp") + SLOT).scalar()
    ends = known.select("meter_id", F.col("_feeder").alias("feeder_id"), start.alias("start_ts"),
                        F.coalesce(F.lead("timestamp").over(w), past_last).alias("end_ts"))
    slots = (F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts")) / 15).cast("long")
    return ends.withColumn("slots", slots).filter(F.col("slots") >= least_slots)


def outage_sessions(outages: DataFrame) -> DataFrame:
    """Outages of a feeder's meters that overlap or touch, put together.

    One row per session: ``feeder_id, start_ts, end_ts, meters, lost_slots,
    peak_meters``, the last being the most meters without value in one slot.
    """
    # One row per feeder and quarter hour from here on, however many meters are out.
    starts = outages.groupBy("feeder_id", "start_ts").agg(F.max("end_ts").alias("end_ts"))
    w = ordered("feeder_id", "start_ts")
    until = F.max("end_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(until.isNull() | (F.col("start_ts") > until), F.col("start_ts"))
    placed = starts.withColumn("_opens", opens).select(
        "feeder_id", "start_ts", F.last("_opens", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("session"))
    changes = outages.select("feeder_id", F.inline(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("n")), F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("n")))))
    out = changes.groupBy("feeder_id", "ts").agg(F.sum("n").alias("n")).select(
        "feeder_id", F.col("ts").alias("start_ts"), F.sum("n").over(ordered("feeder_id", "ts")).alias("out"))
    peaks = placed.join(out, ["feeder_id", "start_ts"]).groupBy("feeder_id", "session").agg(F.max("out").alias("peak_meters"))
    totals = outages.join(placed, ["feeder_id", "start_ts"]).groupBy("feeder_id", "session").agg(
        F.max("end_ts").alias("end_ts"), F.countDistinct("meter_id").alias("meters"), F.sum("slots").alias("lost_slots"))
    return totals.join(peaks, ["feeder_id", "session"]).select(
        "feeder_id", F.col("session").alias("start_ts"), "end_ts", "meters", "lost_slots", "peak_meters")


def fault_onset(readings: DataFrame, least_days: int = 7, drop: float = 0.65, rise: float = 2.2) -> DataFrame:
    """``meter_id, onset, before_kwh, after_kwh, change`` of meters whose daily level changed for good.

    The days are cut in two where both parts vary least around their own
    means, each at least ``least_days`` long; the earliest of equal cuts wins.
    Meters have a row if the later mean is a DROP below ``drop`` times or a RISE above ``rise`` times the earlier.
    """
    days = readings.groupBy("meter_id", F.to_date("timestamp").alias("date")).agg(
        F.avg("consumption_kwh").alias("level")).filter("level is not null")
    w, whole = ordered("meter_id", "date"), Window.partitionBy("meter_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    df = days.withColumns({"_mean": F.avg("level").over(whole), "_days": F.count("level").over(whole), "_total": F.sum("level").over(whole),
                           "_n": F.row_number().over(w) - 1, "_sum": F.sum("level").over(earlier)})
    rest = F.col("_days") - F.col("_n")
    # Least variation within the parts is most variation between them.
    apart = F.pow(F.col("_sum") - F.col("_n") * F.col("_mean"), 2) * (1 / F.col("_n") + 1 / rest)
    cuts = df.filter((F.col("_n") >= least_days) & (rest >= least_days)).select(
        "meter_id", "date", apart.alias("apart"), (F.col("_sum") / F.col("_n")).alias("before"),
        ((F.col("_total") - F.col("_sum")) / rest).alias("after"))
    best = cuts.groupBy("meter_id").agg(F.max(F.struct(
        "apart", (-F.unix_date("date")).alias("_early"), F.col("date").alias("onset"), "before", "after")).alias("cut"))
    change = F.when(F.col("cut.after") < drop * F.col("cut.before"), "DROP").when(F.col("cut.after") > rise * F.col("cut.before"), "RISE")
    return best.select("meter_id", "cut.onset", F.col("cut.before").alias("before_kwh"), F.col("cut.after").alias("after_kwh"),
                       change.alias("change")).filter("change is not null")


def unbilled_energy(filled: DataFrame, onsets: DataFrame) -> DataFrame:
    """``meter_id, month, expected_kwh, metered_kwh, unbilled_kwh`` since the use of each meter in ``onsets`` changed.

    A reading is expected to be what the meter used on average before
    ``onset`` in the same hour of the week, or at any hour where it has no
    such reading.  Readings are summed per hour of the week before anything is
    compared, so at most 168 rows a month and meter meet.
    """
    since = F.to_date("timestamp") >= F.col("onset")
    month = F.when(since, F.to_date(F.date_trunc("month", "timestamp"))).alias("month")
    sums = filled.filter("consumption_kwh is not null").join(onsets.select("meter_id", "onset"), "meter_id").groupBy(
        "meter_id", month, weekday("timestamp").alias("day"), F.hour("timestamp").alias("hour")).agg(
        F.count("*").alias("n"), F.sum("consumption_kwh").alias("kwh"))
    before = F.col("month").isNull()

    def usual(*keys: str) -> F.Column:
        w = Window.partitionBy(*keys)
        return F.sum(F.when(before, F.col("kwh"))).over(w) / F.sum(F.when(before, F.col("n"))).over(w)

    expected = F.coalesce(usual("meter_id", "day", "hour"), usual("meter_id")) * F.col("n")
    months = sums.withColumn("expected", expected).filter(~before).groupBy("meter_id", "month").agg(
        F.sum("expected").alias("expected_kwh"), F.sum("kwh").alias("metered_kwh"))
    return months.withColumn("unbilled_kwh", F.col("expected_kwh") - F.col("metered_kwh"))
