"""Finding meters that the register puts on the wrong feeder.

A meter's use goes up and down in its own way, and the supply of the feeder
that it really hangs on goes with it.  What a feeder delivers beyond its
recorded meters therefore follows a meter that is missing there, and runs
against a meter that is recorded there but fed from elsewhere.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import weekday

SLOT = dt.timedelta(minutes=15)


def turns(series: DataFrame, key: str, value: str) -> DataFrame:
    """``key, timestamp, turn``: whether a series rose more (1) or less (-1) than it usually does at that time of the week.

    Only the direction is kept, so neither large users nor single faulty
    values outweigh the rest.  Rows that do not follow the previous quarter hour are left out.
    """
    w = Window.partitionBy(key).orderBy("timestamp")
    step = F.when(F.lag("timestamp").over(w) == F.col("timestamp") - SLOT, F.col(value) - F.lag(value).over(w))
    steps = series.select(key, "timestamp", step.alias("step")).filter("step is not null")
    week = Window.partitionBy(key, weekday("timestamp"), F.hour("timestamp"), F.minute("timestamp"))
    return steps.select(key, "timestamp", F.signum(F.col("step") - F.avg("step").over(week)).alias("turn"))


def unexplained_supply(readings: DataFrame, supply: DataFrame) -> DataFrame:
    """``feeder_id, timestamp, rest_kwh``: supply beyond what the feeder's recorded meters used."""
    used = readings.groupBy("feeder_id", "timestamp").agg(F.sum("consumption_kwh").alias("used"))
    rest = F.col("total_kwh") - F.coalesce("used", F.lit(0.0))
    return supply.join(used, ["feeder_id", "timestamp"], "left").select("feeder_id", "timestamp", rest.alias("rest_kwh"))


def _agreement(least: float, errors: float) -> tuple[F.Column, F.Column]:
    """Mean agreement of two series of turns, and the least that is not put down to chance."""
    return F.avg(F.col("turn") * F.col("rest_turn")), F.greatest(F.lit(least), errors / F.sqrt(F.count("*")))


def misplaced_meters(meter_turns: DataFrame, rest_turns: DataFrame, places: DataFrame, least: float = 0.05,
                     errors: float = 5.0) -> DataFrame:
    """``meter_id, feeder_id, likely_feeder_id`` of meters that another feeder seems to supply.

    ``meter_turns`` are the turns of the meters, ``rest_turns`` those of
    :func:`unexplained_supply`, and ``places`` has ``meter_id, feeder_id,
    locality`` as recorded.  A meter is first held against its own feeder;
    only those that run against it are compared with the other feeders of
    their locality, of which the one that agrees best is named.  Agreement
    counts from ``least`` and ``errors`` standard errors.
    """
    rest = rest_turns.withColumnRenamed("turn", "rest_turn")
    agreement, bound = _agreement(least, errors)
    doubtful = (meter_turns.join(places.select("meter_id", "feeder_id"), "meter_id").join(rest, ["feeder_id", "timestamp"])
                .groupBy("meter_id").agg(agreement.alias("own"), bound.alias("bound")).filter("own < -bound").select("meter_id"))
    near = places.select("locality", F.col("feeder_id").alias("likely_feeder_id")).distinct()
    asked = places.join(doubtful, "meter_id", "left_semi").join(near, "locality").filter("likely_feeder_id <> feeder_id")
    other = rest.withColumnRenamed("feeder_id", "likely_feeder_id")
    found = (meter_turns.join(asked.drop("locality"), "meter_id").join(other, ["likely_feeder_id", "timestamp"])
             .groupBy("meter_id", "feeder_id", "likely_feeder_id").agg(agreement.alias("agrees"), bound.alias("bound"))
             .filter("agrees > bound"))
    best = F.max_by("likely_feeder_id", F.struct("agrees", "likely_feeder_id"))
    return found.groupBy("meter_id", "feeder_id").agg(best.alias("likely_feeder_id"))
