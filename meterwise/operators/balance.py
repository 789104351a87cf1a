"""Feeder energy balance: metered demand against feeder-head supply.

Both sides are reduced to one row per (feeder, hour) before they meet, so
the join moves hourly rows rather than readings.  Run detection then works
per feeder over a few thousand hourly rows.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def energy_balance(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Relative gap per joined (feeder, hour); only supply hours with all 4 slots join.

    ``gap_pct = (total_kwh - supply_kwh) / max(abs(supply_kwh), 0.001)`` is a
    fraction, negative when the feeder head delivers more than its meters record.
    """
    full = supply.filter(F.col("slots") == 4).select("feeder_id", "hour_ts", "supply_kwh")
    j = demand.select("feeder_id", "hour_ts", "total_kwh").join(full, ["feeder_id", "hour_ts"], "inner")
    gap = (F.col("total_kwh") - F.col("supply_kwh")) / F.greatest(F.abs(F.col("supply_kwh")), F.lit(0.001))
    return j.select("feeder_id", "hour_ts", "total_kwh", "supply_kwh", gap.alias("gap_pct"))


def sustained_breaches(balance: DataFrame, threshold: float = 0.12, min_run: int = 2) -> DataFrame:
    """Breach hours (|gap| > threshold) that are ``min_run``-th or later in their run."""
    breach = F.abs(F.col("gap_pct")) > threshold
    w = Window.partitionBy("feeder_id").orderBy("hour_ts")
    staged = balance.select("feeder_id", "hour_ts", "gap_pct").withColumn("_rn", F.row_number().over(w))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_fail = F.coalesce(F.max(F.when(~breach, F.col("_rn"))).over(run), F.lit(0))
    staged = staged.withColumn("run_position", (F.col("_rn") - last_fail).cast("long"))
    return staged.filter(breach & (F.col("run_position") >= min_run)).select(
        "feeder_id", "hour_ts", "gap_pct", "run_position"
    )


def max_feeder_gap(balance: DataFrame) -> DataFrame:
    """Largest absolute gap per feeder, its sign (positive on a tie) and the joined hours."""
    g = F.col("gap_pct")
    return balance.groupBy("feeder_id").agg(
        F.max(F.abs(g)).alias("max_abs_gap"),
        F.max_by(g, F.struct(F.abs(g), g)).alias("signed_gap"),
        F.count("*").cast("long").alias("hours"),
    )


def first_feeder(readings: DataFrame) -> DataFrame:
    """Feeder of each meter's earliest reading."""
    return readings.groupBy("meter_id").agg(F.min_by("feeder_id", "timestamp").alias("first_feeder"))


def feeder_loss_vote(readings: DataFrame, breaches: DataFrame, gaps: DataFrame) -> DataFrame:
    """Stage 3: a meter is marked when its (first) feeder has any sustained breach."""
    lossy = breaches.groupBy("feeder_id").agg(F.count("*").cast("long").alias("_breach_hours"))
    per_feeder = gaps.select("feeder_id", "max_abs_gap").join(lossy, "feeder_id", "full_outer")
    return (
        first_feeder(readings)
        .join(per_feeder.withColumnRenamed("feeder_id", "first_feeder"), "first_feeder", "left")
        .select(
            "meter_id",
            "first_feeder",
            F.coalesce(F.col("_breach_hours") > 0, F.lit(False)).alias("s3"),
            "max_abs_gap",
        )
    )


def feeder_loss_screen(readings: DataFrame, breaches: DataFrame, gaps: DataFrame) -> DataFrame:
    """Meters hanging on feeders with a sustained mismatch, with the feeder's size of it."""
    lossy = breaches.groupBy("feeder_id").agg(F.count("*").cast("long").alias("breach_hours"))
    per_feeder = lossy.join(gaps.select("feeder_id", F.col("max_abs_gap").alias("max_gap_pct")), "feeder_id")
    return (
        first_feeder(readings)
        .withColumnRenamed("first_feeder", "feeder_id")
        .join(per_feeder, "feeder_id", "inner")
        .select("meter_id", "feeder_id", "max_gap_pct", "breach_hours")
    )


def meters_on_feeders(roster: DataFrame, loss_feeders: DataFrame) -> DataFrame:
    """Flag roster meters whose feeder is in the lossy set (exact text match)."""
    lossy = loss_feeders.select("feeder_id").distinct().withColumn("_hit", F.lit(True))
    return roster.select("meter_id", "feeder_id").join(lossy, "feeder_id", "left").select(
        "meter_id", "feeder_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("on_loss_feeder")
    )


def loss_statement(hours: DataFrame) -> DataFrame:
    """Monthly energy delivered, metered and lost per feeder, from the hours that both sides cover.

    The lost share is taken from the sums, so hours with little supply weigh little.
    """
    months = hours.groupBy("feeder_id", F.to_date(F.date_trunc("month", "hour_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("supply_kwh").alias("supply_kwh"), F.sum("total_kwh").alias("metered_kwh"))
    loss = F.col("supply_kwh") - F.col("metered_kwh")
    share = 100 * loss / F.greatest(F.abs("supply_kwh"), F.lit(0.001))
    return months.select("*", loss.alias("loss_kwh"), share.alias("loss_pct"))
