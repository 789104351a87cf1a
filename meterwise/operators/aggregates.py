"""Rollups and per-entity profiles.

Every aggregate here is a ``groupBy`` whose partial aggregation runs
map-side, so only one row per group and task crosses the exchange; a feeder
carrying a large share of all readings costs no more than any other.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import hour_floor, weekday


def hourly_supply(supply: DataFrame) -> DataFrame:
    """Feeder-head energy per (feeder_id, clock hour) and the number of slots with a value."""
    v = F.col("total_kwh")
    return (
        supply.groupBy("feeder_id", hour_floor("timestamp").alias("hour_ts"))
        .agg(F.sum(v).alias("supply_kwh"), F.count(v).cast("long").alias("slots"))
    )


def hourly_load(filled: DataFrame) -> DataFrame:
    """Metered energy per (feeder_id, clock hour); 0 when every value of the hour is missing."""
    return filled.groupBy("feeder_id", hour_floor("timestamp").alias("hour_ts")).agg(
        F.coalesce(F.sum("consumption_kwh"), F.lit(0.0)).alias("total_kwh")
    )


def hourly_demand(filled: DataFrame) -> DataFrame:
    """:func:`hourly_load` with the number of distinct ``meters`` that have a row in the hour.

    Counting meters moves one row per meter and hour, so jobs that need only
    the energy use :func:`hourly_load`.
    """
    return (
        filled.groupBy("feeder_id", hour_floor("timestamp").alias("hour_ts"))
        .agg(
            F.coalesce(F.sum("consumption_kwh"), F.lit(0.0)).alias("total_kwh"),
            F.countDistinct("meter_id").cast("long").alias("meters"),
        )
    )


def dominant_locality(roster: DataFrame) -> DataFrame:
    """Locality with most distinct roster meters on each feeder; ties to the smallest text."""
    counts = roster.groupBy("feeder_id", "locality").agg(
        F.countDistinct("meter_id").cast("long").alias("meters")
    )
    best = F.min_by(F.struct("locality", "meters"), F.struct((-F.col("meters")).alias("n"), F.col("locality")))
    return counts.groupBy("feeder_id").agg(best.alias("b")).select(
        "feeder_id", F.col("b.locality").alias("locality"), F.col("b.meters").alias("meters")
    )


def seasonal_baseline(train_hourly: DataFrame) -> DataFrame:
    """Mean training load per (feeder, whole hour, weekday Monday 0)."""
    return (
        train_hourly.groupBy(
            "feeder_id",
            F.hour("hour_ts").alias("hour_of_day"),
            weekday("hour_ts").alias("day_of_week"),
        )
        .agg(F.avg("total_kwh").alias("baseline_kwh"))
    )


def estimate_capacity(
    train_hourly: DataFrame, q: float = 0.98, factor: float = 1.25, offset: float = 50.0
) -> DataFrame:
    """Capacity per feeder: interpolated ``q`` quantile of training load times factor plus offset."""
    return train_hourly.groupBy("feeder_id").agg(
        (F.percentile("total_kwh", q) * factor + offset).alias("capacity_kwh")
    )


def approx_capacity(
    train_hourly: DataFrame, q: float = 0.98, factor: float = 1.25, offset: float = 50.0,
    accuracy: int = 10000,
) -> DataFrame:
    """As :func:`estimate_capacity` from a mergeable quantile sketch (rank error n / accuracy)."""
    return train_hourly.groupBy("feeder_id").agg(
        (F.percentile_approx("total_kwh", q, accuracy) * factor + offset).alias("capacity_kwh")
    )


def meter_profile(filled: DataFrame, volatile: float = 0.55) -> DataFrame:
    """Personal baseline (mean), relative volatility and the volatile flag per meter."""
    v = F.col("consumption_kwh")
    prof = filled.groupBy("meter_id").agg(
        F.avg(v).alias("personal_baseline_kwh"), F.stddev_samp(v).alias("_sd")
    )
    vol = F.col("_sd") / F.greatest(F.col("personal_baseline_kwh"), F.lit(0.001))
    return prof.select(
        "meter_id",
        "personal_baseline_kwh",
        vol.alias("volatility"),
        F.coalesce(vol > volatile, F.lit(False)).alias("volatile"),
    )


def _deviation(personal: F.Column, peer: F.Column, ratio: float):
    dev = F.when(peer == 0, F.lit(0.0)).otherwise(
        100.0 * (personal - peer) / F.greatest(F.abs(peer), F.lit(0.001))
    )
    high = F.coalesce(personal > ratio * peer, F.lit(False))
    return dev, high


def peer_baseline(filled: DataFrame, ratio: float = 2.2) -> DataFrame:
    """Peer baseline computed from the meter's own rows grouped by (locality, category).

    This is the self-referential definition: with one (locality, category)
    pair per meter it equals the personal mean, so the deviation is 0 and
    ``high_vs_peer`` never holds.  :func:`peer_baseline_cohort` uses real peers.
    """
    v = F.col("consumption_kwh")
    groups = filled.groupBy("meter_id", "locality", "category").agg(F.avg(v).alias("_gm"))
    own = filled.groupBy("meter_id").agg(F.avg(v).alias("_personal"))
    peer = groups.groupBy("meter_id").agg(F.avg("_gm").alias("_peer"))
    j = own.join(peer, "meter_id", "left")
    pb = F.coalesce(F.col("_peer"), F.col("_personal"))
    dev, high = _deviation(F.col("_personal"), pb, ratio)
    return j.select(
        "meter_id", pb.alias("peer_baseline_kwh"), dev.alias("deviation_pct"), high.alias("high_vs_peer")
    )


def peer_baseline_cohort(filled: DataFrame, ratio: float = 2.2) -> DataFrame:
    """Peer baseline from the other meters of the same (locality, category).

    Per-meter means are reduced first; the group statistics then come from
    one aggregate over that per-meter table, and each meter's own mean is
    subtracted out, so no pairs of meters are ever formed.
    """
    v = F.col("consumption_kwh")
    meters = filled.groupBy("meter_id", "locality", "category").agg(F.avg(v).alias("_m"))
    groups = meters.groupBy("locality", "category").agg(
        F.sum("_m").alias("_gs"), F.count("_m").alias("_gn")
    )
    j = meters.join(groups, ["locality", "category"], "left")
    own_has = F.col("_m").isNotNull()
    peer_n = F.col("_gn") - F.when(own_has, 1).otherwise(0)
    peer_sum = F.coalesce(F.col("_gs"), F.lit(0.0)) - F.coalesce(F.col("_m"), F.lit(0.0))
    peer = F.when(peer_n > 0, peer_sum / peer_n).otherwise(F.col("_m"))
    per_pair = j.select("meter_id", F.col("_m").alias("_personal"), peer.alias("_peer"))
    # A meter seen under several (locality, category) spellings averages its pairs.
    per_meter = per_pair.groupBy("meter_id").agg(F.avg("_peer").alias("_peer"))
    own = filled.groupBy("meter_id").agg(F.avg(v).alias("_personal"))
    m = own.join(per_meter, "meter_id", "left")
    pb = F.coalesce(F.col("_peer"), F.col("_personal"))
    dev, high = _deviation(F.col("_personal"), pb, ratio)
    return m.select(
        "meter_id", pb.alias("peer_baseline_kwh"), dev.alias("deviation_pct"), high.alias("high_vs_peer")
    )


def truth_labels(readings: DataFrame, roster: DataFrame, loss_feeders: DataFrame) -> DataFrame:
    """Ground-truth label per roster meter.

    The most frequent non-NORMAL planted type (ties alphabetical), else
    NORMAL; a NORMAL meter with readings whose roster feeder is lossy becomes
    FEEDER_LOSS; meters without readings are NORMAL.
    """
    t = F.col("anomaly_type")
    per_meter = readings.groupBy("meter_id").agg(
        F.mode(F.when(t != "NORMAL", t), True).alias("_mode")
    ).withColumn("_has", F.lit(True))
    lossy = loss_feeders.select("feeder_id").distinct().withColumn("_lossy", F.lit(True))
    j = (
        roster.select("meter_id", "feeder_id")
        .join(per_meter, "meter_id", "left")
        .join(lossy, "feeder_id", "left")
    )
    truth = (
        F.when(F.col("_mode").isNotNull(), F.col("_mode"))
        .when(F.col("_has") & F.coalesce(F.col("_lossy"), F.lit(False)), F.lit("FEEDER_LOSS"))
        .otherwise(F.lit("NORMAL"))
    )
    return j.select("meter_id", truth.alias("truth"))


def first_fault_label(readings: DataFrame) -> DataFrame:
    """Whether a meter was ever anomalous, and the type of its earliest non-NORMAL reading."""
    t = F.col("anomaly_type")
    fault = t != "NORMAL"
    return readings.groupBy("meter_id").agg(
        F.max(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).cast("int").alias("ever_anomalous"),
        F.min_by(F.when(fault, t), F.when(fault, F.col("timestamp"))).alias("first_type"),
    )


def days_anomalous(alerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct dates with a soft alert per roster meter; 0 for meters without scored rows."""
    per_meter = alerts.groupBy("meter_id").agg(
        F.countDistinct(F.when(F.col("soft_alert"), F.to_date("timestamp"))).cast("long").alias("d")
    )
    return (
        roster.select("meter_id")
        .distinct()
        .join(per_meter, "meter_id", "left")
        .select("meter_id", F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("days_anomalous"))
    )


def distinct_members(readings: DataFrame) -> DataFrame:
    """Exact distinct meter count and sorted distinct feeder and locality lists.

    One aggregate: the sets are merged map-side and are bounded by the number
    of feeders and zones, never by the number of readings.
    """
    return readings.agg(
        F.countDistinct("meter_id").cast("long").alias("meters"),
        F.sort_array(F.collect_set("feeder_id")).alias("feeders"),
        F.sort_array(F.collect_set("locality")).alias("localities"),
    )


def approx_distinct_meters(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct meters per (feeder, date)."""
    return readings.groupBy("feeder_id", F.to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("meter_id", rsd).cast("long").alias("meters")
    )
