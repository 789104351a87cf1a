"""Anomaly votes, their fusion, typing, confidence and explanations.

Three independent stage votes per meter -- recent forest alerts (s1), peer
deviation (s2) and feeder energy loss (s3) -- are fused 2-of-3.  The votes
take scores as columns, so the same operators run on forest scores or on
any stand-in score.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import format_half_up
from meterwise.operators.sizing import broadcast_if_small
from meterwise.operators.windows import ordered, run_position


@dataclass(frozen=True)
class VoteWeights:
    """Confidence weights in percent: agreement per stage, then each stage's own weight."""

    per_stage: int = 35
    s1: int = 25
    s2: int = 25
    s3: int = 15


def _sd_floor(sd: F.Column) -> F.Column:
    return F.when(sd.isNull() | (sd == 0), F.lit(0.001)).otherwise(sd)


def zscore_scores(features: DataFrame) -> DataFrame:
    """Stand-in anomaly score ``-abs(z_personal)``: lower is odder, like a forest score."""
    return features.select("meter_id", "timestamp", (-F.abs(F.col("z_personal"))).alias("if_score"))


def quantile_alerts(scores: DataFrame, key: str = "meter_id", q: float = 0.05) -> DataFrame:
    """Soft alert where a score is strictly below the key's own ``q`` quantile.

    Null scores are not scored rows.  The quantile is a window over the key,
    which reuses the partitioning the scores already have.
    """
    s = scores.filter(F.col("if_score").isNotNull())
    qv = F.percentile("if_score", q).over(Window.partitionBy(key))
    return s.withColumn("soft_alert", F.col("if_score") < qv)


def recent_alert_vote(alerts: DataFrame, tail_days: int = 21, min_rate: float = 0.08) -> DataFrame:
    """Stage 1: share of soft alerts in the trailing ``tail_days`` (global anchor) >= ``min_rate``."""
    tmax = alerts.agg(F.max("timestamp")).scalar()
    recent = alerts.filter(F.col("timestamp") >= tmax - F.expr(f"INTERVAL {int(tail_days)} DAYS"))
    rate = F.avg(F.col("soft_alert").cast("int"))
    return recent.groupBy("meter_id").agg(rate.alias("alert_rate")).withColumn(
        "s1", F.col("alert_rate") >= min_rate
    )


def peer_zscore(
    filled: DataFrame, peers=("timestamp", "locality", "category"), value: str = "consumption_kwh"
) -> DataFrame:
    """``abs(v - median) / sd`` within each peer group at one instant, the meter included.

    Group statistics come from an aggregate (partial sd map-side, the exact
    median from merged value counts) and are joined back on the peer key;
    a sort-merge join lets adaptive execution split a very large group.
    """
    v = F.col(value)
    stats = (
        filled.filter(v.isNotNull())
        .groupBy(*peers)
        .agg(F.median(v).alias("_med"), F.stddev_samp(v).alias("_sd"))
    )
    j = filled.join(broadcast_if_small(stats, 1_000_000), list(peers), "left")
    z = F.abs(v - F.col("_med")) / _sd_floor(F.col("_sd"))
    return j.withColumn("z_peer", z).drop("_med", "_sd")


def daily_peer_z(z: DataFrame) -> DataFrame:
    """Mean peer z-score per (meter, date) over the day's non-null values."""
    return z.groupBy("meter_id", F.to_date("timestamp").alias("date")).agg(
        F.avg("z_peer").alias("daily_z")
    )


def longest_streak(daily: DataFrame, key: str = "meter_id", order: str = "date",
                   value: str = "daily_z", threshold: float = 2.5) -> DataFrame:
    """Longest run of consecutive rows (per key, in order) with ``value > threshold``.

    A missing date does not break a run; a null value does.
    """
    pos = run_position(daily, key, order, F.col(value) > threshold, "_pos")
    return pos.groupBy(key).agg(F.coalesce(F.max("_pos"), F.lit(0)).cast("long").alias("longest_run"))


def peer_deviation_vote(z: DataFrame, threshold: float = 2.5, days: int = 3) -> DataFrame:
    """Stage 2: daily mean peer z above ``threshold`` on ``days`` consecutive observed days."""
    runs = longest_streak(daily_peer_z(z), threshold=threshold)
    return runs.withColumn("s2", F.col("longest_run") >= days)


def level_drop(filled: DataFrame, rows: int = 1344, ratio: float = 0.65) -> DataFrame:
    """Mean of the last ``rows`` rows against the first ``rows`` rows of each meter."""
    w = ordered("meter_id", "timestamp")
    v = F.col("consumption_kwh")
    tmp = filled.select("meter_id", "timestamp", "consumption_kwh").withColumn(
        "_rn", F.row_number().over(w)
    ).withColumn("_n", F.count("*").over(Window.partitionBy("meter_id")))
    agg = tmp.groupBy("meter_id").agg(
        F.avg(F.when(F.col("_rn") <= rows, v)).alias("first_mean"),
        F.avg(F.when(F.col("_rn") > F.col("_n") - rows, v)).alias("last_mean"),
    )
    return agg.withColumn(
        "low_use", F.coalesce(F.col("last_mean") < ratio * F.col("first_mean"), F.lit(False))
    )


def align_to_roster(roster: DataFrame, s1: DataFrame, s2: DataFrame, s3: DataFrame,
                    days: DataFrame, truth: DataFrame) -> DataFrame:
    """One row per roster meter with votes (missing false), days (missing 0) and truth."""
    base = roster.select("meter_id").distinct()
    j = (
        base.join(s1.select("meter_id", "s1"), "meter_id", "left")
        .join(s2.select("meter_id", "s2"), "meter_id", "left")
        .join(s3.select("meter_id", "s3"), "meter_id", "left")
        .join(days.select("meter_id", "days_anomalous"), "meter_id", "left")
        .join(truth.select("meter_id", "truth"), "meter_id", "left")
    )
    return j.select(
        "meter_id",
        F.coalesce("s1", F.lit(False)).alias("s1"),
        F.coalesce("s2", F.lit(False)).alias("s2"),
        F.coalesce("s3", F.lit(False)).alias("s3"),
        F.coalesce("days_anomalous", F.lit(0)).cast("long").alias("days_anomalous"),
        F.coalesce("truth", F.lit("NORMAL")).alias("truth"),
    )


def _i(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(False)).cast("int")


def stage_count() -> F.Column:
    return (_i("s1") + _i("s2") + _i("s3")).cast("int")


def fuse_votes(votes: DataFrame, quorum: int = 2) -> DataFrame:
    """FLAGGED when at least ``quorum`` of the three votes hold."""
    return votes.select(
        "meter_id",
        stage_count().alias("stages"),
        F.when(stage_count() >= quorum, "FLAGGED").otherwise("NORMAL").alias("flag_status"),
    )


def classify_rule() -> F.Column:
    """Ordered rules over s1..s3, high_vs_peer, low_use and volatile; first match wins."""
    s1, s2, s3 = (F.coalesce(F.col(c), F.lit(False)) for c in ("s1", "s2", "s3"))
    hp, lu, vol = (F.coalesce(F.col(c), F.lit(False)) for c in ("high_vs_peer", "low_use", "volatile"))
    return (
        F.when(s3 & (s1 | s2), "FEEDER_LOSS")
        .when(s2 & hp, "PEER_DEVIATION")
        .when(s1 & lu, "THEFT")
        .when(s1 & vol, "TAMPERING")
        .when(s3, "FEEDER_LOSS")
        .when(s2, "PEER_DEVIATION")
        .when(s1, "TAMPERING")
        .otherwise("NORMAL")
    )


def classify_anomaly(votes: DataFrame, flags: DataFrame, quorum: int = 2) -> DataFrame:
    """Fault type per meter; meters that are not FLAGGED are NORMAL whatever the rules say.

    ``votes`` has meter_id, s1, s2, s3; ``flags`` has meter_id and any of
    high_vs_peer, low_use, volatile (missing ones count as false).
    """
    j = votes.join(flags, "meter_id", "left")
    for c in ("high_vs_peer", "low_use", "volatile"):
        if c not in j.columns:
            j = j.withColumn(c, F.lit(False))
    rule = classify_rule()
    return j.select(
        "meter_id",
        rule.alias("rule"),
        F.when(stage_count() >= quorum, rule).otherwise("NORMAL").alias("anomaly_type"),
    )


def confidence_expr(weights: VoteWeights = VoteWeights()) -> F.Column:
    """round(0.35 stages + 0.25 s1 + 0.25 s2 + 0.15 s3, in percent), clamped to 0..100.

    The weights are whole percentages, so the sum is exact integer arithmetic.
    """
    total = (
        stage_count() * weights.per_stage
        + _i("s1") * weights.s1
        + _i("s2") * weights.s2
        + _i("s3") * weights.s3
    )
    return F.least(F.greatest(total, F.lit(0)), F.lit(100)).cast("int")


def confidence_score(votes: DataFrame, weights: VoteWeights = VoteWeights()) -> DataFrame:
    return votes.select("meter_id", confidence_expr(weights).alias("confidence_score"))


def explanation_expr() -> F.Column:
    """One sentence per meter: status, votes, baselines, zone and, on feeder loss, the mismatch.

    Expects meter_id, flag_status, s1..s3, personal_baseline_kwh,
    peer_baseline_kwh, locality, category, first_feeder and max_abs_gap.
    """
    def kwh(c):
        return F.coalesce(F.concat(format_half_up(F.col(c), 2), F.lit(" kWh")), F.lit("n/a"))

    votes = F.format_string("%d/%d/%d", _i("s1"), _i("s2"), _i("s3"))
    core = F.concat(
        F.lit("Meter "), F.col("meter_id"), F.lit(" is "), F.col("flag_status"),
        F.lit(" with votes forest/peer/feeder "), votes,
        F.lit("; personal baseline "), kwh("personal_baseline_kwh"),
        F.lit(", peer baseline "), kwh("peer_baseline_kwh"),
        F.lit("; locality "), F.coalesce(F.col("locality"), F.lit("n/a")),
        F.lit(", category "), F.coalesce(F.col("category"), F.lit("n/a")),
    )
    loss = F.concat(
        F.lit("; feeder "), F.coalesce(F.col("first_feeder"), F.lit("n/a")),
        F.lit(" energy mismatch up to "),
        F.coalesce(format_half_up(F.abs(F.col("max_abs_gap")) * 100.0, 0), F.lit("n/a")),
        F.lit("%"),
    )
    s3 = F.coalesce(F.col("s3"), F.lit(False))
    return F.concat(core, F.when(s3, loss).otherwise(F.lit("")), F.lit("."))
