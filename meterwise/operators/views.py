"""Serving views over the result tables: zones, heatmaps, feeders, meters, reports.

Each view is a set-based query over all keys; a point lookup is a filter on
the view.  Per-key picks use ``min_by``/``max_by`` over explicit tie-break
structs, so results never depend on row order.
"""
from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import RISK_LEVELS, format_half_up, normalize_feeder_key, risk_rank
from meterwise.operators.windows import global_position

RECOMMENDATION = "Dispatch field team for physical inspection and seal verification."


def top_flagged(results: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` FLAGGED meters with the highest confidence, ties by meter_id, ranked 1..k."""
    top = (
        results.filter(F.col("flag_status") == "FLAGGED")
        .orderBy(F.col("confidence_score").desc(), F.col("meter_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("confidence_score").desc(), F.col("meter_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "meter_id", "confidence_score", "anomaly_type", "locality", "feeder_id",
    )


def near_misses(results: DataFrame, readings: DataFrame, k: int = 5, traces: int = 3, last: int = 672) -> DataFrame:
    """NORMAL meters closest to being flagged, with the last ``last`` readings of the first ``traces``."""
    top = (
        results.filter(F.col("flag_status") == "NORMAL")
        .orderBy(F.col("confidence_score").desc(), F.col("meter_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("confidence_score").desc(), F.col("meter_id").asc())
    ranked = top.select("meter_id", "confidence_score", F.row_number().over(w).cast("int").alias("rank"))
    chosen = ranked.filter(F.col("rank") <= traces)
    rows = readings.select("meter_id", "timestamp", "consumption_kwh").join(
        chosen.select("meter_id"), "meter_id", "left_semi"
    )
    wl = Window.partitionBy("meter_id").orderBy(F.col("timestamp").desc())
    tail = rows.withColumn("_r", F.row_number().over(wl)).filter(F.col("_r") <= last).drop("_r")
    return tail.join(chosen, "meter_id").select("rank", "meter_id", "confidence_score", "timestamp", "consumption_kwh")


def filter_anomalies(results: DataFrame, locality: str | None = None, anomaly_type: str | None = None,
                     feeder_id: str | None = None, min_confidence: float = 0) -> DataFrame:
    """FLAGGED results narrowed by optional case-insensitive equalities and a confidence floor."""
    out = results.filter(F.col("flag_status") == "FLAGGED")
    if locality:
        out = out.filter(F.lower(F.col("locality")) == F.lower(F.lit(locality)))
    if anomaly_type:
        out = out.filter(F.upper(F.col("anomaly_type")) == F.upper(F.lit(anomaly_type)))
    if feeder_id:
        out = out.filter(F.upper(F.col("feeder_id")) == F.upper(F.lit(feeder_id)))
    if min_confidence:
        out = out.filter(F.col("confidence_score") >= F.lit(min_confidence))
    return out


def peak_hour(window: DataFrame) -> DataFrame:
    """Per feeder, the window hour with the highest prediction (ties to the smallest hour)."""
    pick = F.min_by(
        F.struct("hour", "predicted_kwh", "risk_level"),
        F.struct((-F.col("predicted_kwh")).alias("p"), F.col("hour")),
    )
    return window.groupBy("feeder_id").agg(pick.alias("b")).select(
        "feeder_id", F.col("b.hour").alias("peak_hour"), F.col("b.predicted_kwh").alias("peak_kwh"),
        F.col("b.risk_level").alias("risk_level"),
    )


def zone_summary(window: DataFrame, results: DataFrame) -> DataFrame:
    """Per window locality: peak row's hour, worst risk, mean prediction, distinct flagged meters."""
    peak = F.min_by("hour", F.struct((-F.col("predicted_kwh")).alias("p"), F.col("feeder_id"), F.col("hour")))
    worst = F.min_by("risk_level", F.struct((-risk_rank("risk_level")).alias("r"), F.col("feeder_id"), F.col("hour")))
    zones = window.groupBy("locality").agg(
        peak.alias("peak_hour"), worst.alias("max_risk_level"), F.avg("predicted_kwh").alias("avg_predicted_kwh")
    )
    flagged = results.filter(F.col("flag_status") == "FLAGGED").groupBy("locality").agg(
        F.countDistinct("meter_id").cast("long").alias("_n")
    )
    return zones.join(flagged, "locality", "left").select(
        "locality", "peak_hour", "max_risk_level", "avg_predicted_kwh",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("flagged_meter_count"),
    )


def critical_zones(zones: DataFrame) -> DataFrame:
    return zones.filter(F.col("max_risk_level").isin("HIGH", "CRITICAL"))


def risk_heatmap(window: DataFrame, hours: int = 24) -> DataFrame:
    """Dense locality x hour grid of the worst window risk and the load of the row that set it."""
    grid = window.select("locality").distinct().select(
        "locality", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("hour")
    )
    pick = F.min_by(F.struct("risk_level", "predicted_kwh"),
                    F.struct((-risk_rank("risk_level")).alias("r"), F.col("feeder_id")))
    cells = window.groupBy("locality", "hour").agg(pick.alias("c"))
    j = grid.join(cells, ["locality", "hour"], "left")
    return j.select(
        "locality", F.col("hour").cast("int").alias("hour"),
        F.coalesce(F.col("c.risk_level"), F.lit("LOW")).alias("risk_level"),
        F.coalesce(F.col("c.predicted_kwh"), F.lit(0.0)).alias("predicted_kwh"),
    )


def system_overview(window: DataFrame, backtest: DataFrame, margin: float = 1.05) -> DataFrame:
    """System load per window slot against the clock-hour baseline and a line 5% over the peak.

    Slot h is matched to clock hour h by number, as the serving API does.
    """
    per_hour = backtest.groupBy(F.hour("timestamp").alias("hour")).agg(F.avg("baseline_kwh").alias("_b"))
    fallback = F.coalesce(per_hour.agg(F.avg("_b")).scalar(), F.lit(0.0))
    totals = window.groupBy("hour").agg(F.sum("predicted_kwh").alias("forecast_kwh"))
    peak = totals.agg(F.max("forecast_kwh")).scalar()
    j = totals.join(per_hour, "hour", "left")
    return j.select(
        F.col("hour").cast("int").alias("hour"),
        F.bround("forecast_kwh", 3).alias("forecast_kwh"),
        F.bround(F.coalesce(F.col("_b"), fallback), 3).alias("baseline_kwh"),
        F.bround(peak * margin, 3).alias("capacity_reference_kwh"),
    )


def system_overview_aligned(window: DataFrame, slots: DataFrame, backtest: DataFrame,
                            margin: float = 1.05) -> DataFrame:
    """System load per window slot against the summed baselines of the same feeders and clock hours.

    ``slots`` tells the observed hour ``hour_ts`` behind each (feeder_id, hour)
    of the window.  A feeder without a baseline at that clock hour takes the
    mean of its clock-hour means, a feeder without any takes 0.
    """
    per_hour = backtest.groupBy("feeder_id", F.hour("timestamp").alias("clock")).agg(F.avg("baseline_kwh").alias("_b"))
    per_feeder = per_hour.groupBy("feeder_id").agg(F.avg("_b").alias("_mean"))
    rows = (
        window.join(slots.select("feeder_id", "hour", F.hour("hour_ts").alias("clock")), ["feeder_id", "hour"], "left")
        .join(per_hour, ["feeder_id", "clock"], "left")
        .join(per_feeder, "feeder_id", "left")
    )
    totals = rows.groupBy("hour").agg(
        F.sum("predicted_kwh").alias("forecast_kwh"), F.sum(F.coalesce("_b", "_mean", F.lit(0.0))).alias("baseline_kwh")
    )
    peak = totals.agg(F.max("forecast_kwh")).scalar()
    return totals.select(
        F.col("hour").cast("int").alias("hour"),
        F.bround("forecast_kwh", 3).alias("forecast_kwh"),
        F.bround("baseline_kwh", 3).alias("baseline_kwh"),
        F.bround(peak * margin, 3).alias("capacity_reference_kwh"),
    )


def high_risk_feeders(window: DataFrame) -> DataFrame:
    """Feeders whose most frequent window risk is HIGH or CRITICAL, CRITICAL first."""
    modes = window.groupBy("feeder_id").agg(F.mode("risk_level", True).alias("mode_risk"))
    kept = modes.filter(F.col("mode_risk").isin("HIGH", "CRITICAL"))
    w = Window.orderBy((F.col("mode_risk") == "CRITICAL").desc(), F.col("feeder_id"))
    return kept.select(F.row_number().over(w).cast("int").alias("position"), "feeder_id", "mode_risk")


def feeder_forecast(window: DataFrame, skill: DataFrame, feeder_id: str | None = None) -> DataFrame:
    """A feeder's hour-ordered window rows with its accuracy row (null when it has none)."""
    hourly = window.groupBy("feeder_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("hour").cast("int").alias("hour"), F.col("predicted_kwh"), F.col("risk_level")
        ))).alias("hourly")
    )
    acc = skill.select(
        "feeder_id",
        F.struct("locality", "rmse", "mae", "mape", "rmse_baseline", "improvement_pct_vs_baseline").alias("accuracy"),
    )
    out = hourly.join(acc, "feeder_id", "left")
    if feeder_id is not None:
        out = out.filter(F.col("feeder_id") == normalize_feeder_key(F.lit(feeder_id)))
    return out.select("feeder_id", "hourly", "accuracy")


READING_TRACE = "array<struct<timestamp:timestamp_ntz,consumption_kwh:double,is_anomaly:int,anomaly_type:string>>"


def meter_detail(roster: DataFrame, results: DataFrame, recent: DataFrame, meter_id: str | None = None) -> DataFrame:
    """Roster row, anomaly row and the ordered trailing readings of each roster meter."""
    meter = roster.select(
        "meter_id", F.struct("locality", "feeder_id", "category", "lat", "lon").alias("meter")
    )
    anomaly = results.select(
        "meter_id",
        F.struct("flag_status", "confidence_score", "anomaly_type", "explanation_text", "days_anomalous",
                 "personal_baseline_kwh", "peer_baseline_kwh", "deviation_pct").alias("anomaly"),
    )
    traces = recent.groupBy("meter_id").agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "consumption_kwh", "is_anomaly", "anomaly_type"))).alias("_r")
    )
    if meter_id is not None:
        meter = meter.filter(F.col("meter_id") == F.lit(meter_id))
    out = meter.join(anomaly, "meter_id", "left").join(traces, "meter_id", "left")
    empty = F.from_json(F.lit("[]"), READING_TRACE)
    return out.select("meter_id", "meter", "anomaly", F.coalesce(F.col("_r"), empty).alias("readings_last_7d"))


def priority_expr(conf: F.Column) -> F.Column:
    c = F.coalesce(conf, F.lit(0))
    return F.when(c >= 75, "HIGH").when(c >= 50, "MEDIUM").otherwise("LOW")


def inspection_priority(roster: DataFrame, results: DataFrame) -> DataFrame:
    j = roster.select("meter_id").distinct().join(results.select("meter_id", "confidence_score"), "meter_id", "left")
    return j.select("meter_id", priority_expr(F.col("confidence_score")).alias("priority"))


def _utc(as_of: _dt.datetime) -> _dt.datetime:
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def inspection_reports(roster: DataFrame, results: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """An inspection report per roster meter, stamped ``as_of`` (a UTC instant)."""
    stamp = _utc(as_of)
    day = stamp.strftime("%Y%m%d")
    j = roster.select("meter_id").distinct().join(results, "meter_id", "left")
    dev = F.col("deviation_pct")
    days = F.col("days_anomalous")
    evidence = F.array_compact(F.array(
        F.when(dev.isNotNull() & (dev != 0),
               F.concat(F.lit("Deviation vs peer baseline: "), format_half_up(dev, 1), F.lit("%"))),
        F.when(F.coalesce(days, F.lit(0)) != 0,
               F.format_string("Anomalous activity spread across ~%d distinct day(s)", days)),
        F.concat(F.lit("Personal baseline (interval mean): "),
                 F.coalesce(format_half_up(F.col("personal_baseline_kwh"), 3), F.lit("0.000")), F.lit(" kWh")),
        F.concat(F.lit("Peer cluster baseline: "),
                 F.coalesce(format_half_up(F.col("peer_baseline_kwh"), 3), F.lit("0.000")), F.lit(" kWh")),
    ))
    return j.select(
        F.concat(F.lit("RPT-"), F.col("meter_id"), F.lit("-" + day)).alias("report_id"),
        "meter_id",
        F.lit(stamp).cast("timestamp").alias("generated_at"),
        priority_expr(F.col("confidence_score")).alias("priority"),
        F.lit(RECOMMENDATION).alias("recommendation"),
        F.col("explanation_text").alias("shap_explanation"),
        evidence.alias("evidence"),
    )


def merge_reports(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One report per id: a new report replaces saved ones; among saved, latest then greater priority."""
    cols = ["report_id", "meter_id", "generated_at", "priority", "recommendation", "evidence"]
    both = existing.select(*cols, F.lit("saved").alias("source")).unionByName(
        new.select(*cols, F.lit("new").alias("source"))
    )
    w = Window.partitionBy("report_id").orderBy(
        (F.col("source") == "new").desc(), F.col("generated_at").desc(), F.col("priority").desc()
    )
    one = both.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    return global_position(one, [F.col("generated_at").desc(), F.col("report_id").asc()], "position")


def dashboard_summary(roster: DataFrame, results: DataFrame, zones: DataFrame, feeders: DataFrame,
                      summary: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One row: meters, flagged, critical zones, high-risk feeders and detection accuracy."""
    total = roster.agg(F.countDistinct("meter_id").cast("long")).scalar()
    flagged = results.agg(F.count(F.when(F.col("flag_status") == "FLAGGED", 1)).cast("long")).scalar()
    crit = critical_zones(zones).agg(F.sort_array(F.collect_list("locality"))).scalar()
    risky = feeders.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "feeder_id"))), lambda s: s["feeder_id"])
    ).scalar()
    has = total > 0
    metric = lambda c: F.when(has, summary.select(c).scalar())
    return roster.sparkSession.range(1).select(
        total.alias("total_meters"),
        flagged.alias("flagged_count"),
        F.coalesce(crit, F.array().cast("array<string>")).alias("critical_zones"),
        F.coalesce(risky, F.array().cast("array<string>")).alias("high_risk_feeders"),
        metric("overall_precision").alias("precision"),
        metric("overall_recall").alias("recall"),
        metric("overall_f1").alias("f1"),
        metric("false_positive_rate").alias("false_positive_rate"),
        F.lit(_utc(as_of)).cast("timestamp").alias("last_updated"),
    )


__all__ = [
    "RISK_LEVELS", "RECOMMENDATION", "top_flagged", "near_misses", "filter_anomalies", "peak_hour",
    "zone_summary", "critical_zones", "risk_heatmap", "system_overview", "high_risk_feeders",
    "feeder_forecast", "meter_detail", "inspection_priority", "inspection_reports", "merge_reports",
    "dashboard_summary",
]
