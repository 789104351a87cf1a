"""Forecast scaffolding: baselines, risk grading, back-tests and the operational window.

The prediction itself is a column; model-free predictions (the 24-hour lag)
and model predictions share the same back-test, window and error operators.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import risk_level_for, risk_ratio, weekday


def attach_baseline(test: DataFrame, baseline: DataFrame) -> DataFrame:
    """Seasonal baseline per test hour; a miss falls back to the feeder's mean test load."""
    keyed = test.withColumn("_h", F.hour("hour_ts")).withColumn("_d", weekday("hour_ts"))
    b = baseline.select(
        F.col("feeder_id"), F.col("hour_of_day").alias("_h"), F.col("day_of_week").alias("_d"),
        F.col("baseline_kwh").alias("_b"),
    )
    j = keyed.join(b, ["feeder_id", "_h", "_d"], "left")
    fallback = F.avg("total_kwh").over(Window.partitionBy("feeder_id"))
    return j.withColumn("from_fallback", F.col("_b").isNull()).withColumn(
        "baseline_kwh", F.coalesce(F.col("_b"), fallback)
    ).drop("_h", "_d", "_b")


def attach_baseline_to(hours: DataFrame, baseline: DataFrame, test: DataFrame) -> DataFrame:
    """Seasonal baseline of hours whose load is not known; a miss falls back to the feeder's mean load in ``test``."""
    b = baseline.select("feeder_id", F.col("hour_of_day").alias("_h"), F.col("day_of_week").alias("_d"), F.col("baseline_kwh").alias("_b"))
    mean = test.groupBy("feeder_id").agg(F.avg("total_kwh").alias("_mean"))
    keyed = hours.withColumn("_h", F.hour("hour_ts")).withColumn("_d", weekday("hour_ts"))
    return keyed.join(b, ["feeder_id", "_h", "_d"], "left").join(mean, "feeder_id", "left").withColumn(
        "baseline_kwh", F.coalesce("_b", "_mean")).drop("_h", "_d", "_b", "_mean")


def risk_band(hourly: DataFrame, capacity: DataFrame, load: str = "total_kwh") -> DataFrame:
    """Ratio of load to capacity and its grade; a feeder without capacity counts as 0."""
    j = hourly.join(capacity, "feeder_id", "left")
    return j.withColumn("ratio", risk_ratio(load, "capacity_kwh")).withColumn(
        "risk_level", risk_level_for(load, "capacity_kwh")
    )


def lag24_backtest(test_features: DataFrame, capacity: DataFrame, with_baseline: DataFrame) -> DataFrame:
    """Model-free back-test rows: predict each test hour by the load 24 hours earlier."""
    rows = test_features.filter(F.col("lag_24h").isNotNull()).select(
        "feeder_id", "hour_ts", "locality", "total_kwh", F.greatest(F.col("lag_24h"), F.lit(0.0)).alias("predicted_kwh")
    )
    return backtest_rows(rows, capacity, with_baseline)


def backtest_rows(pred: DataFrame, capacity: DataFrame, with_baseline: DataFrame) -> DataFrame:
    """Shape predictions (feeder_id, hour_ts, locality, total_kwh, predicted_kwh) as back-test rows."""
    j = pred.join(with_baseline.select("feeder_id", "hour_ts", "baseline_kwh"), ["feeder_id", "hour_ts"], "left")
    j = j.join(capacity, "feeder_id", "left")
    return j.select(
        "feeder_id", "locality", F.col("hour_ts").alias("timestamp"), "predicted_kwh",
        F.col("total_kwh").alias("actual_kwh"),
        risk_level_for("predicted_kwh", "capacity_kwh").alias("risk_level"), "baseline_kwh",
    )


def last_hours(features: DataFrame, hours: int = 24) -> DataFrame:
    """Each feeder's ``hours`` latest rows, numbered 1 (earliest) to ``hours`` (latest)."""
    w = Window.partitionBy("feeder_id").orderBy(F.col("hour_ts").desc())
    tail = features.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= hours)
    n = F.count("*").over(Window.partitionBy("feeder_id"))
    return tail.withColumn("hour", (n - F.col("_r") + 1).cast("int")).drop("_r")


def window_rows(pred: DataFrame, capacity: DataFrame) -> DataFrame:
    """Shape (feeder_id, locality, hour, predicted_kwh) as operational-window rows with risk."""
    j = pred.join(capacity, "feeder_id", "left")
    return j.select(
        "feeder_id", "locality", "hour", "predicted_kwh",
        risk_level_for("predicted_kwh", "capacity_kwh").alias("risk_level"),
    )


def lag24_window(features: DataFrame, capacity: DataFrame, hours: int = 24) -> DataFrame:
    """Model-free operational window: the last observed hours predicted by their 24-hour lag."""
    tail = last_hours(features, hours)
    pred = tail.select(
        "feeder_id", "locality", "hour",
        F.coalesce(F.greatest(F.col("lag_24h"), F.lit(0.0)), F.lit(0.0)).alias("predicted_kwh"),
    )
    return window_rows(pred, capacity)


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """RMSE, MAE and MAPE (actual floored at 0.001) per feeder."""
    err = F.col("actual_kwh") - F.col("predicted_kwh")
    return backtest.groupBy("feeder_id").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (100.0 * F.avg(F.abs(err) / F.greatest(F.col("actual_kwh"), F.lit(0.001)))).alias("mape"),
    )


def skill_over(backtest: DataFrame, other: DataFrame, suffix: str) -> DataFrame:
    """Errors of two back-tests over the feeder hours that both have, and the first's improvement in RMSE.

    The errors of ``other`` carry ``suffix`` in their names.
    """
    hour = ["feeder_id", "timestamp"]
    mine = backtest.join(other.select(*hour), hour, "left_semi")
    theirs = forecast_errors(other.join(backtest.select(*hour), hour, "left_semi"))
    named = theirs.select("feeder_id", *[F.col(c).alias(f"{c}_{suffix}") for c in ("rmse", "mae", "mape")])
    hours = mine.groupBy("feeder_id").agg(F.count("*").alias("hours"))
    gain = 100.0 * (1.0 - F.col("rmse") / F.greatest(F.col(f"rmse_{suffix}"), F.lit(1e-6)))
    return hours.join(forecast_errors(mine), "feeder_id").join(named, "feeder_id").withColumn(
        f"improvement_pct_vs_{suffix}", gain
    )


def forecast_skill(backtest: DataFrame) -> DataFrame:
    """The accuracy table: errors, seasonal-baseline RMSE and percentage improvement over it."""
    err = F.col("actual_kwh") - F.col("predicted_kwh")
    berr = F.col("actual_kwh") - F.col("baseline_kwh")
    agg = backtest.groupBy("feeder_id").agg(
        F.first("locality", ignorenulls=True).alias("locality"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (100.0 * F.avg(F.abs(err) / F.greatest(F.col("actual_kwh"), F.lit(0.001)))).alias("mape"),
        F.sqrt(F.avg(berr * berr)).alias("rmse_baseline"),
    )
    imp = 100.0 * (1.0 - F.col("rmse") / F.greatest(F.col("rmse_baseline"), F.lit(1e-6)))
    return agg.select(
        "feeder_id", "locality", "rmse", "mae", "mape", "rmse_baseline",
        imp.alias("improvement_pct_vs_baseline"),
    )
