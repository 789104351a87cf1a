"""Forecasting the 24 hours after an origin from what was known at the origin.

One linear model per feeder.  Spark sums the products of the inputs over all
training hours in one aggregate, which leaves a system of a dozen equations
per feeder to solve, however long the history is.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from meterwise.functions.columns import weekday

INPUTS = (
    "one", "day_before", "two_days_before", "week_before", "hour_mean_week", "mean_day", "mean_week",
    "is_weekend", "weekend_change", "hour_sin", "hour_cos", "half_day_sin", "half_day_cos",
)
# Keeps the equations solvable when inputs move together, as on a constant load.
RIDGE = 1e-4


def next_hours(hourly: DataFrame, origin: Column, hours: int = 24) -> DataFrame:
    """``feeder_id, hour_ts, total_kwh`` of the ``hours`` hours from ``origin`` on, with loads still unknown."""
    step = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_h")
    return hourly.select("feeder_id").distinct().select("feeder_id", step).select(
        "feeder_id", (origin + F.make_dt_interval(hours=F.col("_h"))).alias("hour_ts"), F.lit(None).cast("double").alias("total_kwh"))


def day_ahead_inputs(hourly: DataFrame, origin: Column) -> DataFrame:
    """``INPUTS`` for each feeder hour, all known when the hour's day begins.

    Days run from ``origin`` in steps of 24 hours, in both directions.  An
    input whose own hour is missing falls back to the hour's mean over the
    week, then to the week's mean; without any load in the week it is null.
    """
    since = F.timestamp_diff("HOUR", origin, F.col("hour_ts"))
    df = hourly.select("feeder_id", "hour_ts", "total_kwh").withColumn("_day", F.floor(since / 24)).withColumn(
        "_slot", since - 24 * F.col("_day"))
    slot = Window.partitionBy("feeder_id", "_slot").orderBy("_day")
    feeder = Window.partitionBy("feeder_id").orderBy("_day")

    def load(window, first: int, last: int) -> Column:
        """Mean load from ``first`` to ``last`` days before."""
        return F.avg("total_kwh").over(window.rangeBetween(-first, -last))

    df = df.withColumn("mean_week", load(feeder, 7, 1)).withColumn("mean_day", F.coalesce(load(feeder, 1, 1), "mean_week"))
    df = df.withColumn("hour_mean_week", F.coalesce(load(slot, 7, 1), "mean_week"))
    for name, days in (("day_before", 1), ("two_days_before", 2), ("week_before", 7)):
        df = df.withColumn(name, F.coalesce(load(slot, days, days), "hour_mean_week"))
    weekend = (weekday("hour_ts") >= 5).cast("double")
    before = (weekday(F.col("hour_ts") - F.expr("INTERVAL 1 DAY")) >= 5).cast("double")
    turn = F.hour("hour_ts") * F.lit(2 * np.pi / 24)
    return df.withColumns({
        "one": F.lit(1.0), "is_weekend": weekend, "weekend_change": weekend - before,
        "hour_sin": F.sin(turn), "hour_cos": F.cos(turn), "half_day_sin": F.sin(2 * turn), "half_day_cos": F.cos(2 * turn),
    }).select("feeder_id", "hour_ts", "total_kwh", *INPUTS)


@F.pandas_udf(ArrayType(DoubleType()))
def _solve(products: pd.Series, targets: pd.Series) -> pd.Series:
    """Weights of each feeder from its summed products of inputs, and of inputs and target."""
    n = len(INPUTS)

    def solve(row, target):
        matrix = np.zeros((n, n))
        matrix[np.triu_indices(n)] = row
        matrix += np.triu(matrix, 1).T
        scale = np.sqrt(np.maximum(np.diag(matrix), 1e-12))
        system = matrix / np.outer(scale, scale) + RIDGE * np.eye(n)
        return np.linalg.solve(system, np.asarray(target) / scale) / scale

    return pd.Series([solve(r, t) for r, t in zip(products, targets)])


def fit_linear(inputs: DataFrame) -> DataFrame:
    """The model table ``feeder_id, train_rows, weights``; rows with a null count for nothing."""
    rows = inputs.dropna(subset=["total_kwh", *INPUTS])
    pairs = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(INPUTS) for b in INPUTS[i:]]
    sums = rows.groupBy("feeder_id").agg(
        F.count(F.lit(1)).alias("train_rows"), F.array(*pairs).alias("_p"),
        F.array(*(F.sum(F.col(a) * F.col("total_kwh")) for a in INPUTS)).alias("_t"))
    return sums.select("feeder_id", "train_rows", _solve("_p", "_t").alias("weights"))


def predict_linear(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """``inputs`` of modelled feeders with ``predicted_kwh``, never negative; null where an input is."""
    terms = [F.col("weights")[i] * F.col(name) for i, name in enumerate(INPUTS)]
    total = sum(terms[1:], terms[0])
    return inputs.join(models.select("feeder_id", "weights"), "feeder_id").withColumn(
        "predicted_kwh", F.when(total.isNotNull(), F.greatest(total, F.lit(0.0)))).drop("weights")
