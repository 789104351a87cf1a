"""Time-series features for detection (per meter) and forecasting (per feeder).

Every per-key window here shares one partitioning and ordering, so a chain of
features costs a single exchange and sort per key.
"""
from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.columns import weekday
from meterwise.operators.windows import fill_edges, ordered, rolling_stats

# The six detection features, in model order.
DETECTION_FEATURES = [
    "consumption_kwh",
    "hour_of_day",
    "day_of_week",
    "rolling_mean_24h",
    "rolling_std_7d",
    "z_personal",
]

# The sixteen forecast model inputs, in model order.
FORECAST_FEATURES = [
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "month",
    "day_of_year",
    "locality_enc",
    "rolling_mean_24h",
    "rolling_mean_7d",
    "rolling_std_24h",
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
]


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Fractional and whole hour, weekday (Monday 0), weekend, month, day of year, date."""
    t = F.col(ts)
    return (
        df.withColumn("hour_of_day", F.hour(t) + F.minute(t) / F.lit(60.0))
        .withColumn("hour", F.hour(t))
        .withColumn("day_of_week", weekday(t))
        .withColumn("is_weekend", weekday(t) >= 5)
        .withColumn("month", F.month(t))
        .withColumn("day_of_year", F.dayofyear(t))
        .withColumn("date", F.to_date(t))
    )


def cyclic_features(df: DataFrame, ts: str = "hour_ts") -> DataFrame:
    """Sine and cosine of 2*pi*hour/24 and 2*pi*weekday/7."""
    h = F.hour(F.col(ts)).cast("double")
    w = weekday(F.col(ts)).cast("double")
    two_pi = 2.0 * math.pi
    return (
        df.withColumn("hour_sin", F.sin(F.lit(two_pi) * h / 24.0))
        .withColumn("hour_cos", F.cos(F.lit(two_pi) * h / 24.0))
        .withColumn("dow_sin", F.sin(F.lit(two_pi) * w / 7.0))
        .withColumn("dow_cos", F.cos(F.lit(two_pi) * w / 7.0))
    )


def rolling_mean(df, key="meter_id", ts="timestamp", value="consumption_kwh", rows=96, min_rows=12,
                 out="rolling_mean_24h", include_current=True) -> DataFrame:
    """Trailing mean over ``rows`` rows, null below ``min_rows`` non-null values."""
    return rolling_stats(df, key, ts, value, rows, min_rows, mean_col=out, include_current=include_current)


def rolling_std(df, key="meter_id", ts="timestamp", value="consumption_kwh", rows=672, min_rows=48,
                out="rolling_std_7d", include_current=True) -> DataFrame:
    """Trailing sample standard deviation over ``rows`` rows, null below ``min_rows`` values."""
    return rolling_stats(df, key, ts, value, rows, min_rows, std_col=out, include_current=include_current)


def lag_features(df, key="feeder_id", ts="hour_ts", value="total_kwh", lags=(1, 24, 168)) -> DataFrame:
    """The value n rows earlier for each n; null when there are fewer rows."""
    w = ordered(key, ts)
    for n in lags:
        df = df.withColumn(f"lag_{n}h", F.lag(value, n).over(w))
    return df


def personal_zscore(df, key="meter_id", value="consumption_kwh", out="z_personal") -> DataFrame:
    """(v - mean) / sd over the key's whole history; a zero or null sd counts as 0.001."""
    p = Window.partitionBy(key)
    v = F.col(value)
    sd = F.stddev_samp(v).over(p)
    s = F.when(sd.isNull() | (sd == 0), F.lit(0.001)).otherwise(sd)
    return df.withColumn(out, (v - F.avg(v).over(p)) / s)


def detection_features(filled: DataFrame) -> DataFrame:
    """The six detection features per reading, warm-up nulls filled per meter.

    Input: filled readings with locality, category and feeder_id.  All windows
    are partitioned by meter and ordered by time, so they share one sort.
    """
    df = filled.select(
        "meter_id", "timestamp", "locality", "category", "feeder_id", "consumption_kwh"
    )
    t = F.col("timestamp")
    df = (
        df.withColumn("date", F.to_date(t))
        .withColumn("hour_of_day", F.hour(t) + F.minute(t) / F.lit(60.0))
        .withColumn("day_of_week", weekday(t))
    )
    df = rolling_mean(df)
    df = rolling_std(df)
    df = personal_zscore(df)
    df = fill_edges(df, "meter_id", "timestamp", DETECTION_FEATURES)
    return df.select(
        "meter_id", "timestamp", "locality", "category", "feeder_id", "date", *DETECTION_FEATURES
    )


def label_codes(values: DataFrame, col: str = "locality", out: str = "code") -> DataFrame:
    """Number the distinct values of ``col`` from 0 in code-point order.

    The input is already reduced to one row per feeder, so the single ordered
    window runs over a small table.
    """
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    w = Window.orderBy(F.col(col))
    return distinct.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def forecast_features(hourly: DataFrame, dominant: DataFrame, include_current: bool = True) -> DataFrame:
    """The 16 hourly model inputs per feeder plus total_kwh and locality.

    ``hourly`` is hourly demand (feeder_id, hour_ts, total_kwh); ``dominant``
    is the dominant locality per feeder.  With ``include_current=False`` the
    rolling frames end one hour before the row, so the target never enters
    its own inputs.
    """
    codes = label_codes(dominant)
    loc = dominant.select("feeder_id", "locality").join(codes, "locality", "left").withColumnRenamed(
        "code", "locality_enc"
    )
    t = F.col("hour_ts")
    df = (
        hourly.select("feeder_id", "hour_ts", "total_kwh")
        .withColumn("hour_of_day", F.hour(t))
        .withColumn("day_of_week", weekday(t))
        .withColumn("is_weekend", (weekday(t) >= 5).cast("int"))
        .withColumn("month", F.month(t))
        .withColumn("day_of_year", F.dayofyear(t))
        .join(loc, "feeder_id", "left")
    )
    kw = dict(key="feeder_id", ts="hour_ts", value="total_kwh", include_current=include_current)
    df = rolling_stats(df, rows=24, min_rows=6, mean_col="rolling_mean_24h", std_col="rolling_std_24h", **kw)
    df = rolling_stats(df, rows=168, min_rows=48, mean_col="rolling_mean_7d", **kw)
    df = lag_features(df)
    df = cyclic_features(df)
    fill = [c for c in FORECAST_FEATURES if c != "day_of_year"]
    df = fill_edges(df, "feeder_id", "hour_ts", fill)
    return df.select("feeder_id", "hour_ts", "total_kwh", *FORECAST_FEATURES[:5], "locality",
                     *FORECAST_FEATURES[5:])
