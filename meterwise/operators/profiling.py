"""Data-quality and load profiles of readings and results."""
from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import weekday

WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def dataset_profile(raw: DataFrame, late_hours: int = 24) -> DataFrame:
    """Rows, distinct keys, repeated rows, meters, time range, missing values and late rows.

    One pass computes the plain counts; the two distinct counts over whole
    rows and keys are each a partial aggregate before their exchange.
    """
    v = F.col("consumption_kwh")
    late = F.col("received_at") > F.col("timestamp") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    base = raw.agg(
        F.count("*").cast("long").alias("rows"),
        F.countDistinct("meter_id").cast("long").alias("meters"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(v.isNull(), 1)).cast("long").alias("null_kwh"),
        F.count(F.when(F.isnan(v), 1)).cast("long").alias("nan_kwh"),
        F.count(F.when(late, 1)).cast("long").alias("late_rows"),
    )
    keys = raw.select("meter_id", "timestamp").distinct().agg(F.count("*").cast("long")).scalar()
    whole = raw.distinct().agg(F.count("*").cast("long")).scalar()
    gap = F.when(F.col("rows") > 0, 100.0 * (F.col("null_kwh") + F.col("nan_kwh")) / F.col("rows"))
    return base.select(
        "rows", keys.alias("distinct_keys"), (F.col("rows") - whole).alias("repeated_rows"), "meters",
        "first_ts", "last_ts", "null_kwh", "nan_kwh", gap.alias("gap_pct"), "late_rows",
    )


def value_counts(roster: DataFrame, results: DataFrame, truth: DataFrame) -> DataFrame:
    """Frequencies of roster locality and category, flagged types and truth labels."""
    meters = roster.select("meter_id", "locality", "category").distinct()
    loc = meters.groupBy(F.col("locality").alias("value")).agg(F.countDistinct("meter_id").alias("count"))
    cat = meters.groupBy(F.col("category").alias("value")).agg(F.countDistinct("meter_id").alias("count"))
    flag = results.filter(F.col("flag_status") == "FLAGGED").groupBy(F.col("anomaly_type").alias("value")).count()
    tru = truth.groupBy(F.col("truth").alias("value")).agg(F.countDistinct("meter_id").alias("count"))
    parts = [("locality", loc), ("category", cat), ("flagged_type", flag), ("truth", tru)]
    out = None
    for name, df in parts:
        d = df.select(F.lit(name).alias("attribute"), "value", F.col("count").cast("long").alias("count"))
        out = d if out is None else out.unionByName(d)
    return out


def load_profile(readings: DataFrame) -> DataFrame:
    """Mean raw consumption by hour, by weekday and by date, from one scan with grouping sets."""
    v = F.col("consumption_kwh")
    keyed = readings.select(
        F.hour("timestamp").alias("hour"), weekday("timestamp").alias("day_of_week"),
        F.to_date("timestamp").alias("date"), v,
    )
    out = keyed.groupingSets([["hour"], ["day_of_week"], ["date"]], "hour", "day_of_week", "date").agg(
        F.when(F.grouping("hour") == 0, "hour").when(F.grouping("day_of_week") == 0, "day_of_week")
        .otherwise("date").alias("grouping"),
        F.avg("consumption_kwh").alias("mean_kwh"), F.count("consumption_kwh").alias("readings"),
    )
    return out.select("grouping", F.col("hour").cast("int"), F.col("day_of_week").cast("int"), "date",
                      "mean_kwh", F.col("readings").cast("long"))


def load_heatmap(readings: DataFrame) -> DataFrame:
    """Hour x weekday matrix of mean raw consumption, Monday first; all 24 hours appear."""
    keyed = readings.select(F.hour("timestamp").alias("hour"), weekday("timestamp").alias("_d"), "consumption_kwh")
    piv = keyed.groupBy("hour").pivot("_d", list(range(7))).agg(F.avg("consumption_kwh"))
    hours = readings.limit(1).select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    j = hours.join(piv, "hour", "left")
    return j.select(F.col("hour").cast("int"), *[F.col(str(i)).alias(n) for i, n in enumerate(WEEKDAY_COLUMNS)])


def score_histogram(values: DataFrame, col: str = "confidence_score", bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max] (widened by 0.5 when constant, [0, 1] when empty)."""
    v = F.col(col).cast("double")
    lo0 = values.agg(F.min(v)).scalar()
    hi0 = values.agg(F.max(v)).scalar()
    lo = F.when(lo0.isNull(), F.lit(0.0)).when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(hi0.isNull(), F.lit(1.0)).when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / bins
    b = F.least(F.floor((v - lo) / width).cast("int"), F.lit(bins - 1))
    counts = values.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").cast("long").alias("_n"))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    j = grid.join(counts, "bin", "left")
    return j.select(
        "bin", (lo + F.col("bin") * width).alias("lower"), (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"),
    )


def score_density(values: DataFrame, col: str = "confidence_score", points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` from min - 3h to max + 3h.

    Values are reduced to (value, multiplicity) first; each distinct value
    then emits its kernel at every grid point through a fixed-size generator
    and the contributions are summed per point.  Undefined (no rows) with
    fewer than 2 values or zero spread.
    """
    v = F.col(col).cast("double")
    stats = values.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi"))
    n = stats.select("n").scalar()
    s = stats.select("s").scalar()
    h = F.when(s > 0, s * F.pow(n.cast("double"), F.lit(-0.2)))
    lo = stats.select("lo").scalar() - 3 * h
    hi = stats.select("hi").scalar() + 3 * h
    distinct = values.filter(v.isNotNull()).groupBy(v.alias("v")).agg(F.count("*").alias("m"))
    grid = distinct.select("v", "m", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = lo + F.col("point") * (hi - lo) / (points - 1)
    contrib_ok = (n >= 2) & (s > 0)
    norm = 1.0 / math.sqrt(2 * math.pi)
    contrib = grid.filter(contrib_ok).withColumn("x", x).withColumn(
        "_k", F.col("m") * F.exp(-F.pow(F.try_divide(F.col("x") - F.col("v"), h), 2) / 2)
    )
    dens = contrib.groupBy("point").agg(F.first("x").alias("x"), F.sum("_k").alias("_s"))
    out = dens.select(F.col("point").cast("int"), "x", F.try_divide(F.col("_s") * norm, h * n).alias("density"))
    return out.filter((n >= 2) & (s > 0))
