"""Row selection: time splits, trailing periods, edges, sampling and thinning.

All per-key selections are ranking windows over one partitioning by key;
Spark plans ``row_number() <= n`` filters as a group limit, so only the kept
rows of each key leave the sort.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.windows import ordered


def split_point(df: DataFrame, ts: str, days: int) -> F.Column:
    """Global earliest ``ts`` plus ``days``, as a scalar subquery evaluated once."""
    first = df.agg(F.min(ts)).scalar()
    return first + F.expr(f"INTERVAL {int(days)} DAYS")


def time_split(df: DataFrame, ts: str = "timestamp", days: int = 60) -> DataFrame:
    """Add ``is_train``: ``ts`` before the global earliest time plus ``days``."""
    return df.withColumn("is_train", F.col(ts) < split_point(df, ts, days))


def trailing_period(df: DataFrame, ts: str = "timestamp", days: int = 7, key: str | None = "meter_id") -> DataFrame:
    """Rows with ``ts >= anchor - days``, bound included; the anchor is the key's own latest time,
    or the global latest time when ``key`` is None."""
    bound = F.expr(f"INTERVAL {int(days)} DAYS")
    if key is None:
        anchor = df.agg(F.max(ts)).scalar()
        return df.filter(F.col(ts) >= anchor - bound)
    anchor = F.max(ts).over(Window.partitionBy(key))
    return df.withColumn("_anchor", anchor).filter(F.col(ts) >= F.col("_anchor") - bound).drop("_anchor")


def edge_rows(df: DataFrame, key: str = "meter_id", ts: str = "timestamp", n: int = 24,
              side: str = "last", out: str = "pos") -> DataFrame:
    """First or last ``n`` rows per key in time order, numbered from 1 at the edge."""
    order = F.col(ts).desc() if side == "last" else F.col(ts).asc()
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)


def sample_per_key(df: DataFrame, key: str = "meter_id", ts: str = "timestamp", n: int = 80,
                   seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct rows per key, drawn by a seeded hash of (key, time).

    The draw depends only on the seed and the row's own key, so it is the
    same whatever the partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key), F.col(ts))
    w = Window.partitionBy(key).orderBy(h, F.col(ts))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def stride_sample(df: DataFrame, key: str = "meter_id", ts: str = "timestamp", target: int = 2500) -> DataFrame:
    """Keep every ``n // target``-th row of keys longer than ``target``; shorter keys stay whole."""
    w = ordered(key, ts)
    n = F.count("*").over(Window.partitionBy(key))
    tmp = df.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", n)
    step = F.greatest(F.floor(F.col("_n") / target), F.lit(1))
    keep = (F.col("_n") <= target) | (F.col("_i") % step == 0)
    return tmp.filter(keep).drop("_i", "_n")


def trainable_rows(df: DataFrame, key: str, cols, min_rows: int = 200, out: str = "rows") -> DataFrame:
    """Drop rows with a null in ``cols``, then keys with fewer than ``min_rows`` rows left."""
    kept = df.dropna(subset=list(cols))
    kept = kept.withColumn(out, F.count("*").over(Window.partitionBy(key)).cast("long"))
    return kept.filter(F.col(out) >= min_rows)
