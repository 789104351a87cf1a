"""Small stored summaries that answer for the rows behind them: daily usage sketches and table digests."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a quantile sketch: ranks are off by about 0.7 %.
QUANTILE_SIZE = 400
QUANTILES = {"p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}


def daily_usage(readings: DataFrame) -> DataFrame:
    """One summary per ``feeder_id, date``: exact ``readings`` with a value, and sketches of meters and values."""
    v = F.col("consumption_kwh")
    return readings.groupBy("feeder_id", F.to_date("timestamp").alias("date")).agg(
        F.count(v).alias("readings"), F.hll_sketch_agg("meter_id").alias("meter_sketch"),
        F.kll_sketch_agg_double(v, F.lit(QUANTILE_SIZE)).alias("value_sketch"))


def merged_usage(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summaries with equal ``keys`` put together: ``readings, meters`` and the usage quantiles.

    Rows may cover any days; without a value the quantiles are null.
    """
    filled = F.when(F.col("readings") > 0, F.col("value_sketch"))
    merged = summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("meter_sketch")).alias("meters"),
        F.kll_merge_agg_double(filled, F.lit(QUANTILE_SIZE)).alias("_values"))
    levels = {name: F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("_values", F.lit(rank))) for name, rank in QUANTILES.items()}
    return merged.withColumns(levels).drop("_values")


def rolling_usage(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Usage of each feeder over the ``days`` calendar days that end with each of its dates."""
    own = summaries.select("feeder_id", "date")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_d")
    covering = summaries.select("*", ahead).withColumn("date", F.date_add("date", F.col("_d"))).join(own, ["feeder_id", "date"], "left_semi")
    return merged_usage(covering, ["feeder_id", "date"])


def changed_rows(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str], buckets: int = 4096) -> DataFrame:
    """Rows that only one version of a table holds or whose ``columns`` differ: the key, ``change`` and both versions' values.

    ``key`` is unique in each version.  Each version is first summed up in one
    digest per bucket of keys; only buckets whose digests differ are compared
    row by row.  Null equals null.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    # Whether a value is null is hashed too, since hashes pass over nulls.
    row = F.xxhash64(key, *columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")

    def digests(table: DataFrame, name: str) -> DataFrame:
        return table.select(bucket, row.alias("_row")).groupBy("_bucket").agg(F.sum("_row").alias(name))

    differing = digests(old, "_old").join(digests(new, "_new"), "_bucket", "full").filter(
        ~F.col("_old").eqNullSafe(F.col("_new"))).select("_bucket")

    def version(table: DataFrame, name: str) -> DataFrame:
        rows = table.select(key, bucket, F.struct(*columns).alias(name)).join(F.broadcast(differing), "_bucket", "left_semi")
        return rows.select(key, name)

    both = version(old, "_old").join(version(new, "_new"), key, "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    values = [F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in columns for side in ("old", "new")]
    return both.select(key, change.alias("change"), *values)
