"""Gap repair for interval readings.

A gap is a row whose value is missing, never a missing row.  Gaps are first
interpolated per meter along row position; whatever is still missing (a meter
with no value at all) takes the exact median of its category.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators.sizing import broadcast_if_small
from meterwise.operators.windows import next_non_null, ordered, prev_non_null


def interpolate_gaps(
    df: DataFrame, key: str = "meter_id", ts: str = "timestamp", value: str = "consumption_kwh"
) -> DataFrame:
    """Linear interpolation over row position per key; edge gaps take the nearest value.

    Adds ``was_null`` and replaces ``value``.  A key with no value stays null.
    The previous and next known points come from ``lag``/``lead`` with
    IGNORE NULLS, so the whole step is one sort per key.
    """
    w = ordered(key, ts)
    v = F.col(value)
    tmp = (
        df.withColumn("was_null", v.isNull())
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_pt", F.when(v.isNotNull(), F.struct(F.col("_pos").alias("p"), v.alias("v"))))
        .withColumn("_a", prev_non_null("_pt", key, ts))
        .withColumn("_b", next_non_null("_pt", key, ts))
    )
    a, b, i = F.col("_a"), F.col("_b"), F.col("_pos")
    line = a["v"] + (b["v"] - a["v"]) * (i - a["p"]) / (b["p"] - a["p"])
    filled = (
        F.when(v.isNotNull(), v)
        .when(a.isNotNull() & b.isNotNull(), line)
        .when(a.isNotNull(), a["v"])
        .otherwise(b["v"])
    )
    return tmp.withColumn(value, filled).drop("_pos", "_pt", "_a", "_b")


def group_medians(df: DataFrame, group: str = "category", value: str = "consumption_kwh") -> DataFrame:
    """Exact median of ``value`` per group.

    Spark's exact percentile keeps a count per distinct value and merges
    these maps across tasks, so metered values of finite resolution reduce
    map-side before the exchange even when one group holds most rows.
    """
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.median(value).alias("median_kwh"))
    )


def approx_group_medians(
    df: DataFrame, group: str = "category", value: str = "consumption_kwh", accuracy: int = 10000
) -> DataFrame:
    """Approximate median per group with rank error at most n / accuracy."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.percentile_approx(value, 0.5, accuracy).alias("median_kwh"))
    )


def fill_group_median(
    df: DataFrame, group: str = "category", value: str = "consumption_kwh", medians: DataFrame | None = None
) -> DataFrame:
    """Fill remaining nulls with the group's exact median; non-null values stay.

    Medians are computed only for groups that still have a null.
    The median table has one row per group; it is broadcast after its size
    has been checked, so the readings are never shuffled by group (a group
    such as a category can hold a third of all rows).
    """
    if medians is None:
        open_groups = df.filter(F.col(value).isNull()).select(group).distinct()
        medians = group_medians(df.join(broadcast_if_small(open_groups), group, "left_semi"), group, value)
    out = df.join(broadcast_if_small(medians), group, "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.col("median_kwh"))).drop("median_kwh")
