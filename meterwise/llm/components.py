"""Connected components of a link table, by alternating star contraction."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import saved


def _stars(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours (all larger ones, or all smaller ones) to the least of its neighbourhood."""
    around = pairs if smaller_only else pairs.select("u", "v").union(pairs.select(F.col("v"), F.col("u")))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = around.join(least, "u")
    if smaller_only:
        links = joined.select(F.inline(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))))
    else:
        links = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return links.filter("u <> v").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its least node.

    Each round hangs neighbours under the least node around them until only
    stars are left, which takes few rounds even for long chains.  Rounds are
    written to shared storage; self-links and repeated links do no harm.
    """
    pairs = saved(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
        pairs = saved(_stars(_stars(pairs, False), True), "links")
