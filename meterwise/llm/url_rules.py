"""Allow and block rules for URLs, matched by one sorted sweep.

A host is written with its labels reversed (``www.example.com`` becomes
``com.example.www.``), so a host and all its subdomains form one interval of
keys and rule intervals are nested or disjoint.  URLs and interval ends are
sorted together; walking along them, the stack of open rules is known at
every URL, and only the path is left to compare.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.common import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table."""
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("verdict", "host", "path"), r))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _events(rules: DataFrame) -> DataFrame:
    """Where the stack of open rules changes: ``key, stack``, two rows per ruled host."""
    entry = F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "path", "verdict",
    )
    nodes = rules.groupBy(_labels(F.col("host")).alias("labels")).agg(F.collect_set(entry).alias("entries"))
    up = nodes.select(
        _key(F.col("labels")).alias("key"),
        F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth"),
        _key(F.slice("labels", 1, F.col("depth"))).alias("above"),
    )
    open_rules = up.join(nodes.select(_key(F.col("labels")).alias("above"), "entries"), "above")
    none = F.array().cast("array<struct<size:int,host_size:int,rule:string,path:string,verdict:string>>")
    stacks = open_rules.groupBy("key").agg(
        F.flatten(F.collect_list("entries")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("above") != F.col("key"), F.col("entries")))).alias("after"),
    )
    # "/" follows "." in byte order, so it ends the interval of keys that begin with the host.
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    return stacks.select(
        F.inline(F.array(
            F.struct(F.col("key"), F.col("inside").alias("stack")),
            F.struct(end.alias("key"), F.coalesce("after", none).alias("stack")),
        ))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    A rule (``verdict, host, path``) fits its host and all subdomains where the
    path begins with the rule's; the longest fitting rule decides, and
    ``default`` where none fits (``rule`` is then null).  A null URL, or one
    without ``://``, has empty host and path.  Repeated pages are judged one by
    one, and a host with very many pages is spread over several partitions.
    """
    host = F.translate(F.regexp_extract(url_col, HOST_AND_PATH, 1), UPPER, LOWER)
    urls = pages.select(
        F.col(id_col).alias("page_id"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url_col, HOST_AND_PATH, 2), F.lit("")).alias("path"),
    ).withColumn("key", _key(_labels(F.col("host")))).withColumn("is_url", F.lit(True))
    events = _events(rules).withColumn("is_url", F.lit(False))
    swept = saved(
        urls.unionByName(events, allowMissingColumns=True)
        .repartitionByRange("key", "is_url", "page_id", "path")
        .withColumn("part", F.spark_partition_id()),
        "url_sweep",
    )
    # One row per partition: the stack that is open where it begins.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opening = swept.groupBy("part").agg(
        F.max_by("stack", F.when(~F.col("is_url"), F.col("key"))).alias("last")
    ).select("part", F.last("last", ignorenulls=True).over(before).alias("opening"))
    along = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    active = F.coalesce(F.last("stack", ignorenulls=True).over(along), F.col("opening"))
    return (
        swept.join(F.broadcast(opening), "part")
        .withColumn("active", active)
        .filter("is_url")
        .withColumn("hit", F.array_max(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))))
        .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
    )
