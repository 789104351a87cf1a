"""Peers by habit: the meters that use energy at the same times of the week.

A meter's load shape has one value for each of the 168 hours of the week.
Comparing every two meters would grow with the square of the fleet, so meters
are put into groups of like shapes first, several times over with other
cuts, and compared within these groups only.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import weekday

HOURS = 168


def load_shapes(filled: DataFrame) -> DataFrame:
    """``meter_id, shape``: mean use in each hour of the week relative to the mean of these means.

    Meters that lack an hour, or whose mean is 0, have no shape.
    """
    hour = weekday("timestamp") * 24 + F.hour("timestamp")
    means = filled.groupBy("meter_id", hour.alias("hour")).agg(F.avg("consumption_kwh").alias("kwh")).filter("kwh is not null")
    week = means.groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("hour", "kwh"))).alias("week"), F.avg("kwh").alias("mean"))
    return week.filter((F.size("week") == HOURS) & (F.col("mean") != 0)).select(
        "meter_id", F.transform("week", lambda h: h["kwh"] / F.col("mean")).alias("shape"))


def _positions(shapes: DataFrame, trees: int, cuts: int, seed: int) -> DataFrame:
    """``meter_id, shape, tree, places``: each shape's place along one random direction for every cut of every tree.

    A tiny share drawn from the id tells equal shapes apart, so that any number of them can be cut.
    """
    directions = np.random.default_rng(seed).normal(size=(HOURS, trees * cuts))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            places = np.stack(b["shape"].to_numpy()) @ directions if len(b) else np.empty((0, trees * cuts))
            for tree in range(trees):
                yield pd.DataFrame({"meter_id": b["meter_id"], "shape": b["shape"], "tree": tree,
                                    "places": list(places[:, tree * cuts:(tree + 1) * cuts])})

    placed = shapes.mapInPandas(project, "meter_id string, shape array<double>, tree int, places array<double>")
    share = F.pmod(F.xxhash64("meter_id", "tree"), F.lit(1 << 20)) / float(1 << 20) * 1e-6
    return placed.withColumn("places", F.transform("places", lambda p: p + share))


def _nearest(k: int):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids, shapes = group["meter_id"].to_numpy(), np.stack(group["shape"].to_numpy())
        order = np.argsort(ids)
        ids, shapes = ids[order], shapes[order]
        found = []
        for i, name in enumerate(ids):
            off = np.sqrt(((shapes - shapes[i]) ** 2).sum(axis=1))
            off[i] = np.inf
            near = np.argsort(off, kind="stable")[:min(k, len(ids) - 1)]
            found.append(pd.DataFrame({"meter_id": name, "peer": ids[near], "distance": off[near]}))
        return pd.concat(found)

    return search


def shape_peers(shapes: DataFrame, k: int = 10, most: int = 2000, trees: int = 6, seed: int = 42) -> DataFrame:
    """``meter_id, peers``: the ``k`` meters with the nearest shapes, nearest first and ties by id.

    Up to ``most`` meters are compared all with all.  Larger fleets are halved
    at medians until no group holds more, in ``trees`` different ways, and
    each meter keeps the nearest that any of its groups has.  Every meter is
    compared, and a group's size never depends on the fleet's.
    ``shapes`` is read several times, so it should be a written table.
    """
    meters = shapes.count()
    # Medians are approximate, so groups are cut to well below the bound.
    cuts = max(0, math.ceil(math.log2(max(meters, 1) / most) + 0.2)) if meters > most else 0
    if cuts:
        placed = _positions(shapes, trees, cuts, seed).withColumn("cell", F.lit(0).cast("long"))
        for i in range(cuts):
            middle = placed.groupBy("tree", "cell").agg(F.percentile_approx(F.col("places")[i], 0.5, 1000).alias("middle"))
            right = (F.col("places")[i] > F.col("middle")).cast("long")
            placed = placed.join(middle, ["tree", "cell"]).withColumn("cell", F.col("cell") * 2 + right).drop("middle").checkpoint()
    else:
        placed = shapes.withColumns({"tree": F.lit(0), "cell": F.lit(0).cast("long")})
    pairs = placed.select("tree", "cell", "meter_id", "shape").groupBy("tree", "cell").applyInPandas(
        _nearest(k), "meter_id string, peer string, distance double")
    near = pairs.groupBy("meter_id").agg(F.slice(F.sort_array(F.collect_set(F.struct("distance", "peer"))), 1, k).alias("near"))
    return shapes.select("meter_id").join(near, "meter_id", "left").select(
        "meter_id", F.coalesce(F.col("near.peer"), F.array().cast("array<string>")).alias("peers"))


def compare_with_peers(peers: DataFrame, profile: DataFrame, ratio: float = 2.2) -> DataFrame:
    """``meter_id, peers, peer_baseline_kwh, high_vs_peer``: each meter's mean use against that of its peers."""
    own = profile.select("meter_id", "personal_baseline_kwh")
    theirs = peers.select("meter_id", F.explode("peers").alias("peer")).join(
        own.toDF("peer", "kwh"), "peer").groupBy("meter_id").agg(F.avg("kwh").alias("peer_baseline_kwh"))
    high = F.coalesce(F.col("personal_baseline_kwh") > ratio * F.col("peer_baseline_kwh"), F.lit(False))
    return peers.join(own, "meter_id", "left").join(theirs, "meter_id", "left").select(
        "meter_id", "peers", "peer_baseline_kwh", high.alias("high_vs_peer"))
