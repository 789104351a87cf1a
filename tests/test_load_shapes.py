"""Peers by load shape against a comparison of all meters with all, on shapes made up here."""
import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from meterwise.operators import load_shapes
from meterwise.plans.tables import Inputs


def fleet(n, seed=4):
    rng = np.random.default_rng(seed)
    kinds = rng.uniform(0.2, 2, size=(12, 168))
    return kinds[rng.integers(12, size=n)] * rng.uniform(0.8, 1.2, size=(n, 168))


def table(spark, shapes):
    return spark.createDataFrame([(f"m{i:05d}", [float(x) for x in s]) for i, s in enumerate(shapes)], "meter_id string, shape array<double>")


def all_distances(shapes):
    return np.sqrt(((shapes[:, None] - shapes[None]) ** 2).sum(axis=2))


def test_small_fleet_is_exact(spark):
    shapes = fleet(60)
    off = all_distances(shapes)
    for r in load_shapes.shape_peers(table(spark, shapes)).collect():
        i = int(r.meter_id[1:])
        assert r.peers == [f"m{j:05d}" for j in np.argsort(off[i], kind="stable") if j != i][:10]


def test_large_fleet_finds_near_peers(spark):
    shapes = fleet(1500)
    off = all_distances(shapes)
    got = load_shapes.shape_peers(table(spark, shapes), most=200).collect()
    near = [max(off[int(r.meter_id[1:]), int(p[1:])] for p in r.peers) <= 1.5 * np.sort(off[int(r.meter_id[1:])])[10] for r in got]
    assert len(got) == 1500 and all(len(set(r.peers) - {r.meter_id}) == 10 for r in got)
    assert np.mean(near) >= 0.95


def test_equal_shapes_are_cut_too_and_single_meters_have_no_peers(spark):
    got = load_shapes.shape_peers(table(spark, np.ones((900, 168))), most=100).collect()
    assert len(got) == 900 and all(len(set(r.peers)) == 10 for r in got)
    assert load_shapes.shape_peers(table(spark, np.ones((1, 168)))).first().peers == []
    assert load_shapes.shape_peers(table(spark, np.ones((1, 168))).limit(0)).collect() == []


def test_shape_does_not_depend_on_size(spark, small):
    filled = Inputs(spark, small).filled
    shapes = {r.meter_id: r.shape for r in load_shapes.load_shapes(filled).collect()}
    scaled = {r.meter_id: r.shape for r in load_shapes.load_shapes(filled.withColumn("consumption_kwh", F.col("consumption_kwh") * 3)).collect()}
    assert shapes and shapes.keys() == scaled.keys()
    assert all(np.allclose(shapes[m], scaled[m]) and np.isclose(np.mean(shapes[m]), 1) for m in shapes)
    first_days = filled.filter(F.col("timestamp") < F.lit(dt.datetime(2025, 1, 4)))
    assert load_shapes.load_shapes(first_days).count() == 0
