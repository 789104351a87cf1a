"""Per-feeder gradient-boosted regression trees (Friedman, 2001; Chen and Guestrin, 2016).

Squared-error boosting with histogram split finding, row subsampling and a
per-tree column share.  Every feeder is one group of a
``groupBy().applyInPandas``; its few thousand hourly rows are binned once and
each tree level is found with one weighted ``bincount`` per feature.
Models are flat node arrays in one row per feeder, predicted by cogrouping
rows with that table.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterwise.operators.iforest import stable_seed
from meterwise.runtime import by_key, by_key_hash, ensure_workers_can_import

MODEL_SCHEMA = T.StructType([
    T.StructField("feeder_id", T.StringType()),
    T.StructField("trees", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("roots", T.ArrayType(T.IntegerType())),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("split", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("value", T.ArrayType(T.DoubleType())),
])

PREDICTION_SCHEMA = "feeder_id string, hour_ts timestamp_ntz, prediction double"


class Ensemble:
    """Flat node arrays of boosted trees; a leaf has feature -1 and carries its value."""

    def __init__(self, base_score, roots, feature, split, left, right, value):
        self.base_score = float(base_score)
        self.roots = np.asarray(roots, dtype=np.int64)
        self.feature = np.asarray(feature, dtype=np.int64)
        self.split = np.asarray(split, dtype=np.float64)
        self.left = np.asarray(left, dtype=np.int64)
        self.right = np.asarray(right, dtype=np.int64)
        self.value = np.asarray(value, dtype=np.float64)

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.full(x.shape[0], self.base_score)
        rows = np.arange(x.shape[0])
        for root in self.roots:
            node = np.full(x.shape[0], root, dtype=np.int64)
            while True:
                f = self.feature[node]
                inner = f >= 0
                if not inner.any():
                    break
                r = rows[inner]
                nd = node[inner]
                xv = x[r, f[inner]]
                go_left = ~(xv >= self.split[nd])  # missing values go left
                node[inner] = np.where(go_left, self.left[nd], self.right[nd])
            out += self.value[node]
        return out

    def to_row(self) -> dict:
        return {"base_score": self.base_score, "roots": self.roots.tolist(), "feature": self.feature.tolist(),
                "split": self.split.tolist(), "left": self.left.tolist(), "right": self.right.tolist(),
                "value": self.value.tolist()}

    @classmethod
    def from_row(cls, row) -> "Ensemble":
        return cls(row["base_score"], row["roots"], row["feature"], row["split"], row["left"], row["right"],
                   row["value"])


def _cut_points(col: np.ndarray, bins: int) -> np.ndarray:
    """Split candidates: midpoints between consecutive distinct quantiles of a column."""
    finite = col[np.isfinite(col)]
    if finite.size == 0:
        return np.zeros(0)
    qs = np.unique(np.quantile(finite, np.linspace(0, 1, bins + 1)))
    return (qs[:-1] + qs[1:]) / 2.0


def fit_ensemble(x: np.ndarray, y: np.ndarray, trees: int = 400, depth: int = 8, rate: float = 0.05,
                 subsample: float = 0.85, colsample: float = 0.85, reg_lambda: float = 1.0,
                 min_child_weight: float = 1.0, bins: int = 32, rng: np.random.Generator | None = None) -> Ensemble:
    rng = rng or np.random.default_rng(0)
    n, p = x.shape
    cuts = [_cut_points(x[:, j], bins) for j in range(p)]
    nb = max(1, max((len(c) + 1 for c in cuts), default=1))
    binned = np.stack([np.searchsorted(c, np.nan_to_num(x[:, j], nan=-np.inf), side="right")
                       for j, c in enumerate(cuts)], axis=1) if p else np.zeros((n, 0), dtype=np.int64)
    base = float(np.mean(y))
    pred = np.full(n, base)
    feature, split, left, right, value, roots = [], [], [], [], [], []
    valid_bins = np.zeros((p, max(nb - 1, 1)), dtype=bool)
    for j, c in enumerate(cuts):
        valid_bins[j, : len(c)] = True
    n_rows = max(1, int(round(subsample * n)))
    n_cols = max(1, int(colsample * p))

    def new_node():
        feature.append(-1), split.append(0.0), left.append(-1), right.append(-1), value.append(0.0)
        return len(feature) - 1

    for _ in range(trees):
        rows = np.sort(rng.choice(n, size=n_rows, replace=False))
        cols = np.sort(rng.choice(p, size=n_cols, replace=False))
        g = pred[rows] - y[rows]
        root = new_node()
        roots.append(root)
        node_of = np.zeros(len(rows), dtype=np.int64)  # position among the level's open nodes
        level_nodes = [root]
        for _d in range(depth + 1):
            k = len(level_nodes)
            G = np.bincount(node_of, weights=g, minlength=k)
            H = np.bincount(node_of, minlength=k).astype(np.float64)
            if _d == depth:
                for i, nd in enumerate(level_nodes):
                    value[nd] = -rate * G[i] / (H[i] + reg_lambda)
                break
            parent = G ** 2 / (H + reg_lambda)
            # Histograms of every (node, sampled feature, bin) in one weighted bincount.
            c = len(cols)
            idx = (node_of[:, None] * c + np.arange(c)[None, :]) * nb + binned[np.ix_(rows, cols)]
            hg = np.bincount(idx.ravel(), weights=np.repeat(g, c), minlength=k * c * nb).reshape(k, c, nb)
            hh = np.bincount(idx.ravel(), minlength=k * c * nb).reshape(k, c, nb).astype(np.float64)
            gl = np.cumsum(hg, axis=2)[:, :, :-1]
            hl = np.cumsum(hh, axis=2)[:, :, :-1]
            gr = G[:, None, None] - gl
            hr = H[:, None, None] - hl
            gain = gl ** 2 / (hl + reg_lambda) + gr ** 2 / (hr + reg_lambda) - parent[:, None, None]
            ok = (hl >= min_child_weight) & (hr >= min_child_weight) & valid_bins[cols][None, :, :]
            gain = np.where(ok, gain, -np.inf).reshape(k, c * (nb - 1))
            flat = np.argmax(gain, axis=1) if gain.shape[1] else np.zeros(k, dtype=np.int64)
            top = gain[np.arange(k), flat] if gain.shape[1] else np.full(k, -np.inf)
            split_here = top > 1e-12
            best_f = np.where(split_here, cols[flat // (nb - 1)] if nb > 1 else -1, -1)
            best_b = flat % (nb - 1) if nb > 1 else np.zeros(k, dtype=np.int64)
            next_nodes = []
            remap = np.full(k, -1, dtype=np.int64)
            go_right_child = np.full(k, -1, dtype=np.int64)
            for i, nd in enumerate(level_nodes):
                if best_f[i] < 0:
                    value[nd] = -rate * G[i] / (H[i] + reg_lambda)
                    continue
                f = int(best_f[i])
                feature[nd] = f
                split[nd] = float(cuts[f][best_b[i]])
                l, r = new_node(), new_node()
                left[nd], right[nd] = l, r
                remap[i] = len(next_nodes)
                next_nodes.append(l)
                go_right_child[i] = len(next_nodes)
                next_nodes.append(r)
            if not next_nodes:
                break
            open_rows = remap[node_of] >= 0
            f_rows = best_f[node_of]
            b_rows = best_b[node_of]
            goes_right = np.zeros(len(rows), dtype=bool)
            goes_right[open_rows] = binned[rows[open_rows], f_rows[open_rows]] > b_rows[open_rows]
            new_of = np.where(goes_right, go_right_child[node_of], remap[node_of])
            keep = open_rows
            rows, g, node_of = rows[keep], g[keep], new_of[keep]
            level_nodes = next_nodes
        # The tree's nodes are contiguous from its root; route every row through it.
        tree = Ensemble(0.0, [0], feature[root:], split[root:], np.asarray(left[root:]) - root,
                        np.asarray(right[root:]) - root, value[root:])
        pred += tree.predict(x)
    return Ensemble(base, roots, feature, split, left, right, value)


def fit_boosted_trees(train: DataFrame, features: list[str], target: str = "total_kwh", key: str = "feeder_id",
                      ts: str = "hour_ts", trees: int = 400, depth: int = 8, rate: float = 0.05,
                      subsample: float = 0.85, colsample: float = 0.85, seed: int = 42,
                      min_rows: int = 200) -> DataFrame:
    """One squared-error boosted model per key with at least ``min_rows`` rows, all keys in parallel."""
    ensure_workers_can_import(train.sparkSession)
    feats = list(features)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=feats + [target]).sort_values(ts, kind="mergesort")
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=[f.name for f in MODEL_SCHEMA.fields])
        k = str(pdf[key].iloc[0])
        x = pdf[feats].to_numpy(dtype=np.float64)
        y = pdf[target].to_numpy(dtype=np.float64)
        model = fit_ensemble(x, y, trees, depth, rate, subsample, colsample,
                             rng=np.random.default_rng(stable_seed(seed, k)))
        rmse = float(np.sqrt(np.mean((model.predict(x) - y) ** 2)))
        row = {key: k, "trees": trees, "depth": depth, "train_rows": len(pdf), "train_rmse": rmse,
               "features": feats, **model.to_row()}
        return pd.DataFrame([row])

    rows = by_key(train.select(key, ts, target, *feats), key)
    return rows.groupBy(key).applyInPandas(fit_group, MODEL_SCHEMA)


def predict(rows: DataFrame, models: DataFrame, features: list[str], key: str = "feeder_id",
            ts: str = "hour_ts") -> DataFrame:
    """Model predictions for rows of modelled keys, cogrouped so each model moves once."""
    ensure_workers_can_import(rows.sparkSession)
    feats = list(features)

    def predict_group(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if mdf.empty or pdf.empty:
            return pd.DataFrame(columns=["feeder_id", "hour_ts", "prediction"])
        model = Ensemble.from_row(mdf.iloc[0])
        x = pdf[list(mdf.iloc[0]["features"])].to_numpy(dtype=np.float64)
        return pd.DataFrame({"feeder_id": pdf[key].to_numpy(), "hour_ts": pdf[ts].to_numpy(),
                             "prediction": model.predict(x)})

    left = by_key_hash(rows.select(key, ts, *feats), key).groupBy(key)
    return left.cogroup(by_key_hash(models, key).groupBy(key)).applyInPandas(
        predict_group, PREDICTION_SCHEMA
    )
