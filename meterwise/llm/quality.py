"""Quality rules on text statistics, and an isolation forest for what the rules miss.

Random splits of the statistics cut an unusual document off early, so its path
through the trees is short.  Labelled documents tell which path is too short.
"""
from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import saved, with_workers

# Fewer words than this, or a larger percentage of them in repeated passages, fail by rule.
LEAST_WORDS, MOST_REPEATED = 10, 20
WINDOW = 5
# Words of a usual text that every text is thought to hold besides its own.
STEADY = 20
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?;:\"'()[]{}=+_~^@/\\"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TREES, TREE_ROWS, SEED = 100, 1024, 5
# Documents that the forest is grown on.
SAMPLE = 20_000
# Rejecting a good document is as bad as keeping this many poor ones; scores are compared in so many steps.
GOOD_WEIGHT, STEPS = 10, 2000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_doubled")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words that the text has at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    single = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = single
    for length in range(2, window + 1):  # equal runs get equal numbers, one word more each time
        distinct, runs, counts = np.unique(runs[:-1] * len(numbers) + single[length - 1:], return_inverse=True, return_counts=True)
        if len(distinct) == len(runs):
            return 0
    inside = np.zeros(len(words), bool)
    for at in range(window):
        inside[at:at + len(runs)] |= counts[runs] > 1
    return int(inside.sum())


def statistics_of(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text; all are 0 without words, but for the line count."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count(which: bytes) -> int:
        return len(data) - len(data.translate(None, which))

    # White space between words is ASCII, so it has as many characters as bytes.
    word_chars = len(text or "") - len(data) + sum(map(len, words))
    return (len(words), word_chars, count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), len(lines),
            count(MARKS), count(CAPITALS), sum(map(eq, words, words[1:])))


def text_statistics(text: Column) -> Column:
    """``STATISTICS`` of a text as a struct of whole numbers."""

    @F.pandas_udf(", ".join(f"{name} long" for name in STATISTICS))
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(t) for t in texts], columns=list(STATISTICS))

    return read(text)


def shares(rows: pd.DataFrame) -> np.ndarray:
    """What the forest sees: statistics relative to the text's length, steadied for short texts.

    Repeated lines and passages are left to the rules; good texts have some.
    """
    words = rows["n_words"] + STEADY
    return np.stack([(rows["word_chars"] + 5 * STEADY) / words, rows["n_symbols"] / words, rows["n_marks"] / words,
                     rows["n_capitals"] / words, rows["n_doubled"] / words], axis=1).astype(float)


def usual_depth(rows: np.ndarray | float) -> np.ndarray:
    """Mean depth at which random splits leave one of so many rows alone."""
    n = np.maximum(np.asarray(rows, float), 2)
    return np.where(np.asarray(rows) > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0)


@dataclass(frozen=True)
class Forest:
    """Trees as rows of ``feature, split, child``: below the split goes to ``child``, else to the one behind it.

    A leaf has feature -1, and its split is the depth that it stands for.
    """

    trees: tuple[np.ndarray, ...]
    depth: float

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a point's paths, the higher."""
        total, every = np.zeros(len(points)), np.arange(len(points))
        for tree in self.trees:
            node = np.zeros(len(points), np.int64)
            while len(inner := np.flatnonzero(tree[node, 0] >= 0)):
                feature, split, child = tree[node[inner]].T
                node[inner] = child + (points[every[inner], feature.astype(np.int64)] >= split)
            total += tree[node, 1]
        return 2 ** (-total / (max(len(self.trees), 1) * self.depth))


def grow_forest(points: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS) -> Forest:
    """Isolation trees, each on ``tree_rows`` of the points."""
    rng = np.random.default_rng(SEED)
    size = min(tree_rows, len(points))
    limit = int(np.ceil(np.log2(max(size, 2))))

    def grow() -> np.ndarray:
        nodes, todo = [None], [(0, points[rng.choice(len(points), size, replace=False)], 0)]
        while todo:
            at, rows, depth = todo.pop()
            varied = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0))
            if depth == limit or not len(varied):
                nodes[at] = (-1, depth + float(usual_depth(len(rows))), 0)
                continue
            feature = rng.choice(varied)
            values = rows[:, feature]
            split = rng.uniform(values.min(), values.max())
            below = values < split
            nodes[at] = (feature, split, len(nodes))
            todo += [(len(nodes), rows[below], depth + 1), (len(nodes) + 1, rows[~below], depth + 1)]
            nodes += [None, None]
        return np.array(nodes, float)

    return Forest(tuple(grow() for _ in range(trees)) if size > 1 else (), max(float(usual_depth(size)), 1.0))


def threshold(labelled: DataFrame) -> float:
    """The forest score from which documents are rejected, from rows of ``score, quality``.

    It weighs the share of poor documents (0) above it against that of good ones (1).  Without both kinds it is 2, which no score reaches.
    """
    steps = labelled.groupBy(F.floor(F.col("score") * STEPS).cast("int").alias("step"), F.col("quality").cast("int").alias("quality")).count()
    above = np.zeros((2, STEPS + 2))
    for r in steps.filter("quality in (0, 1)").collect():  # at most two rows a step
        above[r["quality"], r["step"]] = r["count"]
    above = above[:, ::-1].cumsum(axis=1)[:, ::-1]
    if not above[:, 0].all():
        return 2.0
    poor, good = above / above[:, :1]
    gain = poor - GOOD_WEIGHT * good
    best = int(np.flatnonzero(gain == gain.max())[-1])
    return best / STEPS


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_id: str = "doc_id", quality_col: str = "quality") -> DataFrame:
    """One row per input row: ``doc_id``, its ``STATISTICS``, ``score, base_failed, kept``.

    ``base_failed`` tells the documents that the rules reject; of the others
    those go whose ``score``, from 0 to 1, marks them as anomalous.  ``labels``
    hold quality 1 for good and 0 for poor documents; without both kinds only
    the rules decide.

    A null or empty text has no words and fails.  Rows without id are judged
    like any other, but learn from no label; repeated rows stay, and repeated
    labels count once.  An empty table gives no rows.
    """
    found = text_statistics(F.col(text_col)).alias("found")
    counted = saved(with_workers(docs).select(F.col(id_col).alias("doc_id"), found).select("doc_id", "found.*"), "text_statistics")
    sample = counted.orderBy(F.xxhash64(*STATISTICS), *STATISTICS).limit(SAMPLE).select(*STATISTICS)
    forest = grow_forest(shares(sample.toPandas()))

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.scores(shares(rows)))

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    scored = saved(counted.withColumn("score", score(F.struct(*STATISTICS))).withColumn("base_failed", failed), "text_scores")
    known = labels.select(F.col(label_id).alias("doc_id"), F.col(quality_col).alias("quality")).distinct()
    limit = threshold(scored.filter("not base_failed").join(known, "doc_id").select("score", "quality"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") < limit))
