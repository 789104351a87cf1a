"""Text statistics equal their definitions, and the forest rejects what unlabelled rules miss."""
import random
import re
from collections import Counter

import numpy as np
import pytest

from meterwise.llm import quality
from meterwise.llm.common import table


def brute_force(text):
    """The statistics word by word, from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_statistics_equal_their_definitions():
    rng = random.Random(3)
    words = ["a", "b", "é#", "東京", "$", "\U0001f600x", "c d"]
    texts = [None, "", " \n\t", "a b c d e", "a b c d e a b c d e", "x\nx\n\nx \n x"]
    for n in range(300):
        size = rng.randrange(60)
        texts.append("".join(rng.choice(words[:2 + n % 6]) + rng.choice([" ", " ", "\n", "\t", "\x0b", " \r\n"]) for _ in range(size)))
    for text in texts:
        assert quality.statistics_of(text)[:5] == brute_force(text), repr(text)


def test_forest_isolates_outliers():
    rng = np.random.default_rng(0)
    points = np.r_[rng.normal(0, 1, (3000, 3)), [[9, 9, 9]]]
    scores = quality.grow_forest(points).scores(points)
    assert 0 < scores.min() and scores.max() <= 1 and scores.argmax() == 3000
    assert quality.grow_forest(points[:1]).scores(points[:2]).tolist() == [1.0, 1.0]


def test_held_out_labels(spark, data_root):
    """Calibrated on half of the labels, the verdict holds for the other half."""
    folder = f"{data_root}/sf0.01"
    labels = table(spark, folder, "labels")
    judged = quality.judge_quality(table(spark, folder, "documents"), labels.filter("doc_id % 2 = 0"))
    rows = judged.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed").groupBy("quality").agg(
        {"*": "count", "kept": "count_if"}).collect()
    kept = {r["quality"]: r["count_if(kept)"] / r["count(1)"] for r in rows}
    assert kept[1] > 0.97 and kept[0] < 0.5


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows(spark, labelled):
    good = "this text has more than ten words and none of them comes twice in a row"
    docs = spark.createDataFrame([(1, good, 0), (None, good, 0), (2, None, 0), (3, "", 0), (4, "few words", 0), (1, good, 0), (5, "a b c d e " * 9, 1)],
                                 "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 0), (9, None)] if labelled else [], "doc_id long, quality int")
    got = quality.judge_quality(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.base_failed, r.kept) for r in got) == [
        (0, False, True), (1, False, True), (1, False, True), (2, True, False), (3, True, False), (4, True, False), (5, True, False)]
    assert quality.judge_quality(docs.limit(0), labels).collect() == []
