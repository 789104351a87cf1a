"""Repeated strings against a count of every string, and suffix order against a plain sort."""
import random
from collections import Counter

import pytest

from meterwise.llm.repeated_bytes import drop_repeated_bytes, suffix_order


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), bytes(x for x, g in zip(d, gone) if not g), spans))
    return out


def made_up_texts(seed):
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abé ", k=rnd.randint(5, 90)))
    shared = [word() for _ in range(6)]
    texts = ["".join(rnd.choice(shared) if rnd.random() < 0.4 else word() for _ in range(rnd.randint(0, 9))) for _ in range(60)]
    return [None, "", "a" * 300, "ab" * 100, texts[3], texts[3] + "x", "é" * 40, *texts]


def test_suffixes_are_sorted():
    for seed in range(20):
        texts = [t.encode() for t in made_up_texts(seed) if t]
        starts = [max(len(t) - seed, 1) for t in texts]
        order, ends = suffix_order(texts, starts)
        data = b"\0".join(texts)
        suffixes = [data[a:ends[a]] for a in order]
        assert suffixes == sorted(suffixes) and len(set(order.tolist())) == len(order) == sum(starts)


@pytest.mark.parametrize("most", [2, 4000])
def test_removed_bytes_match_plain_count(spark, most):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(texts)], "text string, doc_id long, key string")
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.spans)) for r in drop_repeated_bytes(docs, 40, gram=8, most=most).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 40)


def test_odd_rows(spark):
    rows = [("x" * 50, 1), ("x" * 50, 1), ("y" * 39, None), ("z" * 30 + "q" * 30, None), (None, None)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    got = sorted(len(r.kept) for r in drop_repeated_bytes(docs, 40, gram=8).collect())
    assert got == [0, 0, 0, 39, 60]
    assert drop_repeated_bytes(docs.limit(0), 40, gram=8).collect() == []
