"""Planted benchmark items, whole and edited up to the limit, in made-up documents."""
import pickle
import random

import numpy as np

from meterwise.llm import decontaminate
from meterwise.llm.decontaminate import ItemIndex, contaminated, edit_distance, most_edits


def test_edit_distance_matches_dynamic_programme():
    rnd = random.Random(2)
    for _ in range(300):
        item, text = rnd.choices(range(4), k=rnd.randint(1, 9)), rnd.choices(range(4), k=rnd.randint(0, 14))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            before, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
        assert edit_distance(item, text) == min(row)


def edited(words, n, rnd, vocabulary):
    words = list(words)
    for _ in range(n):
        at, kind = rnd.randrange(len(words)), rnd.choice("idc")
        words[at:at + (kind != "i")] = [] if kind == "d" else [rnd.choice(vocabulary)]
    return words


def test_recall_of_edited_items(spark):
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6))) for _ in range(400)]
    common = vocabulary[:12]
    text = lambda n: [rnd.choice(common if rnd.random() < 0.5 else vocabulary) for _ in range(n)]
    items = [text(rnd.randint(10, 60)) for _ in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(w).title() + ".") for i, w in enumerate(items)], "item_id long, text string")
    rows, planted, clean = [], set(), 0
    for i in range(600):
        words = text(rnd.randint(20, 300))
        if i % 2:
            n = rnd.randrange(len(items))
            at = rnd.randrange(len(words))
            words[at:at] = edited(items[n], rnd.randint(0, most_edits(len(items[n]), 0.8)), rnd, vocabulary)
            planted.add((i, n))
        rows.append((" ".join(words), i, "clash"))
    got = contaminated(spark.createDataFrame(rows, "text string, doc_id long, item_id string"), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert len(found & planted) >= 0.98 * len(planted)
    assert all(r.similarity >= 0.8 for r in got) and not found - planted


def test_long_items_are_found_at_the_edit_limit():
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [rnd.choices(vocabulary, k=n) for n in (60, 100, 200, 400, 600) for _ in range(8)]
    texts = [" ".join(rnd.choices(vocabulary, k=50) + edited(w, most_edits(len(w), 0.8), rnd, vocabulary) + rnd.choices(vocabulary, k=50))
             for w in items]
    index = ItemIndex([(i, " ".join(w)) for i, w in enumerate(items)], 0.8)
    assert {(t, n) for t, n, _ in index.search(texts)} == {(i, i) for i in range(len(items))}


def test_odd_rows(spark):
    item = "one two three four five six seven"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ".."), (None, "short item")], "item_id long, text string")
    rows = [(None, 1), ("", 2), (item, 3), (item, 3), ("x " * 50_000 + item.upper(), None), ("a short, ITEM!", 5), ("short", 6)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    got = sorted(((r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()), key=str)
    assert got == sorted([(3, 1)] * 4 + [(None, 1)] * 2 + [(5, None)], key=str)
    assert contaminated(docs.limit(0), benchmark).collect() == contaminated(docs, benchmark.limit(0)).collect() == []


def test_windows_come_from_the_embedding(monkeypatch):
    rnd = random.Random(6)
    words = rnd.choices([f"w{i}" for i in range(500)], k=40)
    index = ItemIndex([(1, " ".join(words))], 0.8)
    assert list(index.search([" ".join(words)])) == [(0, 0, 0)]
    monkeypatch.setattr(ItemIndex, "collide", lambda self, group, flat, begins, ends, item, start: np.zeros(len(item), bool))
    assert not list(index.search([" ".join(words)]))


def test_one_long_item_does_not_stretch_the_others():
    short = [(i, " ".join(f"s{i * 40 + k}" for k in range(40))) for i in range(500)]
    long_text = " ".join(f"l{k}" for k in range(5000))
    index = ItemIndex([*short, (None, long_text)], 0.8)
    assert len(pickle.dumps(index)) < 20_000_000
    assert list(index.search(["before " + long_text + " after"])) == [(0, 500, 0)]


def test_benchmark_is_read_in_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BYTES_PER_PASS", 100)
    texts = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(12)]
