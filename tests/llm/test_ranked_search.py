"""Ranked documents equal a plain scoring of every document."""
import math
import random
import re

import pytest

from meterwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def brute_force(docs, items, top):
    read = [(doc_id, terms(text)) for doc_id, text in docs]
    filled = [w for _, w in read if w]
    n, length = len(filled), sum(map(len, filled))
    result = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, found in read:
            m, score = 50 + 50 * len(found) * n // length, 0
            for term in set(terms(text)):
                tf = found.count(term)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in w for w in filled) + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        result |= {(item_id, rank, doc_id, -s) for rank, (s, _, _, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return result


@pytest.mark.parametrize("cells", [40, 4 << 20])
def test_equals_plain_scoring(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rng = random.Random(5)
    vocabulary = ["river", "Mill", "É", "été", "x1", "the", "of", "東京", "stone", "bridge", "low"]
    docs = [(i + (1 << 60), rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, range(1, 12), k=rng.randrange(40)))) for i in range(300)]
    docs += [(None, "river mill"), (7, None), (8, ""), (9, "?!"), docs[3], docs[3], (10, "stone bridge " * 2000)]
    items = [(1, "The river MILL"), (2, "été, 東京 stone stone"), (3, None), (4, "unheard"), (1, "The river MILL"), (None, "low bridge x1 of the")]
    table = spark.createDataFrame([(*d, "a") for d in docs], "doc_id long, text string, item_id string").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    want = brute_force(docs, items, 20)
    for pass_bytes in (30, 1 << 20):
        got = ranked_search.rank_documents(table, asked, 20, pass_bytes=pass_bytes).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_very_long_text_is_read_in_parts(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 5)
    sizes, starts, terms, counts = ranked_search.count_terms(["one two " * 100, None, "two"], {b"one": 0, b"two": 1})
    assert sizes.tolist() == [200, 0, 1] and starts.tolist() == [0, 2, 2, 3]
    assert terms.tolist() == [0, 1, 1] and counts.tolist() == [100, 100, 1]


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).collect() == []
    assert ranked_search.rank_documents(docs.limit(0), items).collect() == []
    assert ranked_search.rank_documents(docs, items.limit(0)).collect() == []
