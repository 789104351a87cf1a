"""Phrases and their counts equal a plain count over all word sequences."""
import random
import re
from collections import Counter

import pandas as pd
import pytest

from meterwise.llm import phrases

CAPITALS = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def brute_force(rows, least, top):
    """Every phrase counted and compared directly, from the definition."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    result = []
    for key, a in found.items():
        lang, words = key[0], key[1:]
        longer = (k for k in found if k[0] == lang and len(k) > len(key) and found[k] >= a)
        if any(k[i:i + len(words)] == words for k in longer for i in range(1, len(k) - len(words) + 1)):
            continue
        cuts = []
        for k in range(1, len(words)):
            head, tail = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * totals[lang] // (head * tail), k, head, tail))
        score, _, head, tail = min(cuts)
        result.append((lang, -score, -a, " ".join(words).encode(), head, tail))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, head, tail in sorted(result):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, head, tail, totals[lang], -score))
    return ranked


def made_up_rows(seed):
    """Made-up texts in which some phrases return, with odd characters between the words."""
    rng = random.Random(seed)
    words = ["New", "york", "É", "é", "the", "of", "東京", "a b", "x-y", "\U0001f600", "it"]
    fixed = ["in New York it is", "the City of the", "one two three four five six"]
    rows = []
    for _ in range(60):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0c"]) for p in parts)))
    return [*rows, rows[0], ("en", None), ("en", ""), ("de", " \t.;"), (None, "und")]


@pytest.mark.parametrize("sample", [1, 4, 1000])
def test_equals_a_plain_count(spark, sample):
    rows = made_up_rows(sample)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = phrases.collocations(docs, least=4, top=30, sample=sample).collect()
    want = brute_force(rows, 4, 30)
    assert len(want) > 30
    assert sorted(tuple(r) for r in got) == want


def test_long_text_is_cut_between_pieces(monkeypatch):
    frame = pd.DataFrame({"lang": ["en"], "text": ["red green blue. " * 50 + "green blue red"]})
    monkeypatch.setattr(phrases, "BLOCK", 40)
    blocks = [words for _, words in phrases._blocks([frame])]
    assert len(blocks) > 10 and sum(len(w.places) for w in blocks) == 153


def test_large_products_stay_exact(spark):
    row = spark.sql("select (cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r) as score "
                    "from values (999999999989L, 99999999999973L, 1999999999993L, 7999999999971L) as t(a, n, l, r)").first()
    assert row.score == 1000 * 999999999989 * 99999999999973 // (1999999999993 * 7999999999971)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
