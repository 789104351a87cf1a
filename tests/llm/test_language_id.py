"""Held-out accuracy on invented languages, and defined results for odd rows."""
import random

from pyspark.sql import functions as F

from meterwise.llm.language_id import held_out, identify, learn_languages

# Made-up languages: words are put together from a few syllables each.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ür", "ig"], "cc": ["ón", "ca", "el", "tu"]}
SCHEMA = "lang string, text string, doc_id long, score string"


def invented(n):
    rnd = random.Random(3)
    for i in range(n):
        lang = rnd.choice(sorted(SYLLABLES))
        yield lang, " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(40)), i, "clash"


def test_held_out_texts_are_recognised(spark):
    docs = spark.createDataFrame(list(invented(300)), SCHEMA)
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))), sample=50)
    got = identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").filter(held_out(F.col("doc_id")))
    rows = got.collect()
    assert len(rows) > 40 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame(list(invented(60)), SCHEMA)
    model = learn_languages(docs)
    odd = [("aa", None, 1, None), (None, "", 2, None), (None, "12 .. \n", 3, None), (None, "k", None, None),
           (None, "漢字 かな", 5, None), (None, "kalo " * 100_000, 5, None), (None, "kalo " * 100_000, 5, None)]
    got = identify(spark.createDataFrame(odd, SCHEMA), model).collect()
    assert [r.lang_pred for r in got][:3] == ["und"] * 3 and [r.score for r in got][:3] == [0.0] * 3
    assert all(r.lang_pred in SYLLABLES for r in got[3:]) and [r.lang_pred for r in got[5:]] == ["aa"] * 2
    assert identify(docs.limit(0), model).collect() == []
    blank = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify(docs, blank).collect()} == {"und"}
