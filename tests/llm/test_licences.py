"""Licence phrases against a direct search through the words."""
import re

from meterwise.llm.licences import NOTICES, licence_notices

TEXTS = [
    None, "", "Under the MIT License.", "under the\nmit-license under THE MIT LICENSE", "under the mitt license",
    "Apache License, Version 2.0", "apache license version 20", "CC BY-NC 4.0 cc.by.nc", "by nc cc", "é under the mit license é",
    "x " * 30_000 + "cc by nc", "Licensed under the GNU General Public License, version 3.", "general gnu public license",
    "Redistribution and use in source and binary forms, with or without changes, are permitted",
    "mit " * 500 + "under the mit license",
]


def test_phrases_match_direct_search(spark):
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(TEXTS)], "text string, doc_id long, hits string")
    got = {r.doc_id: r for r in licence_notices(docs).collect()}
    for i, text in enumerate(TEXTS):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        want = sorted((n.label, s) for n in NOTICES if n.base for s in range(len(words)) if words[s:s + len(n.words)] == n.words)
        assert got[i].n_words == len(words)
        assert sorted((m.label, m.start) for m in got[i].found if m.base) == want
    assert [m.label for m in got[11].found] == ["gpl"] and not got[12].found
    assert [(m.label, round(m.share, 2)) for m in got[13].found] == [("bsd", 0.93)]


def test_odd_tables(spark):
    docs = spark.createDataFrame([("under the mit license", None)] * 2, "text string, doc_id long")
    assert [len(r.found) for r in licence_notices(docs).collect()] == [1, 1]
    assert licence_notices(docs.limit(0)).collect() == []
