"""Exact groups against a plain Python grouping of the same small rows."""
import hashlib
import re
from collections import defaultdict

import pytest

from meterwise.llm.exact_dedup import equal_texts

SCHEMA = "text string, doc_id long, body string, piece int"


def plain(rows):
    groups = defaultdict(list)
    for text, doc_id, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), doc_id))
    out = {}
    for body, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(body.encode()).hexdigest())
    return out


def test_groups_match_plain_grouping(spark):
    texts = ["a b", "ab", " a\tb\r\n", None, "", " \n", "é b", "éb", "éb", "x" * 50_000, "x" * 50_000 + " ",
             "a b", "unique"] + ["hot text"] * 300 + ["hot  text"] * 3
    rows = [(t, 1000 - i, "clash", 7) for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[1:] for r in equal_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain(rows)


def test_repeated_rows_keep_one(spark):
    rows = [("same", 1, None, None)] * 3 + [("same", None, None, None)]
    got = equal_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.keep_id for r in got] == [1] * 4 and sum(r.kept for r in got) == 1


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_and_null_tables(spark, rows):
    got = equal_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in got] == [(None, 1, True)] * len(rows)
