"""Repeated runs of lines against a direct search for earlier equal runs."""
import random

import pytest

from meterwise.llm.line_dedup import drop_repeated_lines


def plain(docs, run):
    seen, out = set(), {}
    for doc_id in sorted(docs):
        lines = (docs[doc_id] or "").split("\n")
        full = [(i, x.strip(" ")) for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for s in range(len(full) - run + 1):
            key = tuple(x for _, x in full[s:s + run])
            if key in seen:
                gone |= {i for i, _ in full[s:s + run]}
            seen.add(key)
        text = docs[doc_id] and "\n".join(x for i, x in enumerate(lines) if i not in gone)
        out[doc_id] = (len(lines), len(gone), text)
    return out


@pytest.mark.parametrize("run", [1, 2, 4])
def test_runs_match_direct_search(spark, run):
    rnd = random.Random(run)
    docs = {i: "\n".join(rnd.choice("abcdefghijkl ") * rnd.randint(1, 2) for _ in range(rnd.randint(1, 12))) for i in range(80)}
    docs |= {100: None, 101: "", 102: "\n\n", 103: "long line " * 30_000 + "\na\nb"}
    df = spark.createDataFrame([(t, i, "clash") for i, t in docs.items()], "text string, doc_id long, lines string")
    assert {r.doc_id: tuple(r)[1:] for r in drop_repeated_lines(df, run).collect()} == plain(docs, run)


def test_odd_rows(spark):
    df = spark.createDataFrame([("a\nb", 1), ("a\nb", 1), ("a\nb\nc", None), ("a\nb", 2)], "text string, doc_id long")
    got = sorted(((r.doc_id, r.text) for r in drop_repeated_lines(df).collect()), key=str)
    assert got == sorted([(None, "a\nb\nc"), (1, ""), (1, ""), (2, "")], key=str)
    assert drop_repeated_lines(df.limit(0)).collect() == []


def test_rows_without_id_are_told_apart(spark):
    df = spark.createDataFrame([(None, "k\np\nq"), (None, "p\nq\nonly here"), (1, "p\nq\nx")], "doc_id long, text string")
    got = {r.text for r in drop_repeated_lines(df).collect()}
    assert got in ({"k\np\nq", "only here", "x"}, {"k", "p\nq\nonly here", "x"})


def test_long_line_is_a_run_by_itself(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    short = " ".join(f"w{i}" for i in range(50))
    unspaced = "\u6c34" * 51
    docs = {1: f"a\n{passage}\nb", 2: f"c\n {passage}\nd", 3: passage, 4: f"{short}\ne", 5: f"{short}\nf", 6: short,
            7: unspaced, 8: f"g\n\n{unspaced}", 9: f"h\n{passage}\ni\n{passage}"}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in drop_repeated_lines(df).collect()}
    assert got == {i: (0, t) for i, t in docs.items()} | {2: (1, "c\nd"), 3: (1, ""), 8: (1, "g\n"), 9: (2, "h\ni")}
