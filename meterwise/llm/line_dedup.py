"""Removing runs of lines that appeared before, anywhere in the corpus.

Winnowing picks the smallest line hash of every window of ``run`` lines, so
any two equal runs pick the same line.  The places of picked lines are brought
together by hash, and lines picked only once are done with.  From each of the
others the match is extended line by line to both sides, as far as a run that
holds the picked line can reach, and compared with the earliest equal run.  A
repeat of more lines has a picked line in each of its windows, so these
extensions cover it from end to end.  A long line is a run of its own, so a
passage without line breaks is found whatever stands around it.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import saved

# Shortest run of lines that counts as repeated.
RUN = 2
# A line with more words than this is a run by itself.
LONG = 50
# Scripts that put no space between words; each of their letters counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _is_long(line, words: int):
    """Whether a line has more than ``words`` words; it is read no further than that."""
    return line.rlike(rf"^\s*+(?:(?:[{_UNSPACED}]|[^\s{_UNSPACED}]++)\s*+){{{words + 1}}}")


def _hashed_lines(text, long: int):
    """Lines that hold more than white space: number, 128 bits of hash in two halves, and whether they are long."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x, i: F.struct(i.alias("n"), F.trim(x).alias("line")))
    return F.transform(F.filter(lines, lambda x: x["line"].rlike(r"\S")), lambda x: F.struct(
        x["n"].alias("n"), F.xxhash64(x["line"]).alias("hash"), F.xxhash64(F.lit(1), x["line"]).alias("check"),
        _is_long(x["line"], long).alias("long")))


def _picks(run: int):
    """Lines of ``lines`` picked by winnowing, and the long ones: ``hash, at`` and the ``size`` of the runs to look for."""
    starts = F.slice(F.sequence(F.lit(1), F.size("lines")), 1, F.greatest(F.size("lines") - run + 1, F.lit(0)))
    order = F.transform("lines", lambda x, i: F.struct(x["hash"].alias("hash"), i.alias("at"), F.lit(run).alias("size")))
    windows = F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice("order", i, run))))
    # Long lines get hashes of their own kind, so that one is shared only with an equal long line.
    alone = F.filter(F.transform("lines", lambda x, i: F.struct(
        F.when(x["long"], F.bitwise_not(x["hash"])).alias("hash"), i.alias("at"), F.lit(1).alias("size"))),
        lambda p: p["hash"].isNotNull())
    return order, F.concat(windows, alone)


def repeated_lines(docs: DataFrame, run: int = RUN, id_col: str = "doc_id", text_col: str = "text",
                   long: int = LONG) -> DataFrame:
    """``doc_id, lines``: numbers of the lines that lie in a run seen earlier; other documents have no row.

    Earlier means a smaller id (null first) or, in one document, a smaller line number.
    """
    lines = saved(docs.select(F.col(id_col).alias("doc_id"), _hashed_lines(F.col(text_col), long).alias("lines")).filter(
        F.size("lines") > 0), "line_hashes")
    order, picks = _picks(run)
    size, at = F.col("pick.size"), F.col("pick.at")
    # Each picked line with its neighbours, as far as a run that holds it can reach.
    left = F.greatest(at - size + 1, F.lit(0))
    picked = lines.withColumn("order", order).select("doc_id", "lines", F.explode(picks).alias("pick")).select(
        "doc_id", F.col("pick.hash").alias("hash"), size.alias("size"),
        F.slice("lines", left + 1, at + size - left).alias("near"))
    # The small tables are written, so that the joins can split a line that is very common.
    shared = saved(picked.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"), "shared_lines")
    matched = picked.join(shared, "hash", "left_semi")
    runs = F.transform(F.sequence(F.lit(1), F.size("near") - F.col("size") + 1), lambda s: F.slice("near", s, F.col("size")))
    extended = saved(matched.select("doc_id", F.explode(runs).alias("r")).select(
        "doc_id", F.xxhash64("r.hash").alias("run"), F.xxhash64("r.check").alias("check"), F.col("r.n").alias("numbers")),
        "line_runs")
    first = saved(extended.groupBy("run", "check").agg(F.min(F.struct("doc_id", "numbers")).alias("first"), F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").drop("n"), "first_runs")
    later = extended.join(first, ["run", "check"]).filter(F.struct("doc_id", "numbers") > F.col("first"))
    return later.select("doc_id", F.explode("numbers").alias("n")).groupBy("doc_id").agg(F.collect_set("n").alias("lines"))


def drop_repeated_lines(docs: DataFrame, run: int = RUN, id_col: str = "doc_id", text_col: str = "text",
                        long: int = LONG) -> DataFrame:
    """One row per input row: ``doc_id, n_lines, n_removed, text`` with the later repeated runs left out.

    A run is ``run`` lines in a row, or one line of more than ``long`` words.
    Lines are equal when they are so without spaces at their ends.  Blank
    lines always stay and are no part of a run.  A null text stays null, with
    one line.  Repeated rows are one document and get the same result, and so
    are rows without an id that have one text; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Rows without an id are told apart by their text.
    rows = rows.withColumn("_row", F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash")))
    gone = repeated_lines(rows, run, "_row", long=long).select(F.col("doc_id").alias("gone_row"), F.col("lines").alias("gone"))
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("gone", i))
    return rows.join(gone, F.col("_row") == F.col("gone_row"), "left").select(
        "doc_id",
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )
