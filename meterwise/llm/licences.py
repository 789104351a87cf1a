"""Licence notices found through an index of their rarest words.

The corpus says how rare each licence word is.  A text is searched for the
rarest words of each notice; their places tell where the notice would begin,
and there all its words are compared and its key phrase must stand complete.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import saved

# Runs of digits, letters A-Z and everything beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence text by its label; ``key`` must stand word by word, of the rest ``share`` must fit."""

    label: str
    text: str
    key: str
    share: float = 0.8
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


def phrase(label: str, text: str) -> Notice:
    """A short phrase that must stand complete."""
    return Notice(label, text, text, 1.0, True)


NOTICES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
    Notice("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
)


def _array(values) -> Column:
    return F.array(*map(F.lit, values))


def _found(notice: Notice, rarity: dict[str, float]) -> Column:
    """Where a notice stands in ``hits``: an array of ``label, start, share, base``."""
    words, key = notice.words, notice.key.split()
    need = -(-len(words) * notice.share // 1)
    key_at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    # Any text with enough fitting words has one of these, the rarest.
    rare = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:int(len(words) - need) + 1]

    def starts_by(i: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == F.lit(words[i])), lambda h: h["at"] - i)

    starts = F.array_distinct(F.flatten(F.array(*map(starts_by, rare))))

    def fitting(start: Column, which: range) -> Column:
        spots = F.array(*(F.struct((start + i).alias("at"), F.lit(words[i]).alias("word")) for i in which))
        return F.size(F.array_intersect(spots, F.col("hits")))

    whole = F.filter(starts, lambda s: fitting(s, range(key_at, key_at + len(key))) == len(key))
    scored = F.transform(whole, lambda s: F.struct(
        F.lit(notice.label).alias("label"), s.cast("long").alias("start"),
        (fitting(s, range(len(words))) / len(words)).alias("share"), F.lit(notice.base).alias("base")))
    return F.filter(scored, lambda m: m["share"] * len(words) >= need - 0.001)


def licence_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_words, found``, an array of ``label, start, share, base``.

    ``start`` is the number of the notice's first word, ``share`` the part of
    its words that fit.  Letters A-Z match in either case.  A null or empty
    text has no words; repeated rows stay; an empty table gives no rows.
    """
    vocabulary = sorted({w for n in notices for w in n.words})
    hit = F.filter(
        F.transform(F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORDS), 0),
                    lambda w, i: F.struct(i.alias("at"), F.lower(w).alias("word"))),
        lambda h: h["word"].isin(vocabulary))
    words = F.size(F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORDS), 0)).cast("long")
    indexed = saved(docs.select(F.col(id_col).alias("doc_id"), words.alias("n_words"), hit.alias("hits")), "licence_words")
    counts = (indexed.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
              .groupBy("word").count().collect())  # at most one row per word of the notices
    common = {r["word"]: r["count"] for r in counts}
    rarity = {w: -common.get(w, 0) for w in vocabulary}  # the same order as inverse document frequency
    return indexed.select("doc_id", "n_words", F.concat(*(_found(n, rarity) for n in notices)).alias("found"))


def labels(found: Column) -> Column:
    """The distinct labels of an array of notices, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
