"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is
bound into one vector by multiplying the letters' vectors, each permuted by
its place in the run; a text is the sum of its runs' vectors, and a language
the sum of its sample texts.  A text gets the language whose vector has the
largest cosine with its own.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.common import with_workers

UNKNOWN = "und"
DIMENSIONS = 1024
SEED = 7
SYMBOLS = 64
# Sample texts are scaled to this length before they are summed, so sums are whole numbers in any order.
SCALE = 1_000_000
# Candidates beyond twice the sample, so that small samples are filled too.
SLACK = 100


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter, 1-26 for a-z, other letters share the rest."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


class Profiler:
    """Text vectors; the vectors of letter runs are made when first met."""

    def __init__(self):
        letters = np.random.default_rng(SEED).integers(0, 2, (SYMBOLS, DIMENSIONS), np.int8) * 2 - 1
        self.placed = [np.roll(letters, place, axis=1) for place in (2, 1, 0)]
        self.row = np.full(SYMBOLS**3, -1, np.int32)
        self.runs = np.empty((1 << 12, DIMENSIONS), np.int8)
        self.made = 0

    def vector(self, text: str | None) -> np.ndarray | None:
        """The summed vector of a text, or None if it has no letter."""
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        s = np.concatenate(([0], _symbols()[points], [0])).astype(np.int32)
        s = s[np.r_[True, (s[1:] != 0) | (s[:-1] != 0)]]
        if len(s) < 3:
            return None
        runs, counts = np.unique((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], return_counts=True)
        new = runs[self.row[runs] < 0]
        if len(new):
            first, second, third = self.placed
            while self.made + len(new) > len(self.runs):
                self.runs = np.concatenate((self.runs, np.empty_like(self.runs)))
            self.row[new] = np.arange(self.made, self.made + len(new))
            self.runs[self.row[new]] = first[new // SYMBOLS**2] * second[new // SYMBOLS % SYMBOLS] * third[new % SYMBOLS]
            self.made += len(new)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(runs), 4096):
            total += counts[at:at + 4096].astype(np.float32) @ self.runs[self.row[runs[at:at + 4096]]].astype(np.float32)
        return total


@dataclass(frozen=True)
class LanguageModel:
    """Language names with one unit vector each."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def predict(self, text: str | None, profiler: Profiler) -> tuple[str, float]:
        v = profiler.vector(text)
        if v is None or not self.languages:
            return UNKNOWN, 0.0
        cosines = self.vectors @ v / max(float(np.linalg.norm(v)), 1e-9)
        best = int(np.argmax(cosines))
        return self.languages[best], min(max(float(cosines[best]), 0.0), 1.0)


def learn_languages(labelled: DataFrame, sample: int = 400, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Fit one vector per language on at most ``sample`` of its texts, chosen by a hash of their ids.

    Rows without text or language are left out.  Without labelled rows the
    model has no language and predicts none.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    # Only ids whose hash lies below about twice the needed share are ranked, so a frequent language fills no task.
    ids = rows.select("doc_id", "lang")
    sizes = ids.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (ids.join(F.broadcast(sizes), "lang").filter(place * F.col("ids") <= 2 * sample + SLACK)
              .select("doc_id", "lang").distinct().withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= sample).select("doc_id", "lang"))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        profiler = Profiler()
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                v = profiler.vector(text)
                if v is not None:
                    unit = np.rint(v * (SCALE / max(float(np.linalg.norm(v)), 1e-9))).astype(np.int64)
                    totals[lang] = totals.get(lang, 0) + unit
        if totals:
            yield pd.DataFrame({"lang": list(totals), "v": [v.tolist() for v in totals.values()]})

    parts = with_workers(rows).join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").mapInPandas(
        sums, "lang string, v array<long>")
    totals = (parts.select("lang", F.posexplode("v").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("v"))
              .select("lang", "v.x").orderBy("lang").collect())
    vectors = np.array([r.x for r in totals], np.float64).reshape(-1, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return LanguageModel(tuple(r.lang for r in totals), vectors.astype(np.float32))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred, score`` of a text as a struct; ``und`` with score 0 if it is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()  # its run vectors are let go with the task
        for texts in batches:
            yield pd.DataFrame([model.predict(t, profiler) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, lang_pred, score``, from the whole text alone.

    Of equally near languages the first by name is taken.  Repeated rows stay.
    """
    found = with_workers(docs).select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), model).alias("found"))
    return found.select("doc_id", "found.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from learning: a fixed quarter, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
