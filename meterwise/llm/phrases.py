"""Mining word sequences that occur together far more often than their parts suggest.

A sample of the texts proposes frequent phrases.  A full pass then counts these
and their border, every phrase whose two longest parts were proposed.  Where
the border holds a frequent phrase the sample had missed longer ones, and
further passes count what can be built from it, until nothing new turns up.  A
last pass counts what is left as text, so the result does not rest on hashes.
"""
from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.common import saved, with_workers

LONGEST = 5
UNKNOWN = "und"
# One text in SAMPLE proposes phrases; there, half of the occurrences to be expected are enough.
SAMPLE = 16
# Bytes of text whose phrases are counted at once, and phrases that a task holds before it hands them on.
BLOCK, HELD = 4 << 20, 3 << 20
HELD_TEXTS = 200_000
# A filter has 2 ** FILTER bits whatever the size of the corpus. When crowded it lets more phrases be counted than needed.
FILTER = 27
_CHUNK = 15  # bits of a filter's row, as a power of two
_ODD = np.uint64(0x9E3779B97F4A7C15)

# Marks that end a piece become full stops, tabs become spaces and capitals A-Z small letters.
_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)


@dataclass(frozen=True)
class PhraseFilter:
    """Two bits for each phrase key put in; it never denies such a key, and seldom grants another."""

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for spot in (keys >> np.uint64(64 - FILTER), keys >> np.uint64(10) & np.uint64((1 << FILTER) - 1)):
            found &= (self.bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def filter_of(keys: DataFrame) -> PhraseFilter:
    """The filter of a table of ``key``; Spark sets the bits and the driver gets the finished 16 MB."""
    spots = F.array(F.shiftrightunsigned("key", 64 - FILTER),
                    F.shiftrightunsigned("key", 10).bitwiseAND(F.lit((1 << FILTER) - 1)))
    rows = keys.select(F.explode(spots).alias("spot")).groupBy(F.shiftright("spot", _CHUNK).alias("row")).agg(
        F.bitmap_construct_agg(F.col("spot").bitwiseAND(F.lit((1 << _CHUNK) - 1))).alias("bits")).collect()
    bits = np.zeros((1 << FILTER - _CHUNK, 1 << _CHUNK - 3), np.uint8)
    for r in rows:
        bits[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return PhraseFilter(bits.ravel())


class Words:
    """The words of some text of one language, with full stops between its pieces."""

    def __init__(self, lang: str, data: bytes):
        self.tokens = data.replace(b".", b" . ").split()
        coded = pa.array(self.tokens, pa.binary()).dictionary_encode()
        known = coded.dictionary.to_pylist()
        self.codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        seed, digest = zlib.crc32(lang.encode()), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(w, seed) for w in known), np.uint64, len(known))
        self.hashes = _sized(hashes, 1)[self.codes]
        self.places = np.flatnonzero(np.array([w != b"." for w in known], bool)[self.codes])

    def grow(self, known: PhraseFilter | None, before: PhraseFilter | None = None) -> Iterator[tuple]:
        """``length, places, keys`` of the phrases whose longest parts are ``known`` and were not so ``before``.

        Without ``known`` every phrase comes.  Pieces stay apart, since full stops are never known.
        """
        keys, at, n = self.hashes.copy(), self.places, len(self.codes)
        counted = np.full(len(at), before is not None)
        for length in range(1, LONGEST + 1):
            now = keys[at]
            yield length, at[~counted], now[~counted]
            if length == LONGEST:
                return
            alive, old = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
            alive[at] = True if known is None else known.has(now)
            if before is not None:
                old[at] = counted & before.has(now)
            at = np.flatnonzero(alive[:-1] & alive[1:])
            counted = old[at] & old[at + 1]
            keys[at] = _sized((keys[at] ^ (keys[at] >> np.uint64(31))) * _ODD + self.hashes[at + length], length + 1)


def _sized(keys: np.ndarray, length: int) -> np.ndarray:
    """Well mixed keys with the phrase's length in the last three bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * _ODD
    return (keys ^ (keys >> np.uint64(29))) & np.uint64(2**64 - 8) | np.uint64(length)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The words of all texts by language, about BLOCK bytes at once, cut between pieces."""
    for b in batches:
        for lang, texts in b.groupby("lang")["text"]:
            data = ".".join(texts).encode("utf-8", "surrogatepass").translate(_TABLE)
            at = 0
            while at < len(data):
                end = data.find(b".", at + BLOCK)
                end = len(data) if end < 0 else end
                yield lang, Words(lang, data[at:end])
                at = end + 1


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys put together and their counts summed."""
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(where, np.concatenate(counts), len(distinct)).astype(np.int64)


def phrase_counts(texts: DataFrame, known: PhraseFilter | None, before: PhraseFilter | None = None) -> DataFrame:
    """``key, n``: how often each phrase that :meth:`Words.grow` gives occurs in ``texts`` (``lang, text``)."""
    context = texts.sparkSession.sparkContext
    filters = context.broadcast((known, before))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = [], []

        def out() -> pd.DataFrame:
            return pd.DataFrame({"key": keys[0].view(np.int64), "n": counts[0]})

        for _, words in _blocks(batches):
            for _, _, found in words.grow(*filters.value):
                distinct, n = np.unique(found, return_counts=True)
                keys.append(distinct)
                counts.append(n)
            if sum(map(len, keys)) > HELD:
                (k, c) = _tally(keys, counts)
                keys, counts = [k], [c]
                if len(k) > HELD // 2:
                    yield out()
                    keys, counts = [], []
        if keys:
            (k, c) = _tally(keys, counts)
            keys, counts = [k], [c]
            yield out()

    return with_workers(texts).mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_keys(texts: DataFrame, least: int, sample: int = SAMPLE) -> DataFrame:
    """``key`` of every phrase that occurs at least ``least`` times, and hardly any other."""
    few = texts.filter(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0)
    proposed = saved(phrase_counts(few, None).filter(F.col("n") >= max(least // (2 * sample), 2)).select("key"), "proposed_phrases")
    known, before, found = filter_of(proposed.filter(F.col("key").bitwiseAND(F.lit(7)) < LONGEST)), None, None
    while True:
        new = saved(phrase_counts(texts, known, before).filter(F.col("n") >= least).select("key"), "frequent_phrases")
        found = new if found is None else found.union(new)
        more = filter_of(new.filter(F.col("key").bitwiseAND(F.lit(7)) < LONGEST)).bits | known.bits
        if np.array_equal(more, known.bits):  # no frequent phrase was missing: the border is closed
            return found
        before, known = known, PhraseFilter(more)


def frequent_phrases(docs: DataFrame, least: int = 100, text_col: str = "text", lang_col: str = "lang",
                     sample: int = SAMPLE) -> DataFrame:
    """``lang, phrase, words, n``: phrases of up to five words and how often each occurs, if at least ``least`` times.

    The row with the empty phrase holds the number of all words of the language.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = texts.sparkSession.sparkContext.broadcast(filter_of(frequent_keys(texts, least, sample)))

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()

        def out() -> pd.DataFrame:
            rows = [(*k, n) for k, n in held.items()]
            return pd.DataFrame(rows, columns=["lang", "phrase", "words", "n"])

        for lang, words in _blocks(batches):
            held[lang, b"", 0] += len(words.places)
            # Numbers that stand for the same phrase exactly, made longer word by word.
            same, size = words.codes.copy(), int(words.codes.max(initial=0)) + 1
            for length, at, keys in words.grow(known.value):
                if length > 1:
                    same[at] = np.unique(same[at] * size + words.codes[at + length - 1], return_inverse=True)[1]
                at = at[known.value.has(keys)]
                _, first, counts = np.unique(same[at], return_index=True, return_counts=True)
                for i, n in zip(at[first].tolist(), counts.tolist()):
                    held[lang, b" ".join(words.tokens[i:i + length]), length] += n
            if len(held) > HELD_TEXTS:
                yield out()
                held.clear()
        if held:
            yield out()

    named = with_workers(texts).mapInPandas(name, "lang string, phrase binary, words int, n long")
    return named.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(
        F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 sample: int = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language that are most unlike chance: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to five words stands ``a`` times, at least ``least``.  Cut
    in two, its parts stand ``l`` and ``r`` times among the language's ``n``
    words, and ``score`` is 1000 * a * n / (l * r), rounded down, for the cut
    that makes it smallest (ties: the earliest).  Phrases that never stand
    outside one longer phrase are left out.  Equal scores are ordered by ``a``,
    largest first, then by phrase.

    Texts are split at punctuation and line ends; letters A-Z match in either
    case.  A null text has no words, a null language is ``und``; repeated rows
    count each; an empty table gives no rows.  Other columns are not read.
    """
    counts = saved(frequent_phrases(docs, least, text_col, lang_col, sample), "phrase_counts")
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("total"))
    parts = counts.filter("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = counts.filter("words > 1").withColumnRenamed("n", "a").withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - words)").alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": part, "times": name}), ["lang", part])
    cuts = saved(cuts, "phrase_cuts")
    # If any longer phrase stands as often, so does one that is a single word longer.
    inside = cuts.filter("k = words - 1 and l = a").select("lang", F.col("head").alias("phrase")).union(
        cuts.filter("k = 1 and r = a").select("lang", F.col("tail").alias("phrase"))).distinct()
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * total) div (cast(l as decimal(38, 0)) * r)")
    best = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
