"""Removing byte strings that occur more than once, found by suffix sorting.

Every string of ``LENGTH`` bytes is represented by the smallest hash of its
``GRAM``-byte pieces, so equal strings have the same anchor.  Strings next to
each other with one anchor form a segment.  Segments with a copy are repeated
as a whole; where segments share only their anchor, the suffixes of their
texts are sorted and neighbours' common prefixes tell which strings repeat.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import saved, with_workers

LENGTH = 400
GRAM = 64
# An anchor with more distinct segments than this has its strings counted by digest instead of sorted in one task.
MOST_SEGMENTS = 4000
# Bytes of segments whose suffixes are sorted together, apart from the last anchor's.
BLOCK = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        n = 1 << (n - 1).bit_length()
        for name, factor in (("up", _ODD), ("down", _INVERSE)):
            row = np.full(n, factor)
            row[0] = 1
            _POWERS[name] = np.multiply.accumulate(row)
    return _POWERS["up"], _POWERS["down"]


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A well mixed hash of each ``gram`` bytes in a row."""
    n = len(data)
    up, down = _powers(n + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n])))
    h = (sums[gram:] - sums[:-gram]) * down[:n - gram + 1]
    h ^= h >> np.uint64(32)
    h *= _ODD
    return h ^ (h >> np.uint64(29))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` values in a row; of equal ones the first."""
    n = len(values)
    blocks = -(-n // width)
    # The low half names the place, so of equal high halves the first is smallest.
    half = np.uint64(32)
    keyed = np.full(blocks * width, np.iinfo(np.uint64).max)
    keyed[:n] = (values >> half << half) | np.arange(n, dtype=np.uint64)
    table = keyed.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def segments(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of each run of ``length``-byte strings with one anchor."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = gram_hashes(np.frombuffer(text, np.uint8), gram)
    anchors = window_minima(hashes, length - gram + 1)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return hashes[anchors[first]].view(np.int64), first, np.r_[first[1:], len(anchors)] - 1


def suffix_order(texts: list[bytes], starts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Two-stage sort of the suffixes at the first ``starts[i]`` bytes of each text.

    Returns their positions in the joined texts (one byte lies between two
    texts) in sorted order, and where each position's text ends.  Suffixes
    smaller than their successor are sorted directly.  A scan over the buckets
    of first bytes then places the others: each follows from its successor,
    which is smaller and so has its place already.
    """
    data = b"\0".join(texts) + b"\0"
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(sizes) - 1
    begins = ends - sizes + 1
    n = len(data)
    # Ends of texts count as 0 and bytes from 1, so an end is smaller than any byte.
    symbols = np.frombuffer(data, np.uint8).astype(np.int16) + 1
    symbols[ends] = 0
    places = np.arange(n)
    change = np.append(symbols[1:] != symbols[:-1], True)
    turn = np.minimum.accumulate(np.where(change, places, n)[::-1])[::-1]
    direct = np.append(symbols[1:], 0)[turn] > symbols
    direct[ends] = True
    # Wanted suffixes, and those that their order follows from.
    wanted = begins + np.asarray(starts) - 1
    settled = np.minimum.accumulate(np.where(direct, places, n)[::-1])[::-1][wanted]
    used = np.zeros(n + 1, np.int64)
    np.add.at(used, begins, 1)
    np.add.at(used, settled + 1, -1)
    used = np.cumsum(used[:n]) > 0
    text_end = np.repeat(ends, sizes)
    small = np.flatnonzero(used & direct & (symbols > 0))
    suffixes = [data[a:b] for a, b in zip(small.tolist(), text_end[small].tolist())]
    small = small[np.array(sorted(range(len(small)), key=suffixes.__getitem__), np.int64)]
    del suffixes

    rank = np.full(n, -1)
    rank[ends] = np.arange(len(ends))
    placed, order = len(ends), []
    large = np.flatnonzero(used & ~direct)
    large = large[np.argsort(symbols[large], kind="stable")]
    values = np.arange(1, 258)
    large_cuts = np.searchsorted(symbols[large], values)
    small_cuts = np.searchsorted(symbols[small], values)

    def put(positions: np.ndarray) -> None:
        nonlocal placed
        rank[positions] = np.arange(placed, placed + len(positions))
        placed += len(positions)
        order.append(positions)

    for value in range(256):
        bucket = large[large_cuts[value]:large_cuts[value + 1]]
        now = bucket[symbols[bucket + 1] <= value]
        now = now[np.argsort(rank[now + 1])]
        while len(now):
            put(now)
            now = now[now > 0] - 1  # the same byte once more
            now = now[(symbols[now] == value + 1) & used[now]]
        put(small[small_cuts[value]:small_cuts[value + 1]])
    order = np.concatenate(order)
    return order[order - np.repeat(begins, sizes)[order] < np.repeat(np.asarray(starts), sizes)[order]], text_end


def repeated_starts(texts: list[bytes], starts: list[int], length: int) -> list[np.ndarray]:
    """For each text, which of its first ``starts[i]`` strings of ``length`` bytes start elsewhere as well."""
    order, _ = suffix_order(texts, starts)
    data = b"\0".join(texts)
    spots = order.tolist()
    # Every wanted start has ``length`` bytes left in its text, so a common prefix cannot pass its end.
    same = np.fromiter((data[a:a + length] == data[b:b + length] for a, b in zip(spots, spots[1:])), bool, max(len(spots) - 1, 0))
    flags = np.zeros(len(data) + 1, bool)
    flags[order[:-1][same]] = True
    flags[order[1:][same]] = True
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    return [flags[b:b + n] for b, n in zip(begins.tolist(), starts)]


def _runs(flags: np.ndarray) -> zip:
    """First and last position of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())


def _key(id_col: str, text_col: str) -> Column:
    """A row's key: one-to-one for whole-number ids; rows without an id are told apart by their text."""
    return F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(text_col))


def repeated_spans(rows: DataFrame, length: int = LENGTH, gram: int = GRAM, most: int = MOST_SEGMENTS) -> DataFrame:
    """``key, first, last``: starts of strings of ``length`` bytes that occur more than once, for rows ``key, text``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 1000):
                out = []
                for key, text in zip(b["key"].iloc[at:at + 1000], b["text"].iloc[at:at + 1000]):
                    data = (text or "").encode("utf-8", "surrogatepass")
                    anchor, first, last = segments(data, length, gram)
                    body = [xxhash.xxh3_64_intdigest(data[i:j + length]) for i, j in zip(first.tolist(), last.tolist())]
                    out.append((np.full(len(first), key, np.int64), anchor, np.array(body, np.uint64).view(np.int64), first, last))
                yield pd.DataFrame(dict(zip(("key", "anchor", "body", "first", "last"), map(np.concatenate, zip(*out)))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0
        for b in batches:
            for row in zip(b["anchor"], b["key"], b["first"], b["last"], b["bytes"]):
                if size > BLOCK and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield found(held)

    def found(held: list[tuple]) -> pd.DataFrame:
        flags = repeated_starts([r[4] for r in held], [r[3] - r[2] + 1 for r in held], length)
        return pd.DataFrame([(r[1], r[2] + a, r[2] + b) for r, f in zip(held, flags) for a, b in _runs(f)],
                            columns=["key", "first", "last"]).astype("int64")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, first, last, data in zip(b["key"], b["first"], b["last"], b["bytes"]):
                yield pd.DataFrame({"key": key, "first": range(first, last + 1), "digest": [
                    hashlib.blake2b(data[i:i + length], digest_size=16).digest() for i in range(last - first + 1)]})

    cuts = saved(with_workers(rows).mapInPandas(cut, "key long, anchor long, body long, first int, last int"), "segments")
    # Written first, so that the join can split an anchor with very many segments.
    anchors = saved(cuts.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("body") != F.max("body")).alias("mixed")).filter("n > 1").drop("n"), "anchors")
    shared = saved(cuts.join(anchors, "anchor"), "shared_segments")
    # Written as well: a segment with very many copies is split in the same way.
    kinds = saved(shared.filter("mixed").groupBy("anchor", "body").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last")).alias("one")), "segment_kinds")
    copied = shared.filter("mixed").join(kinds.filter("n > 1").select("anchor", "body"), ["anchor", "body"], "left_semi")
    whole = shared.filter("not mixed").unionByName(copied).select("key", "first", "last")

    crowded = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > most).alias("crowded"))
    asked = kinds.join(crowded, "anchor").groupBy(F.col("one.key").alias("key")).agg(
        F.collect_list(F.struct("anchor", "crowded", "one.first", "one.last")).alias("asked"))
    data = F.col("text").cast("binary")
    texts = rows.join(asked, "key").select("key", data.alias("data"), F.inline("asked")).select(
        "anchor", "crowded", "key", "first", "last",
        F.substring("data", F.col("first") + 1, F.col("last") - F.col("first") + length).alias("bytes"))
    texts = saved(texts, "segment_texts")
    spans = "key long, first long, last long"
    sorted_spans = texts.filter("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, spans)
    starts = saved(texts.filter("crowded").mapInPandas(digests, "key long, first long, digest binary"), "string_digests")
    twice = saved(starts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest"), "common_digests")
    counted = starts.join(twice, "digest", "left_semi").select("key", "first", F.col("first").alias("last"))
    return whole.union(sorted_spans).union(counted)


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                        gram: int = GRAM, most: int = MOST_SEGMENTS) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, kept, spans``.

    ``spans`` are the removed runs of bytes (``first``, ``past``) of the text in
    UTF-8: every byte covered by a string of ``length`` bytes that also starts
    elsewhere, in this text or another.  ``kept`` is what is left, as bytes.  A
    null text counts as empty and texts under ``length`` bytes stay whole.  Of
    repeated rows nothing that is long enough stays; an empty table gives no rows.
    """
    rows = docs.select(_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = repeated_spans(rows.select("key", "text"), length, gram, most).groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("starts"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text, starts in zip(b["doc_id"], b["text"], b["starts"]):
                data, gone = (text or "").encode("utf-8", "surrogatepass"), []
                for first, last in sorted((s["first"], s["last"]) for s in (starts if starts is not None else ())):
                    if gone and first <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], last + length)
                    else:
                        gone.append([first, last + length])
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2]))
                out.append((doc_id, len(data), kept, [{"first": a, "past": z} for a, z in gone]))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "kept", "spans"])

    schema = rows.select(
        "doc_id", F.lit(0).cast("long").alias("n_bytes"), F.lit(b"").alias("kept"),
        F.lit(None).cast("array<struct<first:bigint,past:bigint>>").alias("spans")).schema
    return rows.join(spans, "key", "left").select("doc_id", "text", "starts").mapInPandas(remove, schema)
