"""Finding benchmark items inside documents, also when they were edited.

Words are the letters of the edit distance.  A passage within the allowed
edits shares three words in a row with its item, which gives the window of
the item's size to look at.  The CGK embedding, a random walk over the words,
turns few edits into few differing places; only windows that agree with the
item in all places of some random sample are compared by exact edit distance.
The longer an item, the sooner a walk over an edited copy loses its way, so
longer items get more samples.
"""
from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import with_workers

WORD = re.compile(r"\w+")
SIMILARITY = 0.8
# Benchmark text compared in one pass over the documents; more text takes more passes.
BYTES_PER_PASS = 2_000_000
WALKS, PLACES = 8, 3
SEED = 11
UNKNOWN, END = 0, 1
# Symbols of windows embedded at once.
BLOCK = 1 << 21


def most_edits(words: int, similarity: float) -> int:
    """Edited words allowed in an item; short items must match exactly."""
    return int(words * (1 - similarity) + 1e-9) if words > 5 else 0


def samples(words: int) -> int:
    """Samples a walk for items of up to ``words`` words, enough to find nearly all copies at the edit limit."""
    return max(12, words // 4)


def edit_distance(item: list[int], text: list[int]) -> int:
    """Fewest edits that turn ``item`` into some stretch of ``text`` (bit-parallel dynamic programme)."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for w in text:
        eq = masks.get(w, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & last) - bool(left & last)
        best = min(best, score)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return best


class ItemIndex:
    """The items of one pass: their word runs, embeddings and sampled places."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        found = [(i, WORD.findall((t or "").lower())) for i, t in items]
        found = [(i, w) for i, w in found if w]
        self.ids, words = [i for i, _ in found], [w for _, w in found]
        self.vocabulary = {w: n for n, w in enumerate(sorted({x for w in words for x in w}), END + 1)}
        self.items = [[self.vocabulary[x] for x in w] for w in words]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.edits = np.array([most_edits(len(w), similarity) for w in words], np.int64)
        self.base = len(self.vocabulary) + 2
        seeds: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for n, item in enumerate(self.items):
            for at in range(max(len(item) - 2, 1)):
                seeds.setdefault(tuple(item[at:at + 3]), []).append((n, at))
        self.seeds = {}
        for size in (1, 2, 3):
            keys = sorted((self.code(k), v) for k, v in seeds.items() if len(k) == size)
            if keys:
                lists = [np.array(v, np.int64).reshape(-1, 2) for _, v in keys]
                self.seeds[size] = (np.array([k for k, _ in keys], np.int64),
                                    np.cumsum([0, *map(len, lists)]), np.concatenate(lists))
        # Items of like length are embedded together, so that a long one does not stretch the others.
        self.group = np.array([(len(w) - 1).bit_length() for w in words], np.int64)
        self.row = np.zeros(len(words), np.int64)
        self.embedded, self.places = {}, {}
        for group in np.unique(self.group).tolist():
            members = np.flatnonzero(self.group == group)
            self.row[members] = np.arange(len(members))
            longest = 1 << group
            padded = np.full((len(members), longest + 1), END, np.int32)
            for row, n in enumerate(members):
                padded[row, :self.sizes[n]] = self.items[n]
            self.embedded[group] = [self.embed(padded, walk) for walk in range(WALKS)]
            self.places[group] = np.random.default_rng((SEED, group)).random((WALKS, samples(longest) * PLACES))

    def code(self, run) -> int:
        code = 0
        for w in run:
            code = code * self.base + int(w)
        return code

    def embed(self, symbols: np.ndarray, walk: int) -> np.ndarray:
        """Each row read by a walk that stays or goes on after each word, as a random bit of step and word says."""
        at, rows = np.zeros(len(symbols), np.int64), np.arange(len(symbols))
        out = np.empty((len(symbols), 2 * symbols.shape[1] - 2), np.int32)
        for step in range(out.shape[1]):
            if step % 64 == 0:
                bits = np.random.default_rng((SEED, walk, step)).integers(0, 1 << 64, self.base, np.uint64)
            out[:, step] = word = symbols[rows, at]
            at += (bits[word] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
            np.minimum(at, symbols.shape[1] - 1, out=at)
        return out

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int]]:
        """``(text, item, edits)`` for every item found in a text, by their positions."""
        coded = [[UNKNOWN, *map(self.vocabulary.get, WORD.findall(t.lower()), repeat(UNKNOWN))] if t else [UNKNOWN]
                 for t in texts]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ends = np.cumsum(sizes)
        flat = np.fromiter((w for ids in coded for w in ids), np.int64, int(sizes.sum()))
        found = [np.empty((0, 3), np.int64)]
        for size, (keys, cuts, lists) in self.seeds.items():
            known = flat[:len(flat) - size + 1] > END
            for k in range(1, size):
                known &= flat[k:len(flat) - size + 1 + k] > END
            at = np.flatnonzero(known)
            code = flat[at]
            for k in range(1, size):
                code = code * self.base + flat[at + k]
            key = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
            hit = keys[key] == code
            at, key = at[hit], key[hit]
            many = cuts[key + 1] - cuts[key]
            row = np.repeat(cuts[key] - np.cumsum(many) + many, many) + np.arange(many.sum())
            at = np.repeat(at, many)
            found.append(np.stack((np.searchsorted(ends, at, "right"), lists[row, 0], at - lists[row, 1]), axis=1))
        text, item, start = np.concatenate(found).T
        windows = np.unique(np.stack((self.group[item], text, item, start), axis=1), axis=0)
        begins = ends - sizes
        best: dict[tuple[int, int], int] = {}
        for group in np.unique(windows[:, 0]).tolist():
            text, item, start = windows[windows[:, 0] == group, 1:].T
            rows = max(BLOCK >> group, 1)
            for at in range(0, len(text), rows):
                part = slice(at, at + rows)
                near = self.collide(group, flat, begins[text[part]], ends[text[part]], item[part], start[part])
                for t, n, s in zip(text[part][near].tolist(), item[part][near].tolist(), start[part][near].tolist()):
                    most = int(self.edits[n])
                    if best.get((t, n), most + 1) > 0:
                        around = flat[max(s - 2 * most, begins[t]):min(s + self.sizes[n] + 2 * most, ends[t])]
                        edits = edit_distance(self.items[n], around.tolist())
                        if edits <= most:
                            best[t, n] = min(edits, best.get((t, n), edits))
        yield from ((t, n, edits) for (t, n), edits in best.items())

    def collide(self, group: int, flat, begins, ends, item, start) -> np.ndarray:
        """Which windows agree with their item, all of one length group, in all places of at least one sample."""
        spots = start[:, None] + np.arange((1 << group) + 1)
        inside = (spots >= begins[:, None]) & (spots < ends[:, None])
        symbols = np.where(inside, flat[np.clip(spots, 0, len(flat) - 1)], UNKNOWN)
        symbols[np.arange((1 << group) + 1) >= self.sizes[item][:, None]] = END
        near = np.zeros(len(item), bool)
        for walk in range(WALKS):
            left = np.flatnonzero(~near)
            equal = self.embed(symbols[left], walk) == self.embedded[group][walk][self.row[item[left]]]
            places = (self.places[group][walk] * 2 * self.sizes[item[left], None]).astype(np.int64)
            sampled = np.take_along_axis(equal, places, axis=1).reshape(len(left), places.shape[1] // PLACES, PLACES)
            near[left] = sampled.all(axis=2).any(axis=1)
        return near


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                 text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, edits, similarity``.

    An item of ``n`` words is found where a passage can be made from it by at
    most ``n * (1 - similarity)`` inserted, deleted or changed words; items of
    up to five words must stand exactly.  Case and punctuation do not count.
    Items and texts that are null or have no word match nothing.  Repeated
    documents are reported each, repeated items once per item row.

    The benchmark is read in passes of about BYTES_PER_PASS bytes of text, so
    what each task holds does not grow with the benchmark.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // BYTES_PER_PASS) or 1
    rows = with_workers(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = rows.select("doc_id").join(items.select("item_id"), F.lit(False)).select(
        "*", F.lit(0).cast("long").alias("edits"), F.lit(0.0).alias("similarity")).schema
    spark = docs.sparkSession
    result = None
    for n in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in sorted(chosen, key=str)], similarity))

        def find(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            items = index.value
            for b in batches:
                for at in range(0, len(b), 500):
                    doc_ids = b["doc_id"].iloc[at:at + 500].tolist()
                    hits = list(items.search(b["text"].iloc[at:at + 500].tolist()))
                    if hits:
                        yield pd.DataFrame({
                            "doc_id": [doc_ids[t] for t, _, _ in hits], "item_id": [items.ids[i] for _, i, _ in hits],
                            "edits": [e for _, _, e in hits],
                            "similarity": [1 - e / int(items.sizes[i]) for _, i, e in hits]})

        found = rows.mapInPandas(find, schema)
        result = found if result is None else result.union(found)
    return result
