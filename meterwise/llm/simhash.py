"""SimHash fingerprints and near-duplicate groups found with BK-trees."""
from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import saved, with_workers
from meterwise.llm.components import connected

SEED = 42
# Shingles whose bits are counted at once; bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, n)].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, code`` per row; a null or blank text has code 0."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "code": [fingerprint(t, shingle) for t in b["text"]]})

    rows = with_workers(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(codes, rows.select("doc_id", F.lit(0).cast("long").alias("code")).schema)


class BKTree:
    """Codes under the parent that they were compared with, keyed by their distance to it."""

    def __init__(self, root: int):
        self.codes = [root]
        self.children: list[dict[int, int]] = [{}]

    def add(self, code: int, radius: int) -> list[int]:
        """Insert ``code`` and return the positions of earlier codes within ``radius``."""
        near, todo = [], [0]
        while todo:
            node = todo.pop()
            d = (self.codes[node] ^ code).bit_count()
            if d <= radius:
                near.append(node)
            kids = self.children[node]
            todo += [kids[k] for k in range(d - radius, d + radius + 1) if k in kids]
        node = 0
        while True:
            d = (self.codes[node] ^ code).bit_count()
            if d not in self.children[node]:
                self.children[node][d] = len(self.codes)
                self.codes.append(code)
                self.children.append({})
                return near
            node = self.children[node][d]


def shard_links(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what lies within ``radius`` in one shard: at most one per code."""
    values = [int(c) & 0xFFFFFFFFFFFFFFFF for c in codes]
    tree, parent, links = BKTree(values[0]), [0], []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values[1:], 1):
        parent.append(i)
        for j in tree.add(value, radius):
            if root(j) != root(i):
                parent[root(i)] = root(j)
                links.append((int(codes[i]), int(codes[j])))
    return links


def near_codes(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``code`` values within ``radius`` bits of each other.

    Of ``radius + 2`` blocks of bits, two near codes share at least two, so each
    code goes to one shard per pair of blocks and every link is found in one of
    them.  A shard's tree is built and searched where its codes are.
    """
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]

    def bits(i: int):
        return F.shiftrightunsigned("code", cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1))

    shards = F.array(*(
        F.xxhash64(F.lit(n), bits(i), bits(j)) for n, (i, j) in enumerate(combinations(range(radius + 2), 2))
    ))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, codes = np.empty(0, np.int64), np.empty(0, np.int64)
        end = pd.DataFrame({"shard": np.empty(0, np.int64), "code": np.empty(0, np.int64)})
        for last, b in _with_end(batches, end):
            keys = np.concatenate((keys, b["shard"].to_numpy()))
            codes = np.concatenate((codes, b["code"].to_numpy()))
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
            stops = np.r_[starts[1:], len(keys)] if len(keys) else starts
            if not last:  # the last shard may go on in the next batch
                starts, stops = starts[:-1], stops[:-1]
            many = np.flatnonzero(stops - starts > 1)
            links = [x for i in many for x in shard_links(codes[starts[i]:stops[i]], radius)]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])
            done = stops[-1] if len(stops) else 0
            keys, codes = keys[done:], codes[done:]

    dealt = with_workers(codes).select(F.explode(shards).alias("shard"), "code")
    return dealt.repartition("shard").sortWithinPartitions("shard", "code").mapInPandas(search, "a long, b long")


def _with_end(batches: Iterator[pd.DataFrame], end: pd.DataFrame) -> Iterator[tuple[bool, pd.DataFrame]]:
    for b in batches:
        yield False, b
    yield True, end


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links.  Blank and
    null texts have fingerprint zero and are linked like any other.  Repeated
    rows stay, each with the same result; an empty table gives no rows.
    """
    coded = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    groups = connected(near_codes(distinct.select("code"), radius))
    placed = distinct.join(groups.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.join(smallest, "component").select("code", "component_id")
    return coded.join(ids, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
