"""The documents that fit each search text best, ranked by their common words.

Each document is a vector of impacts, one for each word that a search text
holds.  The vectors are ordered by length and searched bucket by bucket: when a
bucket's longest vector cannot reach the scores found so far, the rest of the
task's documents cannot either.  Inside a bucket the search text's rarest words
bound the score, and only documents that pass are scored, in whole numbers.
"""
from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meterwise.llm.common import saved, with_workers

TOP = 50
# Bytes of search texts looked for in one pass over the documents; more take more passes.
PASS = 4 << 20
# Words looked up at once, and cells of a bucket's table of impacts.
BLOCK, CELLS = 1 << 19, 4 << 20
# Coordinates that bound a score: the heaviest words of a search text.
FOCUS = 8
# Bounds are floating-point sums; this much covers their rounding.
SLACK = 1 + 1e-9
# Capitals A-Z become small letters; of ASCII only these and digits are kept.
_TABLE = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters A-Z in either case and anything beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The words of each text by its number; those of a very long text come in several parts."""
    for i, text in enumerate(texts):
        data, at = (text or "").encode("utf-8", "surrogatepass").translate(_TABLE), 0
        while at < len(data):
            end = data.find(b" ", at + 8 * BLOCK)
            end = len(data) if end < 0 else end
            yield i, data[at:end].split()
            at = end


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)


def count_terms(texts: list[str | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many words each text has, and which of the numbered ones, how often: where each text's begin, and these."""
    sizes = np.zeros(len(texts), np.int64)
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    held, spans, total = [], [], 0

    def flush() -> None:
        found = np.fromiter(map(numbers.get, held, repeat(-1)), np.int64, len(held))
        text = np.repeat([i for i, _ in spans], [n for _, n in spans]).astype(np.int64)
        k, c = np.unique((text * len(numbers) + found)[found >= 0], return_counts=True)
        keys.append(k)
        counts.append(c)

    for i, some in _chunks(texts):
        sizes[i] += len(some)
        held += some
        spans.append((i, len(some)))
        total += len(some)
        if len(held) > BLOCK:
            flush()
            held.clear()
            spans.clear()
    flush()
    key, n = _summed(np.concatenate(keys), np.concatenate(counts))
    text, term = np.divmod(key, max(len(numbers), 1))
    return sizes, np.searchsorted(text, np.arange(len(texts) + 1)), term, n


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def _flat(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


@dataclass
class Query:
    """A search text's words with their weights, and the best documents so far."""

    terms: np.ndarray
    weights: np.ndarray
    top: int
    best: list[tuple] = field(default_factory=list)

    def __post_init__(self):
        heavy = np.argsort(-self.weights, kind="stable")
        self.terms, self.weights = self.terms[heavy], self.weights[heavy]
        self.length = math.sqrt(self.weights.sum())
        self.rest = math.sqrt(self.weights[FOCUS:].sum())

    @property
    def needed(self) -> int:
        """The score that a document must reach to get among the best."""
        return -self.best[-1][0] if len(self.best) == self.top else 1

    def search(self, impacts: np.ndarray, lengths: np.ndarray, ids: list) -> None:
        """Look through a bucket of documents, longest vectors first."""
        # Cauchy-Schwarz: no score exceeds the product of both lengths.
        near = int(np.searchsorted(-lengths, -self.needed / (self.length * SLACK), "right")) if self.length else 0
        if not near:
            return
        focus, weights = impacts[:near, self.terms[:FOCUS]].astype(np.float64), self.weights[:FOCUS]
        left = np.sqrt(np.maximum(lengths[:near] ** 2 * SLACK - focus**2 @ weights, 0))
        rows = np.flatnonzero((focus @ weights + left * self.rest) * SLACK >= self.needed)
        scores = impacts[np.ix_(rows, self.terms)].astype(np.int64) @ self.weights
        least = self.needed
        if len(scores) > self.top:
            least = max(least, int(np.partition(scores, -self.top)[-self.top]))
        good = np.flatnonzero(scores >= least)
        if len(good):
            found = [(-int(scores[g]), ids[rows[g]] is not None, ids[rows[g]]) for g in good]
            self.best = sorted(self.best + found, key=_order)[:self.top]


def _order(entry: tuple) -> tuple:
    """Best score first, then rows without id, then the smallest id."""
    score, has_id, doc_id = entry
    return (score, has_id, doc_id) if has_id else (score, has_id)


def _passes(items: DataFrame, limit: int) -> Iterator[list]:
    """The search texts in lists of at most ``limit`` bytes, or of one text."""
    held, size = [], 0
    for row in items.toLocalIterator():
        more = len((row["text"] or "").encode("utf-8", "surrogatepass"))
        if held and size + more > limit:
            yield held
            held, size = [], 0
        held.append(row)
        size += more
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text", pass_bytes: int = PASS) -> DataFrame:
    """The ``top`` documents of each search text with a score above 0: ``item_id, rank, doc_id, score``.

    The score sums, over the distinct words that both have, the word's weight
    times its impact, which grows with its count in the document and shrinks
    with the document's length.  Equal scores are ordered by id, none first.

    Null texts have no words: such documents are never found and such search
    texts find nothing.  Repeated documents are ranked each, repeated rows of
    ``items`` count once.  Without documents or items there are no rows.
    Search texts are read in passes of at most ``pass_bytes``, so that what a
    task holds does not grow with their number.
    """
    rows = with_workers(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    result = rows.join(asked.select("item_id"), F.lit(False)).select(
        "item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    for some in _passes(asked, pass_bytes):
        result = result.union(_ranked(rows, some, asked.select("item_id").schema, top))
    return result


def _ranked(rows: DataFrame, items: list, item_schema: StructType, top: int) -> DataFrame:
    spark = rows.sparkSession
    terms = [sorted(set(words(i["text"]))) for i in items]
    numbers = {w: n for n, w in enumerate(sorted({w for t in terms for w in t}))}
    shared = spark.sparkContext.broadcast(numbers)

    # Ids stay in Arrow columns, which keep large whole numbers exact beside nulls.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, starts, term, times = count_terms(b.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(n), _lists(starts, term.astype(np.int32)), _lists(starts, times)],
                ["doc_id", "n", "terms", "counts"])

    def schema(columns: str):
        more = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in columns.split(", "))]
        return rows.select("doc_id", *more).schema

    counted = saved(rows.mapInArrow(count, schema("n bigint, terms array<int>, counts array<bigint>")), "word_counts")
    size = counted.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    docs, length = size[0], size[1] or 1
    held_by = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * held_by.get(n, 0) + 1))) for n in range(len(numbers))], np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = pc.list_value_length(b.column("terms")).to_numpy()
            term, tf = _flat(b.column("terms")), _flat(b.column("counts"))
            m = 50 + 50 * b.column("n").to_numpy() * docs // length
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, sizes))
            squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[term] * impact.astype(np.float64)**2, len(sizes))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(np.sqrt(squares)), b.column("terms"),
                 _lists(np.cumsum(np.r_[0, sizes]), impact.astype(np.int32))], ["doc_id", "length", "terms", "impacts"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [np.array([shared.value[w] for w in t], np.int64) for t in terms]
        asked = [Query(at, weights[at], top) for at in places]
        bucket, kind = max(CELLS // max(len(numbers), 1), 1), None
        for b in batches:
            kind = b.schema.field("doc_id").type
            for at in range(0, len(b), bucket):
                part = b.slice(at, bucket)
                impacts = np.zeros((len(part), len(numbers)), np.int32)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("terms")).to_numpy())
                impacts[row, _flat(part.column("terms"))] = _flat(part.column("impacts"))
                lengths, ids = part.column("length").to_numpy(), part.column("doc_id").to_pylist()
                for query in asked:
                    query.search(impacts, lengths, ids)
        found = [(doc_id, i, -score) for i, q in enumerate(asked) for score, _, doc_id in q.best]
        if found:
            doc_id, item, score = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, kind), pa.array(item, pa.int32()), pa.array(score, pa.int64())], ["doc_id", "item", "score"])

    vectors = counted.filter(F.size("terms") > 0).mapInArrow(weigh, schema("length double, terms array<int>, impacts array<int>"))
    best = vectors.sortWithinPartitions(F.desc("length")).mapInArrow(search, schema("item int, score bigint"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = spark.createDataFrame([(n, i["item_id"]) for n, i in enumerate(items)],
                                  StructType([StructField("item", IntegerType()), *item_schema]))
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
