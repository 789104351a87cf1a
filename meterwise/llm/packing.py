"""Packing tokenised documents into training sequences with little padding.

Each partition keeps a fixed number of open sequences.  A document goes into
the one that it fills best; when it fits none, the fullest is closed.  What is
still open at the end is merged over partitions.
"""
from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.common import saved, with_workers
from meterwise.llm.word_tokens import WordTokenizer

LENGTH = 4096
OPEN = 64
# A gap of fewer ids is padded; a larger one is filled with the start of the next document.
MIN_PIECE = 32
END_ID = 2
# Pieces of unfinished sequences that one task merges.
MERGE_ROWS = 4000
# Pieces of full sequences that a task holds before it hands them on.
HELD = 1000
PIECE = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Open sequences of one partition, sorted by how many ids they hold."""

    def __init__(self, base: int, length: int = LENGTH, open_sequences: int = OPEN, min_piece: int = MIN_PIECE):
        self.next_id, self.length, self.most, self.min_piece = base, length, open_sequences, min_piece
        self.fill: list[tuple[int, int]] = []
        self.pieces: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []

    def _put(self, sequence: int | None, used: int, piece: tuple, size: int) -> None:
        if sequence is None:
            sequence, self.next_id = self.next_id, self.next_id + 1
            self.pieces[sequence] = []
        self.pieces[sequence].append((*piece, sequence, used))
        if used + size == self.length:
            self.closed += self.pieces.pop(sequence)
        else:
            insort(self.fill, (used + size, sequence))

    def add(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        """Place ``ids``, which begin ``start`` ids into their document."""

        def piece(a: int, b: int) -> tuple:
            return doc_id, start + a, ids[a:b], doc_tokens

        at, n = 0, len(ids)
        while n - at >= self.length:
            self._put(None, 0, piece(at, at + self.length), self.length)
            at += self.length
        if at == n:
            return
        best = bisect_left(self.fill, (self.length - (n - at) + 1, -1)) - 1
        if best < 0 and len(self.fill) == self.most:
            used, sequence = self.fill.pop()
            gap = self.length - used
            if gap >= self.min_piece:
                self._put(sequence, used, piece(at, at + gap), gap)
                at += gap
            else:
                self.closed += self.pieces.pop(sequence)
            best = bisect_left(self.fill, (self.length - (n - at) + 1, -1)) - 1
        if best >= 0:
            used, sequence = self.fill.pop(best)
            self._put(sequence, used, piece(at, n), n - at)
        else:
            self._put(None, 0, piece(at, n), n - at)


def _table(pieces: list[tuple], keep_ids: bool) -> pd.DataFrame:
    doc, start, ids, tokens, sequence, offset = zip(*pieces) if pieces else [()] * 6
    raw = [np.ascontiguousarray(x, "<u4").tobytes() for x in ids]
    return pd.DataFrame({
        "doc_id": pd.Series(doc, dtype=object), "start": np.array(start, np.int64),
        "length": np.array([len(x) // 4 for x in raw], np.int64),
        "ids_crc32": np.array([zlib.crc32(x) for x in raw], np.int64), "doc_tokens": np.array(tokens, np.int64),
        "sequence_id": np.array(sequence, np.int64), "offset": np.array(offset, np.int64),
        "ids": pd.Series(raw if keep_ids else [None] * len(raw), dtype=object)})


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizer file, by default
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.  A document's ids end
    with id 2, so a null or empty text has one id.  Each id lies in exactly one
    piece; a document longer than a sequence is cut.  Repeated rows are packed
    each, and an empty table gives no pieces.  Sequence ids are unique, not dense.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[id_col].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32)
        tokens = WordTokenizer.shared(path)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for at, ids in tokens.encode(batch.column(1)):
                ids = np.append(ids, END_ID)
                packer.add(doc_ids[at], 0, ids, len(ids))
                if len(packer.closed) >= HELD:
                    yield from to_arrow(packer.closed, False)
                    packer.closed = []
        tokens.forget_rare()
        yield from to_arrow(packer.closed, False)
        yield from to_arrow([p for pieces in packer.pieces.values() for p in pieces], True)

    def to_arrow(pieces: list[tuple], keep_ids: bool) -> Iterator[pa.RecordBatch]:
        if pieces:
            yield pa.RecordBatch.from_pandas(_table(pieces, keep_ids), schema=arrow, preserve_index=False)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer((1 << 62) + (TaskContext.get().partitionId() << 32), open_sequences=1, min_piece=1)
        for batch in batches:
            for r in batch.to_pylist():
                packer.add(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])
            yield from to_arrow(packer.closed, False)
            packer.closed = []
        yield from to_arrow([p for pieces in packer.pieces.values() for p in pieces], False)

    schema = f"{PIECE.format(kind)}, ids binary"
    rows = with_workers(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    arrow = pa.schema([("doc_id", _arrow_type(rows))] + [
        (c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    ] + [("ids", pa.binary())])
    placed = saved(rows.mapInArrow(place, schema), "pieces")
    unfinished = placed.filter("ids is not null")
    tasks = unfinished.count() // MERGE_ROWS + 1
    merged = unfinished.repartition(tasks, "sequence_id").sortWithinPartitions(
        F.desc("length"), "sequence_id", "offset").mapInArrow(merge, schema)
    return placed.filter("ids is null").drop("ids").unionByName(merged.drop("ids"))


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["doc_id"].dataType)
