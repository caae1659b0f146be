"""Tokenising documents and packing them into sequences of a fixed length.

Texts are tokenised whole, where they are.  Packing is online best
fit with a bounded number of open sequences: each piece goes to the open sequence it fills
best; when too many are open, the fullest one closes.  Its state has a fixed size, so a
task packs any number of pieces in one pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tokens import byte_level

SEQUENCE_TOKENS = 1024
#: Id that ends every document.
END_ID = 2
OPEN_SEQUENCES = 1000

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, model: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """The token ids of every document (``doc_id``, ``text``) and the end id, in pieces.

    A document longer than ``limit`` is cut into full pieces, of which the first may be
    shorter; each other one is a single piece.  A null text counts as empty: one piece with
    only the end id.  The strings of special tokens get their ids.  Columns: ``doc_id``, ``piece`` from 0, ``start`` (ids before it),
    ``length``, ``ids_crc32`` and, on request, ``ids``.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        tokenizer = byte_level(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                cols: list[list] = [[], [], [], [], [], []]
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = tokenizer.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    start, stop, piece = 0, total % limit or limit, 0
                    while start < total:
                        own = ids[4 * start: 4 * stop]
                        row = (doc, piece, start, stop - start, zlib.crc32(own))
                        for col, value in zip(cols, row):
                            col.append(value)
                        if with_ids:
                            cols[5].append(np.frombuffer(own, dtype="<i4"))
                        start, stop, piece = stop, stop + limit, piece + 1
                arrays = [pa.array(c, type=t) for c, t in zip(cols, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays.append(pa.array(cols[5], type=pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE + (", ids array<int>" if with_ids else ""))


class OpenSequences:
    """At most ``most`` open sequences of ``limit`` places, found by their free space.

    Bit f of ``levels`` is set while some open sequence has f free places."""

    def __init__(self, limit: int, most: int):
        self.limit, self.most = limit, most
        self.levels, self.open, self.made = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(limit + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.levels &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``size`` ids."""
        fitting = self.levels >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open >= self.most:
                self._take((self.levels & -self.levels).bit_length() - 1)
            sequence, free = self.made, self.limit
            self.made += 1
        left = free - size
        if left:
            self.by_free[left].append(sequence)
            self.levels |= 1 << left
            self.open += 1
        return sequence, self.limit - free


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece``, ``length`` of 1 to ``limit``) plus
    ``sequence_id`` and ``offset``, their place in it.

    Pieces are dealt by a hash of their document, so each task sees all sizes mixed and a
    repeated attempt packs alike.  Adaptive execution joins small partitions, which leaves
    few half-filled last sequences.  An empty table gives an empty one."""
    columns = pieces.columns
    lengths = columns.index("length")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        bins = OpenSequences(limit, most_open)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column(lengths).to_pylist()]
            arrays = [*batch.columns, pa.array([first + s for s, _ in placed], type=pa.int64()),
                      pa.array([o for _, o in placed], type=pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "sequence_id", "offset"])

    dealt = pieces.repartition("doc_id").sortWithinPartitions(F.xxhash64("doc_id", "piece"))
    return dealt.mapInArrow(fill, schema)
