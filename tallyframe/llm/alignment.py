"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes, so two tokens are linked where their byte ranges overlap.
Texts are aligned in blocks.  An index of a block keeps, for each linked pair of ids, a
bitmap of the documents that hold it, without its empty bytes, and further bitmaps (planes)
for the binary digits of how often more than once they hold it.  Counting the bits of the
joined bytes gives a pair's documents, and Spark adds these over all blocks.  The counts then
return to the blocks, whose bitmaps spread them over the documents.

Neither tokenizer joins characters across a single blank or line end between other
characters, so texts are cut there and each distinct part of a block is aligned once.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tokens import byte_level
from tallyframe.llm.words import blocks
from tallyframe.session import fresh_dir

#: Bytes of text that are indexed together.
BLOCK_BYTES = 6 << 20
#: Documents of a block, so that the place of a bitmap's byte fits into 16 bits.
BLOCK_DOCS = 1 << 16

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
_BLANK = "▁"
#: What follows an id in a text of groups: within a side, between sides, and after the group.
_MARKS = ",|;"


def parts(text: str) -> list[str]:
    """Keys of the parts of ``text`` after a blank; :func:`part` turns a key into its part."""
    words = text.split()
    # Single blanks and line ends between words, and nothing else that is white.
    even = len(" ".join(words)) == len(text) and len(words) == text.count(" ") + text.count("\n") + 1 and "\0" not in text
    return text.replace("\n", " \n").split(" ") if even else ["\0" + p for p in _CUT.split(" " + text)]


def part(key: str) -> str:
    return key[1:] if key[0] == "\0" else key if key[0] == "\n" else " " + key


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths, dtype=np.int64)


def _listed(values: pa.Array) -> pa.Array:
    """``values`` as the only row of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class Aligner:
    """Aligns texts cut by a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, byte_model: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = byte_level(byte_model), SentencePieceProcessor(model_proto=piece_model)
        size = self.b.get_piece_size()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_BLANK, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(size)))]
        self.b_length = np.array([len(x) for x in self.b_bytes])
        #: An id as text, followed by each of the marks.
        self.marked = [f"{i}{mark}" for i in range(max(size, self.a.n_vocab)) for mark in _MARKS]
        self.a_length = np.zeros(self.a.n_vocab, dtype=np.int64)
        for i in range(self.a.n_vocab):
            try:
                self.a_length[i] = len(self.a.decode_single_token_bytes(i))
            except KeyError:  # an id without a token
                pass

    def _pieces(self, texts: list[str]) -> list[list[int]]:
        """Ids of B.  It puts a blank before a text; one that starts otherwise loses it again."""
        found = self.b.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        return [ids if t[0] == " " else ids[1:] for t, ids in zip(texts, found)]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Per text: ``whole`` (both tokenizers keep its bytes), tokens ``n_a`` and ``n_b``, and
        ``groups`` as text, each closed; ``pairs`` and their ``owner`` text for every link."""
        b_ids = self._pieces(texts)
        raw = [t.encode() for t in texts]
        whole = [b"".join(map(self.b_bytes.__getitem__, ids)) == r for ids, r in zip(b_ids, raw)]
        b_ids = [ids if w else [] for ids, w in zip(b_ids, whole)]
        a_ids = [self.a.encode_ordinary(t) if w else [] for t, w in zip(texts, whole)]
        n_a, n_b = (np.fromiter(map(len, x), dtype=np.int64, count=len(texts)) for x in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(x), dtype=np.int64) for x in (a_ids, b_ids))
        a_end, b_end = _ends(self.a_length[a]), _ends(self.b_length[b])
        ends = np.sort(np.concatenate((a_end, b_end)), kind="stable")
        shared = ends[1:][ends[1:] == ends[:-1]]
        ends = ends[_first(ends)]
        # The bytes up to an end and after the one before it belong to one token of each side.
        links_a, links_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        text_a = np.repeat(np.arange(len(texts)), n_a)
        # A group's ids follow each other: those of A, then those of B.
        a_stop, b_stop = np.searchsorted(a_end, shared) + 1, np.searchsorted(b_end, shared) + 1
        group_a, group_b = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        listed = np.zeros(len(a) + len(b), dtype=np.int64)
        listed[np.arange(len(a)) + np.append(0, b_stop)[group_a]] = a * len(_MARKS)
        listed[np.arange(len(b)) + a_stop[group_b]] = b * len(_MARKS)
        listed[a_stop + np.append(0, b_stop)[:-1] - 1] += 1
        listed[a_stop + b_stop - 1] += 2
        marked, stops = list(map(self.marked.__getitem__, listed.tolist())), _ends(n_a + n_b).tolist()
        groups = ["".join(marked[i:j]) for i, j in zip([0, *stops], stops)]
        return {"whole": np.array(whole, dtype=bool), "n_a": n_a, "n_b": n_b, "groups": groups,
                "n_groups": np.bincount(text_a[a_stop - 1], minlength=len(texts)),
                "pairs": a[links_a] << 32 | b[links_b], "owner": text_a[links_a]}


def _first(*sorted_by: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts."""
    changed = np.logical_or.reduce([x[1:] != x[:-1] for x in sorted_by])
    return np.flatnonzero(np.concatenate(([True], changed))[: len(sorted_by[0])])


def bitmaps(pair: np.ndarray, doc: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """An index of postings sorted by pair and document: the pairs, their numbers of documents
    and the planes.  A plane has each pair's number of bytes, their places and their bits."""
    pairs = pair[_first(pair)]
    at = np.searchsorted(pairs, pair)
    planes, documents = [], np.zeros(len(pairs), dtype=np.int64)
    more = times - 1
    digits = int(more.max()).bit_length() if len(more) else 0
    for chosen in (np.ones(len(pair), dtype=bool), *((more >> i & 1).astype(bool) for i in range(digits))):
        of, where = at[chosen], doc[chosen] >> 3
        new = _first(of, where)
        bits = np.bitwise_or.reduceat(np.left_shift(1, doc[chosen] & 7).astype(np.uint8), new) if len(new) else np.zeros(0, dtype=np.uint8)
        if not planes:
            np.add.at(documents, of[new], np.bitwise_count(bits))
        planes.append((np.bincount(of[new], minlength=len(pairs)).astype(np.int32), where[new].astype(np.uint16), bits))
    return pairs, documents, planes


def spread(values: list[np.ndarray], planes: list[tuple], docs: int) -> list[np.ndarray]:
    """For each document, the sum over its links of each of the pairs' ``values``."""
    sums = [np.zeros(docs, dtype=np.int64) for _ in values]
    for level, (sizes, where, bits) in enumerate(planes):
        of = np.repeat(np.arange(len(sizes)), sizes)
        for bit in range(8):
            held = np.flatnonzero(bits >> bit & 1)
            doc = where[held].astype(np.int64) * 8 + bit
            for total, value in zip(sums, values):
                np.add.at(total, doc, value[of[held]] << max(level - 1, 0))
    return sums


_DOCS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_PLANES = "sizes binary, places binary, bits binary"


def _index(byte_model: str, piece_model: bytes):
    """The task function that aligns texts (doc_id, text) and gives one row per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_model, piece_model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, stop in blocks(np.array([len(t.encode()) for t in texts]), BLOCK_BYTES):
                for lo in range(start, stop, BLOCK_DOCS):
                    hi = min(stop, lo + BLOCK_DOCS)
                    yield _block(aligner, block, batch.column(0).slice(lo, hi - lo), texts[lo:hi])
                    block += 1

    return run


def _block(aligner: Aligner, number: int, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    known: dict[str, int] = defaultdict(count().__next__)
    cut = [np.array(list(map(known.__getitem__, parts(t))) if t else [], dtype=np.int64) for t in texts]
    found = aligner.align([part(k) for k in known])
    whole = [len(c) > 0 and bool(found["whole"][c].all()) for c in cut]
    cut = [c if w else c[:0] for c, w in zip(cut, whole)]
    sizes = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
    doc, of = np.repeat(np.arange(len(cut)), sizes), np.concatenate([*cut, np.zeros(0, dtype=np.int64)])
    links = np.bincount(found["owner"], minlength=len(known))
    per_doc = lambda x: np.bincount(doc, weights=x[of], minlength=len(cut)).astype(np.int64)
    groups = found["groups"]
    digests = [hashlib.sha256("".join([groups[i] for i in c.tolist()])[:-1].encode()).hexdigest() if w else "" for c, w in zip(cut, whole)]
    docs = [doc_ids, *(pa.array(per_doc(x)) for x in (found["n_a"], found["n_b"], found["n_groups"], links)), pa.array(digests, pa.string())]
    # Each distinct part of a document gives its links as often as it occurs.
    held, times = np.unique(doc * max(len(known), 1) + of, return_counts=True)
    doc, of = np.divmod(held, max(len(known), 1))
    n = links[of]
    at = np.arange(n.sum()) + np.repeat((_ends(links) - links)[of] - (_ends(n) - n), n)
    # A stable sort of document order keeps documents in order within a pair.
    pair, doc, times = found["pairs"][at], np.repeat(doc, n), np.repeat(times, n)
    order = np.argsort(pair, kind="stable")
    pair, doc, times = pair[order], doc[order], times[order]
    new = _first(pair, doc)
    times = np.add.reduceat(times, new) if len(new) else times
    pairs, documents, planes = bitmaps(pair[new], doc[new], times)
    stored = pa.StructArray.from_arrays([pa.array([p[i].tobytes() for p in planes], pa.binary()) for i in range(3)], names=["sizes", "places", "bits"])
    names = [f.split()[0] for f in _DOCS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), _listed(pa.StructArray.from_arrays(docs, names=names)), _listed(pa.array(pairs)), _listed(pa.array(documents)), _listed(stored)],
        names=["block", "docs", "pairs", "documents", "planes"])


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of blocks (docs, planes, counts, best) with the sums over their links."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs = batch.column(0).slice(row, 1).flatten()
            planes = [tuple(np.frombuffer(p[name], dtype=t) for name, t in (("sizes", np.int32), ("places", np.uint16), ("bits", np.uint8)))
                      for p in batch.column(1)[row].as_py()]
            counts, best = (batch.column(c).slice(row, 1).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
            n_best, count_sum = spread([best, counts], planes, len(docs))
            yield pa.RecordBatch.from_arrays([*docs.flatten(), pa.array(n_best), pa.array(count_sum)],
                                             names=[*(f.split()[0] for f in _DOCS.split(", ")), "n_best", "count_sum"])


def pair_counts(indexed: DataFrame) -> DataFrame:
    """(pair, n, best): in how many documents a pair is linked, and whether no other pair of its
    A token is linked in more.  The A id is the pair's upper half."""
    pairs = indexed.select(F.inline(F.arrays_zip("pairs", "documents")).alias("pair", "documents"))
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers overlap in each of ``docs`` (doc_id, text).

    Columns: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups`` between the places where both
    end; ``n_links`` between overlapping tokens; ``n_best``, those whose pair is in as many
    documents as any of its A token; ``count_sum``, the documents of all links' pairs; and
    ``groups_sha256``, a digest of the groups' ids.  A blank is put before each text.  Texts
    that are null, empty or not kept byte for byte have no tokens.  Repeated rows are
    documents of their own.  Special tokens inside texts are plain text."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "alignment")
    schema = f"block long, docs array<struct<{_DOCS.replace(' ', ':').replace(',:', ',')}>>, pairs array<long>, documents array<long>, " \
             f"planes array<struct<{_PLANES.replace(' ', ':').replace(',:', ',')}>>"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index(byte_model, piece_model), schema) \
        .write.option("compression", "zstd").parquet(path)
    indexed = spark.read.parquet(path)
    placed = indexed.select("block", F.posexplode("pairs").alias("at", "pair"))
    returned = placed.join(pair_counts(indexed), "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("found"))
    scored = indexed.select("block", "docs", "planes").join(returned, "block", "left")
    none = F.array().cast("array<struct<at:int,n:bigint,best:boolean>>")
    scored = scored.withColumn("found", F.coalesce("found", none))
    out = scored.select("docs", "planes", F.col("found.n").alias("counts"), F.transform("found.best", lambda b: b.cast("int")).alias("best"))
    return out.mapInArrow(_score, _DOCS + ", n_best long, count_sum long") \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
