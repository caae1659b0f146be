"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold;
the result is each document's component.  Every link between different sets is found, in
steps that each shrink the data:

1. A document can only have a partner if at least the threshold's share of its shingles
   occurs in some other document.  Tasks send each shingle once, as a number in a packed
   array, to the partition that counts it, and the counts return in packed arrays too.
   Most documents end here.
2. Equal sets collapse to one.
3. The distinct sets are dealt into shards by their smallest shingle, so alike sets mostly
   meet; a set also visits other shards that hold enough of its shingles.
4. A shard is searched by T-occurrence: inverted lists name the groups of linked sets that
   hold a shingle; short lists are heap-merged, the longest are probed by binary search, and
   groups reaching the required overlap are compared set by set until one links.  A set that
   already belongs to a group is not compared with it again, so a family of near copies
   costs about its size, not its square.
5. Connected components join the links of all shards.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.filters import likely
from tallyframe.llm.words import Words, blocks, mix, shingles
from tallyframe.operators.components import connected_components
from tallyframe.session import durable, stored

SHINGLE_WORDS = 5
#: Least similarity in hundredths; whole numbers keep the comparison exact.
SIMILARITY = 75
#: Texts are shingled in blocks of about this many bytes.  Larger ones mean fewer packed rows,
#: but a task holds several arrays as long as its block, up to eight bytes for each byte.
BLOCK = 2 << 20
#: Slices in which a partition's shingles are sorted, one after the other.
SLICES = 16
#: Distinct sets indexed together.
SHARD_SETS = 2048
#: Columns of a set of hashes.
SET = "doc_id long, n long, low long, marks array<long>, items binary"


def _shingled(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, shingle hashes and offsets of blocks of (doc_id, text) rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        for a, b in blocks(sizes, BLOCK):
            texts = [(t or "").encode() for t in batch.column(1).slice(a, b - a).to_pylist()]
            yield batch.column(0).slice(a, b - a), *shingles(Words(texts), words)


def _shared(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, shared): how many of a document's shingles some other row holds too, for
    documents with any.  Shingles are compared by 32 bits within their partition, so a rare
    collision can only keep a document that later steps compare exactly."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets in _shingled(batches, words):
            ids = ids.to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
            part = (hashes % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part.astype(np.uint16 if parts < 65536 else np.int64), kind="stable")
            marks, owner = (hashes >> np.uint64(32)).astype(np.uint32)[order], owner[order]
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows: list[list] = [[], [], [], []]
            for p in np.flatnonzero(np.diff(edges)):
                held, counts = np.unique(owner[edges[p]: edges[p + 1]], return_counts=True)
                for col, value in zip(rows, (int(p), ids[held].tobytes(), counts.astype(np.uint32).tobytes(),
                                             marks[edges[p]: edges[p + 1]].tobytes())):
                    col.append(value)
            types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(rows, types)],
                                             names=["part", "ids", "counts", "marks"])

    def count(table: pa.Table) -> pa.Table:
        ids, counts, marks = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t)
                              for c, t in (("ids", np.int64), ("counts", np.uint32), ("marks", np.uint32)))
        again = np.zeros(len(marks), dtype=bool)
        # Equal marks fall into one slice of their range, so the arrays of a sort stay small.
        for top in range(SLICES):
            order = np.flatnonzero(marks // np.uint32((1 << 32) // SLICES) == top)
            order = order[np.argsort(marks[order])]
            same = marks[order[1:]] == marks[order[:-1]]
            again[order[1:][same]] = True
            again[order[:-1][same]] = True
        edges = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        shared = np.diff(np.searchsorted(np.flatnonzero(again), edges))
        ids, shared = summed(ids[shared > 0], shared[shared > 0])
        home = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        edges = np.searchsorted(home[order], np.arange(parts + 1))
        held = np.flatnonzero(np.diff(edges))
        cut = [order[edges[h]: edges[h + 1]] for h in held]
        return pa.table({"home": pa.array(held, type=pa.int32()),
                         "ids": pa.array([ids[c].tobytes() for c in cut], type=pa.binary()),
                         "shared": pa.array([shared[c].tobytes() for c in cut], type=pa.binary())})

    def summed(ids: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        once, at = np.unique(ids, return_inverse=True)
        return once, np.bincount(at, weights=shared, minlength=len(once)).astype(np.int64)

    def total(table: pa.Table) -> pa.Table:
        ids, shared = summed(*(np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=np.int64) for c in ("ids", "shared")))
        return pa.table({"doc_id": ids, "shared": shared})

    dealt = docs.mapInArrow(deal, "part int, ids binary, counts binary, marks binary")
    counted = dealt.groupBy("part").applyInArrow(count, "home int, ids binary, shared binary")
    return counted.groupBy("home").applyInArrow(total, "doc_id long, shared long")


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, f1, f2): set size and a 128-bit fingerprint of the set."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets in _shingled(batches, words):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
            other = np.concatenate((np.zeros(1, np.uint64), np.cumsum((hashes ^ (hashes >> np.uint64(29))) * hashes)))
            n = np.diff(offsets)
            f1, f2 = (np.diff(s[offsets]).view(np.int64) for s in (total, other))
            yield pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array(f1), pa.array(f2)], names=["doc_id", "n", "f1", "f2"])

    return docs.mapInArrow(sums, "doc_id long, n long, f1 long, f2 long")


def packed_sets(ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray, similarity: int) -> pa.RecordBatch:
    """Rows of ``SET``: the sorted set, its smallest hash and its smaller part.  Partners share
    some of their ``marks`` (see _visits)."""
    own = [hashes[a:b] for a, b in zip(offsets, offsets[1:])]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(s) for s in own], type=pa.int64()),
         pa.array([int(s[:1].view(np.int64)[0]) if len(s) else None for s in own], type=pa.int64()),
         pa.array([s[: marked(len(s), similarity)].view(np.int64) for s in own], type=pa.list_(pa.int64())),
         pa.array([s.tobytes() for s in own], type=pa.binary())],
        names=["doc_id", "n", "low", "marks", "items"])


def _sets(docs: DataFrame, wanted: DataFrame, words: int, similarity: int) -> DataFrame:
    """The sets (see packed_sets) of the ``wanted`` ids."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets in _shingled(batches, words):
            yield packed_sets(ids, hashes, offsets, similarity)

    found = docs.where(likely(wanted, "doc_id")(F.col("doc_id"))).mapInArrow(rows, SET)
    return found.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def least_overlap(n: int, similarity: int) -> int:
    """Least overlap of a set of ``n`` items with any set it links to."""
    return -(-similarity * n // 100)


def marked(n: int, similarity: int) -> int:
    """Length of the part of a sorted set that must share ``required`` items with a partner's."""
    return min(n, n - least_overlap(n, similarity) + required(n, similarity))


def required(n: int, similarity: int) -> int:
    return max(1, least_overlap(n, similarity) // 3)


class LinkedSets:
    """Sets of one shard in groups of linked ones, with inverted lists from items to groups."""

    #: The longest lists are probed rather than merged, as many as this part of the required overlap.
    PROBED = 0.5

    def __init__(self, similarity: int):
        self.similarity = similarity
        self.lists: dict[int, Sequence[int]] = {}
        self.groups: list[list[tuple[int, np.ndarray]]] = []
        self.parent: list[int] = []

    def _root(self, g: int) -> int:
        while self.parent[g] != g:
            self.parent[g] = self.parent[self.parent[g]]
            g = self.parent[g]
        return g

    def _candidates(self, items: list[int], need: int) -> list[int]:
        """Groups that hold at least ``need`` of ``items``."""
        lists = sorted((found for i in items if (found := self.lists.get(i))), key=len)
        if len(lists) < need:
            return []
        probed = min(int(self.PROBED * need), need - 1)
        short, long = lists[: len(lists) - probed], lists[len(lists) - probed:]
        out = []
        for group, hits in groupby(heapq.merge(*short)):
            n = sum(1 for _ in hits)
            if n < need - probed:
                continue
            for found in long:
                at = bisect_left(found, group)
                n += at < len(found) and found[at] == group
            if n >= need:
                out.append(group)
        return out

    def _links(self, a: np.ndarray, b: np.ndarray) -> bool:
        if len(a) > len(b):
            a, b = b, a
        if 100 * len(a) < self.similarity * len(b):
            return False
        at = np.searchsorted(b, a)
        at[at == len(b)] = 0
        both = int(np.count_nonzero(b[at] == a))
        return 100 * both >= self.similarity * (len(a) + len(b) - both)

    def add(self, doc: int, items: np.ndarray, visiting: bool) -> list[tuple[int, int]]:
        """Links that connect the set with every group it belongs to; a visitor is not indexed."""
        keys = items.tolist()
        links, own = [], None
        for group in self._candidates(keys, least_overlap(len(keys), self.similarity)):
            if own is not None and self._root(group) == self._root(own):
                continue
            other = next((d for d, s in reversed(self.groups[group]) if self._links(items, s)), None)
            if other is not None:
                links.append((doc, other))
                if own is None:
                    own = group
                else:
                    self.parent[self._root(group)] = self._root(own)
        if not visiting:
            if own is None:
                own = len(self.groups)
                self.groups.append([])
                self.parent.append(own)
            self.groups[own].append((doc, items))
            # Most items belong to one group only; those of a set share one tuple as their list.
            alone = (own,)
            for k in keys:
                found = self.lists.setdefault(k, alone)
                at = bisect_left(found, own)
                if at < len(found) and found[at] == own:
                    continue
                if isinstance(found, tuple):
                    self.lists[k] = sorted((*found, own))
                else:
                    insort(found, own)
        return links


def _visits(sets: DataFrame, similarity: int) -> DataFrame:
    """(doc_id, shard): later shards that may hold a partner of a set.

    Partners overlap in at least t items.  Of both sets' smallest n - t + r items, r at least
    are common, so a shard is visited only if it holds that many of the set's marks.  A mark
    carries the list of its shards, so the join gives one row per mark, not one per shard."""
    marks = sets.select("doc_id", "n", F.col("shard").alias("home"), F.explode("marks").alias("mark"))
    held = marks.groupBy("mark").agg(F.collect_set("home").alias("shards")).where(F.size("shards") > 1)
    later = marks.join(held, "mark").withColumn("shards", F.filter("shards", lambda s: s > F.col("home"))).where(F.size("shards") > 0)
    found = later.groupBy("doc_id", "n").agg(F.flatten(F.collect_list("shards")).alias("shards"))

    def enough(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out: list[tuple[int, int]] = []
            for doc, n, shards in zip(f["doc_id"], f["n"], f["shards"]):
                shard, count = np.unique(shards, return_counts=True)
                out += [(doc, s) for s in shard[count >= required(n, similarity)]]
            yield pd.DataFrame(out, columns=["doc_id", "shard"])

    return found.mapInPandas(enough, "doc_id long, shard int")


def set_links(sets: DataFrame, count: int, similarity: int, shard_sets: int | None = None) -> DataFrame:
    """(a, b): links between ``count`` distinct sets, enough to connect every component.

    Small sets can be indexed more than ``SHARD_SETS`` at a time, so fewer visit other shards.
    Each step is stored, so its shuffle files are gone when the next one begins."""
    shards = max(1, -(-count // (shard_sets or SHARD_SETS)))
    sets = stored(sets.repartitionByRange(shards, "low", "doc_id")
                  .withColumn("shard", F.spark_partition_id()))
    home = sets.select("shard", F.lit(False).alias("visiting"), "n", "doc_id", "items")
    away = stored(_visits(sets, similarity)).join(sets.select("doc_id", "n", "items"), "doc_id") \
        .select("shard", F.lit(True).alias("visiting"), "n", "doc_id", "items")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index = None, None
        for batch in batches:
            out = []
            for s, visiting, doc, items in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4))):
                if s != shard:
                    shard, index = s, LinkedSets(similarity)
                out += index.add(doc, np.frombuffer(items, dtype=np.uint64), visiting)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], type=pa.int64()) for i in (0, 1)], names=["a", "b"])

    return stored(home.union(away).repartition("shard").sortWithinPartitions("shard", "visiting", "n", "doc_id")
                  .mapInArrow(links, "a long, b long"))


def ngram_join(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A text
    of fewer than ``words`` words has its whole sequence as its only shingle; a null or blank
    one has none and links with nothing.  ``component_id`` is the smallest doc_id reachable
    by links, the document's own if it has none; a row without an id gets none."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = durable(_fingerprints(docs, words))
    known = docs.where("doc_id IS NOT NULL")
    near = prints.where("n > 0").join(_shared(known, words), "doc_id") \
        .where(F.col("shared") * 100 >= F.col("n") * similarity)
    groups = durable(near.groupBy("n", "f1", "f2").agg(F.min("doc_id").alias("first")))
    sets = _sets(known, groups.select(F.col("first").alias("doc_id")), words, similarity)
    found = connected_components(set_links(sets, groups.count(), similarity), "a", "b")
    classes = groups.join(found, F.col("first") == F.col("node"), "left") \
        .select("n", "f1", "f2", F.coalesce("component", "first").alias("class"))
    return prints.join(classes, ["n", "f1", "f2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id"))
