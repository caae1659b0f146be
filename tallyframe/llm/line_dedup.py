"""Removing lines that occur, word for word or nearly, elsewhere in the corpus.

Lines are compared by their character shingles: twelve characters from each word start,
and from every later character of long words and of text without blanks.  Lines of any length
are near copies when the Jaccard similarity of their shingle sets reaches a threshold.

Every such pair is found.  A line can only have a partner if enough of its smallest shingle
hashes occur in other lines; tasks send these, packed, to the partitions that count them.  The few
lines left are compared exactly (see :func:`tallyframe.llm.ngram_join.set_links`).  Connected
components of the links are the classes of equal lines, and the first line of each class stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.filters import likely
from tallyframe.llm.ngram_join import SET, SLICES, packed_sets, set_links
from tallyframe.llm.tables import free_name, with_text
from tallyframe.llm.words import blocks, character_shingles, mix
from tallyframe.operators.components import connected_components
from tallyframe.session import stored

SHINGLE_CHARS = 12
#: Least Jaccard similarity in hundredths.
SIMILARITY = 80
#: Characters of lines whose shingles are sent together, and of those hashed together: small
#: arrays stay in the processor's cache.
BLOCK, PIECE = 2 << 20, 1 << 16
#: No line counts for fewer characters in a block, so 16 bits number the lines of one.
LEAST_SIZE = 33
#: Lines indexed together.
SHARD_LINES = 8192


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, key) of lines that are not blank; equal lines have equal keys."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")) \
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("key", F.xxhash64("line"))


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, shingle hashes and offsets of blocks of (key, line) rows, repeats within a batch left out."""
    for batch in batches:
        keys, at = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_index=True)
        lines = batch.column(1).take(pa.array(at)).to_pylist()
        sizes = np.fromiter((max(len(line), LEAST_SIZE) for line in lines), dtype=np.int64, count=len(lines))
        for a, b in blocks(sizes, BLOCK):
            found = [character_shingles(lines[a + c: a + d], SHINGLE_CHARS) for c, d in blocks(sizes[a:b], PIECE)]
            counts = np.concatenate([np.diff(offsets) for _, offsets in found])
            yield keys[a:b], np.concatenate([hashes for hashes, _ in found]), np.concatenate(([0], np.cumsum(counts)))


def _may_pair(lines: DataFrame) -> DataFrame:
    """(key) of the ``lines`` that may have a near copy among them, with some that have none.

    Sets that link overlap in at least t items, so of their smallest n - t + r hashes, r at least are
    common.  A line stays if r of these occur in other lines.  Marks travel as 32 bits each with the
    number of their line in its block, and lines with 32 bits of their key, so that repeats of a line
    do not count as others."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, hashes, offsets in _shingled(batches):
            n = np.diff(offsets)
            overlap = -(-SIMILARITY * n // 100)
            need = np.maximum(1, overlap // 2)
            sent = np.minimum(n, n - overlap + need)
            hashes = hashes[np.arange(len(hashes)) - np.repeat(offsets[:-1], n) < np.repeat(sent, n)]
            part = (hashes % np.uint64(parts)).astype(np.uint16 if parts < 65536 else np.int64)
            order = np.argsort(part, kind="stable")
            owner = np.repeat(np.arange(len(keys), dtype=np.uint16), sent)[order]
            marks = (hashes[order] >> np.uint64(20)).astype(np.uint32)
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            block = int(mix(mix(keys.view(np.uint64)).cumsum()).sum().view(np.int64))
            tags = (mix(keys.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            rows = [(block % parts, block, None, None, None, keys.tobytes(), need.astype(np.int64).tobytes())]
            for p in np.flatnonzero(np.diff(edges)):
                a, b = edges[p], edges[p + 1]
                # Lines are in order: their steps are small, and the high bytes compress to nothing.
                steps = np.diff(owner[a:b], prepend=np.uint16(0))
                new = np.concatenate(([True], steps[1:] != 0))
                rows.append((int(p), block, steps.view(np.uint8).reshape(-1, 2).T.tobytes(), marks[a:b].tobytes(),
                             tags[owner[a:b][new]].tobytes(), None, None))
            types = (pa.int32(), pa.int64(), *[pa.binary()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)],
                                             names=["part", "block", "steps", "marks", "tags", "keys", "need"])

    def count(table: pa.Table) -> pa.Table:
        owners, tags = [], []
        for steps, tag in zip(*(table.column(c).to_pylist() for c in ("steps", "tags"))):
            step = np.frombuffer(steps or b"", dtype=np.uint8).reshape(2, -1).T.copy().view(np.uint16).ravel()
            owners.append(np.cumsum(step, dtype=np.uint16))
            tags.append(np.frombuffer(tag or b"", dtype=np.uint32)[np.cumsum(np.append(0, step[1:] != 0))[: len(step)]])
        marks, tag = np.frombuffer(b"".join(m or b"" for m in table.column("marks").to_pylist()), dtype=np.uint32), np.concatenate(tags)
        again = np.zeros(len(marks), dtype=bool)
        # Equal marks fall into one slice of their range, so the arrays of a sort stay small.
        for top in range(SLICES):
            at = np.flatnonzero(marks // np.uint32((1 << 32) // SLICES) == top)
            both = (marks[at].astype(np.uint64) << np.uint64(32)) | tag[at]
            order = np.argsort(both)
            both, mark = both[order], marks[at[order]]
            edges = np.concatenate(([0], np.flatnonzero(mark[1:] != mark[:-1]) + 1, [len(mark)])) if len(mark) else np.zeros(1, np.int64)
            again[at[order]] = np.repeat(both[edges[:-1]] != both[edges[1:] - 1], np.diff(edges))
        ends = np.cumsum([len(o) for o in owners])
        shared = [o[again[end - len(o): end]].tobytes() for o, end in zip(owners, ends)]
        return pa.table({"block": table.column("block"), "shared": pa.array(shared, type=pa.binary()),
                         "keys": table.column("keys"), "need": table.column("need")})

    def enough(table: pa.Table) -> pa.Table:
        shared = np.frombuffer(b"".join(table.column("shared").to_pylist()), dtype=np.uint16)
        keys, need = (np.frombuffer(next(v for v in table.column(c).to_pylist() if v is not None), dtype=np.int64) for c in ("keys", "need"))
        return pa.table({"key": keys[np.bincount(shared, minlength=len(keys)) >= need]})

    counted = lines.mapInArrow(deal, "part int, block long, steps binary, marks binary, tags binary, keys binary, need binary") \
        .groupBy("part").applyInArrow(count, "block long, shared binary, keys binary, need binary")
    return counted.groupBy("block").applyInArrow(enough, "key long")


def _links(docs: DataFrame) -> DataFrame:
    """(a, b): keys of different similar lines, enough of them to connect every class."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, hashes, offsets in _shingled(batches):
            yield packed_sets(pa.array(keys), hashes, offsets, SIMILARITY)

    lines = _lines(docs).select("key", "line")
    some = stored(_may_pair(lines).distinct())
    # Text takes less room than its shingle hashes, which do not compress.
    left = stored(lines.where(likely(some, "key")(F.col("key"))).join(some, "key", "left_semi").dropDuplicates(["key"]))
    # Most of these share common phrases with lines that are gone now, so a second look leaves fewer.
    few = stored(_may_pair(left).distinct())
    return set_links(left.join(few, "key", "left_semi").mapInArrow(spell, SET), few.count(), SIMILARITY, SHARD_LINES)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, removed_lines, kept_in) for documents with lines that go.

    ``removed_lines`` are line numbers from 0 whose class has an earlier line (by doc_id, then
    line number); ``kept_in`` names the documents that keep those classes.  Null texts and
    blank lines never go; a line repeated within its own document goes like
    any other.  Rows without an id are left alone, and repeated rows are one document: they lose and keep the same lines."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    at = stored(_lines(docs).select("doc_id", "line_no", "key"))
    classes = connected_components(_links(docs), "a", "b").select(F.col("node").alias("key"), "component")
    seen = at.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n")) \
        .join(classes, "key", "left").withColumn("class", F.coalesce("component", "key"))
    first = seen.groupBy("class").agg(F.min("first_doc").alias("first_doc"), F.sum("n").alias("n")).where("n > 1")
    repeated = seen.select("key", "class").join(first, "class").select("key", "class", "first_doc")
    own = at.join(repeated, "key").groupBy("doc_id", "class", "first_doc").agg(F.sort_array(F.collect_set("line_no")).alias("own"))
    gone = own.withColumn("gone", F.when(F.col("doc_id") == F.col("first_doc"), F.expr("slice(own, 2, size(own))")).otherwise(F.col("own")))
    return gone.where(F.size("gone") > 0).groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list("gone"))).alias("removed_lines"), F.sort_array(F.collect_set("first_doc")).alias("kept_in"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; a document that loses every line goes with them."""
    doc, gone, rest = (free_name(docs, name) for name in ("doc", "gone", "rest"))
    found = stored(repeated_lines(docs).select(F.col("doc_id").alias(doc), F.col("removed_lines").alias(gone)))
    affected = likely(found, doc)(F.col("doc_id"))
    joined = docs.where(affected).join(found, F.col("doc_id") == F.col(doc), "left")
    left = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(gone, i))
    joined = joined.withColumn(rest, F.when(F.col(gone).isNotNull(), left))
    joined = joined.where(F.col(rest).isNull() | (F.length(F.trim(F.array_join(rest, ""))) > 0))
    cut = with_text(joined, F.coalesce(F.array_join(rest, "\n"), "text")).select(docs.columns)
    return docs.where(~affected).union(cut)
