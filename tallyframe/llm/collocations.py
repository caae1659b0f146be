"""Phrases that occur together far more often than their parts would by chance.

Phrases grow word by word: a pass counts the words that follow each prefix.  Tasks count where the
texts are and send their counts packed, a row for each part of all phrases, and Spark adds them up.
The largest extension of a prefix decides whether the prefix only ever occurs inside a longer phrase.  A phrase is never more frequent than its parts, so a pass counts only
phrases whose first and last words were frequent in the pass before; a bitmap of fixed size
tells which were.  It may let some others pass, which are dropped once they are counted.

Words and phrases travel as 64-bit hashes that include the language; the words themselves
are kept once, in the table of frequent words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.words import blocks, keys, mix
from tallyframe.session import durable

MIN_COUNT = 100
MAX_WORDS = 5
#: A phrase goes when a longer one reaches this share of its count, in hundredths.
COVERED = 100
PHRASES_PER_LANGUAGE = 2000
#: 64-bit words of the bitmap of frequent phrases (8 MB).
FILTER_WORDS = 1 << 20
#: Distinct phrases that a task counts before it passes them on.
HELD = 600_000
#: Parts of all phrases for each shuffle partition, so that partitions get nearly equal shares.
PARTS = 8

#: What a byte is: 0 part of a word, 1 blank, 2 end of a piece.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9FB21C651E98DF25)


class Block:
    """The words of some texts: their hashes, pieces and places in ``data``."""

    def __init__(self, texts: list[bytes], langs: np.ndarray):
        self.data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        kind = _KIND[self.data]
        inside = np.concatenate(([False], kind == 0, [False]))
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.stops = edge[0::2], edge[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
        per_text = np.diff(np.searchsorted(self.starts, ends), prepend=0)
        self.text = np.repeat(np.arange(len(texts)), per_text)
        length = self.stops - self.starts
        self.ids = np.zeros(len(length), dtype=np.uint64)
        if len(length):
            at = np.cumsum(length) - length
            chars = self.data[kind == 0].astype(np.uint64) + np.uint64(1)
            chars *= keys(int(length.max()))[np.arange(len(chars)) - np.repeat(at, length)]
            self.ids = mix(np.add.reduceat(chars, at) + length.astype(np.uint64) + langs[self.text])

    def phrases(self, n: int) -> np.ndarray:
        """Ids of the ``n`` words from each word on; the last ones run out of words."""
        return phrase_ids([self.ids[i: len(self.ids) - n + 1 + i] for i in range(n)])

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]: self.stops[i]].tobytes()


def phrase_ids(words: list[np.ndarray]) -> np.ndarray:
    """Id of each phrase whose first, second, ... words are given; one word is its own id."""
    found = words[0]
    for word in words[1:]:
        found = mix(found * _STEP + word)
    return found


class Tally:
    """Counts per key, along with further values of the key."""

    def __init__(self):
        self.parts: list[list[np.ndarray]] = []

    def add(self, key: np.ndarray, count: np.ndarray, *values: np.ndarray) -> None:
        if len(key):
            self.parts.append([key, count, *values])

    def size(self) -> int:
        return sum(len(p[0]) for p in self.parts)

    def merge(self) -> list[np.ndarray]:
        """Join what was added; every key is there once."""
        key, count, *values = (np.concatenate(c) for c in zip(*self.parts))
        order = np.argsort(key)
        key = key[order]
        new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        self.parts = [[key[new], np.add.reduceat(count[order], new), *(v[order[new]] for v in values)]]
        return self.parts[0]

    def drain(self, last: bool = False) -> Iterator[list[np.ndarray]]:
        """The merged counts when there are many, or in any case at the end."""
        if self.parts and (last or self.size() > 2 * HELD):
            merged = self.merge()
            if last or len(merged[0]) > HELD:
                self.parts = []
                yield merged


def _text_blocks(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[Block, np.ndarray]]:
    """Blocks of the batches' texts (lang, text), with each text's place of its language in ``names``."""
    codes: dict[str, int] = {}
    hashes: list[int] = []
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for lang in set(langs) - codes.keys():
            codes[lang] = len(codes)
            names.append(lang)
            raw = np.frombuffer(lang.encode(), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
            hashes.append(int(mix((raw * keys(len(raw), seed=3)).sum(dtype=np.uint64, keepdims=True))[0]))
        lang = np.array([codes[x] for x in langs], dtype=np.int64)
        texts = batch.column(1)
        sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset: texts.offset + len(texts) + 1]) \
            if len(texts) else np.zeros(0)
        for a, b in blocks(sizes):
            yield Block(texts.slice(a, b - a).to_pylist(), np.array(hashes, dtype=np.uint64)[lang[a:b]]), lang[a:b]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words, and of all words of a language (where ``word`` is null)."""
    names: list[str] = []
    tally, totals = Tally(), np.zeros(0, dtype=np.int64)

    def rows(ids, n, lang, word) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), pa.array([names[i] for i in lang], pa.string()), pa.array(word, pa.binary()), pa.array(n)],
            names=["id", "lang", "word", "n"])

    for block, lang in _text_blocks(batches, names):
        ids, first, n = np.unique(block.ids, return_index=True, return_counts=True)
        words = np.empty(len(ids), dtype=object)
        words[:] = [block.word(i) for i in first]
        tally.add(ids, n, lang[block.text[first]], words)
        totals = np.concatenate((totals, np.zeros(len(names) - len(totals), dtype=np.int64))) \
            + np.bincount(lang[block.text], minlength=len(names))
        yield from (rows(*merged) for merged in tally.drain())
    yield from (rows(*merged) for merged in tally.drain(last=True))
    yield rows(np.zeros(len(names), dtype=np.uint64), totals, range(len(names)), [None] * len(names))


def _places(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two (word, bit) places of each id in the bitmap."""
    again = mix(ids)
    return [((h % np.uint64(FILTER_WORDS)).astype(np.int64), np.uint64(1) << (h >> np.uint64(58))) for h in (ids, again)]


def _bitmap(ids: DataFrame) -> np.ndarray:
    """A bitmap that holds every ``id``; Spark joins its words, at most ``FILTER_WORDS``."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, bit in _places(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bit.view(np.int64))], names=["word", "bits"])

    found = ids.select("id").mapInArrow(places, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_WORDS, dtype=np.uint64)
    bitmap[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _extensions(n: int, bitmap, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function: partial counts of the words after prefixes of ``n`` words, packed in ``parts`` rows."""
    def rows(ids, seen, prefix, word) -> pa.RecordBatch:
        part = (ids % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((prefix, part))  # equal prefixes side by side compress well
        part = part[order]
        new = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        ends = pa.array(np.append(new, len(part)).astype(np.int32))
        packed = [pa.ListArray.from_arrays(ends, pa.array(c[order].view(np.int64))) for c in (prefix, word, seen)]
        return pa.RecordBatch.from_arrays([pa.array(part[new]), *packed], names=["part", "prefixes", "words", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, tally = bitmap.value, Tally()
        for block, _ in _text_blocks(batches, []):
            if len(block.ids) <= n:
                continue
            phrases = block.phrases(n)
            known = np.ones(len(phrases), dtype=bool)
            for word, bit in _places(phrases):
                known &= (bits[word] & bit) != 0
            at = np.flatnonzero(known[:-1] & known[1:] & (block.piece[:-n] == block.piece[n:]))
            prefix, word = phrases[at], block.ids[at + n]
            ids, first, seen = np.unique(phrase_ids([prefix, word]), return_index=True, return_counts=True)
            tally.add(ids, seen, prefix[first], word[first])
            yield from (rows(*merged) for merged in tally.drain())
        yield from (rows(*merged) for merged in tally.drain(last=True))

    return count


def _with_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` (words, n) plus ``id`` and, for each cut, the ids of its two parts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(batch.num_rows, -1)
            column = list(words.T)
            parts = lambda cut: [phrase_ids(p) for p in (cut(i) for i in range(1, len(column)))]
            listed = lambda ids: pa.ListArray.from_arrays(
                pa.array(np.arange(len(words) + 1, dtype=np.int32) * len(ids)), pa.array(np.stack(ids, axis=1).ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(phrase_ids(column).view(np.int64)), listed(parts(lambda i: column[:i])), listed(parts(lambda i: column[i:]))],
                names=["words", "n", "id", "heads", "tails"])

    return phrases.select("words", "n").mapInArrow(add, "words array<long>, n long, id long, heads array<long>, tails array<long>")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """All words and phrases that occur ``min_count`` times or more in their language.

    Returns the words (id, lang, word, n), with each language's number of words where ``word``
    is null, and the phrases of two or more words (words, n, id, heads, tails)."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_words, "id long, lang string, word binary, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    words = durable(counted.where((F.col("n") >= min_count) | F.col("word").isNull()).withColumn("word", F.col("word").cast("string")))
    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = words.where("word IS NOT NULL").select("id", F.array("id").alias("words"))
    found = spark.createDataFrame([], "words array<long>, n long, id long, heads array<long>, tails array<long>")
    for n in range(1, max_words):
        bitmap = spark.sparkContext.broadcast(_bitmap(last))
        packed = texts.mapInArrow(_extensions(n, bitmap, parts), "part int, prefixes array<long>, words array<long>, counts array<long>")
        entries = packed.repartition("part").select("part", F.inline(F.arrays_zip("prefixes", "words", "counts")).alias("prefix", "word", "n"))
        merged = entries.groupBy("part", "prefix", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        longer = merged.join(last.select(F.col("id").alias("prefix"), F.col("words").alias("before")), "prefix")
        last = durable(_with_parts(longer.select(F.concat("before", F.array("word")).alias("words"), "n")))
        bitmap.destroy()
        if last.isEmpty():
            break
        found = found.union(last)
    return words, found


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, covered: int = COVERED,
                 most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` strongest phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of
    the language; the score is 1000 * a * n / (l * r), rounded down.  Phrases stay within pieces
    between punctuation marks and line ends.  A phrase of which a longer frequent phrase holds
    ``covered`` per cent of the occurrences is left out.  Equal scores follow count, then phrase.
    A null language counts as ``und`` and a null text as empty; repeated rows count each time."""
    words, phrases = frequent_phrases(docs, min_count, max_words)
    known = words.where("word IS NOT NULL")
    totals = words.where("word IS NULL").select("lang", F.col("n").alias("total"))
    # The largest extension of a phrase, to the right (its extensions) and to the left.
    longer = phrases.select(F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1))).alias("id"), "n") \
        .groupBy("id").agg(F.max("n").alias("longest"))
    free = phrases.join(longer, "id", "left").where(F.coalesce(F.col("longest") * 100 < F.col("n") * covered, F.lit(True)))
    free = free.withColumn("first", F.element_at("words", 1)).join(known.select(F.col("id").alias("first"), "lang"), "first").join(totals, "lang")
    counts = known.select("id", "n").union(phrases.select("id", "n"))
    cuts = free.select("id", "lang", F.col("n").alias("a"), F.col("total").alias("n"), F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "part"))
    cuts = cuts.withColumn("head", F.col("part.heads")).withColumn("tail", F.col("part.tails")) \
        .join(counts.select(F.col("id").alias("head"), F.col("n").alias("l")), "head") \
        .join(counts.select(F.col("id").alias("tail"), F.col("n").alias("r")), "tail")
    wide = "decimal(16,0)"
    score = F.expr(f"(1000BD * cast(a AS {wide}) * cast(n AS {wide})) div (cast(l AS {wide}) * cast(r AS {wide}))")
    scored = cuts.groupBy("id", "lang", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w")) \
        .select("id", "lang", "a", "n", "w.score", "w.l", "w.r")
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = scored.withColumn("place", F.rank().over(strongest)).where(F.col("place") <= most).drop("place")
    spelled = scored.join(phrases.select("id", "words"), "id").select("*", F.posexplode("words").alias("at", "word_id")) \
        .join(known.select(F.col("id").alias("word_id"), "word"), "word_id") \
        .groupBy("id", "lang", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = spelled.withColumn("phrase", F.array_join(F.transform("words", lambda w: w["word"]), " "))
    ranked = named.withColumn("rank", F.row_number().over(strongest.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
