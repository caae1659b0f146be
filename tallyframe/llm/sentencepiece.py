"""Encoding text into pieces of a SentencePiece vocabulary, and decoding it exactly.

The best segmentation has the highest sum of piece scores.  An Aho-Corasick automaton over
all pieces reads a text once; at each position it names every piece that ends there (its
chain of output links), and each relaxes the best score of that position.  Characters that
no piece covers become byte pieces, so decoding gives back every text.

Pieces never reach from one word into the next, so segmentations are found once per distinct
word and remembered within the task.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED_WORDS = 1_000_000
#: Added to the worst piece score for every byte of a character outside the vocabulary.
BYTE_PENALTY = -10.0


def vocabulary(path: str) -> list[tuple[str, float, int]]:
    """(piece, score, kind) by id from a model file; kind 0 is a piece, 1 a byte, 2 neither.

    Files of merge-based models hold merge ranks in place of log-probabilities; by Zipf's law
    a piece of rank r gets the score -log(r + 1)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    ranked = any(model.get_score(i) < -1000 for i in ids)
    return [(model.id_to_piece(i), -log(1 - model.get_score(i)) if ranked else model.get_score(i),
             1 if model.is_byte(i) else 2 if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else 0) for i in ids]


class PieceCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        self.bytes: dict[int, int] = {}
        self.text: list[bytes] = []
        for i, (piece, score, kind) in enumerate(pieces):
            self.text.append(b"")
            if kind == 0:
                self.automaton.add_word(piece, (len(piece), score, i))
                self.text[i] = piece.replace(SPACE, " ").encode()
            elif kind == 1:
                self.bytes[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
        self.automaton.make_automaton()
        self.worst = min(score for _, score, kind in pieces if kind == 0) + BYTE_PENALTY
        self.known: dict[str, bytes] = {}

    def _segment(self, word: str) -> bytes:
        """Ids of the best segmentation of ``word``, whose spaces are blanks."""
        # A space mark that was in the text itself matches no piece.
        marked = word.replace(SPACE, "￿").replace(" ", SPACE)
        size = len(word)
        best, back = [0.0] + [None] * size, [None] * (size + 1)
        done = 0

        def bridge(until: int) -> None:
            """Positions that no piece has reached are reached by bytes."""
            nonlocal done
            while done < until:
                done += 1
                if best[done] is None:
                    best[done] = best[done - 1] + self.worst * len(word[done - 1].encode())

        for last, (length, score, piece) in self.automaton.iter(marked):
            end = last + 1
            bridge(end - 1)
            total = best[end - length] + score
            if best[end] is None or total > best[end]:
                best[end], back[end] = total, (length, piece)
        bridge(size)
        ids: list[int] = []
        while size:
            if back[size] is None:
                ids += [self.bytes[b] for b in reversed(word[size - 1].encode())]
                size -= 1
            else:
                length, piece = back[size]
                ids.append(piece)
                size -= length
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> array:
        """Ids of ``text``, read as if a space preceded it; an empty text has none."""
        if not text:
            return array("i")
        plain = "  " not in text and text[0] != " " and text[-1] != " "
        words = text.split(" ") if plain else [w[1:] for w in re.findall(r" +[^ ]+| +", " " + text)]
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = self._segment(" " + w)
        return array("i", b"".join(map(known.__getitem__, words)))

    def decode(self, ids: array) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.text.__getitem__, ids)).decode(errors="replace")[1:]


def encode_documents(docs: DataFrame, pieces: list[tuple[str, float, int]]) -> DataFrame:
    """(doc_id, ids, n_ids, ids_crc32, restored) per row of ``docs`` (doc_id, text).

    ``restored`` tells whether decoding the ids gives the text back.  A null text has null
    ids and ``restored``; an empty one has no ids; repeated rows are encoded alike."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(pieces)
        for f in frames:
            for a in range(0, len(f), 500):
                part = f.iloc[a: a + 500]
                ids = [None if t is None else codec.encode(t) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "ids": ids,
                    "n_ids": pd.array([None if i is None else len(i) for i in ids], dtype="Int64"),
                    "ids_crc32": pd.array([None if i is None else zlib.crc32(i.tobytes()) for i in ids], dtype="Int64"),
                    "restored": pd.array([None if i is None else codec.decode(i) == t for i, t in zip(ids, part["text"])], dtype="boolean")})

    # As text, ids stay exact beside missing ones.
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, ids array<int>, n_ids long, ids_crc32 long, restored boolean")
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))
