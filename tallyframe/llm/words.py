"""Words of many texts at once, as NumPy arrays.

Tasks that need every word of every text (shingles, hashed features) work on the bytes of
a whole Arrow batch instead of looping over words in Python.  A word is a run of characters
other than the ASCII white space ``[\\x20\\x09-\\x0D]``; in UTF-8 no byte of another character
falls into that set, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def blocks(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts whose sizes add up to about ``limit``."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield start, len(sizes)


class Words:
    """The words of a list of texts (``bytes``; an absent text is empty).

    ``hashes[i]`` is the 64-bit hash of word i (of its lower-cased A-Z form), ``first[d]``
    the index of the first word of text d, and ``first[-1]`` the number of words.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
        space = _SPACE[data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(data) and not space[0]:
            edge = np.concatenate(([0], edge))
        self.starts, self.stops = edge[0::2], edge[1::2]
        self.first = np.concatenate(([0], np.searchsorted(self.starts, ends)))
        length = self.stops - self.starts
        if len(length) == 0:
            self.hashes = np.zeros(0, dtype=np.uint64)
            return
        inner = _LOWER[data[~space]].astype(np.uint64)
        at = np.concatenate(([0], np.cumsum(length)[:-1]))
        place = np.arange(len(inner)) - np.repeat(at, length)
        inner += np.uint64(1)
        inner *= keys(int(length.max()))[place]
        self.hashes = mix(np.add.reduceat(inner, at) + length.astype(np.uint64))


def distinct_per_text(grams: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``grams`` of each text, sorted within it, and the offsets of each text's range."""
    order = np.argsort(grams)
    # A stable sort of 16-bit numbers is a radix sort; a block rarely has more texts.
    order = order[np.argsort(owner[order].astype(np.uint16 if texts < 65536 else np.int64), kind="stable")]
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(texts + 1))


def character_shingles(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of ``size`` characters of each line, sorted within the line,
    and the offsets of each line's range in them.  The lines hold no line feeds.

    A shingle starts at each word and, in words longer than one, at every later character too:
    together they cover the whole line, whether or not its script has blanks.  The last ones are
    cut short by the line's end."""
    codes = np.frombuffer("".join(line + "\n" for line in lines).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    places = np.arange(len(codes), dtype=np.int32)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    run = places - np.maximum.accumulate(np.where(space, places, np.int32(-1)))
    starts = np.flatnonzero((run == 1) | (run > size))
    ends = np.flatnonzero(codes == 10)
    owner = np.searchsorted(ends, starts)
    room = ends[owner] - starts
    codes = np.concatenate((codes, np.zeros(size, np.uint32)))
    grams = np.zeros(len(starts), dtype=np.uint64)
    for i, key in enumerate(keys(size, seed=11)):
        grams += np.where(room > i, codes[starts + i] + np.uint32(1), np.uint32(0)) * key
    return distinct_per_text(mix(grams), owner, len(lines))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``n``-word shingles of each text, sorted within the text.

    Returns the hashes and the offsets of each text's range in them.  A text of fewer than
    ``n`` words has its whole word sequence as its only shingle; one without words has none.
    """
    counts = np.diff(words.first)
    coef = keys(n, seed=7)
    total = len(words.hashes)
    grams = np.zeros(total, dtype=np.uint64)
    for k in range(min(n, total)):
        grams[: total - k] += words.hashes[k:] * coef[k]
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(total)
    keep = left >= n
    for d in np.flatnonzero((counts > 0) & (counts < n)):
        a, b = words.first[d], words.first[d + 1]
        grams[a] = (words.hashes[a:b] * coef[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    return distinct_per_text(mix(grams[keep]), owner[keep], len(counts))
