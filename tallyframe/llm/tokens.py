"""Byte-level BPE tokenizer files, encoded in compact native code without a cache of words."""

from __future__ import annotations

import json

import tiktoken

#: How byte-level tokenizers cut a text before pairs are joined.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters are themselves, the other bytes follow from character 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level(model: str) -> tiktoken.Encoding:
    """The tokenizer of a file's content: ids and merges as the file has them.

    Merges must be numbered in order, as such files are trained; others are refused."""
    content = json.loads(model)
    vocabulary, byte = content["model"]["vocab"], byte_of_character()
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
    if content["pre_tokenizer"]["type"] != "ByteLevel" or any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("not a byte-level tokenizer with merges in the order of their ids")
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
