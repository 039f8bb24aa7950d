"""Byte-level vocabularies of the ``tokenizers`` library, run by ``tiktoken``, which gives the same ids several times faster."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

# Pre-tokens of byte-level vocabularies that bring no pattern of their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The worker's encoding of a vocabulary file; special tokens keep their ids.

    Only for files without a normalizer, with the usual pattern, and with ids in the order of their
    merges, which is what the order of ``tiktoken`` rests on; any other raises ``ValueError``.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, rules = spec["model"], spec["pre_tokenizer"] or {}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    letters = {letter: byte for byte, letter in byte_letters().items()}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if spec["normalizer"] or rules.get("type") != "ByteLevel" or rules["add_prefix_space"] or not rules["use_regex"] or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level vocabulary with ids in the order of its merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
