"""Byte-level BPE from a rank file, also for texts with very long stretches of white space."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern runs out of stack on longer stretches of white space.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one token in base64 and its id on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from a text to its token ids; it knows no special tokens."""
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        while blank := LONG_BLANK.search(text):
            # a stretch of white space is one piece, but for its last character when a word follows
            end = blank.end() - (blank.end() < len(text))
            ids += plain.encode_ordinary(text[:blank.start()])
            ids += plain._encode_single_piece(text[blank.start():end])
            text = text[end:]
        return ids + plain.encode_ordinary(text)

    return encode
