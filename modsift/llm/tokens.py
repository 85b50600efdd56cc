"""Byte-level BPE tokenizers, encoded by the fastest library at hand."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import count

import tiktoken
from tokenizers import Tokenizer

# How these tokenizers split a text before they merge bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LONG_SPACE = 10_000           # white space in a row that the fast encoder can't split
LONG_SPACES = re.compile(r"\s{%d}" % LONG_SPACE)


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters stand for themselves, the others for the next free
    character from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = count(256)
    return {chr(b if b in shown else next(free)): b for b in range(256)}


class ByteTokenizer:
    """Encodes as the tokenizer of a file does, whose ids must follow the order of its merges."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"       # Spark already fills the cores
        self.whole = Tokenizer.from_str(model)
        data, as_byte = json.loads(model), byte_characters()
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.entries = {i: bytes(map(as_byte.__getitem__, entry)) if entry not in self.special else entry.encode()
                        for entry, i in [*data["model"]["vocab"].items(), *self.special.items()]}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PIECES, special_tokens={}, mergeable_ranks={
            entry: i for i, entry in self.entries.items() if i not in self.special.values()})

    def encode(self, text: str, special: bool = True) -> list[int]:
        """Ids of a text. Names of special tokens get their own id, or are ``special=False`` plain text."""
        named = special and any(name in text for name in self.special)
        if named or len(text) > LONG_SPACE and LONG_SPACES.search(text):
            self.whole.encode_special_tokens = not special
            return self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def byte_tokenizer(model: str) -> ByteTokenizer:
    """The tokenizer that tasks of one worker share."""
    return ByteTokenizer(model)
