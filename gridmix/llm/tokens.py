"""Exact token ids of whole texts, one white-space-separated word at a time.

The tokenizer file splits text at white space before it merges bytes, so a
word's ids do not depend on its neighbours and can be kept for the next text.
"""

from __future__ import annotations

import os
import re
import sys

import numpy as np
from pyspark import cloudpickle
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Executors get this module with the functions that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_TOKENIZER = "word_bpe_49k.json"
# Words kept per Python worker, about 200 bytes each; beyond it they are dropped and merged anew.
KEPT_WORDS = 500_000
# Control characters that Python's split() takes for white space and the tokenizer does not.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
# Printable ASCII and Latin letters: composed already, and lower-cased alike everywhere.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-įı-ɏ]+")
# The parts that the tokenizer merges on their own, for plain words in lower case.
PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def load_tokenizer(definition: str) -> Tokenizer:
    """Tokenizer of a JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words_of(text: str) -> list[str]:
    """White-space-separated words; lower case where that cannot change the ids."""
    if text.isascii() and "<|" not in text:  # special tokens are matched before lower-casing
        text = text.lower()
    if SEPARATOR_CONTROLS.search(text):
        return [w for w in WHITE_SPACE.split(text) if w]
    return text.split()


class PartIds(dict):
    """Ids of a part of a word as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        merged = self.merge(part if part.isascii() else self.letters(part)[0][0])
        found = self[part] = np.array([t.id for t in merged], dtype="<u4").tobytes()
        return found


class WordIds(dict):
    """Ids of a word as little-endian unsigned 32-bit bytes, filled on demand."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self.parts = PartIds(self.tokenizer)

    def merged(self, word: str) -> bytes:
        """Ids of a word that is not kept."""
        plain = word.isprintable() if word.isascii() else PLAIN_WORD.fullmatch(word)
        if plain and "<|" not in word:
            return b"".join(map(self.parts.__getitem__, PARTS.findall(word.lower())))
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = self.merged(word)
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, words_of(text)))
