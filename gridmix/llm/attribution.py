"""Token counts by section of a document, from one encoding of the whole text.

Encoding sections on their own gives other tokens than the whole document
has. Here a document is encoded once; its tokens cover its UTF-8 bytes without
gaps, so their lengths give each token's span, and the spans are matched with
the sections' spans. A token that crosses a boundary goes to one section by a
stated rule, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gridmix.llm.tables import read_table
from gridmix.llm.tokens import WHITE_SPACE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANKS = "byte_bpe_50k.tiktoken"
# How that vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer white space is taken out of a text before that, as the pattern gives up on it.
LONGEST_SPACE = 100_000
RULES = ("start", "majority")
COUNTS = "doc_id bigint, section int, first_char bigint, n_chars bigint, n_tokens bigint, n_crossing bigint"


def parts_of(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts with the same tokens, and whether one is long white space.

    White space is split before its last letter unless the text ends there, so
    all of it up to that letter is merged on its own in either way.
    """
    at = 0
    if len(text) > LONGEST_SPACE:
        for found in WHITE_SPACE.finditer(text):
            if found.end() - found.start() > LONGEST_SPACE:
                end = found.end() - (found.end() < len(text))
                yield text[at:found.start()], False
                yield text[found.start():end], True
                at = end
    yield text[at:], False


def token_ends(encoding: tiktoken.Encoding, merging: tiktoken.Encoding, lengths: np.ndarray, text: str) -> np.ndarray:
    """Where each token of ``text`` ends, in UTF-8 bytes.

    ``merging`` has the same tokens as ``encoding`` but splits no text.
    """
    ids = [np.array((merging if space else encoding).encode_ordinary(part), np.int64) for part, space in parts_of(text)]
    return np.cumsum(lengths[np.concatenate(ids)])


def attribute(ends: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether it crosses a boundary.

    ``starts``: first byte of each section, 0 first, ascending. ``start``
    gives a token to the section of its first byte, ``majority`` to the one
    that holds most of its bytes, ties to the earlier.
    """
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    chosen = first.copy()
    if rule == "majority":
        limits = np.append(starts, np.iinfo(np.int64).max)
        for i in np.flatnonzero(first != last):
            parts = np.arange(first[i], last[i] + 1)
            held = np.minimum(limits[parts + 1], ends[i]) - np.maximum(limits[parts], begins[i])
            chosen[i] = parts[np.argmax(held)]
    return chosen, first != last


def section_tokens(docs: DataFrame, folder: str | None = None, rule: str = "start") -> DataFrame:
    """Tokens of each section of every document of ``docs`` (doc_id, text).

    Sections are the text's lines, each with its line feed; ``first_char``
    and ``n_chars`` count characters. ``n_crossing`` of a section's tokens
    reach beyond it. An empty or null text has one empty section; an empty
    table gives no rows. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        merging = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(t) for t in ranks]
        for batch in batches:
            parts: list[list[np.ndarray]] = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                coded = np.frombuffer(text.encode(), np.uint8)
                starts = np.concatenate([[0], np.flatnonzero(coded == 10) + 1])
                if len(starts) > 1 and starts[-1] == len(coded):
                    starts = starts[:-1]
                chars = np.concatenate([[0], np.cumsum((coded & 0xC0) != 0x80)])
                first = chars[starts]
                tokens = crossing = np.zeros(len(starts), np.int64)
                if text:
                    section, crosses = attribute(token_ends(encoding, merging, lengths, text), starts, rule)
                    tokens = np.bincount(section, minlength=len(starts))
                    crossing = np.bincount(section[crosses], minlength=len(starts))
                parts.append([np.full(len(starts), doc_id), np.arange(len(starts)), first,
                              np.diff(np.append(first, chars[-1])), tokens, crossing])
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "section", "first_char", "n_chars", "n_tokens", "n_crossing"]
            columns = [np.concatenate(c) for c in zip(*parts)] or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return section_tokens(read_table(spark, tables_dir, "documents"))
