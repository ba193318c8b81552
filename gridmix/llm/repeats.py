"""Remove long passages that occur more than once, byte for byte.

A whole corpus has no suffix array in one place, so equal strings are first
brought together. In every string of 200 bytes the run of 64 bytes with the
smallest hash is its anchor; equal strings have equal anchors at equal places.
Neighbouring strings share an anchor and form a stretch of text, and only
stretches with equal anchors can hold equal strings. Where all stretches of an
anchor are equal, they repeat as a whole. The others of an anchor meet in one
task, which builds the Burrows-Wheeler transform of their bytes and derives
the common prefixes of neighbouring suffixes by increasing length, stopping at
200 bytes: what is still undecided then is a repeated string.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import (
    distinct_documents, frequent_keys, join_frequent_apart, read_table, with_former_ids, written,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_BYTES = 200
ANCHOR_BYTES = 64
# Bytes of stretches that are sorted at once, to bound a task's memory. An anchor
# whose different stretches have more gets its strings counted one by one.
TOGETHER = 2_000_000
# Bytes of a long text that are searched for anchors at once.
SEARCHED_TOGETHER = 1 << 22
FACTOR = np.uint64(0x9E3779B97F4A7C15)
STRETCHES = "anchor bigint, digest bigint, doc_id bigint, first bigint, strings int"


def rolling(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR_BYTES`` bytes from each position on."""
    found = (codes.astype(np.uint64) + np.uint64(1)) * FACTOR
    found ^= found >> np.uint64(29)
    width, factor = 1, 0xD6E8FEB86659FD93
    while width < ANCHOR_BYTES:
        found = found[:-width] * np.uint64(factor) + found[width:]
        factor, width = factor * factor % 2**64, 2 * width
    found = (found ^ (found >> np.uint64(32))) * FACTOR
    return found ^ (found >> np.uint64(29))


def stretches(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first string and number of strings of each stretch."""
    parts = []
    for at in range(0, max(len(codes) - size + 1, 0), SEARCHED_TOGETHER):
        hashes = rolling(codes[at:at + SEARCHED_TOGETHER + size - 1])
        low = np.uint64((1 << 23) - 1)
        # The place in the low bits: of equal hashes in a string, the first counts.
        lowest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, size - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        place = lowest & low
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        parts.append((hashes[place[first].astype(np.int64)].view(np.int64), first + at, np.diff(np.append(first, len(place)))))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*parts))


def find_stretches(docs: DataFrame, size: int) -> DataFrame:
    """Every different stretch of every whole text, with a hash of its bytes.

    Stretches that a text holds more than once repeat for certain. They come once
    as the others do, and neighbouring ones together in a row without an anchor.
    So a text that repeats itself does not fill the table.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = (value.as_py() or "").encode()
                anchors, first, n = stretches(np.frombuffer(text, np.uint8), size)
                ends = (first + n + size - 1).tolist()
                codes = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends)), np.uint64, len(first))
                _, once, where, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
                at, length = runs(counts[where] > 1)
                until = at + length - 1
                no_anchor = np.arange(len(once) + len(at)) >= len(once)
                parts.append((
                    no_anchor, np.append(anchors[once], at), np.append(codes[once].view(np.int64), at), np.full(len(no_anchor), doc_id, np.int64),
                    np.append(first[once], first[at]), np.append(n[once], first[until] + n[until] - first[at]).astype(np.int32),
                ))
            if parts:
                no_anchor, anchors, *others = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(anchors, mask=no_anchor), *map(pa.array, others)], ["anchor", "digest", "doc_id", "first", "strings"])

    return docs.select("doc_id", "text").mapInArrow(find, STRETCHES)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``codes`` in order; all suffixes must differ.

    Ranks by a few letters are doubled until no two are equal.
    """
    n = len(codes)
    rank, width = codes.astype(np.int64), 1
    bits = int(rank.max()).bit_length()
    while width * 2 * bits <= 62:  # as many letters as fit one number
        rank = (rank << (bits * width)) | np.concatenate([rank[width:], np.zeros(min(width, n), np.int64)])[:n]
        width *= 2
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if new.max() == n:
            return order.astype(np.int32)
        rank = (new << 32) | np.concatenate([new[width:], np.zeros(min(width, n), np.int64)])[:n]
        width *= 2
        order = np.argsort(rank, kind="stable")


def repeated_starts(codes: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` letters from each position on occur elsewhere too.

    Works on the Burrows-Wheeler transform: the letter before each suffix.
    Suffixes that are neighbours with the same letter before them are
    neighbours again when that letter is put in front, with a common prefix
    one longer; otherwise it is one longer than the shortest between them. So
    all places where the common prefix has length n follow from those with
    n - 1, and after ``size`` steps only repeated strings are left together.
    """
    n = len(codes)
    order = suffix_order(codes)
    place = np.empty(n, np.int32)
    place[order] = np.arange(n)
    before = codes[order - 1]
    put_in_front = place[order - 1]
    by_letter = np.argsort(before, kind="stable").astype(np.int32)
    last = np.full(n, -1, np.int32)  # the row before with the same letter in front
    same = before[by_letter[1:]] == before[by_letter[:-1]]
    last[by_letter[1:][same]] = by_letter[:-1][same]

    apart = np.zeros(n + 1, bool)  # suffixes at i - 1 and i share fewer letters than the step
    apart[0] = apart[n] = True
    ordered = codes[order]
    apart[1:n] = ordered[1:] != ordered[:-1]
    new = np.flatnonzero(apart[:n]).astype(np.int32)
    far = np.flatnonzero(last != np.arange(n) - 1).astype(np.int32)
    apart[put_in_front[last < 0]] = True
    far = far[last[far] >= 0]
    near = last == np.arange(n) - 1
    for _ in range(size - 1):
        if not len(new):
            break
        # A gap stays open until the first place between its ends is apart.
        split = np.searchsorted(new, far, "right") > np.searchsorted(new, last[far], "right")
        found = np.concatenate([put_in_front[new[near[new]]], put_in_front[far[split]]])
        far = far[~split]
        new = np.sort(found[~apart[found]])
        apart[new] = True
    alone = apart[:-1] & apart[1:]
    return ~alone[place]


def repeated_strings(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each stretch whether each of its strings occurs elsewhere in ``texts``."""
    letters = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.int32), np.int32(-1)) for t in texts])
    ends = letters < 0
    letters[~ends] = np.unique(letters[~ends], return_inverse=True)[1] + ends.sum() + 1
    letters[ends] = np.arange(ends.sum(), 0, -1)  # every end is a letter of its own
    found = repeated_starts(letters, size)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [found[a:a + len(t) - size + 1] for a, t in zip(starts, texts)]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def cut_stretches(docs: DataFrame, distinct: DataFrame, size: int) -> DataFrame:
    """The bytes of each of the ``distinct`` stretches."""
    wanted = distinct.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "digest", "first", "strings")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, places in zip(batch["text"], batch["wanted"]):
                text = value.as_py().encode()
                for p in places.as_py():
                    rows.append((p["anchor"], p["digest"], text[p["first"]:p["first"] + p["strings"] + size - 1]))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["anchor", "digest", "bytes"])

    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted")
    return texts.mapInArrow(cut, "anchor bigint, digest bigint, bytes binary")


def sorted_search(cuts: DataFrame, size: int, together: int) -> DataFrame:
    """Repeated runs of strings among stretches that share an anchor.

    No anchor may have more than ``together`` bytes of stretches.
    """

    def found(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for anchor, digest, flags in zip(group["anchor"], group["digest"], repeated_strings(list(group["bytes"]), size)):
            rows += [(anchor, digest, int(a), int(n)) for a, n in zip(*runs(flags))]
        return pd.DataFrame(rows, columns=["anchor", "digest", "at", "n"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by anchor; as many whole anchors as the limit allows are searched at once.
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while (until := held["bytes"].map(len).cumsum().to_numpy())[-1] > together:
                new_anchor = np.flatnonzero(np.diff(held["anchor"])) + 1
                whole = int(new_anchor[until[new_anchor - 1] <= together][-1])
                yield found(held[:whole])
                held = held[whole:]
        if held is not None:
            yield found(held)

    parts = int(cuts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cuts.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInPandas(search, "anchor bigint, digest bigint, at int, n int")


def counted_search(cuts: DataFrame, size: int) -> DataFrame:
    """The same as ``sorted_search`` for anchors with very many stretches.

    Every string is counted by its 128-bit hash, which adds up before rows
    are moved, so no anchor's stretches have to meet.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, value in zip(batch["anchor"].to_pylist(), batch["digest"].to_pylist(), batch["bytes"]):
                text = value.as_py()
                n = len(text) - size + 1
                codes = [xxhash.xxh3_128_digest(text[i:i + size]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n), pa.array([digest] * n), pa.array(range(n), pa.int32()), pa.array(codes)], ["anchor", "digest", "at", "code"]
                )

    strings = cuts.mapInArrow(hashed, "anchor bigint, digest bigint, at int, code binary")
    several = strings.groupBy("code").count().where("count > 1").select("code")
    return strings.join(several, "code").select("anchor", "digest", "at", F.lit(1).alias("n"))


def repeated_spans(docs: DataFrame, size: int = MIN_BYTES, together: int = TOGETHER) -> DataFrame:
    """Runs of strings of ``size`` bytes that occur more than once.

    Returns (doc_id, first, strings): the strings that start at ``first`` and
    the ``strings`` - 1 bytes after it. Runs of a document may touch. Ids must
    be unique.
    """
    stretched = written(find_stretches(docs, size), "stretches")
    within = stretched.where("anchor IS NULL").select("doc_id", "first", "strings")
    found = stretched.where("anchor IS NOT NULL")
    counted = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    anchors = written(counted.where("n > 1"), "anchors")
    shared = anchors.select("anchor", (F.col("low") < F.col("high")).alias("mixed"))
    repeated = written(join_frequent_apart(found, shared, ["anchor"], frequent_keys(anchors, ["anchor"])), "repeated_stretches")
    whole = repeated.where("NOT mixed").select("doc_id", "first", "strings")

    mixed = repeated.where("mixed")
    distinct = mixed.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "strings")).alias("one"))
    distinct = written(distinct.select("anchor", "digest", "n", "one.*"), "distinct_stretches")
    n_bytes = distinct.groupBy("anchor").agg(F.sum(F.col("strings") + size - 1).alias("n"))
    crowded = written(n_bytes.where(F.col("n") > together).select("anchor"), "crowded_anchors")
    if crowded.isEmpty():
        parts = sorted_search(cut_stretches(docs, distinct, size), size, together)
    else:
        parts = sorted_search(cut_stretches(docs, distinct.join(crowded, "anchor", "left_anti"), size), size, together)
        parts = parts.union(counted_search(cut_stretches(docs, distinct.join(crowded, "anchor"), size), size))
    # Stretches of several texts repeat as a whole; of the others, the one place is known.
    keys = ["anchor", "digest"]
    several = distinct.where("n > 1")
    wholly = join_frequent_apart(mixed, several.select(*keys), keys, frequent_keys(several, keys)).select("doc_id", "first", "strings")
    partly = parts.join(distinct.where("n = 1").select(*keys, "doc_id", "first"), keys).select("doc_id", F.col("first") + F.col("at"), "n")
    return within.union(whole).union(wholly).union(partly)


def without_spans(text: bytes, first: np.ndarray, strings: np.ndarray, size: int) -> tuple[bytes, int, int]:
    """``text`` without the spans, how many bytes are gone and in how many runs."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, first + strings + size - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), len(runs(gone)[0])


def what_remains(docs: DataFrame, size: int, as_text: bool) -> DataFrame:
    """``remove_repeats`` for unique ids, with ``kept`` as text or as bytes.

    As text, letters that have lost a part of their bytes are left out.
    """
    spans = repeated_spans(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("first", "strings")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"]):
                text = (value.as_py() or "").encode()
                places = np.array([(s["first"], s["strings"]) for s in spans.as_py() or []], np.int64).reshape(-1, 2)
                kept, removed, n = without_spans(text, places[:, 0], places[:, 1], size) if len(places) else (text, 0, 0)
                rows.append((doc_id, len(text), removed, n, kept.decode(errors="ignore") if as_text else kept))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(remove, f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if as_text else 'binary'}")


def remove_repeats(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """Each document's bytes without those in strings that occur elsewhere.

    Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept`` (what remains, as bytes). A string of ``size`` bytes that starts
    anywhere else too, in the same or another document, is removed wherever it
    occurs. Rows that repeat both id and text are one document and give one row.
    A null text counts as empty; an empty table gives no rows; other columns are
    ignored.
    """
    docs, ids = distinct_documents(docs)
    return with_former_ids(what_remains(docs, size, as_text=False), ids, "doc_id")


def without_repeats(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """``docs`` with the repeated strings taken out of ``text``.

    All other columns stay, ``n_chars`` excepted, which follows the text where
    it exists. Letters that lose a part of their bytes go as a whole. Texts
    without repeats are unchanged, null ones stay null. Of rows that repeat both
    id and text, one stays.
    """
    docs, ids = distinct_documents(docs)
    # One Python step for both removing and decoding: each has workers of its own in every executor.
    changed = what_remains(docs, size, as_text=True).where("n_removed > 0").select(F.col("doc_id").alias("_id"), F.col("kept").alias("_text"))
    joined = docs.join(changed, docs["doc_id"] == changed["_id"], "left")
    text = F.coalesce(changed["_text"], docs["text"])
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return with_former_ids(joined.select(*(new.get(c, docs[c]).alias(c) for c in docs.columns)), ids, "doc_id")


def removal_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes take from every document of the table."""
    removed = remove_repeats(read_table(spark, tables_dir, "documents"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
