"""Pack tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths reaches the driver: at most one count per
length, however many documents there are. There, patterns of two or three
lengths that fill a sequence exactly are fitted to the histogram by
non-negative least squares; the repeat counts are rounded down, and what
remains is packed pattern by pattern, each time with the fullest fill for the
longest piece left. Spark then numbers the pieces of each length and joins
them with the plan.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.tables import read_table, written
from gridmix.llm.tokens import WordIds, tokenizer_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_LENGTH = 2048
END_ID = 0
# Pieces of one length that one task numbers.
NUMBERED_PER_TASK = 2_000_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLAN = "length bigint, first_rank bigint, repeats bigint, first_sequence bigint, offset bigint"


def token_pieces(docs: DataFrame, definition: str, size: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of ``size`` tokens.

    A null text counts as empty and gives one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(definition), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names
            )

    schema = PIECES + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def exact_patterns(size: int, step: int) -> np.ndarray:
    """Rows of three lengths (0: unused) that add up to ``size``."""
    a = np.arange(1, size // 2 + 1)
    pairs = np.stack([size - a, a, 0 * a], axis=1)
    short = np.repeat(np.arange(1, size // 3 + 1), size // step)
    middle = short + (np.arange(len(short)) * step + short * 7) % size
    triples = np.stack([size - short - middle, middle, short], axis=1)
    return np.concatenate([pairs, triples[triples[:, 0] >= triples[:, 1]]])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares of pattern repeats against the histogram.

    Multiplicative steps keep every repeat count non-negative.
    """
    used = np.where(patterns > 0, 1.0, 0.0)
    wanted = (counts[patterns] * used).sum(axis=1)
    repeats = np.where((counts[patterns] > 0).all(axis=1) | (patterns == 0).any(axis=1), 1.0, 0.0)
    repeats *= np.where((counts[patterns] > 0) | (patterns == 0), 1, 0).all(axis=1)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), len(counts))
        repeats *= wanted / np.maximum((made[patterns] * used).sum(axis=1), 1e-9)
    return repeats


def fullest(left: np.ndarray, room: int) -> list[int]:
    """Up to two lengths that fill ``room`` best, longest first."""
    there = np.flatnonzero(left[:room + 1])
    if not len(there):
        return []
    below = np.zeros(room + 1, np.int64)
    below[there] = there
    below = np.maximum.accumulate(below)
    second = below[room - there]
    second = np.where((second == there) & (left[there] < 2), 0, second)
    best = int(np.argmax(there + second))
    return [x for x in sorted((int(there[best]), int(second[best])), reverse=True) if x]


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Rows of the packing plan for a histogram of lengths, see ``PLAN``.

    Pieces ``first_rank`` to ``first_rank + repeats - 1`` of a length go to as
    many sequences in a row from ``first_sequence`` on, each at ``offset``.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    taken, plan, sequences = np.zeros_like(left), [], 0

    def place(lengths: list[int], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for x in lengths:
            plan.append((x, int(taken[x]), repeats, sequences, offset))
            taken[x] += repeats
            left[x] -= repeats
            offset += x
        sequences += repeats

    def possible(lengths: list[int]) -> int:
        return min(int(left[x]) // lengths.count(x) for x in lengths)

    if left[size]:
        place([size], int(left[size]))
    patterns = exact_patterns(size, max(size // 16, 1))
    repeats = np.floor(fit_repeats(patterns, left.astype(float))).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths = [int(x) for x in patterns[i] if x]
        if n := min(int(repeats[i]), possible(lengths)):
            place(lengths, n)
    while left.any():
        lengths = [int(np.flatnonzero(left)[-1])]
        left[lengths[0]] -= 1
        while more := fullest(left, size - sum(lengths)):
            lengths += more
            for x in more:
                left[x] -= 1
        for x in lengths:
            left[x] += 1
        place(lengths, possible(lengths))
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``pieces`` must give the same rows each time it is read. Pieces of one
    length are numbered in several groups, so a very common length does not
    end in one task.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = 1 + max(counts.values(), default=0) // NUMBERED_PER_TASK
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_row") + F.col("_before"))
    # A few rows for each length at most, so its size does not follow the documents.
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, size), PLAN).withColumnRenamed("length", "_length"))
    step = F.col("_rank") - F.col("first_rank")
    placed = ranked.join(plan, (F.col("length") == F.col("_length")) & (step >= 0) & (step < F.col("repeats")))
    return placed.select(
        *pieces.columns, (F.col("first_sequence") + step).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) into sequences.

    One row per piece: its document, position and length there, checksum of
    its ids, sequence and offset. Empty and null texts take one token. An
    empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        definition = file.read()
    return pack(written(token_pieces(docs, definition, size), "pieces"), size)


def sequences(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids, doc_ids and pieces.

    ``pieces`` says for each document's part where it lies, in the order of the
    ids, so that training can keep documents apart. Rows may repeat an id. A
    sequence gathers at most ``size`` tokens, so its group stays small.
    """
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        definition = file.read()
    numbered = token_pieces(docs, definition, size, with_ids=True).withColumn("_piece", F.monotonically_increasing_id())
    pieces = written(numbered, "pieces")
    # Pieces are placed without their ids, since all of a common length meet in few tasks.
    placed = pack(pieces.drop("ids"), size)
    filled = pieces.select("_piece", "ids").join(placed, "_piece")
    place = F.struct("offset", "doc_id", "piece", "start", "length", "ids_crc32")
    parts = F.array_sort(F.collect_list(F.struct(place.alias("place"), "ids")))
    return filled.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.place.doc_id").alias("doc_ids"), F.col("parts.place").alias("pieces")
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
