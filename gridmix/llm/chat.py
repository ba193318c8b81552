"""Conversations as training text, assembled column by column.

A turn is written as ``<turn role>``, a line feed, its text and ``</turn>``
with a line feed. Where a text itself holds one of these marks, a backslash
behind the ``<`` tells them apart; marks that had backslashes get one more, so
taking one away gives the text back.

Nothing is put together turn by turn. For a batch of turns numpy works out how
long each piece is (headers, contents, added backslashes, ends), where it comes
to lie and which byte goes to which place, and all bytes are copied into one
buffer that was allocated for the result, which Arrow then takes as it is.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.session import join_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = b"</turn>\n"
MARK = re.compile(rb"<\\*/?turn")
ESCAPED = re.compile(r"<\\(\\*/?turn)")
TURN = re.compile(r"<turn ([^>\n]*)>\n(.*?)</turn>\n", re.DOTALL)
LEARNED_ROLES = ("assistant",)
# Bytes of a conversation that stand in one row; a longer one goes on in further rows.
ROW_BYTES = 1 << 25
# Bytes beyond which a conversation is sorted by several tasks.
SPREAD_BYTES = 1 << 27
# Bytes that are copied with one array of places.
COPIED_TOGETHER = 1 << 20
SPANS = "array<struct<start: bigint, length: bigint>>"
FORMATTED = f"conv_id bigint, part bigint, n_turns bigint, text string, learned {SPANS}"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
DIGEST_NAMES = [field.split()[0] for field in DIGESTS.split(", ")]


def header(role: str) -> bytes:
    """The mark that opens a turn; unusual letters of a role are percent-encoded."""
    return f"<turn {quote(role, safe=' ')}>\n".encode()


def data_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and where each begins and the last ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def added_places(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Before which bytes a backslash is added; marks never cross two texts."""
    found = np.array([m.span() for m in MARK.finditer(data)], np.int64).reshape(-1, 2)
    same = np.searchsorted(bounds, found[:, 0], "right") == np.searchsorted(bounds, found[:, 1] - 1, "right")
    return found[same, 0] + 1


def assembled(texts: pa.Array, roles: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer of bytes.

    Returns the buffer, the end of each turn in it, and in characters the length
    of each turn's header and of its written text.
    """
    coded = roles.dictionary_encode()
    kind = coded.indices.to_numpy()
    headers = [header(r) for r in coded.dictionary.to_pylist()]
    header_ends = np.cumsum([len(h) for h in headers])
    header_lengths = np.array([len(h) for h in headers], np.int64)[kind]
    constants = b"".join([*headers, b"\\", END])
    data, bounds = data_of(texts)
    source = np.concatenate([np.frombuffer(constants, np.uint8), data])
    added = added_places(data, bounds)
    turn = np.searchsorted(bounds, added, "right") - 1

    # Pieces of a turn: header, text, then a backslash and more text for each added one, end.
    more = np.bincount(turn, minlength=len(texts))
    last = np.cumsum(3 + 2 * more) - 1
    first = last - 2 - 2 * more
    slash = first[turn] + 2 + 2 * (np.arange(len(added)) - (np.cumsum(more) - more)[turn])
    starts, ends = np.empty((2, last[-1] + 1), np.int64)
    starts[first], ends[first] = header_ends[kind] - header_lengths, header_ends[kind]
    starts[first + 1], ends[last - 1] = bounds[:-1] + len(constants), bounds[1:] + len(constants)
    starts[slash + 1] = ends[slash - 1] = added + len(constants)
    starts[slash], ends[slash] = header_ends[-1], header_ends[-1] + 1
    starts[last], ends[last] = header_ends[-1] + 1, len(constants)

    places = np.concatenate([[0], np.cumsum(ends - starts)])
    buffer = pa.allocate_buffer(int(places[-1]))
    copy_pieces(source, starts, ends - starts, places, np.frombuffer(buffer, np.uint8))
    return buffer, places[last + 1], header_lengths, pc.utf8_length(texts).to_numpy() + more


def copy_pieces(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray, places: np.ndarray, out: np.ndarray) -> None:
    """Copy each piece of ``source`` to its place, with one gather for many pieces."""
    first = 0
    while first < len(starts):
        end = max(first + 1, int(np.searchsorted(places, places[first] + COPIED_TOGETHER, "right")) - 1)
        at = slice(places[first], places[end])
        if end == first + 1:
            out[at] = source[starts[first]:starts[first] + lengths[first]]
        else:
            shift = np.repeat(starts[first:end] - places[first:end], lengths[first:end])
            np.take(source, shift + np.arange(at.start, at.stop), out=out[at])
        first = end


def written_rows(turns: pa.Table, learned_roles: tuple[str, ...]) -> list[pa.Array]:
    """conv_id, n_turns, text and learned of the conversations in ``turns``."""
    turns = turns.combine_chunks()
    ids, roles, texts = (turns[c].combine_chunks() for c in ("conv_id", "role", "text"))
    buffer, ends, headers, chars = assembled(texts, roles)
    runs = pc.run_end_encode(ids)
    until = runs.run_ends.to_numpy().astype(np.int64)
    since = np.concatenate([[0], until[:-1]])
    offsets = pa.array(np.concatenate([[0], ends[until - 1]]), pa.int32())
    text = pa.StringArray.from_buffers(len(until), offsets.buffers()[1], buffer)

    wholes = headers + chars + len(END)
    begins = np.cumsum(wholes) - wholes
    starts = begins + headers - np.repeat(begins[since], until - since)
    learned = pc.is_in(roles, pa.array(learned_roles, pa.string())).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(starts[learned]), pa.array(chars[learned], pa.int64())], ["start", "length"])
    counts = np.concatenate([[0], np.cumsum(learned)])
    return [runs.values, pa.array(until - since), text, pa.ListArray.from_arrays(pa.array(counts[np.append(0, until)], pa.int32()), spans)]


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.Table]:
    """``batch`` in runs of rows with about ``size`` bytes of text."""
    sums, at = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64), 0
    while at < len(sums):
        end = max(at + 1, int(np.searchsorted(sums, size + (sums[at - 1] if at else 0), "right")))
        yield pa.Table.from_batches([batch.slice(at, end - at)])
        at = end


def assemble(sorted_turns: DataFrame, learned_roles: tuple[str, ...], row_bytes: int, spread: bool) -> DataFrame:
    """Rows of conversations from turns that come in order within each task.

    With ``spread``, a conversation may go on in the next task, and so do its parts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        conversation, part = object(), 0
        first_part = TaskContext.get().partitionId() << 33 if spread else 0

        def rows(turns: list[pa.Table]) -> pa.RecordBatch:
            nonlocal conversation, part
            ids, *others = written_rows(pa.concat_tables(turns), learned_roles)
            part = part + 1 if ids[0].as_py() == conversation else first_part
            parts = [part] + [first_part] * (len(ids) - 1)
            if len(ids) > 1:
                part = first_part
            conversation = ids[-1].as_py()
            return pa.RecordBatch.from_arrays([ids, pa.array(parts, pa.int64()), *others], ["conv_id", "part", "n_turns", "text", "learned"])

        for batch in batches:
            for turns in slices(batch, row_bytes):
                ends = pc.run_end_encode(turns["conv_id"].combine_chunks()).run_ends.to_pylist()
                opened = ends[-2] if len(ends) > 1 else 0  # where the last conversation begins
                if held and turns["conv_id"][0] != held[-1]["conv_id"][-1]:
                    yield rows(held)
                    held = []
                if opened:
                    yield rows([*held, turns.slice(0, opened)])
                    held = []
                held.append(turns.slice(opened))
                if sum(t.nbytes for t in held) >= row_bytes:
                    yield rows(held)
                    held = []
        if held:
            yield rows(held)

    return sorted_turns.mapInArrow(write, FORMATTED)


def branches(turns: DataFrame, learned_roles: tuple[str, ...], row_bytes: int, spread_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Formatted conversations, and apart from them those sorted by several tasks."""
    text = F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    sizes = turns.groupBy("conv_id").agg(F.sum(F.octet_length("text")).alias("size"))
    long = sizes.where(F.col("size") > spread_bytes).select("conv_id")
    order = ["conv_id", "turn", "role", "text"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = join_small(turns, long, "conv_id", "left_anti").repartition(parts, "conv_id").sortWithinPartitions(*order)
    many = join_small(turns, long, "conv_id", "left_semi").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return assemble(few, learned_roles, row_bytes, False), assemble(many, learned_roles, row_bytes, True)


def format_conversations(
    turns: DataFrame, learned_roles: tuple[str, ...] = LEARNED_ROLES, row_bytes: int = ROW_BYTES, spread_bytes: int = SPREAD_BYTES,
) -> DataFrame:
    """Training text of every conversation in ``turns`` (conv_id, turn, role, text).

    Returned are conv_id, ``part``, ``n_turns``, ``text`` and ``learned``: where,
    in characters, the texts stand that a model is to learn, those of
    ``learned_roles``. A conversation is one row with part 0; one of more than
    ``row_bytes`` has several rows, in order of ``part``.

    Turns come in the order of ``turn``, null first, ties by role and text; every
    row is a turn, repeated ones too. A null role or text counts as empty. An
    empty table gives no rows; other columns are ignored.
    """
    few, many = branches(turns, learned_roles, row_bytes, spread_bytes)
    return few.union(many)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    return [(unquote(role), unescaped(body)) for role, body in TURN.findall(text)]


def read_digests(formatted: DataFrame) -> DataFrame:
    """One row for each conversation, whose rows follow each other in one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = None  # conversation, turns, their digest, learned characters, their digest, all characters

        def closed(rows: list) -> pa.RecordBatch:
            columns = list(zip(*((c, n, turns.hexdigest(), chars, learned.hexdigest(), size) for c, n, turns, chars, learned, size in rows)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns or [[]] * 6, kinds)], DIGEST_NAMES)

        for batch in batches:
            done = []
            for conv_id, value, spans in zip(*(batch[c] for c in ("conv_id", "text", "learned"))):
                text = value.as_py()
                if opened is None or opened[0] != conv_id.as_py():
                    if opened:
                        done.append(opened)
                    opened = [conv_id.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in turns_of(text):
                    opened[1] += 1
                    opened[2].update(f"{role}\n{body}\n".encode())
                for span in spans.as_py():
                    body = unescaped(text[span["start"]:span["start"] + span["length"]])
                    opened[3] += len(body)
                    opened[4].update(body.encode())
                opened[5] += len(text)
            yield closed(done)
        if opened:
            yield closed([opened])

    return formatted.mapInArrow(read, DIGESTS)


def formatted_digests(turns: DataFrame, row_bytes: int = ROW_BYTES, spread_bytes: int = SPREAD_BYTES) -> DataFrame:
    """What is read back from the formatted text of every conversation in ``turns``.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` all learned texts without anything between them.
    """
    few, many = branches(turns, LEARNED_ROLES, row_bytes, spread_bytes)
    # A digest runs from the first turn to the last: the parts of long ones meet again, one after another.
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = many.repartition(parts, "conv_id").sortWithinPartitions("conv_id", "part")
    return read_digests(few).union(read_digests(together))
