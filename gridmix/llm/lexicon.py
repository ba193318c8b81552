"""Encode and decode whole texts with a compiled lexicon of frequent words.

The corpus's most frequent words are compiled into a minimal acyclic
automaton: words that end alike share the states of their common ending. Each
transition carries how many words come before it in order, so the sum along a
word's path is its number, and the number leads to its ids. The automaton is
one file that every executor fetches once and all its Python workers map into
memory. Words it does not hold are merged by the tokenizer itself.
"""

from __future__ import annotations

import hashlib
import io
import os
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import read_table, written
from gridmix.llm.tokens import WordIds, tokenizer_path, words_of
from gridmix.session import new_work_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words in the lexicon: a few MB in memory, half of all words in ordinary prose.
LEXICON_WORDS = 50_000
# Words of the texts that are looked up together, to bound a task's memory.
LOOKED_UP_TOGETHER = 1_000_000
CODES = "doc_id bigint, n_tokens bigint, ids string, decoded string"
DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def frequent_words(docs: DataFrame, size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words over all texts, ``size`` at most.

    Words are first counted by the order of magnitude of their frequency, an
    eighth of a power of two each; the most frequent magnitudes that fit are
    taken whole, so no more than ``size`` words ever leave the executors.
    """
    words = docs.select(F.explode(F.split("text", r"\s+")).alias("word")).where("word <> ''")
    magnitude = F.floor(8 * F.log2("count")).alias("magnitude")
    counts = written(words.groupBy("word").count().where("count > 1").select("word", magnitude), "frequent_words")
    taken, lowest = 0, None
    for row in sorted(counts.groupBy("magnitude").count().collect(), reverse=True):
        taken += row["count"]
        if taken > size:
            break
        lowest = row["magnitude"]
    return [] if lowest is None else [r["word"] for r in counts.where(F.col("magnitude") >= lowest).collect()]


def compile_lexicon(words: Sequence[str], ids: WordIds) -> np.ndarray:
    """The automaton of ``words`` with their ids as one array of integers.

    Layout: counts of edges, states, words and ids; then by edge (sorted by
    state and byte) its key, target and number of words before it; by state
    whether a word ends there; by word where its ids start; the ids.
    """
    ordered = sorted({w.encode() for w in words if w})
    known: dict[tuple, int] = {}
    open_states: list[list] = [[False, []]]
    last = b""

    def close(down_to: int) -> None:
        while len(open_states) > down_to:
            ends, edges = open_states.pop()
            state = known.setdefault((ends, tuple(edges)), len(known))
            open_states[-1][1].append((last[len(open_states) - 1], state))

    for word in ordered:
        common = len(os.path.commonprefix([last, word]))
        close(common + 1)
        open_states.extend([False, []] for _ in word[common:])
        open_states[-1][0] = True
        last = word
    close(1)
    known[(None, tuple(open_states[0][1]))] = len(known)  # the start, always the last state

    below, keys, targets, before, ends_here = [], [], [], [], []
    for state, (ends, edges) in enumerate(known):
        passed = int(bool(ends))
        ends_here.append(passed)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            before.append(passed)
            passed += below[target]
        below.append(passed)
    coded = [np.frombuffer(ids[w.decode()], "<u4").astype(np.int64) for w in ordered]
    starts = np.cumsum([0, *map(len, coded)])
    head = [len(keys), len(below), len(ordered), int(starts[-1])]
    return np.concatenate([np.array(x, np.int64) for x in (head, keys, targets, before, ends_here, starts)] + coded)


class Lexicon:
    """Lookup of many words at once in a compiled lexicon."""

    def __init__(self, compiled: np.ndarray):
        edges, states, words, ids = (int(x) for x in compiled[:4])
        sizes = np.cumsum([4, edges, edges, edges, states, words + 1])
        self.keys, self.targets, self.before, self.ends, self.starts, self.ids = np.split(compiled[:sizes[-1] + ids], sizes)[1:]
        self.start = states - 1

    def find(self, words: Sequence[str]) -> np.ndarray:
        """Number of each word, -1 if the lexicon does not hold it."""
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        letters = np.frombuffer(b"".join(coded), np.uint8)
        first = np.cumsum(lengths) - lengths
        found = np.full(len(coded), -1, np.int64)
        at = np.flatnonzero(lengths) if len(self.keys) else np.zeros(0, np.int64)
        state, number = np.full(len(at), self.start), np.zeros(len(at), np.int64)
        step = 0
        while len(at):
            key = state * 256 + letters[first[at] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            at, edge = at[there], edge[there]
            state, number = self.targets[edge], number[there] + self.before[edge]
            step += 1
            ended = lengths[at] == step
            whole = ended & (self.ends[state] == 1)
            found[at[whole]] = number[whole]
            at, state, number = at[~ended], state[~ended], number[~ended]
        return found


def share_lexicon(spark: SparkSession, compiled: np.ndarray) -> str:
    """Hand the lexicon to all executors, also later ones; returns its file name.

    It lies in the shared work folder, from which each executor fetches it once.
    """
    content = io.BytesIO()
    np.save(content, compiled)
    path = new_work_path(spark, "lexicon") + ".npy"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    file = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place)
    try:
        file.write(content.getvalue())
    finally:
        file.close()
    spark.sparkContext.addFile(path)
    return place.getName()


def encode_decode(docs: DataFrame, tokenizer: str | None = None, words: int = LEXICON_WORDS, digests: bool = False) -> DataFrame:
    """Ids and decoded text of every whole text of ``docs`` (doc_id, text).

    ``ids`` holds the decimal ids joined by one space, ``decoded`` what the
    tokenizer makes of them with special tokens kept; with ``digests`` their
    SHA-256 in hex instead. A null text counts as empty and gives two empty
    strings. An empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    name = share_lexicon(spark, compile_lexicon(frequent_words(docs, words), WordIds(definition)))

    def render(texts: list[str], lexicon: Lexicon, unseen: WordIds, tokens: list[str]) -> Iterator[tuple]:
        split = [words_of(t) for t in texts]
        codes, distinct = pd.factorize(np.array([w for ws in split for w in ws] or [""], dtype=object))
        numbers = lexicon.find(distinct)
        ids = [lexicon.ids[lexicon.starts[n]:lexicon.starts[n + 1]].tolist() if n >= 0
               else np.frombuffer(unseen.merged(w), "<u4").tolist() for n, w in zip(numbers, distinct)]
        decimal = np.array([" ".join(map(str, x)) for x in ids], dtype=object)[codes]
        decoded = np.array([" ".join([tokens[i] for i in x]) for x in ids], dtype=object)[codes]
        counts = np.concatenate([[0], np.cumsum(np.array([len(x) for x in ids])[codes])])
        end = 0
        for ws in split:
            start, end = end, end + len(ws)
            yield int(counts[end] - counts[start]), " ".join(decimal[start:end]), " ".join(decoded[start:end])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
        unseen = WordIds(definition)
        size = unseen.tokenizer.get_vocab_size(with_added_tokens=True)
        tokens = [unseen.tokenizer.id_to_token(i) or "" for i in range(size)]
        for batch in batches:
            texts, doc_ids = [t.as_py() or "" for t in batch["text"]], batch["doc_id"].to_pylist()
            at = 0
            while at < len(texts):
                end, letters = at, 0
                while end < len(texts) and (end == at or letters + len(texts[end]) < 5 * LOOKED_UP_TOGETHER):
                    letters += len(texts[end])
                    end += 1
                rows = [(d, *r) for d, r in zip(doc_ids[at:end], render(texts[at:end], lexicon, unseen, tokens))]
                if digests:
                    rows = [(d, n, *(hashlib.sha256(x.encode()).hexdigest() for x in r)) for d, n, *r in rows]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["doc_id", "n_tokens", "ids", "decoded"])
                at = end

    return docs.select("doc_id", "text").mapInArrow(code, DIGESTS if digests else CODES)


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_decode(read_table(spark, tables_dir, "documents"), digests=True)
