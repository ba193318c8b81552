"""Language identification by prediction by partial matching.

For each language a tree of byte contexts up to ``ORDER`` bytes long counts
what follows them in labelled texts. A byte seen in the longest context costs
its share there; one that is not costs the context's escape and is looked up
in the next shorter one, down to equal chances for all bytes. After training
the statistics stay frozen, so the cost of a byte depends on it and the bytes
before it alone. Every sequence that occurs is resolved once into a table of
costs, and a text's code length in each language is a sum of lookups; what
never occurred is looked up by its escapes. The shortest wins.

All 256 byte values count, so that the letters of a small language stay apart
beside a large one of another script. Of a language with very many labelled texts
a part is learned from, so that the model does not grow with the corpus. Only the
distinct sequences of ``ORDER`` + 1 bytes and their counts reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import read_table
from gridmix.session import join_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = 3
UNKNOWN = "und"
# Different labelled texts of a language that are learned from, about.
TEXTS_PER_LANGUAGE = 20_000
# A score compares what this many bytes cost in each language.
SCORED_BYTES = 8
# Bytes that are scored together, to bound a task's memory.
SCORED_TOGETHER = 2_000_000
PREDICTIONS = "doc_id bigint, lang_pred string, score double"


# For sequences of one length, in order: the sequences, their last byte's cost by
# language, and the contexts before that byte with the cost of their escape.
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def grams(text: bytes) -> np.ndarray:
    """The ``ORDER`` + 1 bytes that end at each byte, as one number.

    Spaces stand before the first byte.
    """
    padded = np.frombuffer(b" " * ORDER + text, np.uint8).astype(np.uint32)
    out = np.zeros(len(text), np.uint32)
    for i in range(ORDER + 1):
        out = (out << np.uint32(8)) | padded[i:i + len(text)]
    return out


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each sequence of bytes occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                texts = (batch["text"][int(i)].as_py().encode() for i in np.flatnonzero(langs == lang))
                found, n = np.unique(np.concatenate([grams(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n)), pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["lang", "gram", "n"]
                )

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def code_lengths(found: np.ndarray, lang: np.ndarray, n: np.ndarray, n_langs: int) -> list[Level]:
    """Bits for the last byte of each sequence after the ones before it.

    ``found`` occurs ``n`` times in the language of number ``lang``. In a
    context with t bytes of d kinds, a kind seen n times gets n / (t + d) and
    the escape d / (t + d). The shortest sequences come first.
    """
    levels: list[Level] = []
    last, chance = np.zeros(1, np.uint32), np.full((1, n_langs), 1 / 256)
    for order in range(ORDER + 1):
        keys, place = np.unique(found & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
        seen = np.bincount(place * n_langs + lang, n, len(keys) * n_langs).reshape(-1, n_langs)
        contexts, starts, following = np.unique(keys >> np.uint32(8), return_index=True, return_counts=True)
        kinds = np.add.reduceat((seen > 0).astype(np.float64), starts)
        whole = np.add.reduceat(seen, starts) + kinds
        escape = np.where(whole > 0, kinds / np.maximum(whole, 1), 1.0)
        context = np.repeat(np.arange(len(contexts)), following)
        shorter = chance[np.searchsorted(last, keys & np.uint32(256 ** order - 1))]
        chance = np.where(seen > 0, seen / np.maximum(whole, 1)[context], escape[context] * shorter)
        levels.append((keys, -np.log2(chance).astype(np.float32), contexts, -np.log2(escape).astype(np.float32)))
        last = keys
    return levels


def summed(keys: np.ndarray, costs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the costs of all ``wanted`` that are in ``keys``, and which are not."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[place] == wanted
    return costs[place[known]].sum(axis=0, dtype=np.float64), ~known


def code_length(found: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Bits of all bytes with the sequences ``found``, by language."""
    total = np.zeros(levels[0][1].shape[1])
    for order in range(ORDER, -1, -1):
        keys, costs, contexts, escapes = levels[order]
        bits, new = summed(keys, costs, found)
        found = found[new]
        total += bits + summed(contexts, escapes, found >> np.uint32(8))[0]
        found = found & np.uint32(256 ** order - 1)
    return total + 8 * len(found)


def bounded(labelled: DataFrame, texts: int) -> DataFrame:
    """About ``texts`` different texts of each language, all of smaller ones.

    The hash of a text decides, so copies stay together and every run takes the
    same.
    """
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("texts")
    return join_small(labelled, sizes, "lang").where((F.col("texts") <= texts) | (share < texts * 1_000_000)).drop("texts")


def train(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], list[Level]]:
    """Languages in order, and the costs by sequence and language.

    Rows of ``labelled`` (text, lang) with a null in either are left out. Of a
    language with more than ``texts`` different texts, about so many count.
    """
    there = labelled.select("lang", "text").where("text IS NOT NULL AND lang IS NOT NULL")
    found = gram_counts(bounded(there, texts)).toArrow()
    coded = found["lang"].combine_chunks().dictionary_encode()
    langs = sorted(coded.dictionary.to_pylist())
    number = np.array([langs.index(x) for x in coded.dictionary.to_pylist()], np.int64)
    sequences = found["gram"].to_numpy().astype(np.uint32)
    if not len(sequences):
        return [], []
    return langs, code_lengths(sequences, number[coded.indices.to_numpy()], found["n"].to_numpy(), len(langs))


def predict(docs: DataFrame, model: tuple[list[str], list[Level]]) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text).

    ``score`` is the chance of the predicted language by what eight bytes of the
    text cost on average, each language being as likely before. Texts that are null or hold no letter, and all texts where
    nothing was learned, give ``und`` with score 0; equal code lengths give
    the language first in order. Other columns are not looked at.
    """
    langs = model[0]
    shared = docs.sparkSession.sparkContext.broadcast(model[1])

    def bits(text: bytes) -> np.ndarray:
        total = np.zeros(len(langs))
        found = grams(text)
        for at in range(0, len(found), SCORED_TOGETHER):
            total += code_length(found[at:at + SCORED_TOGETHER], shared.value)
        return total

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                if not langs or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                coded = text.encode()
                length = bits(coded) * min(1.0, SCORED_BYTES / len(coded))
                best = int(np.argmin(length))
                names.append(langs[best])
                scores.append(float(1 / np.exp2(np.maximum(length[best] - length, -1000)).sum()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, PREDICTIONS)


def held_out_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for all documents, learned from two thirds of the labels.

    The checksum of its id decides whether a document is held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = predict(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
