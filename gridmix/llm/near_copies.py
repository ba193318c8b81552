"""Groups of near-duplicate documents by MinHash and odd sketches.

Documents of one word sequence are one class from the start. The smallest
hashes of a class's word shingles under several permutations form bands, and
classes that agree in a band may be alike. An odd sketch folds MinHash samples
into a bitmap that keeps, for every bit, whether an odd number of samples fell
on it; the bits in which two sketches differ count the samples in which the
sets differ, most precisely where they are much alike. Candidates that the
sketches allow are confirmed on the full shingle sets.

A band's classes are first compared with its smallest member only, which joins
most of them. Then those that are not yet in the band's main group are compared
with all that they are not joined to. So no link is lost, and a large group of
copies never gives all its pairs. Where many classes of a band stay apart, as with
texts made from one template, only those are compared that have a rare shingle in
common: texts that are alike enough share one of their rarest fifth.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.llm.components import components
from gridmix.llm.tables import (
    distinct_documents, frequent_keys, join_frequent_apart, read_table, with_former_ids, written,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Two classes of similarity 0.8 share no band once in 300,000 times.
BANDS, BAND_ROWS = 24, 4
# Bits of a sketch, and shingles up to which all of them are samples.
SKETCH_BITS, SAMPLES = 1024, 512
# Standard errors by which a sampled difference may exceed the limit.
TOLERANCE = 5
# Classes outside a band's main group beyond which rare shingles tell which of them to compare.
CROWDED = 1000
HASHED_TOGETHER = 4096
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = bytes(c + 32 if 65 <= c < 91 else c for c in range(256))
SIGNATURES = (
    "doc_id bigint, n_shingles bigint, text_key binary, bands array<bigint>, "
    "level int, sketch array<bigint>, coarser array<bigint>"
)
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().translate(UPPER_TO_LOWER))


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    Fewer words make one shingle, none make none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) <= size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    runs = (b" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64, len(words) - size + 1))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def band_keys(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest hash under each permutation, combined by band."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), HASHED_TOGETHER):
        part = found[at:at + HASHED_TOGETHER]
        lowest = np.minimum(lowest, (factors[:, None] * (part ^ (part >> np.uint64(32)))).min(axis=1))
    rows = mixed(lowest).reshape(BANDS, BAND_ROWS)
    keys = np.zeros(BANDS, np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys + rows[:, i] + np.uint64(i + 1))
    return keys.view(np.int64)


def odd_sketch(found: np.ndarray, level: int) -> np.ndarray:
    """Parity bitmap of the shingles with the smallest hashes: 1 in 2**level."""
    codes = mixed(found)
    bits = (codes[codes >> np.uint64(64 - level) == 0] if level else codes) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Shingle count, class key, band keys and sketches of every whole text."""
    factors = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = words_of(text.as_py() or "")
                found = shingles(words, size)
                level = max(0, int(np.ceil(np.log2(max(len(found), 1) / SAMPLES))))
                key = xxhash.xxh3_128_digest(b" ".join(words)) if words else None
                rows.append((doc_id, len(found), key, band_keys(found, factors) if words else None,
                             level, odd_sketch(found, level), odd_sketch(found, level + 1)))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["doc_id", "n_shingles", "text_key", "bands", "level", "sketch", "coarser"]
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURES)


def may_be_linked(a: str, b: str) -> Column:
    """Whether the sketches of two classes allow the similarity.

    Sets of similarity 0.8 differ in at most a ninth of their summed sizes.
    Differing bits never exceed differing samples, so without sampling this
    rejects no link; sampled counts get a tolerance.
    """
    limit = (100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT)
    at = lambda side, level: F.when(F.col(f"{side}.level") == level, F.col(f"{side}.sketch")).otherwise(F.col(f"{side}.coarser"))
    level = F.greatest(f"{a}.level", f"{b}.level")
    pairs = F.zip_with(at(a, level), at(b, level), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(pairs, F.lit(0), lambda n, x: n + x)
    allowed = (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * limit / F.pow(F.lit(2.0), level)
    slack = F.when(level > 0, TOLERANCE * F.sqrt(allowed)).otherwise(F.lit(0.0))
    close = F.abs(F.col(f"{a}.level") - F.col(f"{b}.level")) <= 1
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * SIMILAR_PERCENT
    return close & sizes & (differing <= allowed + slack)


def confirmed(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            kept = []
            for one, other in zip(batch["text_a"], batch["text_b"]):
                text = other.as_py()
                if text != last:
                    last, known = text, shingles(words_of(text), size)
                found = shingles(words_of(one.as_py()), size)
                shared = len(np.intersect1d(found, known, assume_unique=True))
                kept.append(100 * shared >= SIMILAR_PERCENT * (len(found) + len(known) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """``buckets`` (band, key, doc_id) with company, and the smallest id in each."""
    keys = ["band", "key"]
    counted = buckets.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = written(counted, "shared_buckets")
    return written(join_frequent_apart(buckets, shared.drop("n"), keys, frequent_keys(shared, keys)), "buckets")


def star_links(alike: DataFrame, sketches: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Links between each bucket's smallest member and the others."""
    pairs = written(alike.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(), "stars")
    fields = F.struct("n_shingles", "level", "sketch", "coarser")
    left = pairs.join(sketches.select(F.col("doc_id").alias("a"), fields.alias("one")), "a")
    centres = frequent_keys(pairs.groupBy("b").agg(F.count("*").alias("n")), ["b"])
    both = join_frequent_apart(left, sketches.select(F.col("doc_id").alias("b"), fields.alias("other")), ["b"], centres)
    return written(confirmed(both.where(may_be_linked("one", "other")).select("a", "b"), docs, size), "links")


def unsettled_buckets(alike: DataFrame, groups: DataFrame) -> DataFrame:
    """Buckets whose classes are in several groups, with each one's group and the main one."""
    keys = ["band", "key"]
    labelled = written(alike.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *keys, "doc_id", F.coalesce("component", "doc_id").alias("label")
    ), "labelled_buckets")
    # Labels are counted before they are moved.
    labels = labelled.groupBy(*keys, "label").agg(F.count("*").alias("n"))
    mains = labels.groupBy(*keys).agg(F.max_by("label", "n").alias("main"), F.sum("n").alias("n"), F.count("*").alias("labels"))
    mains = written(mains.where("labels > 1"), "main_groups")
    return written(join_frequent_apart(labelled, mains.select(*keys, "main"), keys, frequent_keys(mains, keys)), "unsettled_buckets")


def pair_links(unsettled: DataFrame, firsts: DataFrame, docs: DataFrame, size: int, banded: bool) -> DataFrame:
    """Links of the classes outside a bucket's main group with all they are not joined to."""
    detail = unsettled.join(firsts, "doc_id")
    fields = F.struct("doc_id", "label", "n_shingles", "level", "sketch", "coarser", "bands", (F.col("label") == F.col("main")).alias("in_main"))
    rest = detail.where("label <> main").select("band", "key", fields.alias("one"))
    everyone = detail.select("band", "key", fields.alias("other"))
    once = F.col("other.in_main") | (F.col("one.doc_id") < F.col("other.doc_id"))
    if banded:  # A pair that shares several bands is compared in the first of them.
        once &= F.array_position(F.zip_with("one.bands", "other.bands", lambda x, y: x == y), True) - 1 == F.col("band")
    apart = F.col("one.label") != F.col("other.label")
    pairs = rest.join(everyone, ["band", "key"]).where(apart & once & may_be_linked("one", "other"))
    pairs = pairs.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
    return confirmed(pairs if banded else pairs.distinct(), docs, size)


def rare_shingle_buckets(crowd: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The classes of ``crowd`` (doc_id, n_shingles) by the rarest of their shingles.

    Sets of similarity 0.8 have four fifths of either in common. In one order of
    all shingles, rarest first, they therefore share one of the first fifth and
    one more. Shingles that occur once take up places but need no bucket.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingles(words_of(text.as_py()), size).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc_id)), pa.array(found)], ["doc_id", "key"])

    texts = docs.select("doc_id", "text").join(crowd.select("doc_id"), "doc_id")
    found = written(texts.mapInArrow(split, "doc_id bigint, key bigint"), "crowd_shingles")
    counts = written(found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shingle_counts")
    shared = join_frequent_apart(found, counts, ["key"], frequent_keys(counts, ["key"])).join(crowd, "doc_id")
    mine = Window.partitionBy("doc_id")
    alone = F.col("n_shingles") - F.count("*").over(mine)
    place = alone + F.row_number().over(mine.orderBy("n", "key"))
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILAR_PERCENT / 100) + 1
    return shared.withColumn("_rare", place <= first).where("_rare").select(F.lit(-1).alias("band"), "key", "doc_id")


def near_copy_groups(docs: DataFrame, size: int = SHINGLE_WORDS, crowded: int = CROWDED) -> DataFrame:
    """Near-duplicate group of each document of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``size``-word shingles have a
    similarity of 0.8 or more; ``component_id`` is the smallest doc_id that
    links lead to, and only that document is ``kept``. Null texts and texts
    without words have no shingles and are linked with nothing. Rows that repeat
    both id and text are one document and give one row. An empty table gives no
    rows; other columns are ignored.
    """
    docs, ids = distinct_documents(docs)
    signed = written(signatures(docs, size), "signatures")
    worded = signed.where("text_key IS NOT NULL")
    classes = written(worded.groupBy("text_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")), "text_classes")
    classed = join_frequent_apart(worded.select("text_key", "doc_id", "n_shingles"), classes.drop("n"), ["text_key"], frequent_keys(classes, ["text_key"]))
    members = classed.select("doc_id", "n_shingles", "class_id").union(
        signed.where("text_key IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("class_id")))
    firsts = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id")
    firsts = written(firsts.select("doc_id", "n_shingles", "bands", "level", "sketch", "coarser"), "class_signatures")
    sketches = firsts.drop("bands")

    alike = shared_buckets(firsts.select("doc_id", F.posexplode("bands").alias("band", "key")))
    groups = components(star_links(alike, sketches, docs, size))
    unsettled = unsettled_buckets(alike, groups)
    apart = unsettled.where("label <> main").groupBy("band", "key").agg(F.count("*").alias("n"))
    crowds = written(apart.where(F.col("n") > crowded).select("band", "key"), "crowded_buckets")
    links = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    links = links.union(pair_links(unsettled.join(crowds, ["band", "key"], "left_anti"), firsts, docs, size, True))
    if not crowds.isEmpty():
        crowd = unsettled.join(crowds, ["band", "key"]).select("doc_id").distinct().join(firsts.select("doc_id", "n_shingles"), "doc_id")
        rare = shared_buckets(written(rare_shingle_buckets(written(crowd, "crowd"), docs, size), "rare_shingles"))
        links = written(links.union(star_links(rare, sketches, docs, size)), "links")
        links = links.union(pair_links(unsettled_buckets(rare, components(links)), firsts, docs, size, False))
    groups = components(links)

    grouped = members.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id")
    found = grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    return with_former_ids(found, ids, "doc_id", "component_id")


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    Of rows that repeat both id and text, one stays.
    """
    docs, ids = distinct_documents(docs)
    groups = near_copy_groups(docs, size)
    kept = docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return with_former_ids(kept, ids, "doc_id")


def four_word_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table's documents on four-word shingles."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), 4)
