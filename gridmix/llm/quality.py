"""Quality filtering by rules that vote, weighed by how far they can be trusted.

Each rule looks at one statistic of a text and votes for it, against it, or
not at all. How often good and bad documents get each vote is not known in
advance: expectation-maximisation estimates it from how the rules agree over
the whole corpus. A document stays if, given its votes, it is more likely good
than bad, so one weak objection does not drop it. Two plain limits come first.

All work on texts is done by built-in functions. For the estimate only the
number of documents with each combination of votes reaches the driver: 3 to
the power of the number of rules at most.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import read_table, written

MIN_WORDS = 50
WHITE_SPACE = "[ \\x09-\\x0D]+"
VOTES = (-1, 0, 1)
ROUNDS = 40
# Chances of the votes (against, none, for) before any document is seen.
GOOD_START, BAD_START = (0.05, 0.35, 0.60), (0.50, 0.35, 0.15)
# Documents that these starting chances count for, so that no estimate becomes 0.
START_WEIGHT = 5.0
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_signs", "n_distinct")


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``STATISTICS`` of each whole text, null as none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))
    df = docs.withColumn("_words", F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")).withColumn("_lines", lines)
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    # Words in three-word windows found twice or more: sorting by the windows' 64-bit
    # hashes brings equal windows together.
    words, n = F.col("_words"), F.col("n_words").cast("int")

    def hashed(i: Column) -> Column:
        return F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("code"), i.alias("at"))

    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), hashed)))
    df = df.withColumn("_windows", F.coalesce(windows, F.array().cast("array<struct<code:bigint,at:int>>")))
    sorted_windows = F.col("_windows")

    def repeats(x: Column, i: Column) -> Column:
        before, after = F.get(sorted_windows, i - 1), F.get(sorted_windows, i + 1)
        return F.coalesce(before["code"] == x["code"], F.lit(False)) | F.coalesce(after["code"] == x["code"], F.lit(False))

    covered = F.transform(F.filter(sorted_windows, repeats), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))
    statistics = F.struct(
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"),
        F.regexp_count(text, F.lit(r"\p{Punct}")).cast("long").alias("n_signs"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
    )
    # A generator of one row: later filters stay above it and do not repeat the work.
    return df.select(*docs.columns, F.inline(F.array(statistics)))


def vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes of the rules on a text's statistics: 1 for, -1 against, 0 none.

    Rules that only tell faults, not merits, vote against or not at all.
    """
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    chars = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    length, symbols, signs = chars / words, F.col("n_symbols") / words, F.col("n_signs") / chars
    capitals, marks = F.col("n_capitals") / chars, F.col("n_marks") / words
    repeats, variety = F.col("n_repeat_words") / words, F.col("n_distinct") / F.sqrt(words)
    never = F.lit(False)
    return {
        "word_length": vote(length, never, (length < 2.5) | (length > 14)),
        "symbols": vote(symbols, symbols < 0.03, symbols > 0.2),
        "signs": vote(signs, signs < 0.05, signs > 0.1),
        "capitals": vote(capitals, capitals < 0.1, capitals > 0.4),
        "marks": vote(marks, marks < 0.05, marks > 0.3),
        "repeats": vote(repeats, never, repeats > 0.35),
        "variety": vote(variety, never, variety < 2.5),
        "lines": vote(words, never, F.col("n_dup_lines") * 20 > words),
    }


def estimate(counts: Mapping[tuple[int, ...], int], n_rules: int) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a document being good: before its votes, and by rule and vote.

    ``counts``: documents by combination of votes. Each round weighs every
    combination by how likely it comes from a good document, then counts the
    votes anew with these weights.
    """
    good = [dict(zip(VOTES, GOOD_START)) for _ in range(n_rules)]
    bad = [dict(zip(VOTES, BAD_START)) for _ in range(n_rules)]
    share = 0.8
    for _ in range(ROUNDS):
        new_good = [{v: START_WEIGHT * p for v, p in zip(VOTES, GOOD_START)} for _ in range(n_rules)]
        new_bad = [{v: START_WEIGHT * p for v, p in zip(VOTES, BAD_START)} for _ in range(n_rules)]
        goods, total = 0.8 * START_WEIGHT, START_WEIGHT
        for votes, n in counts.items():
            odds = math.log(share / (1 - share)) + sum(math.log(good[j][v] / bad[j][v]) for j, v in enumerate(votes))
            chance = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
            goods, total = goods + n * chance, total + n
            for j, v in enumerate(votes):
                new_good[j][v] += n * chance
                new_bad[j][v] += n * (1 - chance)
        share = goods / total
        good = [{v: x / sum(c.values()) for v, x in c.items()} for c in new_good]
        bad = [{v: x / sum(c.values()) for v, x in c.items()} for c in new_bad]
    return math.log(share / (1 - share)), [{v: math.log(g[v] / b[v]) for v in VOTES} for g, b in zip(good, bad)]


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn(statistics: DataFrame) -> tuple[float, list[dict[int, float]]]:
    """Weights of all votes, from all documents that the plain limits let pass."""
    votes = rules()
    rows = statistics.where(~base_failed()).select(*(v.alias(k) for k, v in votes.items())).groupBy(*votes).count().collect()
    return estimate({tuple(r[k] for k in votes): r["count"] for r in rows}, len(votes))


def judge(statistics: DataFrame, weights: tuple[float, Sequence[Mapping[int, float]]]) -> DataFrame:
    """``statistics`` with ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    A text of under 50 words, or with more than half of its words in repeated
    windows, fails at once; that covers empty and null texts.
    """
    odds = F.lit(weights[0])
    for rule, by_vote in zip(rules().values(), weights[1]):
        odds = odds + F.when(rule == 1, by_vote[1]).when(rule == -1, by_vote[-1]).otherwise(by_vote[0])
    judged = statistics.withColumn("base_failed", base_failed()).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that are kept, with their columns unchanged.

    The texts are read twice, once to learn and once to judge, instead of
    being moved or stored. An empty table stays empty.
    """
    own = [f"_own_{i}" for i in range(len(docs.columns))]
    renamed = docs.select(*(F.col(f"`{c}`").alias(o) for c, o in zip(docs.columns, own)), F.col("text"))
    judged = judge(with_statistics(renamed), learn(with_statistics(docs.select("text"))))
    return judged.where("kept").select(*(F.col(o).alias(c) for c, o in zip(docs.columns, own)))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    statistics = written(with_statistics(docs).drop("text"), "text_statistics")
    judged = judge(statistics, learn(statistics))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "quality")
