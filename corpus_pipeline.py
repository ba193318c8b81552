"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents again; the last one returns the
sequences, with their token ids and the place of each document's pieces.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from gridmix.llm import near_copies, packing, pseudonyms, quality, repeats
from gridmix.llm.tables import read_table, remove_table, temporary_tables
from gridmix.session import new_work_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the weighed quality rules reject."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_copies.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out of the texts that occur more than once."""
    return repeats.without_repeats(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonyms.secret_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Join the tokens of all documents into full sequences."""
    return packing.sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written first.

    What a stage stored on its way, and the documents it was given, are removed
    once its result is there. Only the last result remains, in the shared work
    folder.
    """
    with ExitStack() as former:
        docs = read_table(spark, tables_dir, "documents")
        for name, stage in STAGES:
            path = new_work_path(spark, name.replace(" ", "_"))
            with temporary_tables(spark):
                kept = stage(spark, docs, tables_dir)
                kept.write.parquet(path)
            former.close()
            docs = spark.read.schema(kept.schema).parquet(path)
            if stage is not STAGES[-1][1]:
                former.callback(remove_table, spark, path)
    return docs
