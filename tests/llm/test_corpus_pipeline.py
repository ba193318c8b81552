"""The whole pipeline over the smallest table of documents."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from gridmix import session
from gridmix.llm.tokens import load_tokenizer, tokenizer_path


def test_stages_keep_the_columns_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.persist()
    assert 0 < docs.count() < 200
    placed = corpus_pipeline.packed_sequences(spark, docs, folder).select("sequence_id", F.inline("pieces"))
    assert placed.select("doc_id").distinct().count() == docs.count()
    assert placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_a_run_leaves_only_its_result(spark, tmp_path, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    monkeypatch.setattr(session, "work_dir", lambda _: f"file://{tmp_path}")
    made = corpus_pipeline.run(spark, folder)
    assert made.count() > 0 and len(os.listdir(tmp_path)) == 1
    placed = made.select("sequence_id", F.inline("pieces"))
    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n > 2048 OR n <> end").count() == 0


def test_the_result_holds_the_tokens_of_every_document(spark):
    texts = {1: "one two three", 2: None, 3: "word " * 3000, 4: "Four, five."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    with open(tokenizer_path(), encoding="utf-8") as file:
        tokenizer = load_tokenizer(file.read())
    found = {}
    for row in corpus_pipeline.packed_sequences(spark, docs, "").collect():
        assert len(row.ids) == sum(p.length for p in row.pieces) <= 2048
        for p in row.pieces:
            found[p.doc_id, p.start] = row.ids[p.offset:p.offset + p.length]
    for doc_id, text in texts.items():
        ids = [i for (d, _), part in sorted(found.items()) if d == doc_id for i in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_a_run_over_no_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
