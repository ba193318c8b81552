"""Lines of CSV files are numbered alike however the files are split."""

from __future__ import annotations

import tempfile

from gridmix.sources.export_files import read_export_files

MAX_SPLIT = "spark.sql.files.maxPartitionBytes"


def test_split_files_give_the_stored_lines(spark, odd):
    stored = spark.read.parquet(f"{odd}/export_lines.parquet").repartition(5, "snapshot_id").sortWithinPartitions("snapshot_id", "line_no")
    folder = tempfile.mkdtemp(prefix="gridmix-files-") + "/exports"
    stored.select("snapshot_id", "line").write.partitionBy("snapshot_id").text(folder)
    before = spark.conf.get(MAX_SPLIT)
    spark.conf.set(MAX_SPLIT, "5000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 3 * stored.select("snapshot_id").distinct().count()
        found = sorted(map(tuple, read_export_files(spark, folder).collect()))
    finally:
        spark.conf.set(MAX_SPLIT, before)
    wanted = sorted((r.snapshot_id, r.line_no, r.line.removeprefix("﻿") if r.line_no == 0 else r.line) for r in stored.collect())
    assert found == wanted


def test_a_download_in_several_files(spark):
    folder = tempfile.mkdtemp(prefix="gridmix-files-") + "/exports"
    lines = spark.range(1000).selectExpr("7 AS snapshot_id", "id AS line_no", "concat('line ', id) AS line")
    lines.repartitionByRange(6, "line_no").sortWithinPartitions("line_no").select("snapshot_id", "line").write.partitionBy("snapshot_id").text(folder)
    assert sorted(map(tuple, read_export_files(spark, folder).collect())) == [(7, i, f"line {i}") for i in range(1000)]
