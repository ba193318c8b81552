"""Reports over the CSV downloads' lines: headers, line kinds and time texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmix.config import ExportConfig
from gridmix.session import read_table
from gridmix.sources.exports import header_check, header_labels, line_stats, time_texts


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every download's header labels with their normalised names."""
    return header_labels(lines(spark, tables_dir))


def export_header_check(
    spark: SparkSession, tables_dir: str, config: ExportConfig = ExportConfig()
) -> DataFrame:
    """Per download: missing required names, clashing names, extras, verdict."""
    return header_check(lines(spark, tables_dir), config)


def export_line_stats(
    spark: SparkSession, tables_dir: str, config: ExportConfig = ExportConfig()
) -> DataFrame:
    """Per download: data, blank, short and long lines, offsetless times,
    header verdict, CRLF line ends and byte-order mark."""
    return line_stats(lines(spark, tables_dir), config)


def parse_timestamps(
    spark: SparkSession, tables_dir: str, config: ExportConfig = ExportConfig()
) -> DataFrame:
    """Distinct time texts of the loadable downloads with their instants."""
    return time_texts(lines(spark, tables_dir), config)
