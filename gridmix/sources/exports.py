"""Delimited exports stored as lines of text.

A CSV download is kept as one row per line (``snapshot_id``, ``line_no``,
``line``); line 0 is its header. Each download may order its columns
differently and spell its labels differently, so fields are matched to
columns through that download's own header.

The header of a download is one line. Jobs that handle a single download read
it on the driver (as a CSV reader does) and parse the data lines with literal
field positions; jobs over many downloads join a per-download header table,
one row per download, to the data lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmix.config import REGION, REGION_LABEL_NAME, TIME, ExportConfig
from gridmix.functions.delimited import (
    BOM,
    clean_line,
    null_tokens,
    parse_number,
    split_fields,
    split_raw,
    unquote,
)
from gridmix.functions.headers import normalize_label
from gridmix.functions.times import is_offsetless, parse_instant
from gridmix.session import HEADER_BROADCAST_ROW_LIMIT, join_small

LINE_COLUMNS = ("snapshot_id", "line_no", "line")


class ExportFormatError(ValueError):
    """A download whose header cannot be loaded."""


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without trailing CR or leading byte-order mark."""
    return lines.select(
        *LINE_COLUMNS, clean_line(F.col("line"), F.col("line_no")).alias("text")
    )


def header_labels(lines: DataFrame) -> DataFrame:
    """One row per header label: snapshot_id, 0-based position, label, name."""
    head = clean_lines(lines.where(F.col("line_no") == 0))
    return head.select(
        "snapshot_id", F.posexplode(split_fields(F.col("text"))).alias("position", "label")
    ).select(
        "snapshot_id",
        F.col("position").cast("int"),
        "label",
        normalize_label(F.col("label")).alias("name"),
    )


def header_table(lines: DataFrame, config: ExportConfig = ExportConfig()) -> DataFrame:
    """Per download: its normalised names and the header verdict.

    ``missing`` lists absent required names, ``clashes`` names produced by two
    or more labels, ``extras`` the remaining names; ``ok`` holds when nothing
    is missing or clashing. One row per download, computed from line 0 only.
    """
    head = clean_lines(lines.where(F.col("line_no") == 0))
    names = F.transform(split_fields(F.col("text"), config.delimiter), normalize_label)
    required = F.array(*[F.lit(n) for n in config.required])
    with_names = head.select("snapshot_id", names.alias("names"))
    clashes = F.array_sort(
        F.array_distinct(
            F.filter(
                F.col("names"),
                lambda n: F.size(F.filter(F.col("names"), lambda m: m == n)) > 1,
            )
        )
    )
    with_checks = with_names.select(
        "snapshot_id",
        "names",
        F.size("names").alias("n_fields"),
        F.array_sort(F.array_except(required, F.col("names"))).alias("missing"),
        clashes.alias("clashes"),
    )
    return with_checks.select(
        "*",
        F.array_sort(
            F.array_except(F.col("names"), F.array_union(required, F.col("clashes")))
        ).alias("extras"),
        ((F.size("missing") == 0) & (F.size("clashes") == 0)).alias("ok"),
    )


def header_check(lines: DataFrame, config: ExportConfig = ExportConfig()) -> DataFrame:
    return header_table(lines, config).select(
        "snapshot_id", "missing", "clashes", "extras", "ok"
    )


@dataclass(frozen=True)
class FieldIndex:
    """Where each needed column sits in a line's fields (0-based), plus the
    header's field count; literals for one download, columns for many."""

    positions: Mapping[str, Column]
    n_fields: Column


def literal_index(names: Sequence[str], wanted: Sequence[str]) -> FieldIndex:
    pos = {n: F.lit(names.index(n) if n in names else -1) for n in wanted}
    return FieldIndex(pos, F.lit(len(names)))


def joined_index(wanted: Sequence[str]) -> FieldIndex:
    """Positions read from the ``names`` array of a joined header table."""
    pos = {n: F.array_position(F.col("names"), F.lit(n)).cast("int") - 1 for n in wanted}
    return FieldIndex(pos, F.col("n_fields"))


def _field_column(n: str) -> str:
    return f"_t_{n}"


def parse_fields(
    data: DataFrame,
    index: FieldIndex,
    config: ExportConfig = ExportConfig(),
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Typed values and problem flags for data lines.

    Output: snapshot_id, line_no, line, n_fields, region, date_text,
    date_heure, one double per parsed measure (``measures``, default all),
    and the flags too_many, bad_time, bad_measure (kept sectors only). Text
    that is neither a number nor a null token becomes null here; strict
    callers turn the flags into errors. Jobs that keep only some sectors
    parse only those.
    """
    measures = list(config.measures if measures is None else measures)
    checked = [m for m in config.sectors if m in config.measures]
    measures += [m for m in checked if m not in measures]
    wanted = [REGION_LABEL_NAME, TIME, *measures]
    split = data.select(
        *LINE_COLUMNS,
        split_raw(F.col("text"), config.delimiter).alias("_fields"),
        index.n_fields.alias("_header_fields"),
        *[index.positions[n].alias(f"_i_{i}") for i, n in enumerate(wanted)],
    )
    texts = split.select(
        *LINE_COLUMNS,
        F.size("_fields").alias("n_fields"),
        "_header_fields",
        *[
            null_tokens(unquote(F.get(F.col("_fields"), F.col(f"_i_{i}"))), config.null_tokens)
            .alias(_field_column(n))
            for i, n in enumerate(wanted)
        ],
    )
    instant = parse_instant(F.col(_field_column(TIME)), config.zone)
    values = {m: parse_number(F.col(_field_column(m))) for m in measures}
    bad_measure = F.lit(False)
    for m in checked:
        bad_measure = bad_measure | (F.col(_field_column(m)).isNotNull() & values[m].isNull())
    parsed = F.struct(
        *[F.col(c).alias(c) for c in LINE_COLUMNS],
        F.col("n_fields").alias("n_fields"),
        F.col(_field_column(REGION_LABEL_NAME)).alias(REGION),
        F.col(_field_column(TIME)).alias("date_text"),
        instant.alias(TIME),
        *[values[m].alias(m) for m in measures],
        (F.col("n_fields") > F.col("_header_fields")).alias("too_many"),
        (F.col(_field_column(TIME)).isNotNull() & instant.isNull()).alias("bad_time"),
        bad_measure.alias("bad_measure"),
    )
    # Emitting the parsed row through a one-element generator keeps every
    # later predicate above the parse: Spark would otherwise push a filter on
    # a parsed column below the projection and inline the whole parse into
    # it, splitting each line again for every reference.
    return texts.select(F.inline(F.array(parsed)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, cleaned."""
    return clean_lines(lines.where(F.col("line_no") > 0)).where(F.col("text") != "")


def strict_rows(parsed: DataFrame, config: ExportConfig = ExportConfig()) -> DataFrame:
    """Wide rows; any overlong line, bad time or bad kept measure fails the job."""
    where = F.format_string("export %d line %d", F.col("snapshot_id"), F.col("line_no"))
    checked = (
        F.when(F.col("too_many"), F.raise_error(F.concat(where, F.lit(": too many fields"))))
        .when(F.col("bad_time"), F.raise_error(F.concat(where, F.lit(": unparseable time"))))
        .when(
            F.col("bad_measure"), F.raise_error(F.concat(where, F.lit(": non-numeric measure")))
        )
        .otherwise(F.col(TIME))
    )
    return parsed.select(
        "snapshot_id", "line_no", REGION, checked.alias(TIME), *_measures_in(parsed, config)
    )


def lenient_rows(parsed: DataFrame, config: ExportConfig = ExportConfig()) -> DataFrame:
    """Wide rows with bad values as null.

    An overlong line keeps its place but gets a null instant, so the year
    filter drops it (it belongs in the quarantine, not the output); leaving
    the filter to the year predicate means the line is parsed only once.
    """
    instant = F.when(~F.col("too_many"), F.col(TIME))
    return parsed.select(
        "snapshot_id", "line_no", REGION, instant.alias(TIME), *_measures_in(parsed, config)
    )


def _measures_in(parsed: DataFrame, config: ExportConfig) -> list[str]:
    return [m for m in config.measures if m in parsed.columns]


def quarantine(parsed: DataFrame, reasons: Sequence[str] = ("too_many_fields",)) -> DataFrame:
    """Lines that cannot be loaded strictly, with the first reason that applies."""
    reason = F.lit(None).cast("string")
    for name, flag in reversed(
        [("too_many_fields", "too_many"), ("bad_time", "bad_time"), ("bad_measure", "bad_measure")]
    ):
        if name in reasons:
            reason = F.when(F.col(flag), F.lit(name)).otherwise(reason)
    return parsed.select("snapshot_id", "line_no", reason.alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )


def single_export_header(lines: DataFrame, config: ExportConfig = ExportConfig()):
    """Read and validate the header of one download on the driver.

    Returns the list of names, or None when the download has no line at all.
    Raises ExportFormatError for a missing required name or a name clash.
    """
    rows = header_table(lines, config).select("names", "missing", "clashes").collect()
    if not rows:
        if lines.limit(1).count() > 0:
            raise ExportFormatError("export has data lines but no header line")
        return None
    row = rows[0]
    if row["missing"]:
        raise ExportFormatError(f"required columns missing: {', '.join(row['missing'])}")
    if row["clashes"]:
        raise ExportFormatError(
            f"labels normalise to the same name: {', '.join(row['clashes'])}"
        )
    return list(row["names"])


def parse_single_export(
    lines: DataFrame, config: ExportConfig = ExportConfig(), measures: Sequence[str] | None = None
) -> DataFrame | None:
    """Parsed data lines of one download, its header checked on the driver."""
    names = single_export_header(lines, config)
    if names is None:
        return None
    index = literal_index(names, [REGION_LABEL_NAME, TIME, *config.measures])
    return parse_fields(data_lines(lines), index, config, measures)


def parse_many_exports(
    lines: DataFrame,
    config: ExportConfig = ExportConfig(),
    only_ok: bool = True,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Parsed data lines of many downloads, each matched to its own header.

    The header table has one row per download and is broadcast when its
    count is within bounds. With ``only_ok`` downloads whose header fails the
    check are skipped.
    """
    headers = header_table(lines, config)
    if only_ok:
        headers = headers.where("ok")
    headers = headers.select("snapshot_id", "names", "n_fields")
    joined = join_small(
        data_lines(lines), headers, "snapshot_id", limit=HEADER_BROADCAST_ROW_LIMIT
    )
    index = joined_index([REGION_LABEL_NAME, TIME, *config.measures])
    return parse_fields(joined, index, config, measures)


def line_stats(lines: DataFrame, config: ExportConfig = ExportConfig()) -> DataFrame:
    """Per download: line counts by kind and header facts.

    Counts are partial aggregates, so a very large download does not land on
    one task.
    """
    headers = header_table(lines, config).select("snapshot_id", "names", "n_fields", "ok")
    raw = lines.select(
        "snapshot_id",
        "line_no",
        "line",
        F.col("line").endswith("\r").alias("_crlf"),
        ((F.col("line_no") == 0) & F.col("line").startswith(BOM)).alias("_bom"),
    )
    cleaned = raw.select(
        "*", clean_line(F.col("line"), F.col("line_no")).alias("text")
    )
    joined = join_small(
        cleaned, headers, "snapshot_id", how="left", limit=HEADER_BROADCAST_ROW_LIMIT
    )
    fields = split_raw(F.col("text"), config.delimiter)
    is_data = (F.col("line_no") > 0) & (F.col("text") != "")
    nf = F.size(fields)
    date_text = unquote(
        F.get(fields, F.array_position(F.col("names"), F.lit(TIME)).cast("int") - 1)
    )
    offsetless = is_data & F.col("ok") & is_offsetless(date_text)
    per_line = joined.select(
        "snapshot_id",
        "_crlf",
        "_bom",
        "ok",
        is_data.alias("_data"),
        ((F.col("line_no") > 0) & (F.col("text") == "")).alias("_blank"),
        (is_data & (nf < F.col("n_fields"))).alias("_short"),
        (is_data & (nf > F.col("n_fields"))).alias("_long"),
        F.coalesce(offsetless, F.lit(False)).alias("_offsetless"),
    )

    def count_if(c: str) -> Column:
        return F.sum(F.col(c).cast("long"))

    return per_line.groupBy("snapshot_id").agg(
        count_if("_data").alias("data_lines"),
        count_if("_blank").alias("blank_lines"),
        count_if("_short").alias("short_lines"),
        count_if("_long").alias("long_lines"),
        F.when(F.max("ok"), count_if("_offsetless")).alias("offsetless_times"),
        F.max("ok").alias("header_ok"),
        F.max("_crlf").alias("crlf"),
        F.max("_bom").alias("bom"),
    )


def time_texts(lines: DataFrame, config: ExportConfig = ExportConfig()) -> DataFrame:
    """Distinct time texts of all loadable downloads, parsed: text, instant, ok."""
    parsed = parse_many_exports(lines, config, measures=())
    texts = parsed.select(F.col("date_text").alias("text")).where(F.col("text").isNotNull())
    distinct = texts.distinct()
    instant = parse_instant(F.col("text"), config.zone)
    return distinct.select("text", instant.alias("instant"), instant.isNotNull().alias("ok"))
