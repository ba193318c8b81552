"""Jobs over every complete download against a plain-Python reading."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import reference_csv as ref
from compare import norm, tables_dir
from gridmix.config import CSV_MEASURES, SECTORS
from gridmix.plans import all_exports
from gridmix.session import new_work_path
from gridmix.sources.export_files import read_export_files

PRODUCING = [m for m in CSV_MEASURES if m != "pompage_mw"]


def csv_rows(folder, measures, required=()):
    """(download, line, region, instant, values) of all lines that can be loaded."""
    for sid, lines in ref.load(folder).items():
        head = ref.header(lines)
        if head is None or head["missing"] or head["clashes"] or not set(required) <= set(head["names"]):
            continue
        for no, _, fields in ref.data_lines(lines):
            if len(fields) <= len(head["names"]):
                get = lambda name: ref.field(fields, head["names"], name)
                yield sid, no, get("région"), ref.instant(get("date_heure")), tuple(ref.number(get(m)) for m in measures)


def revisions(folder, rows, formats):
    """Per region and instant of the year: (published, download, row, values), in order."""
    manifest = {
        sid: (norm(at), kind) for sid, at, kind in duckdb.sql(
            f"SELECT snapshot_id, published_at, file_format FROM '{folder}/snapshots.parquet' WHERE status = 'complete'"
        ).fetchall()
    }
    found = defaultdict(list)
    for kind, part in zip(formats, rows):
        for sid, no, region, at, values in part:
            at = norm(at)
            if manifest.get(sid, (None, None))[1] == kind and region is not None and at and ref.YEAR[0] <= at < ref.YEAR[1]:
                found[region, at].append((manifest[sid][0], sid, no, values))
    return {k: sorted(v, key=lambda r: r[:3]) for k, v in found.items()}


def both_kinds(folder):
    duckdb.execute("SET TimeZone = 'UTC'")
    stored = duckdb.sql(
        f"SELECT snapshot_id, row_no, region, date_heure, {', '.join(SECTORS)} FROM '{folder}/readings.parquet'"
    ).fetchall()
    return revisions(folder, [[(*r[:4], r[4:]) for r in stored], csv_rows(folder, SECTORS)], ["parquet", "csv"])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_newest_revision_of_all_exports(spark, request, folder):
    tables = request.getfixturevalue(folder)
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    files = new_work_path(spark, "files")
    ordered = read("export_lines").repartition("snapshot_id").sortWithinPartitions("snapshot_id", "line_no")
    ordered.select("snapshot_id", "line").write.partitionBy("snapshot_id").text(files)
    found = all_exports.current_table_all_exports(
        spark, read("readings"), read_export_files(spark, files), read("snapshots")).collect()
    wanted = {(*k, s): v for k, r in both_kinds(tables).items() for s, v in zip(SECTORS, r[-1][3])}
    assert len(found) == len(wanted)
    assert {(r.region, norm(r.date_heure), r.filiere): r.consommation for r in found} == wanted
    assert spark.table(all_exports.QUARANTINE_TABLE).where(F.col("reason") != "too_many_fields").isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_keeps_every_changed_revision(spark, request, folder):
    tables = request.getfixturevalue(folder)
    wanted = {}
    for key, rows in both_kinds(tables).items():
        last = {sid: (at, sid, values) for at, sid, _, values in rows}
        kept = []
        for at, sid, values in sorted(last.values(), key=lambda r: r[:2]):
            if not kept or kept[-1][2] != values:
                kept.append((at, sid, values))
        ends = [r[0] for r in kept[1:]] + [None]
        for i, ((at, sid, values), end) in enumerate(zip(kept, ends)):
            wanted[*key, i + 1] = (sid, at, end, *values)
    rows = all_exports.revision_history(spark, tables).collect()
    assert len(rows) == len(wanted)
    assert {(r.region, norm(r.date_heure), r.revision): tuple(norm(v) for v in r[3:]) for r in rows} == wanted


def test_consumption_and_production(spark):
    tables = tables_dir("sf0.1")  # the smaller folders hold no complete export with consumption
    measures = ["consommation_mw", "pompage_mw", *PRODUCING]
    newest = revisions(tables, [csv_rows(tables, measures, ["consommation_mw"])], ["csv"])
    wanted = {}
    for key, rows in newest.items():
        consumed, pumped, *made = rows[-1][3]
        known = [v for v in made if v is not None]
        wanted[key] = (consumed, pytest.approx(sum(known)) if known else None, pumped)
    rows = all_exports.consumption_and_production(spark, tables).collect()
    assert wanted and len(rows) == len(wanted)
    assert {(r.region, norm(r.date_heure)): tuple(r[2:]) for r in rows} == wanted
