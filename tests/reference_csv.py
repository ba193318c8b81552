"""A plain-Python reading of stored CSV exports, used as a brute-force
reference for the Spark jobs. It uses the standard csv module and zoneinfo
and shares no code with the library."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import duckdb

BERLIN = ZoneInfo("Europe/Berlin")
NULL_TEXTS = {"", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "n/a", "<NA>"}
REQUIRED = ["région", "date_heure", "thermique_mw", "nucléaire_mw", "eolien_mw",
            "solaire_mw", "hydraulique_mw", "pompage_mw", "bioénergies_mw"]
KEPT = ["eolien_mw", "solaire_mw", "hydraulique_mw"]
TIME_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?")
YEAR = (dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 12, 31, 23))


def load(folder: str) -> dict[int, list[tuple[int, str]]]:
    rows = duckdb.sql(
        f"SELECT snapshot_id, line_no, line FROM read_parquet('{folder}/export_lines.parquet')"
    ).fetchall()
    by = defaultdict(dict)
    for sid, no, line in rows:
        by[sid][no] = line
    return {sid: sorted(lines.items()) for sid, lines in by.items()}


def clean(no: int, line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if no == 0 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def split(text: str) -> list[str]:
    fields = next(csv.reader([text], delimiter=";", quotechar='"'), [])
    return fields if fields else [""]


def name_of(label: str) -> str:
    name = label.lower().strip().replace("(", "").replace(")", "")
    return name.replace(" %", "").replace(" - ", "_").replace(" ", "_")


def header(lines) -> dict | None:
    first = dict(lines).get(0)
    if first is None:
        return None
    names = [name_of(x) for x in split(clean(0, first))]
    counts = defaultdict(int)
    for n in names:
        counts[n] += 1
    clashes = sorted(n for n, c in counts.items() if c > 1)
    missing = sorted(set(REQUIRED) - set(names))
    extras = sorted(set(names) - set(REQUIRED) - set(clashes))
    return {"names": names, "missing": missing, "clashes": clashes, "extras": extras,
            "ok": not missing and not clashes}


def instant(text: str | None):
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    off = m.group(7)
    try:
        if off is None:
            local = dt.datetime(y, mo, d, h, mi, s, tzinfo=BERLIN, fold=0)
        elif off == "Z":
            local = dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc)
        else:
            sign = -1 if off[0] == "-" else 1
            delta = dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])) * sign
            local = dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone(delta))
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def number(text: str | None):
    if text is None:
        return None
    if text != text.strip() or "_" in text:
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    if value != value or value in (float("inf"), float("-inf")):
        return None
    return value


def field(fields, names, name):
    if name not in names:
        return None
    i = names.index(name)
    text = fields[i] if i < len(fields) else None
    return None if text is None or text in NULL_TEXTS else text


def data_lines(lines):
    for no, line in lines:
        if no == 0:
            continue
        text = clean(no, line)
        if text == "":
            continue
        yield no, line, split(text)


def lenient_long(folder: str):
    """(snapshot_id, line_no, date_heure, region, filiere, consommation) rows."""
    out = []
    for sid, lines in load(folder).items():
        h = header(lines)
        if h is None or not h["ok"]:
            continue
        names = h["names"]
        for no, _, fields in data_lines(lines):
            if len(fields) > len(names):
                continue
            t = instant(field(fields, names, "date_heure"))
            if t is None or not (YEAR[0] <= t < YEAR[1]):
                continue
            region = field(fields, names, "région")
            for k in KEPT:
                out.append((sid, no, t, region, k, number(field(fields, names, k))))
    return out


def bad_lines(folder: str):
    out = []
    for sid, lines in load(folder).items():
        h = header(lines)
        if h is None or not h["ok"]:
            continue
        names = h["names"]
        for no, line, fields in data_lines(lines):
            t_text = field(fields, names, "date_heure")
            reason = None
            if len(fields) > len(names):
                reason = "too_many_fields"
            elif t_text is not None and instant(t_text) is None:
                reason = "bad_time"
            elif any(field(fields, names, k) is not None
                     and number(field(fields, names, k)) is None for k in KEPT):
                reason = "bad_measure"
            if reason:
                out.append((sid, no, reason, line))
    return out


def header_checks(folder: str):
    out = []
    for sid, lines in load(folder).items():
        h = header(lines)
        out.append((sid, h["missing"], h["clashes"], h["extras"], h["ok"]))
    return out


def labels(folder: str):
    out = []
    for sid, lines in load(folder).items():
        first = dict(lines).get(0)
        for i, label in enumerate(split(clean(0, first))):
            out.append((sid, i, label, name_of(label)))
    return out


def line_stats(folder: str):
    out = []
    for sid, lines in load(folder).items():
        h = header(lines)
        n = len(h["names"])
        data = blank = short = long_ = offsetless = 0
        for no, line in lines:
            if no == 0:
                continue
            text = clean(no, line)
            if text == "":
                blank += 1
                continue
            data += 1
            fields = split(text)
            short += len(fields) < n
            long_ += len(fields) > n
            t = field(fields, h["names"], "date_heure")
            if t is not None and TIME_RE.fullmatch(t) and TIME_RE.fullmatch(t).group(7) is None:
                offsetless += 1
        crlf = any(line.endswith("\r") for _, line in lines)
        bom = dict(lines)[0].startswith("\ufeff")
        out.append((sid, data, blank, short, long_, offsetless if h["ok"] else None,
                    h["ok"], crlf, bom))
    return out


def time_texts(folder: str):
    seen = {}
    for sid, lines in load(folder).items():
        h = header(lines)
        if h is None or not h["ok"]:
            continue
        for _, _, fields in data_lines(lines):
            t = field(fields, h["names"], "date_heure")
            if t is not None:
                seen[t] = instant(t)
    return [(t, i, i is not None) for t, i in seen.items()]


MEASURES = ["thermique_mw", "nucléaire_mw", "eolien_mw", "solaire_mw", "hydraulique_mw",
            "pompage_mw", "bioénergies_mw"]


def lenient_wide(folder: str):
    """(snapshot_id, line_no, region, date_heure, seven measures) of every line
    of a loadable download that does not have too many fields."""
    out = []
    for sid, lines in load(folder).items():
        h = header(lines)
        if h is None or not h["ok"]:
            continue
        names = h["names"]
        for no, _, fields in data_lines(lines):
            if len(fields) > len(names):
                continue
            out.append((sid, no, field(fields, names, "région"),
                        instant(field(fields, names, "date_heure")),
                        *[number(field(fields, names, m)) for m in MEASURES]))
    return out
