"""Reports over folded region names against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from compare import assert_same, duck, norm
from gridmix.config import SECTORS
from gridmix.plans import energy_reports

CASES = [
    (energy_reports.monthly_energy_report, energy_reports.ENERGY_BY_MONTH_SQL),
    (energy_reports.national_mix, energy_reports.MIX_OF_ALL_REGIONS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(query(spark, tables), duck(tables), sql)


def filled_by_hand(rows):
    """The long rows with gaps of up to four quarter-hours filled, one series at a time."""
    series = defaultdict(dict)
    for r in rows:
        for s in SECTORS:
            series[r.region_key, s][norm(r.date_heure)] = r[s]
    quarter, wanted = dt.timedelta(minutes=15), {}
    for key, values in series.items():
        for t, v in values.items():
            wanted[*key, t] = (v, "missing" if v is None else "measured")
        known = sorted(t for t, v in values.items() if v is not None)
        for a, b in zip(known, known[1:]):
            if b - a <= 5 * quarter:
                t = a.replace(minute=a.minute // 15 * 15, second=0, microsecond=0) + quarter
                while t < b:
                    wanted[*key, t] = (values[a] + (values[b] - values[a]) * ((t - a) / (b - a)), "filled")
                    t += quarter
    return wanted


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_short_gaps_are_filled_on_a_straight_line(spark, request, folder):
    tables = request.getfixturevalue(folder)
    wanted = filled_by_hand(energy_reports.current_by_region_key(spark, tables, SECTORS).collect())
    rows = energy_reports.fill_short_gaps(spark, tables).collect()
    found = {(r.region_key, r.filiere, norm(r.date_heure)): (r.consommation, r.origin) for r in rows}
    assert len(found) == len(rows) and found.keys() == wanted.keys()
    assert {o for _, o in found.values()} == {"measured", "filled", "missing"}
    for key, (value, origin) in wanted.items():
        assert found[key][1] == origin
        assert found[key][0] == (None if value is None else pytest.approx(value))
