"""Each query against its reference SQL in DuckDB, on the regular tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from gridmix.plans import dashboard, export_jobs, readings_jobs, store_jobs

CASES = [
    (export_jobs.export_to_long_parquet, export_jobs.NEWEST_PARQUET_EXPORT_LONG_SQL),
    (dashboard.regional_mix, dashboard.STACKED_MIX_OF_REGION_SQL),
    (dashboard.dashboard_regions, dashboard.REGION_LIST_SQL),
    (dashboard.dashboard_region_series, dashboard.SERIES_OF_REGION_SQL),
    (dashboard.mix_from_newest_export, dashboard.NEWEST_PARQUET_MIX_OF_REGION_SQL),
    (readings_jobs.missing_readings, readings_jobs.MISSING_QUARTER_HOURS_SQL),
    (dashboard.duplicate_points, dashboard.REPEATED_POINTS_SQL),
    (readings_jobs.region_variant_audit, readings_jobs.REGION_SPELLING_VARIANTS_SQL),
    (dashboard.current_mix_region, dashboard.CURRENT_MIX_OF_REGION_SQL),
    (readings_jobs.unpivot_measures, readings_jobs.ALL_SECTORS_LONG_SQL),
    (readings_jobs.filter_sectors, readings_jobs.KEPT_SECTORS_LONG_SQL),
    (dashboard.filter_region, dashboard.ROWS_OF_REGION_SQL),
    (readings_jobs.render_berlin_time, readings_jobs.LOCAL_TIME_TEXT_SQL),
    (readings_jobs.region_first_seen, readings_jobs.REGIONS_IN_ARRIVAL_ORDER_SQL),
    (dashboard.sector_series_all_regions, dashboard.SERIES_ALL_REGIONS_SQL),
    (dashboard.stacked_mix_all_regions, dashboard.STACKED_MIX_ALL_REGIONS_SQL),
    (readings_jobs.newest_snapshot, readings_jobs.NEWEST_COMPLETE_SNAPSHOT_SQL),
    (readings_jobs.tolerant_rename, readings_jobs.ALL_READINGS_SQL),
    (store_jobs.store_table_scan, store_jobs.STORED_LONG_ROWS_SQL),
    (store_jobs.replace_table, store_jobs.STORED_LONG_ROWS_SQL),
    (readings_jobs.filter_year, readings_jobs.READINGS_OF_YEAR_SQL),
    (readings_jobs.filter_facet, readings_jobs.ALL_READINGS_SQL),
    (readings_jobs.latest_readings, readings_jobs.CURRENT_READINGS_SQL),
    (readings_jobs.repair_regions, readings_jobs.REPAIRED_READINGS_SQL),
    (readings_jobs.snapshot_diff, readings_jobs.REVISION_CHANGES_SQL),
    (export_jobs.merge_snapshot_into_store, export_jobs.STORE_UPSERTED_WITH_NEWEST_PARQUET_SQL),
    (export_jobs.backfill_long_history, export_jobs.COMPLETE_PARQUET_HISTORY_LONG_SQL),
    (export_jobs.current_long_table, export_jobs.CURRENT_LONG_OF_YEAR_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(query(spark, tables), duck(tables), sql)
