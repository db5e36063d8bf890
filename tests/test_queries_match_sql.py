"""Queries with a DuckDB statement equal it exactly,
on the regular tables and on the copy with nulls and repeated rows."""

import pytest

from fleetgold import jobs
from fleetgold.plans import audits, registry, reports
from fleetgold.sources import selection
from helpers import assert_same

PAIRS = {
    "catch_by_species_year": reports.CATCH_BY_SPECIES_YEAR_SQL,
    "duplicate_landing_lines": reports.DUPLICATE_LANDING_LINES_SQL,
    "landings_late_rows": reports.LANDINGS_LATE_ROWS_SQL,
    "catch_seasonality": reports.CATCH_SEASONALITY_SQL,
    "note_totals": reports.NOTE_TOTALS_SQL,
    "ais_activity_share": reports.AIS_ACTIVITY_SHARE_SQL,
    "kunngj_count_trailing": reports.KUNNGJ_COUNT_TRAILING_SQL,
    "ledger_daily_counts": reports.LEDGER_DAILY_COUNTS_SQL,
    "late_ledger_events": reports.LATE_LEDGER_EVENTS_SQL,
    "registry_latest_snapshot": registry.REGISTRY_LATEST_SNAPSHOT_SQL,
    "registry_snapshot_diff": registry.REGISTRY_SNAPSHOT_DIFF_SQL,
    "registry_owner_history": registry.REGISTRY_OWNER_HISTORY_SQL,
    "landings_year_scan": selection.LANDINGS_YEAR_SCAN_SQL,
    "nsr_largest_files": selection.NSR_LARGEST_FILES_SQL,
    "ledger_trailing_files": selection.LEDGER_TRAILING_FILES_SQL,
    "input_row_counts": audits.INPUT_ROW_COUNTS_SQL,
    "input_freshness": audits.INPUT_FRESHNESS_SQL,
    "lien_json_check": audits.LIEN_JSON_CHECK_SQL,
    "landings_quality": audits.LANDINGS_QUALITY_SQL,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_equals_sql(spark, data_dir, name):
    root = data_dir / "sf0.01"
    assert_same(getattr(jobs, name)(spark, str(root)), root, PAIRS[name])


ODD = ["duplicate_landing_lines", "note_totals", "landings_quality", "lien_json_check",
       "registry_snapshot_diff"]


@pytest.mark.parametrize("name", ODD)
def test_query_equals_sql_on_odd_rows(spark, data_dir, name):
    root = data_dir / "odd"
    if not root.exists():
        pytest.skip("no copy with odd rows next to the scale folders")
    assert_same(getattr(jobs, name)(spark, str(root)), root, PAIRS[name])
