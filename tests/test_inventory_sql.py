"""Inventory queries agree with their reference SQL on the small and the odd tables."""

import pytest

from fleetlens.plans import drift, inventory
from fleetlens.plans import inventory_sql as sql
from oracle import assert_same_rows, duck_rows

CASES = {
    "load_inventory_current": (inventory.load_inventory_current, sql.LOAD_INVENTORY_CURRENT_SQL),
    "package_drift_from_inventory": (inventory.package_drift_from_inventory, sql.VERSION_SHARES_SQL),
    "version_buckets": (inventory.current_version_buckets, sql.VERSION_BUCKETS_SQL),
    "drift_report": (drift.drift_report, sql.DRIFT_REPORT_SQL),
    "read_version_buckets": (drift.read_version_buckets, sql.READ_VERSION_BUCKETS_SQL),
    "drift_by_group": (inventory.drift_by_group, sql.DRIFT_BY_GROUP_SQL),
    "version_spread_over_time": (inventory.version_spread_over_time, sql.VERSION_SPREAD_OVER_TIME_SQL),
    "package_doc_ids": (inventory.package_doc_ids, sql.PACKAGE_DOC_IDS_SQL),
    "latest_per_key": (inventory.latest_per_key, sql.LATEST_PER_KEY_SQL),
    "read_inventory": (inventory.read_inventory, sql.READ_INVENTORY_SQL),
    "package_rows": (inventory.package_rows, sql.PACKAGE_ROWS_SQL),
    "fleet_rollup": (inventory.fleet_rollup, sql.FLEET_ROLLUP_SQL),
    "load_inventory_history": (inventory.rollup_history, sql.LOAD_INVENTORY_HISTORY_SQL),
    "expire_history": (inventory.expire_history, sql.EXPIRE_HISTORY_SQL),
    "fleet_trend": (inventory.fleet_trend, sql.FLEET_TREND_SQL),
    "normalize_install_times": (inventory.normalize_install_times, sql.NORMALIZE_INSTALL_TIMES_SQL),
    "wall_clock_install_times": (inventory.wall_clock_install_times, sql.WALL_CLOCK_INSTALL_TIMES_SQL),
    "install_time_rejects": (inventory.install_time_rejects, sql.INSTALL_TIME_REJECTS_SQL),
    "error_sample": (inventory.error_sample, sql.ERROR_SAMPLE_SQL),
    "sweep_stale_rows": (inventory.sweep_stale_rows, sql.SWEEP_STALE_ROWS_SQL),
    "load_summary": (inventory.load_summary, sql.LOAD_SUMMARY_SQL),
    "weekly_installs": (inventory.weekly_installs, sql.WEEKLY_INSTALLS_SQL),
    "package_audit": (inventory.package_audit, sql.PACKAGE_AUDIT_SQL),
    "owner_package_footprint": (inventory.owner_package_footprint, sql.OWNER_PACKAGE_FOOTPRINT_SQL),
    "servers_with_package": (inventory.servers_with_package, sql.SERVERS_WITH_PACKAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    query, reference = CASES[name]
    assert_same_rows(query(spark, base), duck_rows(base, reference), f"{name} on {folder}")
