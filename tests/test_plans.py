"""Physical plans of the batch queries: no per-row Python, no Cartesian products, scans pruned."""

import datetime as dt
import shutil

import pytest

from fleetlens.operators.records import distinct_records
from fleetlens.plans import drift, inventory, load_series, merge_requests
from fleetlens.schemas import INPUT_TABLES

QUERIES = [
    inventory.package_drift_from_inventory, inventory.load_inventory_current, inventory.upsert_current_servers,
    inventory.sweep_stale_rows, inventory.rollup_history, inventory.install_time_rejects, inventory.load_summary,
    inventory.owner_package_footprint, inventory.weekly_installs, inventory.read_inventory,
    drift.drift_report,
    
    
    merge_requests.mr_report, merge_requests.mr_time_to_merge, merge_requests.mr_approval_coverage,
]
FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_row_python_or_cartesian_product(spark, small_dir, query, capsys):
    plan = _plan(query(spark, small_dir), capsys)
    for op in FORBIDDEN:
        assert op not in plan, f"{query.__name__} plans {op}"


def test_day_filter_and_columns_reach_the_scan(spark, small_dir, capsys):
    plan = _plan(inventory.package_drift_from_inventory(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in plan
    scan_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("naam", "email", "owner", "managed"):
        assert unused not in scan_schema


def test_history_of_a_few_days_reads_only_these(spark, small_dir, capsys):
    for recent in (inventory.fleet_trend(spark, small_dir), inventory.expire_history(spark, small_dir)):
        scans = [line for line in _plan(recent, capsys).splitlines() if line.startswith("PushedFilters")]
        assert scans and all("GreaterThanOrEqual(snapshot_date," in line for line in scans)


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_sweep_joins_no_table_of_package_ids(spark, small_dir):
    joins = [line for line in plan_of(inventory.sweep_stale_rows(spark, small_dir)).splitlines() if "Join" in line]
    assert joins and not any("id#" in line for line in joins)


def test_records_of_files_delivered_once_are_not_shuffled(spark, small_dir, tmp_path):
    folder = tmp_path / "fleet_snapshots.parquet"
    folder.mkdir()
    for part in range(spark.sparkContext.defaultParallelism):
        shutil.copy(f"{small_dir}/fleet_snapshots.parquet", folder / f"part-{part}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")  # the table counts as large
    try:
        plan = plan_of(distinct_records(inventory.snapshots(spark, str(tmp_path))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan and "RoundRobin" not in plan


def test_rollup_deals_package_names_over_tasks_before_it_counts_them(spark, small_dir):
    steps = plan_of(inventory.expire_history(spark, small_dir)).split("Initial Plan")[0].splitlines()
    dealt = [k for k, line in enumerate(steps) if "REBALANCE_PARTITIONS" in line]
    exploded = [k for k, line in enumerate(steps) if "Generate posexplode" in line]
    assert dealt and exploded and max(exploded) < min(dealt)  # a plan lists the last step first


@pytest.mark.parametrize("query", [inventory.version_spread_over_time, load_series.load_inventory_runs])
def test_records_are_moved_and_not_package_ids(spark, small_dir, query):
    moves = [line for line in plan_of(query(spark, small_dir)).splitlines() if "Exchange" in line]
    assert moves and not any(f" {key}#" in line for line in moves for key in ("id", "key", "uuid"))


def test_version_spread_of_equal_ids_and_several_versions(spark):
    # Made-up servers: the first two records give one document id, the last server has a package in two versions.
    package = lambda *key: (*key, None)
    lists = {"a_b": [package("c", "1", "1", "x")], "a": [package("b_c", "1", "1", "x")],
             None: [package("c", None, "1", "x")], "d": [package("c", v, "1", "x") for v in ("1", "2", "2")]}
    schema = INPUT_TABLES["fleet_snapshots"]
    rows = [{"source_file": "f", "record_no": k, "uuid": uuid, "extraPackages": packages, "snapshot_date": dt.date(2026, 11, 2),
             "received_at": dt.datetime(2026, 11, 2)} for k, (uuid, packages) in enumerate(lists.items())]
    delivered = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)
    found = inventory.version_spread_over_time(spark, delivered).collect()
    assert {tuple(r)[1:] for r in found} == {("b_c", 1, 1, 1), ("c", 3, 2, 1)}
