"""The daily load job across runs: upsert by id, sweep by date, replayed runs and retention."""

import datetime as dt

import pytest

from fleetlens.plans import jobs
from fleetlens.schemas import FLEET_SNAPSHOTS

# Made-up inventory deliveries for the test (servers A and B, one package each).
PKG_A = [("pa", "1", "1.el8", "x86_64", "10/26/17 12:10:44 PM CEST")]
PKG_B = [("pb", "2", None, "noarch", "01/01/18 12:30:00 AM BST")]


def _write(spark, folder, rows):
    data = [(f, n, u, u.lower() if u else None, None, "g", "e@x", "o", "prod", True, pk, d, r)
            for (f, n, u, pk, d, r) in rows]
    spark.createDataFrame(data, FLEET_SNAPSHOTS).coalesce(1).write.parquet(
        f"{folder}/fleet_snapshots.parquet")


def _ids(spark, root):
    return sorted(r.id for r in jobs.inventory_store(spark, root).read("server_packages").collect())


@pytest.fixture
def run_at():
    return dt.datetime(2026, 11, 2, 5, tzinfo=dt.UTC)


def test_same_date_rerun_keeps_rows_and_next_date_sweeps(spark, tmp_path, run_at):
    d1, d2 = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
    root = str(tmp_path / "tables")
    day1 = str(tmp_path / "day1")
    _write(spark, day1, [("s/f1", 0, "A", PKG_A, d1, run_at), ("s/f1", 1, "B", PKG_B, d1, run_at)])
    jobs.load_inventory(spark, day1, root, mode="current")
    assert _ids(spark, root) == ["A_pa_1_1.el8_x86_64", "B_pb_2_None_noarch"]

    only_a = str(tmp_path / "only_a")
    _write(spark, only_a, [("s/f2", 0, "A", PKG_A, d1, run_at)])
    out = {r.target: r for r in jobs.load_inventory(spark, only_a, root, mode="current").collect()}
    assert _ids(spark, root) == ["A_pa_1_1.el8_x86_64", "B_pb_2_None_noarch"]
    assert out["server_packages"].swept == 0

    next_day = str(tmp_path / "next_day")
    _write(spark, next_day, [("s/f3", 0, "A", PKG_A, d2, run_at)])
    out = {r.target: r for r in jobs.load_inventory(spark, next_day, root, mode="current").collect()}
    assert _ids(spark, root) == ["A_pa_1_1.el8_x86_64"]
    assert out["server_packages"].swept == 1


def test_history_replay_replaces_its_run_and_retention_drops_old_days(spark, tmp_path, run_at):
    root = str(tmp_path / "tables")
    folders = []
    for i in range(3):
        folder = str(tmp_path / f"day{i}")
        _write(spark, folder, [("s/f", 0, "A", PKG_A, dt.date(2026, 11, 1) + dt.timedelta(days=10 * i), run_at)])
        folders.append(folder)
    jobs.load_inventory(spark, folders[0], root, mode="history")
    jobs.load_inventory(spark, folders[0], root, mode="history")  # replayed run
    store = jobs.inventory_store(spark, root)
    assert store.read("inventory_history_rollup").count() == 1
    jobs.load_inventory(spark, folders[1], root, mode="history")
    jobs.load_inventory(spark, folders[2], root, mode="history", retention_days=15)
    assert store.read("servers_history").count() == 2
    days = sorted(r.run_timestamp.date() for r in store.read("inventory_history_rollup").collect())
    assert days == [dt.date(2026, 11, 11), dt.date(2026, 11, 21)]


def test_dry_run_writes_nothing(spark, tmp_path, run_at):
    folder, root = str(tmp_path / "day"), str(tmp_path / "tables")
    _write(spark, folder, [("s/f", 0, "A", PKG_A, dt.date(2026, 11, 1), run_at)])
    summary = jobs.load_inventory(spark, folder, root, dry_run=True).collect()
    assert summary[0].servers == 1 and summary[0].package_rows == 1
    assert jobs.inventory_store(spark, root).latest().version == 0


def test_stored_merge_request_table_matches_two_upsert_runs(spark, small_dir, tmp_path):
    from fleetlens.plans import merge_requests as mrq
    from oracle import assert_same_rows
    root = str(tmp_path / "mr_table")
    first = mrq.mr_typed_rows(spark, small_dir, dt.datetime(2027, 1, 10, tzinfo=dt.UTC))
    mrq.upsert_merge_request_table(spark, first, root)
    second = mrq.mr_typed_rows(spark, small_dir, dt.datetime(2027, 1, 11, tzinfo=dt.UTC),
                               report=mrq.mr_report(spark, small_dir, basis="merged", since="2025-01-01",
                                                    approvals=False))
    mrq.upsert_merge_request_table(spark, second, root)
    stored = mrq.mr_table(spark, root).read()
    expected = [tuple(r) for r in mrq.upsert_merge_requests(spark, small_dir).collect()]
    assert_same_rows(stored, expected, "stored merge-request table")
    assert mrq.mr_table(spark, root).latest_version() == 2


def test_recreating_the_current_tables_keeps_history(spark, tmp_path, run_at):
    root, folder = str(tmp_path / "tables"), str(tmp_path / "day")
    _write(spark, folder, [("s/f1", 0, "A", PKG_A, dt.date(2026, 11, 1), run_at)])
    jobs.load_inventory(spark, folder, root, mode="both")
    jobs.load_inventory(spark, folder, root, mode="current", recreate=True)
    assert jobs.inventory_store(spark, root).read("servers_history").count() == 1
    assert _ids(spark, root) == ["A_pa_1_1.el8_x86_64"]


def test_a_later_day_leaves_earlier_history_files_alone_and_counts_rejects(spark, tmp_path, run_at):
    root, store = str(tmp_path / "tables"), jobs.inventory_store(spark, str(tmp_path / "tables"))
    unreadable = [("pc", "1", "1", "noarch", "99/99/99 1:00:00 PM CET")]
    for i, packages in enumerate((PKG_A, unreadable)):
        _write(spark, str(tmp_path / f"day{i}"), [("s/f", 0, "A", packages, dt.date(2026, 11, 1 + i), run_at)])
    jobs.load_inventory(spark, str(tmp_path / "day0"), root, history_detail=True)
    first = {k: v for k, v in store.latest().parts.items() if "day=" in k}
    out = {r.target: r for r in jobs.load_inventory(spark, str(tmp_path / "day1"), root, history_detail=True).collect()}
    assert first.items() <= store.latest().parts.items() and len(first) == 3
    assert {name: (r.accepted, r.rejected) for name, r in out.items()} == {
        "server_packages": (0, 1), "servers": (0, 1), "inventory_history_rollup": (1, 0), "servers_history": (0, 1),
        "server_packages_history": (0, 1)}
    assert store.read("server_packages_history").count() == 2


def test_without_a_sweep_rows_of_other_dates_stay(spark, tmp_path, run_at):
    root = str(tmp_path / "tables")
    for i, (uuid, packages) in enumerate((("A", PKG_A), ("B", PKG_B))):
        _write(spark, str(tmp_path / f"day{i}"), [("s/f", 0, uuid, packages, dt.date(2026, 11, 1 + i), run_at)])
        jobs.load_inventory(spark, str(tmp_path / f"day{i}"), root, mode="current", sweep=False)
    assert _ids(spark, root) == ["A_pa_1_1.el8_x86_64", "B_pb_2_None_noarch"]


def test_a_day_without_packages_counts_nothing_for_them(spark, tmp_path, run_at):
    _write(spark, str(tmp_path / "day"), [("s/f", 0, "A", [], dt.date(2026, 11, 1), run_at)])
    out = {r.target: r for r in jobs.load_inventory(spark, str(tmp_path / "day"), str(tmp_path / "tables"), history_detail=True).collect()}
    assert (out["server_packages"].accepted, out["server_packages"].rejected, out["servers"].accepted) == (0, 0, 1)
