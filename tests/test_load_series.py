"""Closed forms of a series of daily loads, compared with loading one date after the other in Python."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from fleetlens.plans import load_series


def _days(base):
    rows = {(r["source_file"], r["record_no"]): r for r in pq.read_table(f"{base}/fleet_snapshots.parquet").to_pylist()}
    days = {}
    for r in sorted(rows.values(), key=lambda r: (r["snapshot_date"], r["received_at"], r["source_file"], r["record_no"])):
        days.setdefault(r["snapshot_date"], []).append(r)
    return days


def _entries(record):
    for p in record["extraPackages"] or []:
        parts = [record["uuid"], p["name"], p["version"], p["release"], p["arch"]]
        yield "_".join("None" if x is None else x for x in parts)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_series_of_loads(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected, last_state = set(), {}
    current, history = {"servers": [], "server_packages": []}, {}
    for day, records in _days(base).items():
        last_state |= {i: (r["naam"], r["owner"]) for r in records for i in _entries(r)}
        new = {
            "servers": [*{r["uuid"] for r in records} - {None}, *[None for r in records if r["uuid"] is None]],
            "server_packages": list({i for r in records for i in _entries(r)}),
        }
        for name, keys in new.items():
            gone = [k for k in current[name] if k is None or k not in set(keys)]
            expected.add((day, name, len(keys), len(gone), len(keys), day if keys else None))
            current[name] = keys
        runs = {
            "servers_history": len(records),
            "server_packages_history": sum(len(r["extraPackages"] or []) for r in records),
            "inventory_history_rollup": len({(r["group"], r["owner"], r["email"], r["sl"], r["managed"]) for r in records}),
        }
        for name, n in runs.items():
            table = history.setdefault(name, {})
            old = [d for d in table if d < day - dt.timedelta(days=7)]
            removed = sum(table.pop(d) for d in old)
            table[day] = n
            expected.add((day, name, n, removed, sum(table.values()), min((d for d, k in table.items() if k), default=None)))
    assert {tuple(r) for r in load_series.load_inventory_runs(spark, base).collect()} == expected
    rows = load_series.load_inventory_upsert(spark, base).collect()
    assert len(rows) == len(last_state)
    assert {r.id: (r.naam, r.owner) for r in rows} == last_state
