"""Bulk action export round trip, dimension ids, and the one-batch stream over the whole table."""

import json

from fleetlens.plans import inventory


def test_bulk_actions_round_trip_the_current_rows(spark, odd_dir):
    current = {r.id: r for r in inventory.load_inventory_current(spark, odd_dir).collect()}
    actions = inventory.export_bulk_actions(spark, odd_dir).collect()
    assert len(actions) == len(current)
    for a in actions:
        assert json.loads(a.action) == {"index": {"_index": "server_packages", "_id": a.id}}
        doc, row = json.loads(a.source), current[a.id]
        assert set(doc) == {"server", "package", "snapshot_date"}
        assert doc["server"] == {k: getattr(row, k) for k in ("naam", "group", "email", "owner", "sl", "managed",
                                                               "uuid")}
        stamp = row.installtime.strftime("%Y-%m-%dT%H:%M:%SZ") if row.installtime else None
        assert doc["package"] == {"name": row.pkg_name, "version": row.version, "release": row.release,
                                  "arch": row.arch, "installtime": stamp}
        assert doc["snapshot_date"] == row.snapshot_date.isoformat()
