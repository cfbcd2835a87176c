"""Bulk requests hold every document of a load once, with its action, within their limits."""

import glob
import json
import re

import pytest

from fleetlens.plans import bulk_requests as bulk
from fleetlens.plans import inventory


def _documents(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.index_name, r.request_no)):
        lines = r.body.split("\n")
        assert lines.pop() == "" and len(lines) == 2 * r.documents
        found.setdefault(r.index_name, []).extend((json.loads(a), json.loads(b)) for a, b in zip(lines[::2], lines[1::2]))
    return found


def test_every_document_of_a_load_is_sent_once(spark, odd_dir):
    rows = bulk.bulk_load_requests(spark, odd_dir).collect()
    found = _documents(rows)
    packages = {r.id: json.loads(r.source) for r in inventory.export_bulk_actions(spark, odd_dir).collect()}
    assert {a["index"]["_id"]: s for a, s in found["server_packages"]} == packages and len(found["server_packages"]) == len(packages)
    servers = inventory.upsert_current_servers(spark, odd_dir).collect()
    stamp = lambda t: t and t.strftime("%Y-%m-%dT%H:%M:%SZ")
    expected = [{**r.asDict(), "snapshot_date": str(r.snapshot_date), "extraPackages": [
        {**p.asDict(), "installtime": stamp(p.installtime)} for p in r.extra_packages]} for r in servers]
    for r in expected:
        del r["extra_packages"]
    order = lambda rows: sorted(json.dumps(r, sort_keys=True) for r in rows)
    assert order(s for _, s in found["servers"]) == order(expected)
    assert all(a["index"].get("_id") == s["uuid"] and ("_id" in a["index"]) == (s["uuid"] is not None) for a, s in found["servers"])
    rollup = [r.asDict() for r in inventory.fleet_rollup(spark, odd_dir).collect()]
    day = f"{servers[0].snapshot_date}T00:00:00Z"
    assert order(s for _, s in found["inventory_history_rollup"]) == order({**r, "@timestamp": day} for r in rollup)
    assert all(a == {"create": {"_index": "inventory_history_rollup"}} for a, _ in found["inventory_history_rollup"])


@pytest.mark.parametrize("most_bytes", [None, 100])
def test_requests_keep_their_limits(spark, tmp_path, most_bytes):
    documents = spark.range(25).selectExpr("if(id < 20, 'a', 'b') index_name", "concat('{\"n\":', id, '}\n', repeat('x', id * 5), '\n') pair")
    requests = bulk.packed_requests(documents, 7, most_bytes)
    rows = sorted(requests.collect(), key=lambda r: (r.index_name, r.request_no))
    assert sorted(r.pair for r in documents.collect()) == sorted(re.findall(r"{.*}\n.*\n", "".join(r.body for r in rows)))
    assert sum(r.documents for r in rows) == 25
    for index in "ab":
        own = [r for r in rows if r.index_name == index]
        assert [r.request_no for r in own] == list(range(1, len(own) + 1))
        if most_bytes is None:
            assert [r.documents for r in own] == {"a": [7, 7, 6], "b": [5]}[index]
        else:
            assert all(r.documents == 1 or len(r.body) <= most_bytes for r in own)
    bulk.write_requests(requests, f"{tmp_path}/out")
    for r in rows:
        [part] = glob.glob(f"{tmp_path}/out/index_name={r.index_name}/request_no={r.request_no}/part-*")
        assert open(part, newline="").read() == r.body
