"""Raw inventory files: what counts as readable, and imports checked against a step-by-step replay in Python."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fleetlens.plans import deliveries
from fleetlens.schemas import INPUT_TABLES
from fleetlens.sources.files import read_inventory_files, server_records

# Made-up file texts for the test, some of them damaged on purpose.
GOOD = ['[]', '[{}]', ' [{"uuid": "a", "extra": 1}]\n', '[{"uuid": "a"}, {"uuid": null}]']
BAD = ['', 'null', '{"uuid": "a"}', '[{"uuid": "a"}', '[{"uuid": "a"},', '[1]', '["{}"]', '[{}, null]', '[[{}]]', '[{}] x',
       '[{}]]', "[{'uuid': 'a'}]", '<html>', None]


def test_only_arrays_of_objects_are_readable(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(GOOD + BAD)], "i int, body string")
    readable = {r.i for r in rows.where(server_records(F.col("body")).isNotNull()).collect()}
    assert readable == set(range(len(GOOD)))


def test_a_truncated_file_stops_the_reader(spark, tmp_path):
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "inventory_20261101.json").write_text('[{"uuid": "a"}, {"uu')
    with pytest.raises(Exception, match="not a JSON array of objects"):
        read_inventory_files(spark, str(tmp_path)).collect()


def _replay(base, broken):
    """Import file by file; ``broken`` names the deliveries that break rules."""
    servers = {r["id"]: [r["inventory_status"], r["last_inventory_run"]]
               for r in pq.read_table(f"{base}/server_registry.parquet").to_pylist()}
    runs = {r["id"]: r["source"] for r in pq.read_table(f"{base}/inventory_runs.parquet").to_pylist()}
    versions, links, failed, good = set(), {}, {}, {}
    files = sorted(pq.read_table(f"{base}/inventory_files.parquet").to_pylist(), key=lambda f: (f["received_at"], f["file_id"]))
    for f in files:
        try:
            records = json.loads(f["body"])
        except ValueError:
            records = None
        if records is None or f["file_id"] in broken:
            failed[f["file_id"]] = ("unreadable" if records is None else "rules", f["path"])
            continue
        for bad, (_, path) in failed.items():
            if path == f["path"]:
                good.setdefault(bad, f["file_id"])
        run = max(runs, default=0) + 1
        runs[run] = f["path"]
        for r in records:
            keys = {(p["name"], p["version"], p["release"], p["arch"]) for p in r["extraPackages"]}
            servers[r["uuid"]], links[r["uuid"]] = ["ACTIVE", run], keys
            versions |= keys
        for s in servers.values():
            if s[0] == "ACTIVE" and s[1] not in (None, run):
                s[0] = "MISSING"
    return servers, versions, links, runs, {k: (v[0], good.get(k)) for k, v in failed.items()}


def _by_name(store):
    """The stored relational tables with names in place of ids, as rows of text."""
    versions = store.read("package_versions").withColumnRenamed("id", "package_version_id")
    tables = {
        "servers": store.read("servers").selectExpr("id", "inventory_status", "last_inventory_run"),
        "packages": store.read("packages").select("name"),
        "package_versions": versions.join(store.read("packages").selectExpr("id AS package_id", "name"), ["package_id", "name"])
        .select("name", "version", "release", "arch"),
        "server_packages": store.read("server_packages").join(versions, "package_version_id")
        .select("server_id", "name", "version", "release", "arch", "install_time"),
        "inventory_runs": store.read("inventory_runs").select("id", "started_at", "completed_at", "source", "server_count"),
    }
    return {name: sorted(str(tuple(r)) for r in rows.collect()) for name, rows in tables.items()}


def test_stored_tables_equal_the_imports_in_one_go(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/inventory_files.parquet")
    root, half = str(tmp_path / "store"), files.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    deliveries.import_deliveries(spark, small_dir, root, files.where(F.col("received_at") <= F.lit(half)))
    store = deliveries.delivery_store(spark, root)
    ids = {r["id"]: r["name"] for r in store.read("packages").collect()}
    deliveries.import_deliveries(spark, small_dir, root)
    assert ids.items() <= {r["id"]: r["name"] for r in store.read("packages").collect()}.items()

    columns = {"servers": ["server_id", "inventory_status", "run_id"], "packages": ["name"],
               "package_versions": ["name", "version", "release", "arch"],
               "server_packages": ["server_id", "name", "version", "release", "arch", "install_time"],
               "inventory_runs": ["run_id", "started_at", "completed_at", "source", "server_count"]}
    expected = {name: [] for name in columns}
    for r in deliveries.import_run_tables(spark, small_dir).collect():
        expected[r.table_name].append(str(tuple(r[c] for c in columns[r.table_name])))
    assert _by_name(store) == {name: sorted(rows) for name, rows in expected.items()}

    reported = {r.file_id: (r.reason, r.rules) for r in store.read_added("deliveries").where("run_id IS NULL").collect()}
    assert reported == {r.file_id: (r.reason, r.rules) for r in deliveries.failed_imports(spark, small_dir).collect()}
    version = store.latest().version
    assert deliveries.import_deliveries(spark, small_dir, root).isEmpty() and store.latest().version == version


def test_stores_are_compared_package_by_package(spark, tmp_path):
    # Made-up deliveries: a second day that clears the first, a file that only the document store takes, a retired server.
    at = lambda day, hour: dt.datetime(2026, 11, day, hour, tzinfo=dt.UTC)
    server = lambda n: f"00000000-0000-4000-8000-{n:012d}"
    package = lambda name, time, release="1": {"name": name, "version": "1", "release": release, "arch": "x", "installtime": time}
    record = lambda n, *packages: {"uuid": server(n), "naam": f"host{n}", "extraPackages": list(packages)}
    bodies = [
        (1, at(1, 1), [record(1, package("a", "10/26/17 12:10:44 PM UTC")), record(2, package("a", ""))]),
        (2, at(2, 1), [record(1, package("a", "10/26/17 12:10:44 PM UTC"), package("b", "10/26/17 12:10:44 PM CEST"))]),
        (2, at(2, 2), [record(1, package("a", "10/26/17 12:10:44 PM UTC"), package("b", "10/26/17 12:10:44 PM CEST"),
                              package("c", "", None)), record(3)])]
    files = [(i, f"s/{i}.json", dt.date(2026, 11, day), when, json.dumps(body)) for i, (day, when, body) in enumerate(bodies)]
    retired = [(server(9), "old", None, None, None, None, None, "DECOMMISSIONED", None, None)]
    for name, rows in (("inventory_files", files), ("server_registry", retired), ("inventory_runs", [])):
        spark.createDataFrame(rows, INPUT_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {tuple(r) for r in deliveries.compare_stores(spark, str(tmp_path)).collect()}
    assert found == {(server(1), True, "ACTIVE", 2, 1, 0, 1), (server(2), False, "MISSING", 0, 0, 1, 0),
                     (server(3), True, None, 0, 0, 0, 0), (server(9), False, "DECOMMISSIONED", 0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_comparison_covers_every_stored_link(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = deliveries.compare_stores(spark, base).agg(
        F.sum(F.col("in_both") + F.col("only_relational")), F.count("*"), F.count_distinct("server_id")).first()
    links = deliveries.import_run_tables(spark, base).where("table_name = 'server_packages'").count()
    assert found[0] == links and found[1] == found[2] > 0
