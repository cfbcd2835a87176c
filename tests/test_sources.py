"""Readers of delivered files round-trip the tables they were written from."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.plans import inventory
from fleetlens.sources import files
from oracle import assert_same_rows


def _plain(value):
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if hasattr(value, "tolist"):
        return _plain(value.tolist())
    return value


def test_inventory_files_round_trip(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/fleet_snapshots.parquet").to_pandas()
    table = table.drop_duplicates(["source_file", "record_no"]).sort_values(["source_file", "record_no"])
    fields = ["uuid", "naam", "name", "group", "email", "owner", "sl", "managed", "extraPackages"]
    for name, rows in table.groupby("source_file"):
        path = tmp_path / name
        os.makedirs(path.parent, exist_ok=True)
        records = [{f: _plain(r[f]) for f in fields} for r in rows.to_dict("records")]
        path.write_text(json.dumps(records, ensure_ascii=False, default=lambda v: None), encoding="utf-8")
    got = files.read_inventory_files(spark, str(tmp_path))
    cols = ["source_file", "record_no", "uuid", "naam", "group", "sl", "managed", "extraPackages", "snapshot_date"]
    want = spark.read.parquet(f"{odd_dir}/fleet_snapshots.parquet").dropDuplicates(["source_file", "record_no"])
    assert_same_rows(got.select(*cols), [tuple(r) for r in want.select(*cols).collect()], "inventory files")


def test_bucket_export_round_trip(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/drift_buckets.parquet").to_pandas().sort_values("bucket_no")
    doc = {"buckets": [{"key": r.key, "doc_count": int(r.doc_count), "versions": _plain(r.versions)}
                       for r in table.itertuples()]}
    path = tmp_path / "pdrift.json"
    path.write_text(json.dumps(doc, ensure_ascii=False), encoding="utf-8")
    got = files.read_bucket_export(spark, str(path))
    want = spark.read.parquet(f"{odd_dir}/drift_buckets.parquet")
    renumbered = want.withColumn("bucket_no", F.row_number().over(Window.orderBy("bucket_no")) - 1)
    assert got.exceptAll(renumbered.select(*got.columns)).count() == 0
    assert got.count() == want.count()


def test_merge_request_and_approval_pages_round_trip(spark, odd_dir, tmp_path):
    mrs = pq.read_table(f"{odd_dir}/merge_requests.parquet").to_pandas()
    mrs = mrs.drop_duplicates(["project", "iid", "fetched_at"])
    cols = ["iid", "title", "state", "author", "created_at", "updated_at", "merged_at", "merged_by", "web_url"]
    for (project, fetched), rows in mrs.groupby(["project", "fetched_at"]):
        folder = tmp_path / "listing" / project
        os.makedirs(folder, exist_ok=True)
        page = [{c: _plain(getattr(r, c)) for c in cols} for r in rows.itertuples()]
        (folder / f"page-{fetched.value}.json").write_text(json.dumps(page, ensure_ascii=False, default=int),
                                                             encoding="utf-8")
    got = files.read_merge_request_pages(spark, str(tmp_path / "listing")).drop("fetched_at")
    want = spark.read.parquet(f"{odd_dir}/merge_requests.parquet").drop("fetched_at").distinct()
    assert got.distinct().exceptAll(want).count() == 0 and want.exceptAll(got.distinct()).count() == 0

    approvals = pq.read_table(f"{odd_dir}/mr_approvals.parquet").to_pandas().drop_duplicates(["project", "iid"])
    for r in approvals.itertuples():
        folder = tmp_path / "approvals" / r.project
        os.makedirs(folder, exist_ok=True)
        (folder / f"{r.iid}.json").write_text(json.dumps({"approved_by": _plain(r.approved_by)}), encoding="utf-8")
    got = files.read_approval_pages(spark, str(tmp_path / "approvals"))
    want = spark.read.parquet(f"{odd_dir}/mr_approvals.parquet").dropDuplicates(["project", "iid"])
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


def test_bulk_action_files_hold_pairs(spark, small_dir, tmp_path):
    actions = inventory.export_bulk_actions(spark, small_dir)
    out = str(tmp_path / "bulk")
    inventory.write_bulk_actions(actions, out)
    lines = [line for p in sorted(os.listdir(out)) if p.startswith("part-")
             for line in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    assert len(lines) == 2 * actions.count()
    for action, source in zip(lines[::2], lines[1::2]):
        assert "index" in json.loads(action) and "package" in json.loads(source)


def test_a_large_file_is_shared_among_tasks(spark, tmp_path):
    # Made-up records with braces, quotes and backslashes in their texts.
    odd = ['}{', '"}', '\\', '\\"{', '', '[', 'é}\n{', None]
    records = [{"uuid": f"u{i}", "naam": odd[i % 8], "extra": {"deep": [{"er": "}"}]}, "extraPackages": [
        {"name": f"p{j}", "version": odd[(i + j) % 8]} for j in range(i % 5)]} for i in range(400)]
    for site, body in (("a", json.dumps(records)), ("b", json.dumps(records[:9], indent=1, ensure_ascii=False) + "\n"), ("c", "[ ]")):
        (tmp_path / site).mkdir()
        (tmp_path / site / "inventory_20261101.json").write_text(body)
    whole = files.read_inventory_files(spark, str(tmp_path))
    limits = {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        split = files.read_split_inventory_files(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(split) == 409 and sorted(split, key=str) == sorted(whole.collect(), key=str)


@pytest.mark.parametrize("body", ['{"uuid": "a"}', '[{"uuid": "a"}', '[{"uuid": "a"}, {"uu', '[{"extraPackages": [{}]', '[{}] x', '[{} {}]', '[1, {}]'])
def test_damaged_files_stop_the_shared_reader(spark, tmp_path, body):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "inventory_20261101.json").write_text(body)
    with pytest.raises(Exception, match="not a JSON array of objects"):
        files.read_split_inventory_files(spark, str(tmp_path)).collect()
