import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fleetlens.llm import resharding
from fleetlens.llm.resharding import min_cost_flow, plan_transfers, reshard, rewrite_shards


def test_cheapest_flow_reroutes_earlier_paths():
    edges = [("s", "a", 2, 0), ("s", "b", 1, 0), ("a", "x", 2, 1), ("a", "y", 1, 2), ("b", "x", 1, 1), ("x", "t", 2, 0),
             ("y", "t", 1, 0)]
    flow = min_cost_flow(edges, "s", "t")
    assert flow["x", "t"] == 2 and flow["a", "y"] == 1 and flow["b", "x"] == 1


def test_only_the_surplus_moves_and_smallest_rows_first():
    ranges = plan_transfers({(0, 4): (6, 60), (0, 9): (6, 3000), (1, 4): (2, 20)}, 2)
    moved = [r for r in ranges if r[0] != r[4]]
    assert moved == [(0, 4, 1, 6, 1, 0)] or sum(r[3] - r[2] for r in moved) == 5 and all(r[1] == 4 for r in moved)


def test_rows_are_balanced_and_slots_gapless(make_docs, tmp_path):
    texts = [None, "", "é" * 10, *["same"] * 30, *["w" * k for k in range(40)]]
    docs = make_docs(*texts)
    placed = reshard(docs, F.when(F.col("doc_id") > 1, F.col("doc_id") % 2), shards=5).cache()
    slots = defaultdict(list)
    for r in placed.collect():
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter(map(len, slots.values()))
    assert sum(map(len, slots.values())) == len(texts) and max(sizes) - min(sizes) <= 1
    affected = rewrite_shards(docs, placed, str(tmp_path / "shards"))
    written = docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert affected == [0, 1, 2, 3, 4] and written.count() == len(texts)


def test_changed_shards_are_written_with_repeated_rows(spark, tmp_path, monkeypatch):
    rows = [(k % 40 if k % 7 else None, f"text {k % 5}", None, "ab"[k % 2], 6) for k in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(resharding, "new_work_dir", lambda _, name: str(tmp_path / name))
    placed = resharding.balanced_shards(spark, str(tmp_path)).collect()
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    places = {(r["shard"], r["slot"]): (r["doc_id"], r["text_crc32"]) for r in placed}
    assert len(places) == 200
    assert {(r["shard"], r["slot"]): (r["doc_id"], zlib.crc32(r["text"].encode())) for r in written} == places
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in written) == Counter((r[0], r[1], r[3]) for r in rows)


def test_no_documents(make_docs):
    assert reshard(make_docs("x").limit(0), F.lit(0)).count() == 0
