"""Merkle manifests against a tree built level by level in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.merkle_manifest import folded, merkle_manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place int, family string, path string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """The root and the list of siblings of every digest."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        for k, a in enumerate(at):
            run = range(a - a % 3, min(a - a % 3 + 3, len(level)))
            proofs[k] += [level[j] for j in run if j != a]
        level = [h(*level[i:i + 3]) for i in range(0, len(level), 3)]
        at = [a // 3 for a in at]
    return level[0], proofs


def plain_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for row in rows:
        leaves.setdefault(row[1], []).append((-(1 << 70) if row[0] is None else row[0], h(*map(field, row[:5]))))
    names = sorted(leaves, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {s: plain_tree([leaf for _, leaf in sorted(leaves[s])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return sorted((i, leaf, trees[s][0], root, h(*proof, *above[k])) for k, s in enumerate(names)
                  for (i, leaf), proof in zip(sorted(leaves[s]), trees[s][1]))


@pytest.mark.parametrize("sizes", [[1], [3, 4], [81, 82, 1], [700, 5, 27, 28, 2, 9, 243]])
def test_manifest_equals_a_tree_built_in_memory(spark, sizes):
    rows = [(37 * k - 900, None if s == 0 else f"sé{s}", "en", k, f"text {k}\n" * (k % 3), 0, "f", "p")
            for s, n in enumerate(sizes) for k in range(n)]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("path"), folded("leaf", "path").alias("folded")).collect()
    assert sorted(tuple(r)[:5] for r in found) == plain_manifest(rows)
    assert all(r["folded"] == r["root"] for r in found)


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = [(5, "a", None, None, None), (5, "a", None, None, None), (5, "a", "en", 1, "x"), (6, "a", "en", 1, "x"),
            (64, "a", "en", 0, ""), (None, "a", None, None, None), (None, "a", "en", 3, "abc"), (None, None, None, None, "ü")]
    docs = spark.createDataFrame([r + (0, "f", "p") for r in rows], SCHEMA)
    found = merkle_manifest(docs).select(F.coalesce("doc_id", F.lit(None)), "leaf", "subroot", "root", proof_digest("path")).collect()
    key = lambda r: (-(1 << 70) if r[0] is None else r[0], *r[1:])
    assert sorted(map(key, found)) == plain_manifest(rows)
    assert merkle_manifest(docs.where("false")).count() == 0


def test_a_changed_document_leads_elsewhere(spark):
    docs = spark.createDataFrame([(k, "a", "en", 1, str(k), 0, "f", "p") for k in range(10)], SCHEMA)
    manifest = merkle_manifest(docs.withColumn("now", F.sha2("text", 256)), ["now"])
    assert manifest.where(folded("now", "path") == F.col("root")).count() == 0
