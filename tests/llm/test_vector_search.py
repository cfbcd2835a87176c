import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import exact_search, vector_blocks
from fleetlens.llm.exact_search import top_products
from fleetlens.llm.graph_search import nearest_neighbours


@pytest.fixture(scope="module")
def vectors():
    mixed = np.random.default_rng(1)
    plain = mixed.integers(-40, 40, (3000, 24)).astype(float)
    plain[100:1000] = plain[7]
    return plain


def table(spark, vectors):
    odd = [(9000, None), (9010, []), (9020, [None] * 24), (9030, [float("nan")] * 24), (9040, [float("inf")] * 24)]
    return spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")


def test_products_are_exact_and_ties_go_to_the_smaller_id(spark, vectors):
    usable = table(spark, vectors).where("vec_id < 9000")
    found = top_products(usable, F.col("vec_id") % 50 == 0, 5).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, r + 1, int(v), int(scores[q, v])) for q in range(0, 3000, 50)
            for r, v in enumerate(np.lexsort((np.arange(3000), -scores[q]))[:5])}
    assert {tuple(r) for r in found} == want


def test_graph_finds_nine_of_ten_neighbours(spark, vectors):
    found = nearest_neighbours(table(spark, vectors), F.col("vec_id") % 100 == 0, 10).collect()
    assert len(found) == 300 and {r["query_id"] for r in found} == set(range(0, 3000, 100))
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        far[q] = np.inf
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert all(abs(r["score"] - far[r["vec_id"]]) < 1e-9 for r in own)
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(3000), far))[:10].tolist()))
    assert hits >= 270


@pytest.mark.parametrize("spread", [1e-3, 1e-4, 1e-6])
def test_graph_tells_near_copies_apart(spark, spread):
    mixed = np.random.default_rng(2)
    vectors = mixed.normal(size=(3000, 64))
    vectors[::3] = vectors[0] * (1 + spread * mixed.normal(size=(1000, 64)))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, F.col("vec_id") % 30 == 0, 10).collect()
    hits = 0
    for q in range(0, 3000, 30):
        far = ((vectors - vectors[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 900


@pytest.mark.parametrize("search", [top_products, nearest_neighbours])
def test_copied_queries_are_not_broadcast(spark, vectors, search):
    usable = table(spark, vectors).where("vec_id < 9000")
    found = search(usable, F.col("vec_id") % 50 == 0, 5)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_several_grid_rows_find_the_same(spark, vectors, monkeypatch):
    usable = table(spark, vectors).where("vec_id < 9000")
    want = sorted(map(tuple, top_products(usable, F.col("vec_id") % 50 == 0, 5).collect()))
    for name, small in {"BLOCK_QUERIES": 7, "CELL_QUERY_BLOCKS": 2}.items():
        monkeypatch.setattr(vector_blocks, name, small)
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", 50)
    assert sorted(map(tuple, top_products(usable, F.col("vec_id") % 50 == 0, 5).collect())) == want


def test_few_or_no_vectors(spark, vectors):
    few = table(spark, vectors[:3])
    assert nearest_neighbours(few, F.col("vec_id") == 0, 10).count() == 2
    assert top_products(few.where("vec_id < 2"), F.col("vec_id") == 0, 5).count() == 1
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0, 10).count() == 0


@pytest.mark.parametrize("search", [top_products, nearest_neighbours])
def test_no_row_holds_more_than_one_vector(spark, vectors, search):
    # A row of a whole block would soon fill the batches that tasks exchange with Python, which hold 2 GB at most.
    plan = search(table(spark, vectors).where("vec_id < 9000"), F.col("vec_id") % 50 == 0, 5)._jdf.queryExecution().toString()
    assert "collect_list" not in plan and "binary" not in plan.lower() and "Join" not in plan
