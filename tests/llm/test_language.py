import os

from pyspark.sql import functions as F

from fleetlens.llm.language import fit_filter, held_out, identify_languages, known_language_only, predict_language


def test_held_out_documents_are_recognised(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = identify_languages(spark, base).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200 and sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(make_docs):
    docs = make_docs("the cat and the dog", None, "", "12 %! _", "THE DOG", "x", "the cat " * 50_000)
    model = fit_filter(docs)
    found = {r["doc_id"]: (r["lang_pred"], r["count"]) for r in predict_language(docs, model).collect()}
    assert found == {k: ("und" if k in (1, 2, 3) else "en", k) for k in range(7)}
    unlabelled = fit_filter(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in predict_language(docs, unlabelled).collect()} == {"und"}


def test_foreign_texts_go(make_docs):
    docs = make_docs(*["the cat sat on the mat"] * 8, "жщц фыв", None)
    kept = known_language_only(docs.withColumn("lang", F.when(F.col("doc_id") < 8, F.col("lang"))))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(8)) and kept.columns == docs.columns
    assert known_language_only(docs.limit(0)).count() == 0


def test_a_quarter_is_held_out(spark):
    share = spark.range(4000).where(held_out(F.col("id"))).count() / 4000
    assert 0.2 < share < 0.3


def test_number_signs_are_no_letters(make_docs):
    known = fit_filter(make_docs("the old house near the river"))
    found = predict_language(make_docs("½ ²", "① 12", "ª", "the"), known).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "en", "en"]
