"""Global ranks over data that spans many partitions."""

from pyspark.sql import functions as F

from fleetlens.functions.keys import UUID_PATTERN
from fleetlens.operators.ordering import global_row_number
from fleetlens.operators.relational import assign_ids
from fleetlens.plans import learning


def test_ranks_are_complete_over_many_wide_partitions(spark):
    wide = spark.range(200_000).select(
        F.xxhash64("id").alias("key"), "id", *[F.sha2(F.concat(F.lit(str(k)), "id"), 256).alias(f"c{k}") for k in range(6)])
    ranked = global_row_number(wide.repartition(24), ["key"], "rank")
    assert ranked.rdd.getNumPartitions() > 1
    summary = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count_distinct("id")).first()
    assert tuple(summary) == (200_000, 200_000, 1, 200_000, 200_000)
    assert ranked.where("rank <= 100").orderBy("rank").select("key").collect() == wide.orderBy("key").limit(100).select("key").collect()


def test_ids_follow_from_the_key(spark):
    few = assign_ids(None, spark.createDataFrame([("a",), ("b",)], "name string"), ["name"])
    more = assign_ids(None, spark.createDataFrame([("0",), ("b",), ("a",), ("c",)], "name string"), ["name"])
    assert {tuple(r) for r in few.collect()} < {tuple(r) for r in more.collect()}


def test_twins_in_a_chain_of_similar_servers_are_found(spark):
    # Made-up package sets: each step of the chain replaces five of forty packages, and every step has a twin.
    sets = {f"{step:02}{twin}": {f"p{k}" for k in range(5 * step, 5 * step + 40)} for step in range(6) for twin in "ab"}
    table = spark.createDataFrame([(s, t) for s, tokens in sets.items() for t in tokens], "server string, token string")
    found = {r["server"]: r["representative"] for r in learning.similar_groups(table, min_similarity=0.8).collect()}
    assert all(found[f"{step:02}a"] == found[f"{step:02}b"] for step in range(6))


def test_a_trailing_line_feed_is_no_uuid(spark):
    uuid = "00000000-0000-4000-8000-000000000001"
    rows = spark.createDataFrame([(uuid,), (uuid + "\n",)], "u string")
    assert [r[0] for r in rows.select(F.col("u").rlike(UUID_PATTERN)).collect()] == [True, False]
