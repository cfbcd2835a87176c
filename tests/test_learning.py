"""Learned and statistical queries: exact behaviour on built rows, coverage on the small tables."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from fleetlens.plans import learning

# Made-up package sets for the test: two identical hosts, a drifted twin,
# an unrelated host, a host with one package and a duplicated token row.
SETS = {
    "a": {f"p{i}" for i in range(40)},
    "b": {f"p{i}" for i in range(40)},
    "c": {f"p{i}" for i in range(38)} | {"x1", "x2"},
    "d": {f"q{i}" for i in range(30)},
    "e": {"lonely"},
}


def _brute_force_groups(sets, threshold):
    """Components of 'similarity to the component's smallest member >= threshold' on exact Jaccard."""
    parent = {k: k for k in sets}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold:
            parent[find(b)] = find(a)
    groups = {}
    for k in sets:
        groups.setdefault(find(k), set()).add(k)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def test_similar_groups_match_brute_force(spark):
    rows = [(k, t) for k, ts in SETS.items() for t in ts] + [("a", "p0")]
    sets = spark.createDataFrame(rows, "server string, token string")
    got = {}
    for r in learning.similar_groups(sets, min_similarity=0.8).collect():
        got.setdefault(r.representative, set()).add(r.server)
    assert {frozenset(g) for g in got.values()} == _brute_force_groups(SETS, 0.8)
    sims = {r.server: r.similarity for r in learning.similar_groups(sets, min_similarity=0.8).collect()}
    assert sims["b"] == 1.0 and abs(sims["c"] - 38 / 42) < 1e-12


def test_a_chain_of_twins_is_one_group(spark):
    chain = {"a": range(1, 11), "b": [*range(1, 10), 11], "c": [*range(1, 9), 11, 12], "z": range(50, 60)}
    sets = spark.createDataFrame([(k, f"p{t}") for k, ts in chain.items() for t in ts], "server string, token string")
    found = learning.similar_groups(sets).collect()
    assert {(r.server, r.representative, r.group_size) for r in found} == {(k, "a", 3) for k in "abc"}


def test_trend_forecast_recovers_an_exact_line(spark):
    start = dt.date(2026, 11, 1)
    rows = [("o1", start + dt.timedelta(days=i), 100.0 + 2.0 * i) for i in range(28)] + \
           [("o2", start + dt.timedelta(days=i), 50.0) for i in range(28)]
    daily = spark.createDataFrame(rows, "owner string, day date, y double")
    out = {(r.owner, r.week_end): r for r in learning.trend_forecast(daily, "owner", weeks=2).collect()}
    last = start + dt.timedelta(days=27)
    assert abs(out[("o1", last + dt.timedelta(days=7))].forecast_entries - (100 + 2 * 34)) < 1e-6
    assert abs(out[("o2", last + dt.timedelta(days=14))].forecast_entries - 50.0) < 1e-9
    assert abs(out[("o1", last + dt.timedelta(days=7))].holdout_mae) < 1e-6


def test_missing_server_scores_cover_every_reported_server(spark, small_dir):
    scores = learning.predict_server_missing(spark, small_dir)
    servers = spark.read.parquet(f"{small_dir}/fleet_snapshots.parquet").where("uuid is not null") \
        .select("uuid").distinct().count()
    assert scores.count() == servers
    bad = scores.where((F.col("p_missing") < 0) | (F.col("p_missing") > 1)).count()
    assert bad == 0
    auc = scores.first().holdout_auc
    assert 0.0 <= auc <= 1.0


def test_time_to_merge_predicts_every_open_request(spark, small_dir):
    out = learning.predict_time_to_merge(spark, small_dir)
    opened = learning.merge_request_features(spark, small_dir).where("state = 'opened'").count()
    assert out.count() == opened
    assert out.where(F.col("predicted_hours").isNull()).count() == 0
