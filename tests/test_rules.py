"""Parsing, rounding, placeholders and approximations on hand-written rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.install_time import parse_install_time, wall_clock_install_time
from fleetlens.functions.keys import month_bucket, package_doc_id
from fleetlens.functions.rounding import round_half_even_2, share_pct

LENIENT_CASES = [
    ("10/26/17 12:10:44 PM CEST", dt.datetime(2017, 10, 26, 10, 10, 44), None),
    ("07/01/17 12:00:00 PM CET", dt.datetime(2017, 7, 1, 11, 0, 0), None),
    ("1/2/17 1:2:3 pm est", dt.datetime(2017, 1, 2, 18, 2, 3), None),
    ("01/01/18 12:30:00 AM BST", dt.datetime(2017, 12, 31, 23, 30, 0), None),
    ("01/02/69 01:00:00 AM UTC", dt.datetime(1969, 1, 2, 1, 0, 0), None),
    ("01/02/68 01:00:00 AM UTC", dt.datetime(2068, 1, 2, 1, 0, 0), None),
    ("10/26/17  12:10:44 PM gmt", dt.datetime(2017, 10, 26, 12, 10, 44), None),
    (None, None, None),
    ("", None, None),
    ("garbage", None, None),
    ("10/26/17 12:10:44 PM PST", None, "unknown_zone"),
    ("10/26/17 12:10:44 PM", None, "unknown_zone"),
    ("02/30/17 01:00:00 AM UTC", None, "bad_datetime"),
    ("10/26/17 13:10:44 PM UTC", None, "bad_datetime"),
    ("10/26/17 12:10:60 PM UTC", None, "bad_datetime"),
    ("10/26/2017 12:10:44 PM UTC", None, "bad_datetime"),
]


def test_lenient_install_times(spark):
    df = spark.createDataFrame([(c[0],) for c in LENIENT_CASES], "raw string")
    parsed = parse_install_time(F.col("raw"))
    got = {r.raw: (r.utc, r.reason) for r in df.select("raw", parsed["utc"].alias("utc"),
                                                       parsed["reason"].alias("reason")).collect()}
    for raw, utc, reason in LENIENT_CASES:
        assert got[raw] == (utc, reason), raw


def test_strict_install_times_keep_wall_clock(spark):
    cases = [("10/26/17 12:10:44 PM PST", dt.datetime(2017, 10, 26, 12, 10, 44), True),
             ("10/26/17 12:10:44 PM", None, False),
             ("", None, True),
             ("nospace", None, False),
             ("02/29/17 01:00:00 AM UTC", None, False)]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    strict = wall_clock_install_time(F.col("raw"))
    got = {r.raw: (r.w, r.ok) for r in df.select("raw", strict["wall_clock"].alias("w"), strict["ok"].alias("ok"))
           .collect()}
    for raw, wall, ok in cases:
        assert got[raw] == (wall, ok), raw


def test_rounding_matches_decimal_rounding_of_the_binary_value(spark):
    rng = random.Random(7)
    pairs = [(1, 32), (31, 32), (4, 10), (1, 4000), (1, 8), (3, 8)] + \
            [(rng.randint(0, t), t) for t in (rng.randint(1, 5000) for _ in range(3000))]
    df = spark.createDataFrame(pairs, "n long, t long")
    got = df.select("n", "t", share_pct(F.col("n"), F.col("t")).alias("p")).collect()
    for r in got:
        assert r.p == round(r.n / r.t * 100, 2), (r.n, r.t, r.p)
    assert spark.range(1).select(round_half_even_2(F.lit(0.125)).alias("x")).first().x == 0.12


def test_document_id_writes_nulls_as_none(spark):
    df = spark.createDataFrame([("u", "a", "1", None, "x86_64")], "u string, n string, v string, r string, a string")
    assert df.select(package_doc_id(*[F.col(c) for c in "unvra"]).alias("id")).first().id == "u_a_1_None_x86_64"


def test_month_bucket_uses_the_date_as_written(spark):
    df = spark.createDataFrame([("2025-01-31T23:30:00.000-02:00",), (None,), ("",)], "c string")
    assert [r.m for r in df.select(month_bucket(F.col("c")).alias("m")).collect()] == ["2025-01", "(no date)",
                                                                                       "(no date)"]
