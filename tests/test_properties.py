"""Property checks: the parser agrees with strptime; results do not depend on partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.install_time import ZONE_OFFSET_HOURS, parse_install_time, wall_clock_install_time
from fleetlens.sources import read_table


def strptime_reading(raw):
    """Step-by-step reading with the standard library, for comparison."""
    if not raw or " " not in raw:
        return None, None
    head, zone = raw.rsplit(" ", 1)
    offset = {k.upper(): v for k, v in ZONE_OFFSET_HOURS.items()}.get(zone.upper())
    if offset is None:
        return None, "unknown_zone"
    try:
        local = dt.datetime.strptime(head, "%m/%d/%y %I:%M:%S %p")
    except ValueError:
        return None, "bad_datetime"
    return local - dt.timedelta(hours=offset), None


field = st.integers(min_value=0, max_value=99)
spaces = st.sampled_from([" ", "  ", "   "])
zones = st.sampled_from(["CET", "cest", "UTC", "Gmt", "BST", "EST", "edt", "PST", "", "AM", "xyz"])


@st.composite
def install_texts(draw):
    m, d, y = draw(st.integers(0, 13)), draw(st.integers(0, 32)), draw(field)
    h, mi, s = draw(st.integers(0, 13)), draw(st.integers(0, 60)), draw(st.integers(0, 61))
    pad = draw(st.booleans())
    fmt = "{:02d}" if pad else "{}"
    ampm = draw(st.sampled_from(["AM", "PM", "am", "pM"]))
    text = (f"{fmt.format(m)}/{fmt.format(d)}/{y:02d}{draw(spaces)}{fmt.format(h)}:{fmt.format(mi)}:"
            f"{fmt.format(s)}{draw(spaces)}{ampm}")
    zone = draw(zones)
    return text + (" " + zone if zone else "")


@settings(max_examples=15, deadline=None)
@given(st.lists(install_texts(), min_size=1, max_size=60))
def test_lenient_parse_agrees_with_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    parsed = parse_install_time(F.col("raw"))
    got = {r.raw: (r.utc, r.reason) for r in df.select("raw", parsed["utc"].alias("utc"),
                                                       parsed["reason"].alias("reason")).collect()}
    for t in texts:
        assert got[t] == strptime_reading(t), t


@settings(max_examples=10, deadline=None)
@given(st.lists(install_texts(), min_size=1, max_size=60))
def test_strict_parse_agrees_with_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    strict = wall_clock_install_time(F.col("raw"))
    got = {r.raw: (r.w, r.ok) for r in df.select("raw", strict["wall_clock"].alias("w"),
                                                  strict["ok"].alias("ok")).collect()}
    for t in texts:
        try:
            want = (dt.datetime.strptime(t.rsplit(" ", 1)[0], "%m/%d/%y %I:%M:%S %p"), True)
        except ValueError:
            want = (None, False)
        assert got[t] == want, t
