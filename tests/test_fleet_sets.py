"""Counts from merged sets equal counts over the snapshots."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.records import distinct_records
from fleetlens.plans import fleet_sets as fs
from fleetlens.plans.inventory import snapshots
from oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cube_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(fs.fleet_cube(spark, base), duck_rows(base, fs.FLEET_CUBE_SQL), folder)


def test_sets_of_some_weeks_are_enough(spark, odd_dir):
    records = distinct_records(snapshots(spark, odd_dir))
    sets, early = fs.fleet_sets(records), F.col("snapshot_date") < "2026-11-16"
    found = fs.cube_of(sets.where("week < '2026-11-16'"))
    assert_same_rows(found, [tuple(r) for r in fs.cube_of(fs.fleet_sets(records.where(early))).collect()], "two weeks")
