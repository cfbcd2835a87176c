"""Exact distinct counts at every level of ownership, from sets that can be merged.

Distinct counts cannot be added up, but sets can be united. Every uuid, package name and version gets a dense number, and
each ownership bucket's members in a week become bitmaps over these numbers. Any grouping and any span of weeks is then a
union of bitmaps, without going back to the snapshots.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.ordering import global_row_number
from fleetlens.operators.records import distinct_records
from fleetlens.plans.inventory import snapshots
from fleetlens.session import new_work_dir

OWNERSHIP = ["group", "owner", "sl"]
CELL = ["week", *OWNERSHIP]
SERVER, PACKAGE, VERSION, RECORDS = "server", "package", "version", "records"


def _named(value: Column) -> Column:
    """A text that tells null from any value."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit("-"))


def fleet_sets(records: DataFrame) -> DataFrame:
    """Bitmaps of each week's ownership buckets: week, group, owner, sl, kind, bucket, bitmap; and `records` counts.

    ``records`` holds distinct inventory records. A member is in a bucket once, however many records repeat it.
    """
    cells = records.withColumn("week", F.date_trunc("week", "snapshot_date").cast("date"))
    name, version = _named(F.col("pkg.name")), _named(F.col("pkg.version"))
    entries = cells.select(*CELL, F.explode("extraPackages").alias("pkg")).select(
        *CELL, name.alias("name"), F.concat(F.length(name), F.lit(":"), name, version).alias("pair")).distinct()
    kinds = F.array(F.struct(F.lit(PACKAGE).alias("kind"), F.col("name").alias("member")),
                    F.struct(F.lit(VERSION).alias("kind"), F.col("pair").alias("member")))
    members = entries.select(*CELL, F.explode(kinds).alias("m")).select(*CELL, "m.*").union(
        cells.where("uuid IS NOT NULL").select(*CELL, F.lit(SERVER), "uuid")).distinct()
    path = new_work_dir(records.sparkSession, "fleet-members")
    members.write.parquet(path)
    members = records.sparkSession.read.parquet(path)
    numbers = global_row_number(members.select("kind", "member").distinct(), ["kind", "member"], "number")
    sets = members.join(numbers, ["kind", "member"]).groupBy(*CELL, "kind", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap"), F.lit(0).cast("long").alias("records"))
    counts = cells.groupBy(*CELL).agg(F.count("*").alias("records")).select(
        *CELL, F.lit(RECORDS).alias("kind"), F.lit(0).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("bitmap"), "records")
    return sets.unionByName(counts)


def cube_of(sets: DataFrame) -> DataFrame:
    """Distinct counts of every level of ownership, for each week and for the whole span of ``sets``."""
    levels = [list(c) for n in range(len(OWNERSHIP) + 1) for c in combinations(OWNERSHIP, n)]
    columns = lambda names: [F.col(name) for name in names]
    groups = [columns([*week, *level, "kind", "bucket"]) for week in ([], ["week"]) for level in levels]
    united = sets.groupingSets(groups, *CELL, "kind", "bucket").agg(
        F.bitmap_or_agg(F.coalesce("bitmap", F.lit(b""))).alias("bitmap"), F.sum("records").alias("records"),
        *[F.grouping(c).alias(f"without_{c}") for c in CELL])
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.bitmap_count("bitmap")).otherwise(0))
    counted = united.groupBy(*[f"without_{c}" for c in CELL], *CELL).agg(
        F.sum("records").alias("records"), of(SERVER).alias("servers"), of(PACKAGE).alias("packages"), of(VERSION).alias("versions"))
    level = F.concat_ws("+", *[F.when(F.col(f"without_{c}") == 0, c) for c in OWNERSHIP])
    return counted.select(F.when(level == "", "fleet").otherwise(level).alias("level"), *CELL, "records", "servers", "packages", "versions")


def fleet_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact numbers of distinct servers, packages and versions at every level of ownership, per week and over all time."""
    return cube_of(fleet_sets(distinct_records(snapshots(spark, base_dir))))


FLEET_CUBE_SQL = """
WITH r AS (SELECT DISTINCT ON (source_file, record_no) * FROM fleet_snapshots),
cells AS (
    SELECT r.*, CASE WHEN weekly THEN date_trunc('week', snapshot_date)::DATE END AS week, g, o, l
    FROM r, (VALUES (true), (false)) p(weekly), (VALUES (true), (false)) a(g), (VALUES (true), (false)) b(o), (VALUES (true), (false)) c(l)),
kept AS (
    SELECT week, g, o, l, CASE WHEN g THEN "group" END AS grp, CASE WHEN o THEN owner END AS own, CASE WHEN l THEN sl END AS life,
           uuid, extraPackages FROM cells),
totals AS (
    SELECT week, g, o, l, grp, own, life, count(*) AS records, count(DISTINCT uuid) AS servers FROM kept GROUP BY ALL),
packages AS (
    SELECT week, g, o, l, grp, own, life, count(DISTINCT coalesce('=' || p.name, '-')) AS packages,
           count(DISTINCT {'n': coalesce('=' || p.name, '-'), 'v': coalesce('=' || p.version, '-')}) AS versions
    FROM (SELECT * EXCLUDE (extraPackages, uuid), unnest(extraPackages) AS p FROM kept) GROUP BY ALL)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN t.g THEN 'group' END, CASE WHEN t.o THEN 'owner' END, CASE WHEN t.l THEN 'sl' END), ''), 'fleet') AS level,
       t.week, t.grp, t.own, t.life, t.records, t.servers, coalesce(p.packages, 0), coalesce(p.versions, 0)
FROM totals t LEFT JOIN packages p ON t.g = p.g AND t.o = p.o AND t.l = p.l AND t.week IS NOT DISTINCT FROM p.week
    AND t.grp IS NOT DISTINCT FROM p.grp AND t.own IS NOT DISTINCT FROM p.own AND t.life IS NOT DISTINCT FROM p.life
"""
