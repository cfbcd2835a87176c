"""Which servers need attention for the package versions they run: advisories and odd ones out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.rounding import share_pct
from fleetlens.operators.records import RECORD_ORDER, package_entries, resolve_day, winning_records
from fleetlens.plans.inventory import Day, load_inventory_current, snapshots
from fleetlens.sources import read_table


def advisory_exposure(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Current package rows that a security advisory names, with the date since when the server has run them.

    An advisory without a version list means every version. Versions are
    opaque text and compare exactly. A row without a server id has no history.
    """
    snaps = snapshots(spark, base_dir)
    d = resolve_day(snaps, day)
    advisories = read_table(spark, base_dir, "package_advisories")
    rows = load_inventory_current(spark, base_dir, d).select(
        "id", F.col("pkg_name").alias("package"), "version", "uuid", "naam", "owner", "email")
    named = F.col("versions").isNull() | F.array_contains("versions", F.col("version"))
    affected = rows.join(advisories, "package").where(named)
    history = package_entries(snaps.where(F.col("snapshot_date") <= F.lit(d)), keep=["uuid", "snapshot_date"])
    first_seen = (history.where(F.col("uuid").isNotNull())
                  .join(advisories.select(F.col("package").alias("pkg_name")).distinct(), "pkg_name", "left_semi")
                  .groupBy(F.col("uuid").alias("_uuid"), F.col("pkg_name").alias("_package"),
                           F.col("version").alias("_version")).agg(F.min("snapshot_date").alias("exposed_since")))
    same = ((F.col("uuid") == F.col("_uuid")) & (F.col("package") == F.col("_package"))
            & F.col("version").eqNullSafe(F.col("_version")))
    return affected.join(first_seen, same, "left").select(
        "advisory_id", "id", "severity", "published", "package", "version", "uuid", "naam", "owner", "email",
        "exposed_since")


def advisory_fix_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advisory and server: since when the server was exposed, until when, whether it was fixed, and relapses.

    A server counts with its last record of each snapshot date, from the day the advisory was published. Days without a
    record neither end an exposure nor start a relapse. ``outcome`` is ``fixed`` if a later record is free of the
    affected versions, ``open`` if the server was exposed on the newest date, and ``gone`` if it stopped reporting.
    Package lists are matched before the last record is chosen, so only affected records take part in the join.
    """
    snaps = snapshots(spark, base_dir)
    # One entry per server and date: a server's whole history is a calendar-sized group.
    by_date = Window.partitionBy("uuid").orderBy("snapshot_date")
    reports = winning_records(snaps, extra_keys=["snapshot_date"], columns=["owner"]).withColumns({
        "report_no": F.row_number().over(by_date), "next_report": F.lead("snapshot_date").over(by_date)})
    advisories = read_table(spark, base_dir, "package_advisories").withColumnRenamed("package", "pkg_name").distinct()
    record = ["uuid", "snapshot_date", *RECORD_ORDER]
    entries = package_entries(snaps.where(F.col("uuid").isNotNull()), keep=record).select(*record, "pkg_name", "version")
    named = F.col("versions").isNull() | F.array_contains("versions", F.col("version"))
    affected = entries.join(advisories, "pkg_name").where(named & (F.col("snapshot_date") >= F.col("published"))) \
        .select("advisory_id", "severity", *record).distinct()
    exposed = affected.join(reports, record)
    exposure = ["advisory_id", "severity", "uuid"]
    previous = F.lag("report_no").over(Window.partitionBy(*exposure).orderBy("report_no"))
    last = F.max_by(F.struct("owner", "next_report"), "snapshot_date")
    spans = exposed.withColumn("relapsed", F.col("report_no") - previous > 1).groupBy(*exposure).agg(
        F.min("snapshot_date").alias("first_exposed"), F.max("snapshot_date").alias("last_exposed"), last.alias("last"),
        F.count_if("relapsed").alias("relapses"))
    newest = F.lit(snaps.agg(F.max("snapshot_date")).first()[0])
    fixed_on = F.col("last.next_report")
    return spans.select(
        "advisory_id", "uuid", "severity", "last.owner", "first_exposed", "last_exposed", fixed_on.alias("fixed_on"),
        F.when(fixed_on.isNotNull(), "fixed").when(F.col("last_exposed") == newest, "open").otherwise("gone").alias("outcome"),
        F.datediff(fixed_on, "first_exposed").alias("days_exposed"), "relapses")


def drift_outliers(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Current package rows at another version than the one most of the fleet runs.

    Of versions that are equally common, the first in code point order counts
    as the usual one.
    """
    rows = load_inventory_current(spark, base_dir, day).where("pkg_name IS NOT NULL AND version IS NOT NULL")
    counts = rows.groupBy("pkg_name", "version").agg(F.count("*").alias("n"))
    usual = counts.groupBy("pkg_name").agg(
        F.min_by("version", F.struct(-F.col("n"), "version")).alias("usual_version"),
        F.max("n").alias("most"), F.sum("n").alias("total")).where("most < total")
    return rows.join(usual, "pkg_name").where("version != usual_version").select(
        "id", "uuid", "naam", "group", "owner", F.col("pkg_name").alias("package"), "version", "usual_version",
        share_pct(F.col("most"), F.col("total")).alias("usual_pct"))
