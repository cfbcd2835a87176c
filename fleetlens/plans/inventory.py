"""Inventory queries over a folder of input tables.

Every function takes ``(spark, base_dir, ...)`` where ``base_dir`` holds the
Parquet tables (``fleet_snapshots.parquet`` and friends) and returns a
DataFrame; nothing is collected except single scalars such as the newest
snapshot date, which then become literals that reach the Parquet scan.

Snapshot rows that are exact copies (a file delivered twice) count once
everywhere. Input order is ``received_at, source_file, record_no`` and then
the position in the package list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.install_time import parse_install_time, wall_clock_install_time
from fleetlens.functions.keys import (
    host_name, midnight_utc, monday_on_or_before, package_doc_id, utc_date, utc_iso_text,
)
from fleetlens.operators import drift as drift_ops
from fleetlens.operators.ordering import global_row_number
from fleetlens.operators.relational import canonical_columns
from fleetlens.operators.records import (
    ENTRY_ORDER, RECORD_ORDER, current_package_rows, current_servers, distinct_records, entries_with_reason,
    package_count, package_entries, parsed_packages, records_by_id_start, records_of_day, resolve_day,
    server_documents, winning_records,
)
from fleetlens.operators.rollup import ownership_rollup
from fleetlens.schemas import ROLLUP_KEYS, SERVER_FIELDS
from fleetlens.sources import read_table

Day = str | dt.date | None


def snapshots(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Snapshot rows of a folder of input tables, or the rows themselves, such as those read from delivered files."""
    return source if isinstance(source, DataFrame) else read_table(spark, source, "fleet_snapshots")


def _day_records(spark: SparkSession, base_dir: str, day: Day, earliest: bool = False, dedup: bool = True):
    snaps = snapshots(spark, base_dir)
    d = resolve_day(snaps, day, earliest=earliest)
    return d, records_of_day(snaps, d, dedup=dedup)


# ---------------------------------------------------------------- drift

def current_package_table(spark: SparkSession, base_dir: str, day: Day = None,
                          columns: list[str] | None = None) -> DataFrame:
    """Current package table after loading snapshot ``day`` (default the newest).

    One row per package document id; the last entry in input order supplies
    every column; install times are normalised to UTC (null when unreadable).
    ``columns`` keeps only what the caller needs.
    """
    d, records = _day_records(spark, base_dir, day, dedup=False)
    return current_package_rows(records, d, columns)


def current_version_buckets(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Version-count buckets of the current package table: what the drift report reads."""
    return drift_ops.version_buckets(current_package_table(spark, base_dir, day, ["pkg_name", "version"]))


def package_drift_from_inventory(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Which packages run at more than one version across the fleet, and in what shares."""
    rows = drift_ops.drift_rows(current_version_buckets(spark, base_dir, day))
    return rows.select(
        F.col("package_out").alias("package"), "version", "server_count", "pct_of_package",
        "total_versions_seen", "drift_flag")


def drift_by_group(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Version drift of each package within each server group."""
    return drift_ops.drift_by_group(current_package_table(spark, base_dir, day, ["group", "pkg_name", "version"]))


def version_spread_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot date and package: current rows, distinct versions and servers.

    Each server's packages are counted where its records lie.
    """
    records = records_by_id_start(snapshots(spark, base_dir), "snapshot_date")
    current = current_package_rows(records, columns=["uuid", "pkg_name", "version"], placed_by=["id_start"])
    server = ["snapshot_date", "id_start", "uuid", "pkg_name"]
    counted = current.where(F.col("pkg_name").isNotNull()).groupBy(*server, "version").agg(F.count(F.lit(1)).alias("rows"))
    first = F.row_number().over(Window.partitionBy(*server).orderBy("version")) == 1
    return (counted.withColumn("server", F.col("uuid").isNotNull() & first)
            .groupBy("snapshot_date", F.col("pkg_name").alias("package"), "version")
            .agg(F.sum("rows").alias("rows"), F.count_if("server").alias("servers"))
            .groupBy("snapshot_date", "package")
            .agg(F.sum("rows").alias("rows"), F.count("version").alias("versions"), F.sum("servers").alias("servers")))


def package_doc_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every package document id with the entries and snapshot dates producing it."""
    entries = package_entries(distinct_records(snapshots(spark, base_dir)),
                              keep=["uuid", "snapshot_date"])
    ids = entries.select(package_doc_id(F.col("uuid"), F.col("pkg_name"), F.col("version"),
                                        F.col("release"), F.col("arch")).alias("id"), "snapshot_date")
    return ids.groupBy("id").agg(F.count(F.lit(1)).alias("entries"),
                                 F.count_distinct("snapshot_date").alias("dates"))


# ---------------------------------------------------------------- records

def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (snapshot_date, uuid): the record that wins under last-write-wins input order."""
    records = distinct_records(snapshots(spark, base_dir)).where(F.col("uuid").isNotNull())
    order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    return records.groupBy("snapshot_date", "uuid").agg(
        F.max_by(F.struct("source_file", "record_no"), order).alias("w"),
        F.count(F.lit(1)).alias("records"),
    ).select("snapshot_date", "uuid", "w.source_file", "w.record_no", "records")


def read_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered record, with its number of deliveries and its input rank."""
    snaps = snapshots(spark, base_dir)
    records = snaps.groupBy("source_file", "record_no").agg(
        F.any_value("snapshot_date").alias("snapshot_date"),
        F.any_value("received_at").alias("received_at"),
        F.any_value("uuid").alias("uuid"),
        F.any_value(F.size("extraPackages")).alias("package_count"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    records = records.withColumn("package_count", F.when(F.col("package_count") >= 0, F.col("package_count")))
    return global_row_number(records, RECORD_ORDER, "input_rank").select(
        "source_file", "record_no", "snapshot_date", "received_at", "uuid",
        F.col("package_count").cast("int").alias("package_count"), "deliveries", "input_rank")


def package_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per package entry of every record, server fields copied on, time normalised."""
    entries = package_entries(distinct_records(snapshots(spark, base_dir)),
                              keep=["source_file", "record_no", *SERVER_FIELDS, "snapshot_date"])
    return entries.select(
        "source_file", "record_no", "entry_pos", *SERVER_FIELDS, "pkg_name", "version", "release", "arch",
        parse_install_time(F.col("installtime_raw"))["utc"].alias("installtime"), "snapshot_date")


def canonical_servers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw server records mapped to the relational server columns."""
    records = distinct_records(snapshots(spark, base_dir))
    return records.select("source_file", "record_no", *canonical_columns())


def nested_server_inventory(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Nested server inventory documents: one per uuid with hostname, lifecycle and packages."""
    _, records = _day_records(spark, base_dir, day, dedup=False)
    winners = winning_records(records)
    return winners.select(
        "uuid", host_name(F.col("name"), F.col("naam")).alias("hostname"),
        "group", "owner", "email", "managed", F.col("sl").alias("lifecycle_status"),
        parsed_packages(F.col("extraPackages")).alias("packages"))


# ---------------------------------------------------------------- install times

def normalize_install_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct install-time text with its UTC reading and, if unreadable, why."""
    entries = snapshots(spark, base_dir).select(F.explode("extraPackages.installtime").alias("installtime"))
    texts = entries.where(F.col("installtime").isNotNull()).distinct()
    parsed = parse_install_time(F.col("installtime"))
    return texts.select("installtime", parsed["utc"].alias("utc"), parsed["reason"].alias("reason"))


def install_time_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package entries whose install time has an unknown zone or a bad date-time."""
    rejected = entries_with_reason(distinct_records(snapshots(spark, base_dir)))
    return rejected.where(F.col("reason").isNotNull()).select(
        "source_file", "record_no", "entry_pos", "snapshot_date", "uuid", "pkg_name",
        F.col("installtime_raw").alias("installtime"), "reason")


def error_sample(spark: SparkSession, base_dir: str, day: Day = None, size: int = 5) -> DataFrame:
    """The first ``size`` rejected install times of a snapshot, in input order."""
    _, records = _day_records(spark, base_dir, day)
    rejected = entries_with_reason(records).where(F.col("reason").isNotNull())
    first = rejected.orderBy(*ENTRY_ORDER).limit(size)
    # At most ``size`` rows remain, so a global window is safe here.
    return first.select(
        F.row_number().over(Window.orderBy(*ENTRY_ORDER)).alias("rank"),
        "source_file", "record_no", "entry_pos", F.col("installtime_raw").alias("installtime"), "reason")


def wall_clock_install_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct install-time text read strictly as a local wall-clock time."""
    entries = snapshots(spark, base_dir).select(F.explode("extraPackages.installtime").alias("installtime"))
    texts = entries.where(F.col("installtime").isNotNull()).distinct()
    strict = wall_clock_install_time(F.col("installtime"))
    return texts.select("installtime", strict["wall_clock"].alias("wall_clock"), strict["ok"].alias("ok"))


# ---------------------------------------------------------------- current tables

def load_inventory_current(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """The current package table after loading ``day`` (default the newest date)."""
    return current_package_table(spark, base_dir, day)


def upsert_current_servers(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """The current server table after loading ``day``: one document per uuid."""
    d, records = _day_records(spark, base_dir, day, dedup=False)
    return current_servers(records, d)


def sweep_stale_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot date, loaded in date order: package rows swept and rows remaining.

    Loading date D replaces rows by id and then removes rows of other dates,
    so after the load exactly D's ids remain; what is swept are the previous
    date's ids that D does not carry.
    """
    # Only distinct ids and dates are counted, so copies of a record cannot matter.
    records = snapshots(spark, base_dir)
    entries = package_entries(records, keep=["uuid", "snapshot_date"])
    ids = entries.select("snapshot_date", package_doc_id(
        F.col("uuid"), F.col("pkg_name"), F.col("version"), F.col("release"), F.col("arch")).alias("id"))
    dates = records.select("snapshot_date").distinct()
    # One row per snapshot date: a calendar-sized table.
    steps = dates.select("snapshot_date", F.lead("snapshot_date").over(
        Window.orderBy("snapshot_date")).alias("next"))
    # Each id counts for its own date and as a row that the next load finds; no table of ids is joined or broadcast.
    marked = ids.join(F.broadcast(steps), "snapshot_date").select("id", F.explode(F.array(
        F.struct(F.col("snapshot_date").alias("date"), F.lit(True).alias("carried")),
        F.struct(F.col("next").alias("date"), F.lit(False).alias("carried")))).alias("mark"))
    loads = (marked.where(F.col("mark.date").isNotNull()).groupBy("mark.date", "id")
             .agg(F.max("mark.carried").alias("carried"))
             .groupBy("date").agg(F.count_if(~F.col("carried")).alias("swept"), F.count_if("carried").alias("remaining")))
    return (dates.join(loads, dates["snapshot_date"] == loads["date"], "left")
            .select("snapshot_date",
                    F.coalesce("swept", F.lit(0)).cast("bigint").alias("swept"),
                    F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining")))


def fleet_rollup(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Server and package counts per ownership bucket for one snapshot, before dedup."""
    _, records = _day_records(spark, base_dir, day)
    return ownership_rollup(records).select(
        *ROLLUP_KEYS, "server_count", "package_count", "unique_package_count")


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry-run summary of each snapshot date: raw counts and the first record."""
    records = distinct_records(snapshots(spark, base_dir))
    first = F.min_by(F.struct("source_file", "record_no", "uuid"), F.struct(*RECORD_ORDER))
    return records.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("servers"),
        F.sum(package_count(F.col("extraPackages"))).cast("bigint").alias("package_rows"),
        F.count_distinct(F.struct(*ROLLUP_KEYS)).alias("rollup_buckets"),
        first.alias("first"),
    ).select("snapshot_date", "servers", "package_rows", "rollup_buckets",
             F.col("first.source_file").alias("sample_source_file"),
             F.col("first.record_no").alias("sample_record_no"),
             F.col("first.uuid").alias("sample_uuid"))


# ---------------------------------------------------------------- history

def rollup_history(spark: SparkSession, base_dir: str, since: dt.date | None = None) -> DataFrame:
    """Per-run rollup history: one run per snapshot date (from ``since`` on), stamped midnight UTC."""
    records = snapshots(spark, base_dir)
    records = distinct_records(records if since is None else records.where(F.col("snapshot_date") >= F.lit(since)))
    rolled = ownership_rollup(records, extra_keys=["snapshot_date"])
    return rolled.select(*ROLLUP_KEYS, "server_count", "package_count", "unique_package_count",
                         midnight_utc(F.col("snapshot_date")).alias("run_timestamp"))


def package_detail_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every package entry of every run, stamped with the run time; no id, no dedup."""
    entries = package_entries(distinct_records(snapshots(spark, base_dir)),
                              keep=[*SERVER_FIELDS, "snapshot_date"])
    return entries.select(
        *SERVER_FIELDS, "pkg_name", "version", "release", "arch",
        parse_install_time(F.col("installtime_raw"))["utc"].alias("installtime"),
        midnight_utc(F.col("snapshot_date")).alias("run_timestamp"))


def server_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every server record of every run with its nested package list and run time."""
    docs = server_documents(distinct_records(snapshots(spark, base_dir)))
    return docs.select(*SERVER_FIELDS, F.col("package_count").cast("int").alias("package_count"),
                       "extra_packages", midnight_utc(F.col("snapshot_date")).alias("run_timestamp"))


def expire_history(spark: SparkSession, base_dir: str, retention_days: int | None = 7,
                   as_of: Day = None) -> DataFrame:
    """Rollup history kept under a retention of whole days counted back from ``as_of``."""
    if not retention_days:
        return rollup_history(spark, base_dir)
    a = resolve_day(snapshots(spark, base_dir), as_of)
    return rollup_history(spark, base_dir, since=a - dt.timedelta(days=retention_days))


def fleet_trend(spark: SparkSession, base_dir: str, days: int = 14, key: str = "sl") -> DataFrame:
    """Daily server and package totals per ``key`` over the last ``days`` runs."""
    latest = resolve_day(snapshots(spark, base_dir), None)
    recent = rollup_history(spark, base_dir, since=latest - dt.timedelta(days=days - 1))
    return recent.groupBy("run_timestamp", key).agg(
        F.sum("server_count").cast("bigint").alias("servers"),
        F.sum("package_count").cast("bigint").alias("packages"))


def package_audit(spark: SparkSession, base_dir: str, day: Day = "2026-11-15") -> DataFrame:
    """Which package versions were on which server on a given day, from detail history."""
    d, records = _day_records(spark, base_dir, day)
    entries = package_entries(records.where(F.col("uuid").isNotNull()), keep=["uuid"])
    keys = ["uuid", "pkg_name", "version", "release", "arch"]
    return entries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.max(parse_install_time(F.col("installtime_raw"))["utc"]).alias("latest_install"))


# ---------------------------------------------------------------- searches and summaries

def weekly_installs(spark: SparkSession, base_dir: str, day: Day = None, key: str = "owner") -> DataFrame:
    """Package installs per week (Monday, UTC) and ``key`` from the current package table."""
    if key not in ("owner", "email", "sl"):
        raise ValueError(f"unsupported key {key!r}")
    current = current_package_table(spark, base_dir, day, [key, "installtime"])
    dated = current.where(F.col("installtime").isNotNull() & F.col(key).isNotNull())
    return dated.groupBy(monday_on_or_before(utc_date(F.col("installtime"))).alias("week_start"), key) \
        .agg(F.count(F.lit(1)).alias("installs"))


def default_search(entry: Column) -> Column:
    """Example search: a 32-bit package installed before 2016."""
    return (entry["arch"] == "i686") & (entry["installtime"] < F.lit(dt.datetime(2016, 1, 1, tzinfo=dt.UTC)))


def servers_with_package(spark: SparkSession, base_dir: str, day: Day = None,
                         condition: Callable[[Column], Column] = default_search) -> DataFrame:
    """Current servers where one single package entry meets every condition."""
    servers = upsert_current_servers(spark, base_dir, day)
    matches = F.size(F.filter("extra_packages", condition))
    return servers.select("uuid", "naam", matches.alias("matches")).where(F.col("matches") > 0)


def owner_package_footprint(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Per owner: current servers, package entries, distinct packages and versions."""
    _, records = _day_records(spark, base_dir, day, dedup=False)
    current = winning_records(records).unionByName(distinct_records(records.where(F.col("uuid").isNull())))
    exploded = current.select("owner", F.posexplode_outer("extraPackages").alias("pos", "pkg"))
    reason = parse_install_time(F.col("pkg.installtime"))["reason"]
    return exploded.groupBy("owner").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("servers"),
        F.count("pos").alias("entries"),
        F.count_distinct(F.col("pkg.name")).alias("packages"),
        F.count_distinct(F.when(F.col("pkg.name").isNotNull() & F.col("pkg.version").isNotNull(),
                                F.struct(F.col("pkg.name"), F.col("pkg.version")))).alias("versions"),
        F.count_if(F.col("pos").isNotNull() & reason.isNotNull()).alias("unreadable_times"),
    )


def export_bulk_actions(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Current package rows as bulk index action pairs: the action line, then the document."""
    current = current_package_table(spark, base_dir, day)
    return bulk_action_lines(current)


def bulk_action_lines(current: DataFrame, index: str = "server_packages") -> DataFrame:
    """``(id, action, source)``: JSON texts with nulls written out, never omitted."""
    keep_nulls = {"ignoreNullFields": "false"}
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id")).alias("index")))
    source = F.to_json(F.struct(
        F.struct("naam", "group", "email", "owner", "sl", "managed", "uuid").alias("server"),
        F.struct(F.col("pkg_name").alias("name"), "version", "release", "arch",
                 utc_iso_text(F.col("installtime")).alias("installtime")).alias("package"),
        F.date_format("snapshot_date", "yyyy-MM-dd").alias("snapshot_date"),
    ), keep_nulls)
    return current.select("id", action.alias("action"), source.alias("source"))


def write_bulk_actions(actions: DataFrame, path: str) -> None:
    """Write newline-delimited bulk files: each row's action line followed by its document line.

    Rows are range-partitioned by id, so each part file holds whole pairs in
    id order and any part can be sent on its own.
    """
    lines = actions.select("id", F.posexplode(F.array("action", "source")).alias("line_pos", "line"))
    lines.repartitionByRange("id").sortWithinPartitions("id", "line_pos").select("line").write.text(path)
