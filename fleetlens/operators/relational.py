"""Relational model of the inventory: servers, packages, versions, links and runs.

The snapshot import is expressed as set operations over whole tables instead
of per-row statements:

* a server upsert is an anti-join of the old table on the snapshot's ids plus
  the snapshot's rows;
* "mark missing" is a ``when`` over the result;
* dimensions are get-or-create: existing ids never change, new natural keys
  get an id that follows from the key alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.install_time import wall_clock_install_time
from fleetlens.functions.keys import UUID_PATTERN, host_name

ACTIVE, MISSING, DECOMMISSIONED = "ACTIVE", "MISSING", "DECOMMISSIONED"
STATUSES = (ACTIVE, MISSING, DECOMMISSIONED)
SERVER_COLUMNS = ["id", "hostname", "server_group", "email", "owner", "lifecycle_status", "managed",
                  "inventory_status", "last_seen", "last_inventory_run"]
ATTRIBUTE_COLUMNS = ["hostname", "server_group", "owner", "email", "lifecycle_status", "managed"]
PACKAGE_KEY = ["name", "version", "release", "arch"]

# Column limits of the relational schema (characters).
RECORD_LIMITS = {"hostname": 255, "group": 100, "email": 255, "owner": 100, "sl": 20}
ENTRY_LIMITS = {"name": 255, "version": 100, "release": 100, "arch": 50}


def canonical_columns() -> list[Column]:
    """Raw record fields as relational server columns (text kept exactly as given)."""
    return [
        F.col("uuid").alias("id"),
        host_name(F.col("name"), F.col("naam")).alias("hostname"),
        F.col("group").alias("server_group"),
        F.col("email"), F.col("owner"),
        F.col("sl").alias("lifecycle_status"),
        F.col("managed"),
    ]


def snapshot_servers(winners: DataFrame, run_id: Column, clock: Column) -> DataFrame:
    """Reported servers as table rows: ACTIVE, seen now, stamped with this run."""
    return winners.select(*canonical_columns(), F.lit(ACTIVE).alias("inventory_status"),
                          clock.cast("timestamp").alias("last_seen"),
                          run_id.cast("bigint").alias("last_inventory_run"))


def apply_snapshot(servers: DataFrame, reported: DataFrame, run_id: int) -> DataFrame:
    """Upsert reported servers by id, then mark unreported ACTIVE servers of earlier runs MISSING.

    Reported rows replace whole rows (nulls overwrite). A missing server keeps
    its other values; an ACTIVE row without a last run is left alone.
    """
    kept = servers.join(reported.select("id"), "id", "left_anti")
    marked = kept.withColumn("inventory_status", F.when(
        (F.col("inventory_status") == ACTIVE) & F.col("last_inventory_run").isNotNull()
        & (F.col("last_inventory_run") != F.lit(run_id)), F.lit(MISSING)).otherwise(F.col("inventory_status")))
    return marked.select(*SERVER_COLUMNS).unionByName(reported.select(*SERVER_COLUMNS))


def assign_ids(existing: DataFrame | None, keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Get-or-create ids: existing keys keep theirs, and a new key's id follows from the key alone.

    The id is a non-negative 64-bit hash, so any set of inputs gives a key the
    same id. Two keys with one id would be mixed up, so the query then fails.
    ``keys`` holds distinct natural keys, which compare exactly (null-safe).
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in key_cols])
    found = keys.withColumn("id", F.xxhash64(*key_cols, nulls).bitwiseAND(F.lit((1 << 63) - 1)))
    if existing is not None:
        new = found.join(existing, [found[c].eqNullSafe(existing[c]) for c in key_cols], "left_anti")
        found = existing.unionByName(new, allowMissingColumns=True)
    clash = F.count("*").over(Window.partitionBy("id")) > 1
    checked = F.when(clash, F.raise_error(F.concat(F.lit("two keys have the id "), "id")).cast("bigint")).otherwise(F.col("id"))
    return found.withColumn("id", checked)


def record_violations(records: DataFrame) -> DataFrame:
    """``(source_file, record_no, entry_pos=null, rule)`` for every broken record rule."""
    host = host_name(F.col("name"), F.col("naam"))
    checks = [
        ("uuid_null", F.col("uuid").isNull()),
        ("uuid_format", F.col("uuid").isNotNull() & ~F.col("uuid").rlike(UUID_PATTERN)),
        ("hostname_null", host.isNull() | (host == "")),
        ("hostname_length", F.length(host) > RECORD_LIMITS["hostname"]),
        ("group_length", F.length("group") > RECORD_LIMITS["group"]),
        ("email_length", F.length("email") > RECORD_LIMITS["email"]),
        ("owner_length", F.length("owner") > RECORD_LIMITS["owner"]),
        ("sl_length", F.length("sl") > RECORD_LIMITS["sl"]),
        ("packages_null", F.col("extraPackages").isNull()),
    ]
    return _explode_rules(records.select("source_file", "record_no", F.lit(None).cast("int").alias("entry_pos"),
                                         *[F.coalesce(c, F.lit(False)).alias(r) for r, c in checks]),
                          [r for r, _ in checks])


def entry_violations(entries: DataFrame) -> DataFrame:
    """``(source_file, record_no, entry_pos, rule)`` for every broken package-entry rule."""
    checks = []
    for field, limit in ENTRY_LIMITS.items():
        col = F.col("pkg_name" if field == "name" else field)
        checks.append((f"{field}_null", col.isNull()))
        checks.append((f"{field}_length", F.length(col) > limit))
    raw = F.col("installtime_raw")
    strict_ok = wall_clock_install_time(raw)["ok"]
    checks.append(("installtime_format", raw.isNotNull() & (raw != "") & ~strict_ok))
    return _explode_rules(entries.select("source_file", "record_no", F.col("entry_pos").cast("int"),
                                         *[F.coalesce(c, F.lit(False)).alias(r) for r, c in checks]),
                          [r for r, _ in checks])


def _explode_rules(flags: DataFrame, rules: list[str]) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]))
    return flags.select("source_file", "record_no", "entry_pos", F.explode(broken).alias("rule"))


def wall_clock_links(entries: DataFrame) -> DataFrame:
    """Links of reported entries: one per (server, package key), the later list position winning."""
    keyed = entries.where(F.col("uuid").isNotNull() & F.col("pkg_name").isNotNull() & F.col("version").isNotNull()
                          & F.col("release").isNotNull() & F.col("arch").isNotNull())
    winner = F.max_by(F.col("installtime_raw"), F.col("entry_pos"))
    links = keyed.groupBy(F.col("uuid").alias("server_id"), F.col("pkg_name").alias("name"),
                          "version", "release", "arch").agg(winner.alias("raw"))
    return links.select("server_id", *PACKAGE_KEY,
                        wall_clock_install_time(F.col("raw"))["wall_clock"].alias("install_time"))


def next_day_midnight(day: dt.date) -> dt.datetime:
    nxt = day + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.UTC)
