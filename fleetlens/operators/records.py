"""Server records and package entries: dedup, input order and last-write-wins.

Input order of delivered records is ``received_at, source_file, record_no``
and, inside a record, the position in its package list. Keyed stores keep the
last write, so "the row that survives" is the maximum in that order.

Selection uses ``max_by`` aggregations rather than ranking windows: the
aggregation combines partially on the map side, so a key that holds a large
share of all rows (a uuid baked into a cloned image) never lands whole in one
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.install_time import install_time_utc, parse_install_time
from fleetlens.functions.keys import package_doc_id
from fleetlens.schemas import SERVER_FIELDS
from fleetlens.session import ensure_checkpoint_dir

RECORD_ORDER = ["received_at", "source_file", "record_no"]
ENTRY_ORDER = RECORD_ORDER + ["entry_pos"]
CURRENT_COLUMNS = ["id", "uuid", "naam", "group", "email", "owner", "sl", "managed",
                   "pkg_name", "version", "release", "arch", "installtime", "snapshot_date"]
#: Bytes of a file that Spark gives a task of its own at least.
SMALLEST_SHARE = 4 << 20
#: File names that are broadcast at most.
BROADCAST_FILES = 200_000


def distinct_records(snapshots: DataFrame) -> DataFrame:
    """One row per delivered record: a file delivered twice counts once.

    Rows sharing ``(source_file, record_no)`` are copies of one record, and
    copies come from files delivered more than once. Rather than shuffling
    every full row (package arrays included) to drop them, a narrow
    aggregate over the two key columns lists the files that have copies, and
    only those files' rows are deduplicated. The list is settled first, as
    Spark can't tell its size before; unless it is very long it is broadcast,
    and the other rows pass through without a shuffle. Copies are moved as
    they are read; otherwise each reading task would first sort all of its own.
    """
    keys = ["source_file", "record_no"]
    repeated = (snapshots.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("source_file").distinct())
    ensure_checkpoint_dir(snapshots.sparkSession)
    repeated = repeated.checkpoint()
    if repeated.count() <= BROADCAST_FILES:
        repeated = F.broadcast(repeated)
    single = snapshots.join(repeated, "source_file", "left_anti")
    copied = snapshots.join(repeated, "source_file", "left_semi").repartition(*keys).dropDuplicates(keys)
    return spread(single.unionByName(copied), snapshots)


def spread(df: DataFrame, source: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when ``source`` is too small for Spark to read it on all of them.

    A small table stored as one Parquet file may be read by one task; the
    per-entry work that follows (exploding lists, parsing install times)
    would then run on one core. Larger tables are left as they are, however
    few files they lie in: moving whole rows costs more than it saves.
    """
    spark = df.sparkSession
    cores, files = spark.sparkContext.defaultParallelism, source.inputFiles()
    if len(files) >= cores:
        return df
    conf, path = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    paths = [path(spark._jvm.java.net.URI(file)) for file in files]
    size = sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)
    return df.repartition(cores) if size < cores * SMALLEST_SHARE else df


def latest_snapshot_date(snapshots: DataFrame) -> dt.date | None:
    """The newest snapshot date (a single scalar read from one column)."""
    return snapshots.agg(F.max("snapshot_date")).first()[0]


def first_snapshot_date(snapshots: DataFrame) -> dt.date | None:
    return snapshots.agg(F.min("snapshot_date")).first()[0]


def resolve_day(snapshots: DataFrame, day: str | dt.date | None, earliest: bool = False) -> dt.date:
    """The requested snapshot date, or the newest (or oldest) one when none is given."""
    if day is None:
        found = first_snapshot_date(snapshots) if earliest else latest_snapshot_date(snapshots)
        if found is None:
            raise ValueError("the snapshot table is empty")
        return found
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def records_of_day(snapshots: DataFrame, day: dt.date, dedup: bool = True) -> DataFrame:
    """Records of one snapshot date; the date filter reaches the Parquet scan.

    ``dedup=False`` skips removing copies of redelivered files: a consumer that
    only keeps the last row per key in input order gets the same result from
    copies (they share their order key), and saves a full shuffle.
    """
    day_rows = snapshots.where(F.col("snapshot_date") == F.lit(day))
    return distinct_records(day_rows) if dedup else day_rows


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is last in ``order`` (every column from that row)."""
    payload = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]),
                      F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_winner")).select(
        *keys, *[F.col("_winner").getField(c).alias(c) for c in payload])


def winning_records(records: DataFrame, extra_keys: Sequence[str] = (),
                    columns: Sequence[str | Column] = ()) -> DataFrame:
    """Per non-null uuid (and ``extra_keys``), the record last in input order.

    The selection carries every column it is given through a shuffle, so a
    caller that needs no package lists names its ``columns``; keys and input
    order are always kept.
    """
    if columns:
        wanted = records.select(*columns).columns
        records = records.select(*[c for c in dict.fromkeys([*extra_keys, "uuid", *RECORD_ORDER]) if c not in wanted],
                                 *columns)
    return latest_by(records.where(F.col("uuid").isNotNull()), [*extra_keys, "uuid"], RECORD_ORDER)


def package_count(packages: Column) -> Column:
    """Raw length of a package list; 0 for a null list."""
    return F.coalesce(F.size(packages), F.lit(0))


def package_entries(records: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per package entry, server fields copied on.

    Entries repeated inside one list are kept; a null or empty list gives no
    rows. ``entry_pos`` is the 0-based list position.
    """
    keep = list(keep) if keep is not None else [c for c in records.columns if c != "extraPackages"]
    exploded = records.select(*keep, F.posexplode("extraPackages").alias("entry_pos", "pkg"))
    return exploded.select(
        *keep, "entry_pos",
        F.col("pkg.name").alias("pkg_name"),
        F.col("pkg.version").alias("version"),
        F.col("pkg.release").alias("release"),
        F.col("pkg.arch").alias("arch"),
        F.col("pkg.installtime").alias("installtime_raw"),
    )


def entries_with_reason(records: DataFrame) -> DataFrame:
    """Package entries with the reason their install time cannot be read (null when it can, or is empty)."""
    entries = package_entries(records, keep=[*RECORD_ORDER, "snapshot_date", "uuid"])
    return entries.withColumn("reason", parse_install_time(F.col("installtime_raw"))["reason"])


def unreadable_time(raw: Column) -> Column:
    return parse_install_time(raw)["reason"].isNotNull()


def with_doc_id(entries: DataFrame) -> DataFrame:
    return entries.withColumn("id", package_doc_id(
        F.col("uuid"), F.col("pkg_name"), F.col("version"), F.col("release"), F.col("arch")))


def current_package_rows(records: DataFrame, day: dt.date | None = None,
                         columns: Sequence[str] | None = None, flagged: bool = False,
                         placed_by: Sequence[str] = ()) -> DataFrame:
    """The current package table after loading a snapshot date.

    One row per package document id; for entries sharing an id the last in
    input order supplies every column. Only the loaded date's rows remain (the
    sweep removes other dates). The install time is read leniently (null on
    failure). With ``day`` None, ``records`` may span many dates and the
    result holds each date's table, keyed by ``(snapshot_date, id)``.

    Copies of a record give the same winner, so ``records`` need not be
    deduplicated. ``columns`` limits the output (and what travels through the
    shuffle) to the columns a caller needs; ``id`` and ``snapshot_date`` are
    always kept. ``flagged`` adds ``unreadable``: whether the install time was lost.
    ``placed_by`` names columns of ``records`` that follow from the id. They are kept, and
    records that were repartitioned by them are not shuffled again.
    """
    wanted = [c for c in (columns or CURRENT_COLUMNS) if c not in ("id", "snapshot_date")]
    server = [c for c in SERVER_FIELDS if c in wanted]
    dated = ["snapshot_date"] if day is None else []
    keep = [*RECORD_ORDER, *{"uuid": None, **dict.fromkeys(server)}, *dated, *placed_by]
    entries = with_doc_id(package_entries(records, keep=keep))
    entries = entries.select("id", *ENTRY_ORDER, *server, *dated, *placed_by, *[
        c for c in ("pkg_name", "version", "release", "arch") if c in wanted],
        *(["installtime_raw"] if "installtime" in wanted else []))
    keys = [*dated, *placed_by, "id"]
    latest = latest_by(entries, keys, ENTRY_ORDER)
    out = [*placed_by, *([unreadable_time(F.col("installtime_raw")).alias("unreadable")] if flagged else [])]
    for c in CURRENT_COLUMNS:
        if c == "id":
            out.append(F.col("id"))
        elif c == "snapshot_date":
            out.append((F.lit(day) if day is not None else F.col("snapshot_date")).alias("snapshot_date"))
        elif c == "installtime" and c in wanted:
            out.append(install_time_utc(F.col("installtime_raw")).alias("installtime"))
        elif c in wanted:
            out.append(F.col(c))
    return latest.select(*out)


def records_by_id_start(snapshots: DataFrame, *also: str) -> DataFrame:
    """Records without install times, repartitioned by ``id_start`` and the columns named in ``also``.

    Package document ids that are equal agree in their first part, ``id_start``, which follows from the uuid. Bringing
    whole records together by it moves far less than single entries with their ids; aggregates and windows that have
    ``id_start`` among their keys then need no further shuffle. All records of one uuid meet in one task.
    """
    untimed = F.arrays_zip(*[F.col("extraPackages")[c].alias(c) for c in ("name", "version", "release", "arch")],
                           F.array().cast("array<string>").alias("installtime"))
    return snapshots.select(
        *RECORD_ORDER, "snapshot_date", "uuid", untimed.alias("extraPackages"),
        F.substring_index(F.coalesce("uuid", F.lit("None")), "_", 1).alias("id_start")).repartition(*also, "id_start")


def parsed_packages(packages: Column) -> Column:
    """A package list with install times normalised; a null list becomes empty."""
    empty = F.array().cast("array<struct<name:string,version:string,release:string,arch:string,installtime:string>>")
    return F.transform(F.coalesce(packages, empty), lambda p: F.struct(
        p["name"].alias("name"),
        p["version"].alias("version"),
        p["release"].alias("release"),
        p["arch"].alias("arch"),
        install_time_utc(p["installtime"]).alias("installtime"),
    ))


def server_documents(records: DataFrame, flagged: bool = False) -> DataFrame:
    """Server documents: the seven server fields, raw package count and parsed package list.

    ``flagged`` adds ``unreadable``: whether any install time in the list was lost.
    """
    lost = F.coalesce(F.exists("extraPackages", lambda p: unreadable_time(p["installtime"])), F.lit(False))
    return records.select(
        *([lost.alias("unreadable")] if flagged else []),
        *SERVER_FIELDS,
        package_count(F.col("extraPackages")).alias("package_count"),
        parsed_packages(F.col("extraPackages")).alias("extra_packages"),
        *[c for c in ("snapshot_date", *RECORD_ORDER) if c in records.columns],
    )


def current_servers(records: DataFrame, day: dt.date, flagged: bool = False) -> DataFrame:
    """Current server table after loading one date: one document per uuid.

    The last record of a uuid wins whole (copies of a record do not matter);
    records without a uuid have no id, so each distinct record is written as
    its own document.
    """
    keyed = winning_records(records)
    unkeyed = distinct_records(records.where(F.col("uuid").isNull()))
    docs = server_documents(keyed.unionByName(unkeyed), flagged)
    return docs.select(*(["unreadable"] if flagged else []), *SERVER_FIELDS, F.col("package_count").cast("int").alias("package_count"),
                       F.lit(day).alias("snapshot_date"), "extra_packages")
