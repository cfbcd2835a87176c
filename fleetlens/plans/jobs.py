"""The daily inventory load into current tables and history, ``load_inventory``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.records import (
    current_package_rows, current_servers, records_of_day, resolve_day,
)
from fleetlens.operators.rollup import history_rows
from fleetlens.operators.tables import Commit, TableStore
from fleetlens.plans.inventory import load_summary, snapshots
from fleetlens.schemas import DOCUMENT_TABLES
from fleetlens.session import new_work_dir

# The tables that hold one snapshot date, with their keys; the others keep history.
CURRENT_KEYS = {"servers": "uuid", "server_packages": "id"}
OUTCOME = "target string, accepted bigint, rejected bigint, swept bigint"


def inventory_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, DOCUMENT_TABLES)


def ensure_tables(spark: SparkSession, root: str, reset: bool = False) -> None:
    """Create the current tables, empty, if absent (or empty them); history starts with its first run."""
    store = inventory_store(spark, root)
    before = store.latest()
    empty = {name: spark.createDataFrame([], DOCUMENT_TABLES[name]) for name in CURRENT_KEYS
             if reset or name not in before.parts}
    if empty:
        store.commit(empty, before, info={"reset": reset})


def upserted(old: DataFrame, new: DataFrame, key: str, day: dt.date, sweep: bool) -> DataFrame:
    """``old`` with the rows of ``new`` in place of those with the same key; a sweep drops rows of other dates.

    Rows without a key cannot be matched, so those of a date are replaced together.
    """
    same_day = F.col("snapshot_date") == F.lit(day)
    kept = old.where(same_day if sweep else F.lit(True)).where(F.col(key).isNotNull() | ~same_day)
    return kept.join(new.select(key), key, "left_anti").unionByName(new, allowMissingColumns=True)


def _day_of(part: str) -> dt.date | None:
    """The day of a history part, ``table/day=2026-11-01/run=000000``; None for a current table."""
    return dt.date.fromisoformat(part.split("day=")[1][:10]) if "day=" in part else None


def load_inventory(spark: SparkSession, source: str | DataFrame, root: str, mode: str = "both", day=None,
                   recreate: bool = False, history_detail: bool = False, retention_days: int | None = None,
                   dry_run: bool = False, run_timestamp: dt.datetime | None = None, sweep: bool = True) -> DataFrame:
    """Load one snapshot date into the tables under ``root``; returns counts per target table.

    ``source`` is a folder of input tables, or snapshot rows such as those of
    ``sources.read_inventory_files``. ``current`` replaces package rows by id
    and server documents by uuid, then (unless ``sweep`` is off) removes rows
    of other snapshot dates; ``recreate`` starts these two tables anew.
    ``history`` stores the run's rollup and server documents (and package rows
    when ``history_detail``), stamped ``run_timestamp`` (default midnight UTC
    of the snapshot date). A run has a part of its own in its day, which a
    repeated run replaces; ``retention_days`` drops older days from every
    history table. All tables change in one commit.

    The counts are taken while the tables are written. ``accepted`` are the
    load's documents stored as they are, ``rejected`` those that lost an install
    time nobody can read; together they are all that the load wrote to a table.
    ``swept`` counts removed rows of other dates.
    """
    if mode not in ("current", "history", "both"):
        raise ValueError("mode must be current, history or both")
    snaps = snapshots(spark, source)
    d = resolve_day(snaps, day)
    if dry_run:
        return load_summary(spark, source).where(F.col("snapshot_date") == F.lit(d))
    store = inventory_store(spark, root)
    before = store.latest()
    records = records_of_day(snaps, d).persist()
    run_at = run_timestamp or dt.datetime(d.year, d.month, d.day, tzinfo=dt.UTC)
    changes, swept = {}, {}
    if mode != "history":
        start = Commit() if recreate else before
        for name, new in (("server_packages", current_package_rows(records, d, flagged=True)),
                          ("servers", current_servers(records, d, flagged=True))):
            old = store.read(name, start)
            changes[name] = upserted(old, new, CURRENT_KEYS[name], d, sweep)
            if sweep:
                other = old.where(F.col("snapshot_date") != F.lit(d))
                swept[name] = other.join(new.select(CURRENT_KEYS[name]), CURRENT_KEYS[name], "left_anti").count()
    if mode != "current":
        part = f"day={run_at:%Y-%m-%d}/run={run_at:%H%M%S}"
        changes |= {f"{name}/{part}": rows for name, rows in history_rows(records, F.lit(run_at).cast("timestamp"), history_detail, flagged=True).items()}
    oldest = d - dt.timedelta(days=retention_days) if retention_days and mode != "current" else dt.date.min
    counts = {part: Observation() for part in changes}
    for part, rows in changes.items():
        own = F.col("snapshot_date") == F.lit(d) if part in CURRENT_KEYS else F.lit(True)
        lost = F.coalesce("unreadable", F.lit(False)) if "unreadable" in rows.columns else F.lit(False)
        changes[part] = rows.observe(counts[part], F.count_if(own & ~lost).alias("accepted"), F.count_if(own & lost).alias("rejected"))
    store.commit(changes, before, info={"day": d}, keep=lambda part: (_day_of(part) or dt.date.max) >= oldest)
    outcome = [(part.split("/")[0], seen.get["accepted"], seen.get["rejected"], swept.get(part, 0)) for part, seen in counts.items()]
    records.unpersist()
    return spark.createDataFrame(outcome, OUTCOME)


def write_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per target table for a load of the newest snapshot into new tables."""
    return load_inventory(spark, base_dir, new_work_dir(spark, "load"), mode="both", history_detail=True)
