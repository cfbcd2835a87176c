"""What a series of daily loads, one per snapshot date in ascending order, leaves in the document tables.

Both queries compute the end of the series at once instead of running the loads in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.install_time import install_time_utc
from fleetlens.operators.records import (
    CURRENT_COLUMNS, ENTRY_ORDER, distinct_records, latest_by, package_count, package_entries, records_by_id_start, with_doc_id,
)
from fleetlens.plans.inventory import snapshots
from fleetlens.schemas import DOCUMENT_TABLES, ROLLUP_KEYS


def load_inventory_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The package table after loads that only upsert: the last known state of every package row ever reported."""
    entries = with_doc_id(package_entries(snapshots(spark, base_dir)))
    order = ["snapshot_date", *ENTRY_ORDER]
    columns = [c for c in CURRENT_COLUMNS if c not in ("installtime", *order)]
    latest = latest_by(entries.select(*columns, "installtime_raw", *order), ["id"], order)
    return latest.withColumn("installtime", install_time_utc(F.col("installtime_raw"))).select(
        *[c for c in CURRENT_COLUMNS if c != "snapshot_date"])


def _last_seen(rows: DataFrame, table: str) -> DataFrame:
    """How many keys of each snapshot date were last ``seen`` on which earlier date."""
    keys = rows.select("id_start", "key", "snapshot_date").distinct()
    seen = F.lag("snapshot_date").over(Window.partitionBy("id_start", "key").orderBy("snapshot_date"))
    return keys.withColumn("seen", seen).groupBy("snapshot_date", "seen").count().withColumn("table_name", F.lit(table))


def load_inventory_runs(spark: SparkSession, base_dir: str, retention_days: int = 7) -> DataFrame:
    """Per load and table: rows written, rows of earlier loads removed, rows left and the oldest load among them.

    A current table keeps only the load's own rows, so it loses the earlier rows whose key is not written again (rows
    without a key always go). History loses the days that fall out of the retention.
    """
    records = distinct_records(snapshots(spark, base_dir))
    size = package_count(F.col("extraPackages"))
    per_day = records.groupBy("snapshot_date").agg(
        F.count("*").alias("servers_history"), F.sum(size).cast("bigint").alias("server_packages_history"),
        F.count_distinct(F.struct(*ROLLUP_KEYS)).alias("inventory_history_rollup"),
        F.count_if(F.col("uuid").isNull()).alias("without_key"))
    # One row per snapshot date, so an ordered window over all of them is cheap.
    days = per_day.withColumn("previous", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))

    placed = records_by_id_start(snapshots(spark, base_dir))  # copies of a record give no further keys
    servers = placed.where(F.col("uuid").isNotNull()).withColumn("key", F.col("uuid"))
    packages = with_doc_id(package_entries(placed, keep=["id_start", "uuid", "snapshot_date"])).withColumnRenamed("id", "key")
    keyed = _last_seen(servers, "servers").unionByName(_last_seen(packages, "server_packages")) \
        .join(days.select("snapshot_date", "previous"), "snapshot_date").groupBy("table_name", "snapshot_date").agg(
            F.sum("count").alias("keys"), F.sum(F.when(F.col("seen") == F.col("previous"), F.col("count"))).alias("again"))

    history = F.create_map(*[x for t in DOCUMENT_TABLES if "history" in t for x in (F.lit(t), F.col(t))])
    tables = days.select("snapshot_date", "without_key", history.alias("history"),
                         F.explode(F.array(*[F.lit(t) for t in DOCUMENT_TABLES])).alias("table_name"))
    current = F.col("table_name").isin("servers", "server_packages")
    unkeyed = F.when(F.col("table_name") == "servers", F.col("without_key")).otherwise(0)
    written = tables.join(keyed, ["table_name", "snapshot_date"], "left").withColumn(
        "written", F.when(current, F.coalesce("keys", F.lit(0)) + unkeyed).otherwise(F.col("history")[F.col("table_name")]))

    in_order = Window.partitionBy("table_name").orderBy(F.unix_date("snapshot_date"))
    kept = in_order.rangeBetween(-retention_days, 0)
    rows_after = F.when(current, F.col("written")).otherwise(F.sum("written").over(kept))
    had_rows = F.when(F.col("written") > 0, F.col("snapshot_date"))
    done = written.withColumns({
        "rows_after": rows_after, "oldest_date": F.when(current, had_rows).otherwise(F.min(had_rows).over(kept))})
    before = F.coalesce(F.lag("rows_after").over(in_order), F.lit(0))
    removed = F.when(current, before - F.coalesce("again", F.lit(0))).otherwise(before + F.col("written") - F.col("rows_after"))
    return done.select("snapshot_date", "table_name", "written", removed.cast("bigint").alias("removed"), "rows_after",
                       "oldest_date")
