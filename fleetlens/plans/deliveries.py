"""Relational import of inventory files as they were delivered, text and all.

Each delivery is one import, in order of arrival. One whose text is not a JSON array of objects, or that breaks a rule
of the relational schema, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import relational as rel
from fleetlens.operators.ordering import global_row_number
from fleetlens.operators.records import current_servers, latest_by, package_entries
from fleetlens.operators.tables import TableStore
from fleetlens.plans.relational import SERVER_COLUMNS_READ, registry, rule_violations, servers_after, tables_after
from fleetlens.schemas import DELIVERIES, RELATIONAL_SCHEMAS
from fleetlens.session import new_work_dir
from fleetlens.sources import read_table
from fleetlens.sources.files import exploded_records, server_records
from fleetlens.streaming.replay import last_loads

ARRIVAL = ["received_at", "file_id"]
TABLE_ROW = """table_name string, server_id string, inventory_status string, name string, version string, release string,
    arch string, install_time timestamp_ntz, run_id bigint, started_at timestamp, completed_at timestamp, source string,
    server_count int"""


def delivery_store(spark: SparkSession, root: str) -> TableStore:
    """The five relational tables, and ``deliveries``: what became of every file that was imported or rejected."""
    return TableStore(spark, root, RELATIONAL_SCHEMAS | {"deliveries": DELIVERIES})


def parsed_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Deliveries with their ``records`` (null if unreadable), parsed once and stored for the steps that follow."""
    path = f"{new_work_dir(spark, 'deliveries')}/parsed"
    files.withColumn("records", server_records(F.col("body"))).drop("body").write.parquet(path)
    return spark.read.parquet(path)


def broken_rules(files: DataFrame) -> DataFrame:
    """Per delivery that breaks rules: how many cases there are, and the names of the rules."""
    records = exploded_records(files.select(F.col("file_id").alias("source_file"), "records"))
    return rule_violations(records).groupBy(F.col("source_file").alias("file_id")).agg(
        F.count("*").alias("violations"), F.sort_array(F.collect_set("rule")).alias("rules"))


def judged_files(files: DataFrame) -> DataFrame:
    """Parsed deliveries without their records: ``reason`` says why one cannot be imported (null if it can).

    Checking the rules reads every package entry, so the answer is stored: it decides about all tables of an import.
    """
    reason = F.when(~F.col("readable"), "unreadable").when(F.col("violations").isNotNull(), "rules")
    judged = files.select("file_id", "path", "snapshot_date", "received_at", F.size("records").alias("server_count"),
                          F.col("records").isNotNull().alias("readable")) \
        .join(broken_rules(files), "file_id", "left").withColumn("reason", reason).withColumn(
            "rules", F.coalesce("rules", F.array().cast("array<string>")))
    path = f"{new_work_dir(files.sparkSession, 'deliveries')}/judged"
    judged.write.parquet(path)
    return files.sparkSession.read.parquet(path)


def numbered_runs(files: DataFrame, base: int) -> DataFrame:
    """A run for each delivery in order of arrival, numbered from ``base`` + 1."""
    return global_row_number(files.select(*ARRIVAL, "path", "server_count"), ARRIVAL, "n").select(
        "file_id", (F.lit(base) + F.col("n")).cast("bigint").alias("run_id"), F.col("received_at").alias("clock"),
        F.col("path").alias("source"), "server_count")


def import_deliveries(spark: SparkSession, base_dir: str, root: str, files: DataFrame | None = None) -> DataFrame:
    """Import raw inventory files into the relational tables under ``root``, all or nothing per file.

    Files that cannot be read or break a rule do not hold up the others. Every file gets a row in ``deliveries``: the run
    that imported it, or the reason and the broken rules. All tables change in one commit, and files that have a row are
    not imported again. So a job that was stopped, or that gets old files along with new ones, is simply run again; files
    that arrive late are imported after those already stored. The first import starts from the registry and run ledger
    in ``base_dir``; ``files`` are the deliveries, by default the folder's. Returns the rows added to ``deliveries``.
    """
    store = delivery_store(spark, root)
    before = store.latest()
    stored = {name: store.read(name, before) for name in before.parts}
    files = read_table(spark, base_dir, "inventory_files") if files is None else files
    new = parsed_files(spark, files.join(store.read_added("deliveries").select("file_id"), "file_id", "left_anti"))
    judged = judged_files(new)
    if judged.isEmpty():
        return spark.createDataFrame([], DELIVERIES)
    ledger = stored.get("inventory_runs", read_table(spark, base_dir, "inventory_runs"))
    runs = numbered_runs(judged.where("reason IS NULL"), ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    records = exploded_records(new.select("file_id", "records").join(runs.select("file_id", "run_id", "clock"), "file_id"))
    outcome = judged.join(runs.select("file_id", "run_id"), "file_id", "left").select(*DELIVERIES.fieldNames())
    store.commit(tables_after(stored, stored.get("servers", registry(spark, base_dir)), ledger, runs, records),
                 before, info={"source": base_dir}, added={"deliveries": outcome})
    return store.read_added("deliveries").join(judged.select("file_id"), "file_id", "left_semi").select(*DELIVERIES.fieldNames())


def failed_imports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries that could not be imported, why, and the later delivery of the same path that mended each."""
    judged = judged_files(parsed_files(spark, read_table(spark, base_dir, "inventory_files")))
    good = F.col("reason").isNull()
    later = Window.partitionBy("path").orderBy(*[F.desc(c) for c in ARRIVAL]).rowsBetween(Window.unboundedPreceding, -1)
    mended_by = F.last(F.when(good, F.col("file_id")), ignorenulls=True).over(later)
    return judged.withColumn("mended_by", mended_by).where(~good).select(
        "file_id", "path", "snapshot_date", "received_at",
        "reason", "violations", "rules", "mended_by")


def tables_after_all(spark: SparkSession, base_dir: str, files: DataFrame) -> dict[str, DataFrame]:
    """The five relational tables after importing all parsed ``files``, with names in place of ids.

    Applied one by one, the imports leave each server with its last record of the last import that reports it, and with
    that record's packages. So all of them are applied at once, numbered in order of arrival.
    """
    earlier = read_table(spark, base_dir, "inventory_runs")
    runs = numbered_runs(judged_files(files).where("reason IS NULL"),
                         earlier.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    records = exploded_records(files.select("file_id", "records").join(runs.select("file_id", "run_id", "clock"), "file_id")
                               .drop("file_id"))
    servers = servers_after(registry(spark, base_dir), records.select(*SERVER_COLUMNS_READ, "record_no", "run_id", "clock"),
                            runs.agg(F.max("run_id")).first()[0])
    versions = package_entries(records, keep=[]).select(F.col("pkg_name").alias("name"), "version", "release", "arch").distinct()
    last = latest_by(records.select("uuid", "run_id", "record_no", "extraPackages"), ["uuid"], ["run_id", "record_no"])
    ledger = earlier.withColumnRenamed("id", "run_id").unionByName(runs.select(
        "run_id", F.col("clock").alias("started_at"), F.col("clock").alias("completed_at"), "source", "server_count"))
    return {
        "servers": servers.select(F.col("id").alias("server_id"), "inventory_status",
                                  F.col("last_inventory_run").alias("run_id")),
        "packages": versions.select("name").distinct(),
        "package_versions": versions,
        "server_packages": rel.wall_clock_links(package_entries(last, keep=["uuid"])),
        "inventory_runs": ledger,
    }


def import_run_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the five relational tables after importing all deliveries, told apart by ``table_name``."""
    out = spark.createDataFrame([], TABLE_ROW)
    files = parsed_files(spark, read_table(spark, base_dir, "inventory_files"))
    for name, rows in tables_after_all(spark, base_dir, files).items():
        out = out.unionByName(rows.withColumn("table_name", F.lit(name)), allowMissingColumns=True)
    return out


def compare_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per server, where the document store and the relational store disagree after loading the same deliveries.

    The stores differ by design: a document load takes files that break relational rules, keeps one snapshot date only,
    and converts install times to UTC, where a relational import keeps the time on the server's clock. Packages are told
    apart by name, version, release and arch. Both sides are stacked and grouped rather than joined, so that
    packages with a null among these match as well.
    """
    files = parsed_files(spark, read_table(spark, base_dir, "inventory_files"))
    loads = files.where(F.col("records").isNotNull()).withColumnRenamed("file_id", "source_file")
    day, counting, _ = last_loads(loads, exploded_records(loads))
    documents = current_servers(counting, day).where(F.col("uuid").isNotNull()).select(
        F.col("uuid").alias("server_id"), "extra_packages")
    relational = tables_after_all(spark, base_dir, files)
    key = ["server_id", *rel.PACKAGE_KEY]
    in_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("p.installtime").cast("timestamp_ntz"))
    listed = documents.select("server_id", F.posexplode("extra_packages").alias("place", "p")).select(
        "server_id", *[F.col(f"p.{c}") for c in rel.PACKAGE_KEY], "place", in_utc.alias("document_time"))
    linked = relational["server_packages"].withColumn("linked", F.lit(True))
    packages = listed.unionByName(linked, allowMissingColumns=True).groupBy(*key).agg(
        F.max_by("document_time", "place").alias("document_time"), F.max("install_time").alias("install_time"),
        F.count("place").alias("times_listed"), F.count("linked").alias("times_linked"))
    documented, linked = F.col("times_listed") > 0, F.col("times_linked") > 0
    counts = packages.groupBy("server_id").agg(
        F.count_if(documented & linked).alias("in_both"), F.count_if(documented & ~linked).alias("only_documents"),
        F.count_if(~documented & linked).alias("only_relational"),
        F.count_if(documented & linked & ~F.col("document_time").eqNullSafe(F.col("install_time"))).alias("times_differ"))
    servers = documents.select("server_id", F.lit(True).alias("documented")).unionByName(
        relational["servers"].select("server_id", "inventory_status"), allowMissingColumns=True)
    return servers.groupBy("server_id").agg(
        (F.count("documented") > 0).alias("in_documents"), F.max("inventory_status").alias("inventory_status")
    ).join(counts, "server_id", "left").na.fill(0, ["in_both", "only_documents", "only_relational", "times_differ"])
