"""The monthly merge-request report as a job: one CSV for all projects, one for each, and what they add up to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.merge_requests import REPORT_COLUMNS
from fleetlens.plans import merge_requests as mrq
from fleetlens.session import new_work_dir

#: A project's own CSV leaves the project out.
PROJECT_COLUMNS = [c for c in REPORT_COLUMNS if c != "project"]


@dataclass(frozen=True)
class ReportRun:
    """What a report job wrote: its outputs by project, the projects' totals and their counts by month."""

    manifest: DataFrame
    totals: DataFrame
    monthly: DataFrame


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the combined CSV: UTF-8, CRLF line ends, header first, rows in report order.

    Lines are range-partitioned on their number, so the part files read in
    name order concatenate to the report.
    """
    lines = mrq.report_csv_lines(report)
    lines.orderBy("line_no").select("line").write.option("lineSep", "\r\n").text(path)


def output_name(position: str, project: str) -> F.Column:
    """Folder of a project's CSV: its place in the request, then its path without special characters."""
    place = F.lpad(F.col(position).cast("string"), 8, "0")
    return F.coalesce(F.concat_ws("-", place, F.regexp_replace(project, "[^A-Za-z0-9_.-]+", "_")), F.lit(""))


def project_lines(report: DataFrame, positions: DataFrame) -> DataFrame:
    """Lines of all projects' CSVs (output, line_no, line), in order within each partition.

    Ranges of (output, line_no) spread a busy project over several tasks,
    whose part files follow each other. The writer needs its rows by output,
    which this order already gives, so it does not sort them again.
    """
    named = positions.select("project", output_name("project_pos", "project").alias("output"))
    heads = named.select("output", F.lit(0).cast("bigint").alias("line_no"), F.lit(",".join(PROJECT_COLUMNS)).alias("line"))
    body = report.join(named, "project").select(
        "output", F.col("report_rank").alias("line_no"), mrq.csv_line(PROJECT_COLUMNS).alias("line"))
    return heads.unionByName(body).repartitionByRange("output", "line_no").sortWithinPartitions("output", "line_no")


def write_project_outputs(report: DataFrame, positions: DataFrame, path: str) -> DataFrame:
    """Write one CSV per requested project (``output=<name>/``); returns the manifest.

    Every project gets its header line, so one without rows still has an output.
    """
    project_lines(report, positions).drop("line_no").write.option("lineSep", "\r\n").partitionBy("output").text(path)
    per_project = report.groupBy("project").agg(
        F.count(F.lit(1)).alias("rows"), F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    return positions.join(per_project, "project", "left").select(
        "project", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "first_month", "last_month",
        F.concat(F.lit("output="), output_name("project_pos", "project")).alias("file_name"))


def read_project_outputs(spark: SparkSession, path: str) -> DataFrame:
    """What readers of the projects' CSVs receive: per output its header, rows, size, and first and last iid.

    Every part file is parsed as a whole, since quoted fields may hold line breaks.
    """
    schema = ", ".join(f"{c} string" for c in PROJECT_COLUMNS)
    rows = (spark.read.schema(schema).option("multiLine", True).option("escape", '"').option("mode", "FAILFAST").csv(path)
            .select("*", "_metadata.file_path", "_metadata.file_size")
            .withColumn("at", F.struct("file_path", F.monotonically_increasing_id())))
    parts = rows.groupBy("file_path").agg(
        F.min(F.struct("at", F.array_join(F.array(*PROJECT_COLUMNS), ",", "").alias("line"))).alias("first"),
        F.count("*").alias("lines"), F.first("file_size").alias("bytes"))
    output = F.regexp_extract("file_path", "/(output=[^/]+)/[^/]+$", 1)
    sizes = parts.groupBy(output.alias("file_name")).agg(
        F.min("first")["line"].alias("header"), (F.sum("lines") - 1).alias("data_lines"), F.sum("bytes").alias("bytes"))
    heads = parts.groupBy(output.alias("file_name")).agg(F.min("first")["at"].alias("head"))
    data = rows.withColumn("file_name", output).join(heads, "file_name").where("at > head")
    ends = data.groupBy("file_name").agg(F.min_by("iid", "at").cast("int").alias("first_iid"),
                                         F.max_by("iid", "at").cast("int").alias("last_iid"))
    return sizes.join(ends, "file_name", "left")


def report_summary(report: DataFrame) -> DataFrame:
    """Requests per project and month, and per project (with a null month) also those merged and the months, in one pass."""
    sets = [[F.col("project"), F.col("month")], [F.col("project")]]
    return report.groupingSets(sets, "project", "month").agg(
        F.count("*").alias("total"), F.count_if(F.col("state") == "merged").alias("merged"),
        F.count_distinct("month").alias("months"))


def mr_report_job(spark: SparkSession, base_dir: str, output_dir: str, projects: Sequence[str] | None = None,
                  state: str = "all", basis: str = "created", since: str | None = None, until: str | None = None,
                  approvals: bool = True, table_root: str | None = None,
                  synced_at: dt.datetime | None = None) -> ReportRun:
    """Run the monthly report and write the combined CSV, one CSV per project, and the totals.

    Unresolved projects are reported in ``output_dir/skipped`` and the job
    fails if none resolves. With ``table_root`` the typed rows are also
    upserted into the stored merge-request table, stamped ``synced_at``
    (default now).
    """
    if projects is None:
        positions = mrq.all_project_positions(spark, base_dir)
    else:
        resolved = mrq.resolve_projects(spark, base_dir, projects)
        resolved.where(~F.col("resolved")).write.parquet(f"{output_dir}/skipped")
        positions = mrq.project_positions(resolved)
    report = mrq.mr_report(spark, base_dir, projects, state, basis, since, until, approvals)
    write_report_csv(report, f"{output_dir}/report_csv")
    write_project_outputs(report, positions, f"{output_dir}/by_project").write.parquet(f"{output_dir}/manifest")
    report_summary(report).write.parquet(f"{output_dir}/summary")
    if table_root is not None:
        stamp = synced_at or dt.datetime.now(dt.UTC)
        mrq.upsert_merge_request_table(spark, mrq.mr_typed_rows(spark, base_dir, stamp, report=report), table_root)
    manifest, summary = spark.read.parquet(f"{output_dir}/manifest"), spark.read.parquet(f"{output_dir}/summary")
    totals = manifest.select("project").join(summary.where("month IS NULL"), "project", "left").select(
        "project", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total", "merged", "months")])
    monthly = summary.where("month IS NOT NULL").select("project", "month", F.col("total").alias("merge_requests"))
    return ReportRun(manifest, totals, monthly)


def mr_report_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report as one CSV per project and read the outputs back, to confirm what each project's readers receive."""
    path = new_work_dir(spark, "report-exports")
    manifest = write_project_outputs(mrq.mr_report(spark, base_dir), mrq.all_project_positions(spark, base_dir), path)
    return manifest.select("project", "file_name").join(read_project_outputs(spark, path), "file_name").select(
        "project", "file_name", "header", "data_lines", "bytes", "first_iid", "last_iid")
