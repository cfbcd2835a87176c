"""Merge-request queries and the monthly report over saved listing and approval pages.

Every function takes ``(spark, base_dir, ...)``; ``base_dir`` holds
``merge_requests``, ``mr_approvals`` and ``repo_projects`` tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.keys import PLACEHOLDER, iso_instant, month_bucket
from fleetlens.operators import merge_requests as mr
from fleetlens.operators.ordering import global_row_number
from fleetlens.operators.tables import VersionedTable
from fleetlens.sources import read_table

RUN_TIMESTAMP = dt.datetime(2027, 1, 10, tzinfo=dt.UTC)

# The stored merge-request table; the key columns and the month may never be null.
MR_TABLE_SCHEMA = T.StructType([
    T.StructField("project", T.StringType(), nullable=False), T.StructField("month", T.StringType(), nullable=False),
    T.StructField("iid", T.IntegerType(), nullable=False), T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("author", T.StringType()),
    T.StructField("created_at", T.DateType()), T.StructField("merged_at", T.DateType()),
    T.StructField("merged_by", T.StringType()), T.StructField("approved_by", T.StringType()),
    T.StructField("web_url", T.StringType()), T.StructField("synced_at", T.TimestampType(), nullable=False),
])


def listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per merge request, from its latest fetch."""
    return mr.latest_fetch(read_table(spark, base_dir, "merge_requests"))


def lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return mr.approver_lists(read_table(spark, base_dir, "mr_approvals"))


def read_merge_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved listing pages as one row per merge request, keeping the latest fetch."""
    return listing(spark, base_dir)


def read_mr_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved approval lookups as one row per merge request with approvers in response order."""
    return lookups(spark, base_dir)


# ---------------------------------------------------------------- projects

def requested_identifiers(spark: SparkSession, base_dir: str,
                          identifiers: Sequence[str] | None = None) -> DataFrame:
    """``(pos, identifier)`` of the request; by default every project id, every path, and an unknown one.

    A given list is user input (small). The default request is derived from
    the project table with Spark, ranked without a single-partition window.
    """
    if identifiers is not None:
        return spark.createDataFrame([(i, str(x)) for i, x in enumerate(identifiers)],
                                     "pos long, identifier string")
    projects = read_table(spark, base_dir, "repo_projects")
    ranked = global_row_number(projects, ["id"], "rank")
    total = projects.count()
    by_id = ranked.select((F.col("rank") - 1).alias("pos"), F.col("id").cast("string").alias("identifier"))
    by_path = ranked.select((F.col("rank") - 1 + total).alias("pos"), F.col("path_with_namespace").alias("identifier"))
    unknown = spark.createDataFrame([(2 * total, "nobody/nothing")], "pos long, identifier string")
    return by_id.unionByName(by_path).unionByName(unknown)


def resolve(spark: SparkSession, base_dir: str, request: DataFrame) -> DataFrame:
    """Resolve identifiers (numeric ids or exact paths) to display paths.

    Identifiers repeated as text keep their first position; unresolved ones
    have ``resolved`` false and a null project.
    """
    projects = read_table(spark, base_dir, "repo_projects")
    firsts = request.groupBy("identifier").agg(F.min("pos").alias("pos"))
    numeric = F.when(F.col("identifier").rlike("^[0-9]+$"), F.col("identifier").try_cast("bigint"))
    by_id = firsts.join(projects.select(F.col("id").alias("_id"), F.col("path_with_namespace").alias("_by_id")),
                        numeric == F.col("_id"), "left")
    by_path = by_id.join(projects.select(F.col("path_with_namespace").alias("_by_path")),
                         F.col("identifier") == F.col("_by_path"), "left")
    project = F.coalesce("_by_id", "_by_path")
    return by_path.select(F.col("pos").cast("int").alias("pos"), "identifier", project.alias("project"),
                          project.isNotNull().alias("resolved"))


def resolve_projects(spark: SparkSession, base_dir: str, identifiers: Sequence[str] | None = None,
                     require_any: bool = True) -> DataFrame:
    """Requested identifiers with their display path; fails if none resolves."""
    resolved = resolve(spark, base_dir, requested_identifiers(spark, base_dir, identifiers))
    if require_any and resolved.where("resolved").isEmpty():
        raise ValueError("none of the requested projects could be resolved")
    return resolved


def project_positions(resolved: DataFrame) -> DataFrame:
    """Resolved projects with the first position they were requested at (a project asked for twice
    is reported once)."""
    return resolved.where("resolved").groupBy("project").agg(F.min("pos").alias("project_pos"))


def all_project_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default request: every project path, positioned in id order."""
    projects = read_table(spark, base_dir, "repo_projects")
    return global_row_number(projects, ["id"], "project_pos").select(
        F.col("path_with_namespace").alias("project"), "project_pos")


# ---------------------------------------------------------------- filters and rows

def filter_mr_state(spark: SparkSession, base_dir: str, state: str = "merged") -> DataFrame:
    """Merge requests in one state ('all' keeps every one)."""
    return mr.filter_state(listing(spark, base_dir), state).select("project", "iid", "state")


def filter_mr_dates(spark: SparkSession, base_dir: str, basis: str = "merged",
                    since: str | None = "2024-01-01", until: str | None = "2024-12-31") -> DataFrame:
    """Merge requests whose basis date falls within optional inclusive bounds."""
    kept = mr.date_window(listing(spark, base_dir), basis, since, until)
    return kept.select("project", "iid", F.col("_day").alias("day"))


def mr_month_buckets(spark: SparkSession, base_dir: str, column: str = "created_at") -> DataFrame:
    """``YYYY-MM`` of a merge-request date as written, or '(no date)'."""
    return listing(spark, base_dir).select("project", "iid", month_bucket(F.col(column)).alias("month"))


def mr_report_rows(spark: SparkSession, base_dir: str, basis: str = "created") -> DataFrame:
    """Report text rows with placeholders and the month bucket of the basis date."""
    rows = mr.report_text(listing(spark, base_dir), basis)
    return rows.select("project", "iid", "month", "title", "state", "author",
                       F.col("created_at_text").alias("created_at"), F.col("merged_at_text").alias("merged_at"),
                       "merged_by", "web_url")


def attach_approvals(spark: SparkSession, base_dir: str, approvals: bool = True) -> DataFrame:
    """Approver names per merge request: joined, '-' for none, 'n/a' when not looked up."""
    attached = mr.approval_text(listing(spark, base_dir), lookups(spark, base_dir) if approvals else None)
    return attached.select("project", "iid", "approved_by")


def mr_report(spark: SparkSession, base_dir: str, projects: Sequence[str] | None = None,
              state: str = "all", basis: str = "created", since: str | None = None,
              until: str | None = None, approvals: bool = True) -> DataFrame:
    """The monthly report: filtered, month-bucketed rows with approvers, ranked in report order."""
    if projects is None:
        positions = all_project_positions(spark, base_dir)
    else:
        positions = project_positions(resolve_projects(spark, base_dir, projects))
    mrs = listing(spark, base_dir).join(positions, "project")
    mrs = mr.date_window(mr.filter_state(mrs, state), basis, since, until)
    rows = mr.report_text(mrs, basis)
    rows = mr.approval_text(rows, lookups(spark, base_dir) if approvals else None)
    ranked = global_row_number(rows, mr.report_order(), "report_rank")
    return ranked.select(
        "report_rank", "project", "month", "iid", "title", "state", "author",
        F.col("created_at_text").alias("created_at"), F.col("merged_at_text").alias("merged_at"),
        "merged_by", "approved_by", "web_url")


def mr_typed_rows(spark: SparkSession, base_dir: str, synced_at: dt.datetime = RUN_TIMESTAMP,
                  report: DataFrame | None = None) -> DataFrame:
    """Report rows as typed table rows: placeholders to nulls, date text to dates."""
    report = mr_report(spark, base_dir) if report is None else report

    def text_or_null(c: str):
        return F.when(F.col(c) == PLACEHOLDER, F.lit(None).cast("string")).otherwise(F.col(c))

    def day_or_null(c: str):
        return F.try_to_date(F.when((F.col(c) != PLACEHOLDER) & (F.col(c) != ""), F.col(c)), "yyyy-MM-dd")

    return report.select(
        "project", "month", "iid", "title", "state", text_or_null("author").alias("author"),
        day_or_null("created_at").alias("created_at"), day_or_null("merged_at").alias("merged_at"),
        text_or_null("merged_by").alias("merged_by"), text_or_null("approved_by").alias("approved_by"),
        "web_url", F.lit(synced_at).cast("timestamp").alias("synced_at"))


def upsert_merge_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merge-request table after two runs: created basis with approvals, then merged basis since
    2025 without approvals. Matched rows take every new column; nothing is deleted."""
    first = mr_typed_rows(spark, base_dir, RUN_TIMESTAMP)
    second = mr_typed_rows(spark, base_dir, dt.datetime(2027, 1, 11, tzinfo=dt.UTC),
                           report=mr_report(spark, base_dir, basis="merged", since="2025-01-01", approvals=False))
    return upsert_by_key(first, second, mr.MR_KEYS)


def upsert_by_key(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows by key and keep the rest; both sides shuffle on the key only."""
    kept = current.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming).select(*current.columns)


# ---------------------------------------------------------------- summaries

def mr_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge requests per project and creation month."""
    return listing(spark, base_dir).groupBy("project", month_bucket(F.col("created_at")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("merge_requests"))


def mr_project_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project of the project table: total, merged and distinct months; zeros when empty."""
    totals = listing(spark, base_dir).groupBy("project").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("state") == "merged").alias("merged"),
        F.count_distinct(month_bucket(F.col("created_at"))).alias("months"))
    projects = read_table(spark, base_dir, "repo_projects").select(F.col("path_with_namespace").alias("project"))
    return projects.join(totals, "project", "left").select(
        "project", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total", "merged", "months")])


def export_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the per-project outputs: every project with its row count and month range."""
    report = mr_report(spark, base_dir)
    per_project = report.groupBy("project").agg(
        F.count(F.lit(1)).alias("rows"), F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    projects = read_table(spark, base_dir, "repo_projects").select(F.col("path_with_namespace").alias("project"))
    return projects.join(per_project, "project", "left").select(
        "project", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "first_month", "last_month")


def _csv_field(c) -> F.Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[,"\r\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def csv_line(columns: Sequence[str]) -> F.Column:
    """A row's fields as one line of CSV, nulls as empty fields."""
    return F.concat_ws(",", *[_csv_field(F.col(c)) for c in columns])


def report_csv_lines(report: DataFrame) -> DataFrame:
    """``(line_no, line)``: the header as line 0, then one line per report row in rank order."""
    header = ",".join(mr.REPORT_COLUMNS)
    body = report.select(F.col("report_rank").alias("line_no"), csv_line(mr.REPORT_COLUMNS).alias("line"))
    first = report.sparkSession.createDataFrame([(0, header)], "line_no long, line string")
    return first.unionByName(body)


def export_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the combined report CSV (without their CRLF terminators)."""
    return report_csv_lines(mr_report(spark, base_dir))


def mr_time_to_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from creation to merge per project and merge month: count, mean and lower median."""
    merged = listing(spark, base_dir).where(
        (F.col("state") == "merged")
        & iso_instant(F.col("created_at")).isNotNull() & iso_instant(F.col("merged_at")).isNotNull())
    hours = merged.select("project", "iid", month_bucket(F.col("merged_at")).alias("month"),
                          mr.merge_hours(merged).alias("hours"))
    return hours.groupBy("project", "month").agg(
        F.count(F.lit(1)).alias("merged"), F.avg("hours").alias("mean_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"))


def approver_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approvals given per approver and creation month, with distinct projects."""
    joined = listing(spark, base_dir).join(lookups(spark, base_dir), mr.MR_KEYS)
    pairs = joined.select("project", "iid", month_bucket(F.col("created_at")).alias("month"),
                          F.explode(F.array_distinct("approvers")).alias("approver"))
    return pairs.groupBy("approver", "month").agg(
        F.count(F.lit(1)).alias("approvals"), F.count_distinct("project").alias("projects"))


def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge requests created, merged and closed unmerged per author and creation month."""
    mrs = listing(spark, base_dir)
    return mrs.groupBy(F.coalesce("author", F.lit(PLACEHOLDER)).alias("author"),
                       month_bucket(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("state") == "merged").alias("merged"),
        F.count_if(F.col("state") == "closed").alias("closed_unmerged"))


def self_approved_mrs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge requests approved by their own author."""
    joined = listing(spark, base_dir).join(lookups(spark, base_dir), mr.MR_KEYS)
    return joined.where(F.col("author").isNotNull() & F.array_contains("approvers", F.col("author"))).select(
        "project", "iid", "author", "state", F.size("approvers").alias("approvers"))


def mr_state_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge requests whose state differs between their earliest and latest fetch."""
    rows = read_table(spark, base_dir, "merge_requests").dropDuplicates(["project", "iid", "fetched_at"])
    fetches = rows.groupBy(*mr.MR_KEYS).agg(
        F.min_by("state", "fetched_at").alias("first_state"), F.max_by("state", "fetched_at").alias("last_state"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("fetched_at").alias("_fetches"))
    return fetches.where((F.col("_fetches") >= 2) & ~F.col("first_state").eqNullSafe(F.col("last_state"))) \
        .drop("_fetches")


def stale_open_mrs(spark: SparkSession, base_dir: str,
                   as_of: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.UTC), days: int = 90) -> DataFrame:
    """Open merge requests not updated for ``days`` before ``as_of`` (or never)."""
    a = F.lit(as_of).cast("timestamp")
    updated = iso_instant(F.col("updated_at"))
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    opened = listing(spark, base_dir).where(F.col("state") == "opened")
    stale = opened.where(F.col("updated_at").isNull() | (updated < cutoff))
    idle = F.floor((F.unix_micros(a) - F.unix_micros(updated)) / F.lit(86_400_000_000)).cast("bigint")
    return stale.select("project", "iid", "updated_at", idle.alias("idle_days"))


def mr_approval_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project and merge month: merged requests with approvals, without, and unavailable."""
    merged = listing(spark, base_dir).where(F.col("state") == "merged")
    joined = merged.join(lookups(spark, base_dir).withColumn("_looked_up", F.lit(True)), mr.MR_KEYS, "left")
    counts = joined.groupBy("project", month_bucket(F.col("merged_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("merged"),
        F.count_if(F.col("_looked_up").isNotNull() & (F.size("approvers") > 0)).alias("approved"),
        F.count_if(F.col("_looked_up").isNotNull() & (F.size("approvers") == 0)).alias("unapproved"),
        F.count_if(F.col("_looked_up").isNull()).alias("unavailable"))
    return counts.withColumn("approved_pct", F.col("approved").cast("double") / F.col("merged") * 100.0)


def mr_table(spark: SparkSession, root: str):
    """The stored merge-request table: keyed by (project, iid), versioned, one commit per run."""
    return VersionedTable(spark, root, MR_TABLE_SCHEMA)


def upsert_merge_request_table(spark: SparkSession, typed_rows: DataFrame, root: str, run: int | None = None) -> None:
    """Upsert typed report rows into the stored table: matched rows take every column, none are deleted.

    Each call commits one new version, numbered ``run`` if given; the first one creates the table.
    """
    table = mr_table(spark, root)
    latest = table.latest_version() or 0
    merged = upsert_by_key(table.read(latest), typed_rows.select(*MR_TABLE_SCHEMA.fieldNames()), mr.MR_KEYS)
    table.commit(merged, run if run is not None else latest + 1)
