"""The merge-request report straight from saved answers of the code-review API.

Each request may have been answered several times, and only its last answer counts. A project's listing runs from page 1
to the first page that names no next one; a project with a gap in these pages is left out as a whole, since a report
over part of its requests would pass for the full one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.keys import username
from fleetlens.operators import merge_requests as mr
from fleetlens.operators.records import latest_by
from fleetlens.schemas import MERGE_REQUESTS, MR_APPROVALS
from fleetlens.sources import read_table
from fleetlens.sources.files import json_objects

PROJECT = T.StructType([T.StructField("path_with_namespace", T.StringType())])
LISTED = T.StructType([f for f in MERGE_REQUESTS.fields if f.name not in ("project", "fetched_at")])
APPROVALS = T.StructType([f for f in MR_APPROVALS.fields if f.name == "approved_by"])
OK = 200


def last_answers(responses: DataFrame, endpoint: str, *request: str) -> DataFrame:
    """The last answer to each request of one endpoint (project, *request)."""
    own = responses.where(F.col("endpoint") == endpoint).select(
        "project", *request, "fetched_at", "response_id", "status", "body", *[c for c in ["next_page"] if "page" in request])
    return latest_by(own, ["project", *request], ["fetched_at", "response_id"])


def listing_pages(responses: DataFrame) -> DataFrame:
    """Pages of each project's listing up to its last, with their `records` and what is wrong with them (`fault`)."""
    pages = last_answers(responses, "merge_requests", "page")
    records = json_objects(F.col("body"), LISTED)
    fault = F.when(F.col("status") != OK, F.concat(F.lit("status "), F.col("status"))).when(records.isNull(), "not a JSON array")
    last = pages.where("next_page IS NULL").groupBy("project").agg(F.min("page").alias("last_page"))
    return pages.join(last, "project", "left").where("page <= coalesce(last_page, page)").select(
        "project", "page", "last_page", records.alias("records"), fault.alias("fault"))


def skipped_projects(responses: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Projects whose listing cannot be read in full, with the `reason`: the first page at fault, or that one is missing."""
    pages = listing_pages(responses) if pages is None else pages
    judged = pages.groupBy("project").agg(
        F.first("last_page").alias("last_page"), F.count_if(F.col("page") >= 1).alias("pages"),
        F.min(F.when(F.col("fault").isNotNull(), F.struct("page", "fault"))).alias("first"))
    reason = F.when(F.col("first").isNotNull(), F.concat(F.lit("page "), F.col("first.page"), F.lit(": "), F.col("first.fault"))) \
        .when(F.col("last_page").isNull() | F.col("pages").isNull() | (F.col("pages") < F.col("last_page")), "missing page")
    asked = responses.select("project").distinct()
    return asked.join(judged.withColumn("reason", F.coalesce(reason, F.lit(""))), "project", "left").select(
        "project", F.coalesce("reason", F.lit("missing page")).alias("reason")).where("reason != ''")


def report_from_answers(responses: DataFrame) -> DataFrame:
    """Report rows of every project whose listing is complete."""
    pages = listing_pages(responses)
    whole = pages.join(skipped_projects(responses, pages), "project", "left_anti")
    listed = whole.select("project", "page", F.posexplode("records").alias("position", "m")).select(
        "project", "page", "position", F.col("m.iid").cast("long").alias("iid"), "m.title", "m.state",
        username(F.col("m.author")).alias("author"), "m.created_at", "m.updated_at", "m.merged_at",
        username(F.col("m.merged_by")).alias("merged_by"), "m.web_url")
    rows = mr.report_text(latest_by(listed, mr.MR_KEYS, ["page", "position"]))
    approvals = last_answers(responses, "approvals", "iid").where(F.col("status") == OK).select(
        "project", "iid", F.from_json("body", APPROVALS)["approved_by"].alias("approved_by"))
    paths = last_answers(responses, "project").where(F.col("status") == OK).select(
        "project", F.from_json("body", PROJECT)["path_with_namespace"].alias("path"))
    named = mr.approval_text(rows, mr.approver_lists(approvals)).join(paths, "project", "left")
    return named.select(
        F.col("project").alias("requested"), F.coalesce("path", "project").alias("project"), "month", "iid", "title", "state",
        "author", F.col("created_at_text").alias("created_at"), F.col("merged_at_text").alias("merged_at"), "merged_by",
        "approved_by", "web_url")


def import_mr_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merge-request report of all projects whose saved answers are complete."""
    return report_from_answers(read_table(spark, base_dir, "mr_responses"))
