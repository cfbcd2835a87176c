"""Merge-request listing, approvals and report rows as DataFrame operators.

Listings are saved API pages: overlapping pages repeat rows exactly and a
merge request fetched twice may carry two states; the latest fetch wins.
Approval lookups are saved per merge request; a failed lookup has no row,
which the report shows as ``n/a``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.keys import (
    NO_DATE, PLACEHOLDER, UNAVAILABLE, date_of, date_text, iso_instant, month_bucket, username,
)
from fleetlens.operators.records import latest_by

MR_KEYS = ["project", "iid"]
BASIS_COLUMNS = {"created": "created_at", "merged": "merged_at", "updated": "updated_at"}
STATES = ("opened", "closed", "merged", "locked")
REPORT_COLUMNS = ["project", "month", "iid", "title", "state", "author", "created_at", "merged_at",
                  "merged_by", "approved_by", "web_url"]


def latest_fetch(listing: DataFrame) -> DataFrame:
    """One row per (project, iid): the most recently fetched version, users flattened."""
    flat = listing.select(
        "project", "iid", "title", "state",
        username(F.col("author")).alias("author"),
        "created_at", "updated_at", "merged_at",
        username(F.col("merged_by")).alias("merged_by"),
        "web_url", "fetched_at")
    latest = latest_by(flat, MR_KEYS, ["fetched_at"])
    return latest.select("project", "iid", "title", "state", "author", "created_at", "updated_at",
                         "merged_at", "merged_by", "web_url", "fetched_at")


def approver_lists(approvals: DataFrame) -> DataFrame:
    """One row per looked-up merge request: approver usernames in response order.

    Null usernames are left out; a null or empty list becomes empty.
    """
    names = F.transform(F.coalesce(F.col("approved_by"), F.array()), lambda a: a["user"]["username"])
    return approvals.dropDuplicates(MR_KEYS).select(
        "project", "iid", F.filter(names, lambda n: n.isNotNull()).alias("approvers"))


def basis_column(basis: str) -> str:
    if basis not in BASIS_COLUMNS:
        raise ValueError(f"date basis must be one of {sorted(BASIS_COLUMNS)}, not {basis!r}")
    return BASIS_COLUMNS[basis]


def filter_state(mrs: DataFrame, state: str = "all") -> DataFrame:
    if state == "all":
        return mrs
    if state not in STATES:
        raise ValueError(f"state must be 'all' or one of {STATES}, not {state!r}")
    return mrs.where(F.col("state") == state)


def date_window(mrs: DataFrame, basis: str = "created", since=None, until=None) -> DataFrame:
    """Keep rows whose basis date (as written) lies within the inclusive bounds.

    Without bounds every row passes, except rows without a merge date on the
    merged basis. With a bound, rows without a readable date fail.
    """
    text = F.col(basis_column(basis))
    day = date_of(text)
    mrs = mrs.withColumn("_day", day)
    if since is None and until is None:
        if basis == "merged":
            mrs = mrs.where(text.isNotNull() & (text != ""))
        return mrs
    cond = F.col("_day").isNotNull()
    if since is not None:
        cond = cond & (F.col("_day") >= F.lit(since).cast("date"))
    if until is not None:
        cond = cond & (F.col("_day") <= F.lit(until).cast("date"))
    return mrs.where(cond)


def _user_or_placeholder(name: Column) -> Column:
    return F.when(name.isNull() | (name == ""), F.lit(PLACEHOLDER)).otherwise(name)


def report_text(mrs: DataFrame, basis: str = "created") -> DataFrame:
    """Report text columns: month bucket, placeholders and ten-character dates."""
    merged = F.col("merged_at")
    return mrs.withColumns({
        "month": month_bucket(F.col(basis_column(basis))),
        "author": _user_or_placeholder(F.col("author")),
        "merged_by": _user_or_placeholder(F.col("merged_by")),
        "created_at_text": F.coalesce(date_text(F.col("created_at")), F.lit("")),
        "merged_at_text": F.when(merged.isNull() | (merged == ""), F.lit(PLACEHOLDER)).otherwise(date_text(merged)),
    })


def approval_text(mrs: DataFrame, lookups: DataFrame | None) -> Column | DataFrame:
    """Attach ``approved_by``: names joined by ', ', '-' for none, 'n/a' if not looked up.

    With ``lookups`` None (approvals off) every row gets '-', and the join is
    left out of the plan entirely.
    """
    if lookups is None:
        return mrs.withColumn("approved_by", F.lit(PLACEHOLDER))
    joined = mrs.join(lookups.withColumn("_looked_up", F.lit(True)), MR_KEYS, "left")
    text = (F.when(F.col("_looked_up").isNull(), F.lit(UNAVAILABLE))
            .when(F.size("approvers") == 0, F.lit(PLACEHOLDER))
            .otherwise(F.array_join("approvers", ", ")))
    return joined.withColumn("approved_by", text).drop("_looked_up")


def report_order(project_pos: str = "project_pos") -> list[Column]:
    """Project position, month ('(no date)' first), creation instant (missing first), iid."""
    return [F.col(project_pos).asc(), F.col("month").asc(),
            iso_instant(F.col("created_at")).asc_nulls_first(), F.col("iid").asc()]


def merge_hours(mrs: DataFrame) -> Column:
    """Hours from creation to merge, from ISO instants with offsets (negative kept)."""
    created = iso_instant(F.col("created_at"))
    merged = iso_instant(F.col("merged_at"))
    return (F.unix_micros(merged) - F.unix_micros(created)).cast("double") / 3.6e9


__all__ = ["NO_DATE", "latest_fetch", "approver_lists", "filter_state", "date_window", "report_text",
           "approval_text", "report_order", "merge_hours", "basis_column"]
