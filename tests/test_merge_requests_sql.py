"""Merge-request queries agree with their reference SQL on the small and the odd tables."""

import pytest

from fleetlens.plans import merge_requests as mrq
from fleetlens.plans import merge_requests_sql as sql
from oracle import assert_same_rows, duck_rows

CASES = {
    "read_merge_requests": (mrq.read_merge_requests, sql.READ_MERGE_REQUESTS_SQL),
    "read_mr_lookups": (mrq.read_mr_lookups, sql.READ_MR_LOOKUPS_SQL),
    "filter_mr_state": (mrq.filter_mr_state, sql.FILTER_MR_STATE_SQL),
    "filter_mr_dates": (mrq.filter_mr_dates, sql.FILTER_MR_DATES_SQL),
    "mr_month_buckets": (mrq.mr_month_buckets, sql.MR_MONTH_BUCKETS_SQL),
    "mr_report_rows": (mrq.mr_report_rows, sql.MR_REPORT_ROWS_SQL),
    "attach_approvals": (mrq.attach_approvals, sql.ATTACH_APPROVALS_SQL),
    "mr_report": (mrq.mr_report, sql.MR_REPORT_SQL),
    "mr_monthly_counts": (mrq.mr_monthly_counts, sql.MR_MONTHLY_COUNTS_SQL),
    "mr_project_totals": (mrq.mr_project_totals, sql.MR_PROJECT_TOTALS_SQL),
    "mr_typed_rows": (mrq.mr_typed_rows, sql.MR_TYPED_ROWS_SQL),
    "export_by_project": (mrq.export_by_project, sql.EXPORT_BY_PROJECT_SQL),
    "mr_time_to_merge": (mrq.mr_time_to_merge, sql.MR_TIME_TO_MERGE_SQL),
    "approver_activity": (mrq.approver_activity, sql.APPROVER_ACTIVITY_SQL),
    "author_activity": (mrq.author_activity, sql.AUTHOR_ACTIVITY_SQL),
    "self_approved_mrs": (mrq.self_approved_mrs, sql.SELF_APPROVED_MRS_SQL),
    "mr_state_changes": (mrq.mr_state_changes, sql.MR_STATE_CHANGES_SQL),
    "stale_open_mrs": (mrq.stale_open_mrs, sql.STALE_OPEN_MRS_SQL),
    "mr_approval_coverage": (mrq.mr_approval_coverage, sql.MR_APPROVAL_COVERAGE_SQL),
    "resolve_projects": (mrq.resolve_projects, sql.RESOLVE_PROJECTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    query, reference = CASES[name]
    assert_same_rows(query(spark, base), duck_rows(base, reference), f"{name} on {folder}")
