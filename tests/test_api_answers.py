"""The report from saved answers, against a plain reading of them one by one."""

import json

import pytest

from fleetlens.plans.api_answers import import_mr_responses, report_from_answers, skipped_projects
from fleetlens.sources import read_table

ANSWERS = "response_id long, project string, endpoint string, iid long, page long, next_page long, status int, fetched_at timestamp, body string"


def plain_report(answers):
    last = {}
    for a in sorted(answers, key=lambda a: (a["fetched_at"], a["response_id"])):
        last[a["project"], a["endpoint"], a["page"], a["iid"]] = a
    day, name = lambda t: t[:10] if t else t, lambda u: (u or {}).get("username") or "-"
    rows, skipped = {}, set()
    for project in {a["project"] for a in answers}:
        page, listed = 1, {}
        while page:
            answer = last.get((project, "merge_requests", page, None))
            try:
                items = json.loads(answer["body"]) if answer and answer["status"] == 200 else None
            except ValueError:
                items = None
            if not isinstance(items, list):
                skipped.add(project)
                listed = {}
                break
            listed |= {m["iid"]: m for m in items}
            page = answer["next_page"]
        about = last.get((project, "project", None, None))
        path = json.loads(about["body"])["path_with_namespace"] if about and about["status"] == 200 else project
        for iid, m in listed.items():
            said = last.get((project, "approvals", None, iid))
            names = [a["user"]["username"] for a in json.loads(said["body"])["approved_by"]] if said and said["status"] == 200 else None
            approved = "n/a" if names is None else ", ".join(n for n in names if n is not None) or "-"
            rows[project, iid] = (path, m.get("title"), m.get("state"), name(m.get("author")), day(m.get("created_at")) or "",
                                  day(m.get("merged_at")) or "-", name(m.get("merged_by")), approved, m.get("web_url"))
    return rows, skipped


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_equals_a_plain_reading(spark, request, folder):
    base = request.getfixturevalue(folder)
    answers = read_table(spark, base, "mr_responses")
    expected, skipped = plain_report([r.asDict() for r in answers.collect()])
    found = {(r.requested, r.iid): (r.project, r.title, r.state, r.author, r.created_at, r.merged_at, r.merged_by, r.approved_by, r.web_url)
             for r in import_mr_responses(spark, base).collect()}
    assert found == expected and expected
    assert {r.project for r in skipped_projects(answers).collect()} == skipped


def test_reasons_for_skipping(spark):
    page = lambda k, project, n, following, status=200, body="[]": (k, project, "merge_requests", None, n, following, status, None, body)
    answers = spark.createDataFrame([
        page(1, "whole", 1, None), page(2, "gap", 1, 2), page(3, "gap", 3, None), page(4, "failed", 1, 2), page(5, "failed", 2, None, 502, "{}"),
        page(6, "cut", 1, None, 200, '[{"iid": 1}, {"ii'), page(7, "endless", 1, 2), (8, "silent", "project", None, None, None, 404, None, "{}")], ANSWERS)
    assert {r.project: r.reason for r in skipped_projects(answers).collect()} == {
        "gap": "missing page", "failed": "page 2: status 502", "cut": "page 1: not a JSON array", "endless": "missing page",
        "silent": "missing page"}
    assert report_from_answers(answers).count() == 0
