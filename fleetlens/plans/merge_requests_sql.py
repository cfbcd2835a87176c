"""Reference SQL (DuckDB dialect) for the merge-request queries in ``merge_requests``."""

_LISTING = """
    SELECT project, iid, title, state, author.username AS author, created_at, updated_at, merged_at,
           merged_by.username AS merged_by, web_url, fetched_at
    FROM merge_requests
    QUALIFY row_number() OVER (PARTITION BY project, iid ORDER BY fetched_at DESC) = 1
"""
_LOOKUPS = """
    SELECT project, iid,
           coalesce([a.user.username FOR a IN approved_by IF a.user.username IS NOT NULL], []) AS approvers
    FROM (SELECT DISTINCT * FROM mr_approvals)
"""


def _month(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL OR {c} = '' THEN '(no date)' "
            f"ELSE coalesce(strftime(TRY_CAST(left({c}, 10) AS DATE), '%Y-%m'), left({c}, 7)) END)")


def _placeholder(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN '-' ELSE {c} END)"


_APPROVED = ("(CASE WHEN lk.project IS NULL THEN 'n/a' WHEN len(lk.approvers) = 0 THEN '-' "
             "ELSE array_to_string(lk.approvers, ', ') END)")

READ_MERGE_REQUESTS_SQL = f"SELECT * FROM ({_LISTING})"

READ_MR_LOOKUPS_SQL = f"SELECT * FROM ({_LOOKUPS})"

FILTER_MR_STATE_SQL = f"SELECT project, iid, state FROM ({_LISTING}) WHERE state = 'merged'"

FILTER_MR_DATES_SQL = f"""
SELECT project, iid, TRY_CAST(left(merged_at, 10) AS DATE) AS day FROM ({_LISTING})
WHERE TRY_CAST(left(merged_at, 10) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

MR_MONTH_BUCKETS_SQL = f"SELECT project, iid, {_month('created_at')} AS month FROM ({_LISTING})"

MR_REPORT_ROWS_SQL = f"""
SELECT project, iid, {_month('created_at')} AS month, title, state, {_placeholder('author')} AS author,
       coalesce(left(created_at, 10), '') AS created_at,
       CASE WHEN merged_at IS NULL OR merged_at = '' THEN '-' ELSE left(merged_at, 10) END AS merged_at,
       {_placeholder('merged_by')} AS merged_by, web_url
FROM ({_LISTING})
"""

ATTACH_APPROVALS_SQL = f"""
SELECT l.project, l.iid, {_APPROVED} AS approved_by
FROM ({_LISTING}) l LEFT JOIN ({_LOOKUPS}) lk ON l.project = lk.project AND l.iid = lk.iid
"""

MR_REPORT_SQL = f"""
WITH p AS (SELECT path_with_namespace AS project, row_number() OVER (ORDER BY id) AS pos FROM repo_projects),
    r AS (SELECT p.pos, l.*, {_APPROVED} AS approved_by
          FROM ({_LISTING}) l JOIN p USING (project)
          LEFT JOIN ({_LOOKUPS}) lk ON l.project = lk.project AND l.iid = lk.iid)
SELECT row_number() OVER (ORDER BY pos, {_month('created_at')},
                          TRY_CAST(created_at AS TIMESTAMPTZ) NULLS FIRST, iid)::BIGINT AS report_rank,
       project, {_month('created_at')} AS month, iid, title, state, {_placeholder('author')} AS author,
       coalesce(left(created_at, 10), '') AS created_at,
       CASE WHEN merged_at IS NULL OR merged_at = '' THEN '-' ELSE left(merged_at, 10) END AS merged_at,
       {_placeholder('merged_by')} AS merged_by, approved_by, web_url
FROM r
"""

MR_MONTHLY_COUNTS_SQL = f"""
SELECT project, {_month('created_at')} AS month, count(*)::BIGINT AS merge_requests FROM ({_LISTING}) GROUP BY ALL
"""

MR_PROJECT_TOTALS_SQL = f"""
WITH t AS (SELECT project, count(*) AS total, count(*) FILTER (WHERE state = 'merged') AS merged,
                  count(DISTINCT {_month('created_at')}) AS months FROM ({_LISTING}) GROUP BY project)
SELECT path_with_namespace AS project, coalesce(total, 0)::BIGINT AS total, coalesce(merged, 0)::BIGINT AS merged,
       coalesce(months, 0)::BIGINT AS months
FROM repo_projects LEFT JOIN t ON t.project = path_with_namespace
"""

MR_TYPED_ROWS_SQL = f"""
SELECT project, month, iid, title, state, nullif(author, '-') AS author,
       TRY_CAST(nullif(nullif(created_at, '-'), '') AS DATE) AS created_at,
       TRY_CAST(nullif(nullif(merged_at, '-'), '') AS DATE) AS merged_at,
       nullif(merged_by, '-') AS merged_by, nullif(approved_by, '-') AS approved_by, web_url,
       TIMESTAMP '2027-01-10 00:00:00' AS synced_at
FROM ({MR_REPORT_SQL})
"""

EXPORT_BY_PROJECT_SQL = f"""
WITH r AS ({MR_REPORT_SQL})
SELECT path_with_namespace AS project, count(r.project)::BIGINT AS rows, min(r.month) AS first_month,
       max(r.month) AS last_month
FROM repo_projects LEFT JOIN r ON r.project = path_with_namespace GROUP BY path_with_namespace
"""

_HOURS = ("(epoch_us(TRY_CAST(merged_at AS TIMESTAMPTZ)) - epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ)))"
          " / 3600000000.0")

MR_TIME_TO_MERGE_SQL = f"""
WITH h AS (SELECT project, {_month('merged_at')} AS month, {_HOURS} AS hours FROM ({_LISTING})
           WHERE state = 'merged' AND TRY_CAST(merged_at AS TIMESTAMPTZ) IS NOT NULL
             AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL)
SELECT project, month, count(*)::BIGINT AS merged, avg(hours) AS mean_hours,
       quantile_disc(hours, 0.5) AS median_hours
FROM h GROUP BY ALL
"""

APPROVER_ACTIVITY_SQL = f"""
WITH j AS (SELECT l.project, l.iid, {_month('l.created_at')} AS month, unnest(list_distinct(lk.approvers)) AS approver
           FROM ({_LISTING}) l JOIN ({_LOOKUPS}) lk ON l.project = lk.project AND l.iid = lk.iid)
SELECT approver, month, count(*)::BIGINT AS approvals, count(DISTINCT project)::BIGINT AS projects FROM j GROUP BY ALL
"""

AUTHOR_ACTIVITY_SQL = f"""
SELECT coalesce(author, '-') AS author, {_month('created_at')} AS month, count(*)::BIGINT AS created,
       count(*) FILTER (WHERE state = 'merged')::BIGINT AS merged,
       count(*) FILTER (WHERE state = 'closed')::BIGINT AS closed_unmerged
FROM ({_LISTING}) GROUP BY ALL
"""

SELF_APPROVED_MRS_SQL = f"""
SELECT l.project, l.iid, l.author, l.state, len(lk.approvers)::INTEGER AS approvers
FROM ({_LISTING}) l JOIN ({_LOOKUPS}) lk ON l.project = lk.project AND l.iid = lk.iid
WHERE l.author IS NOT NULL AND list_contains(lk.approvers, l.author)
"""

MR_STATE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT project, iid, state, fetched_at FROM merge_requests),
    g AS (SELECT project, iid, arg_min(state, fetched_at) AS first_state, arg_max(state, fetched_at) AS last_state,
                 min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
                 count(DISTINCT fetched_at) AS n FROM d GROUP BY ALL)
SELECT project, iid, first_state, last_state, first_fetched_at, last_fetched_at FROM g
WHERE n >= 2 AND first_state IS DISTINCT FROM last_state
"""

STALE_OPEN_MRS_SQL = f"""
SELECT project, iid, updated_at,
       floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ)))
             / 86400000000.0)::BIGINT AS idle_days
FROM ({_LISTING})
WHERE state = 'opened' AND (updated_at IS NULL
      OR TRY_CAST(updated_at AS TIMESTAMPTZ) < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 90 DAY)
"""

MR_APPROVAL_COVERAGE_SQL = f"""
WITH j AS (SELECT l.project, {_month('l.merged_at')} AS month, lk.project IS NOT NULL AS looked,
                  coalesce(len(lk.approvers), 0) AS n
           FROM ({_LISTING}) l LEFT JOIN ({_LOOKUPS}) lk ON l.project = lk.project AND l.iid = lk.iid
           WHERE l.state = 'merged')
SELECT project, month, count(*)::BIGINT AS merged, count(*) FILTER (WHERE looked AND n > 0)::BIGINT AS approved,
       count(*) FILTER (WHERE looked AND n = 0)::BIGINT AS unapproved,
       count(*) FILTER (WHERE NOT looked)::BIGINT AS unavailable,
       (count(*) FILTER (WHERE looked AND n > 0)) / count(*) * 100.0 AS approved_pct
FROM j GROUP BY ALL
"""

RESOLVE_PROJECTS_SQL = """
WITH req AS (SELECT (row_number() OVER (ORDER BY id) - 1) AS pos, id::VARCHAR AS identifier FROM repo_projects
             UNION ALL
             SELECT (row_number() OVER (ORDER BY id) - 1) + (SELECT count(*) FROM repo_projects),
                    path_with_namespace FROM repo_projects
             UNION ALL
             SELECT 2 * (SELECT count(*) FROM repo_projects), 'nobody/nothing'),
    f AS (SELECT identifier, min(pos) AS pos FROM req GROUP BY identifier)
SELECT f.pos::INTEGER AS pos, f.identifier, coalesce(a.path_with_namespace, b.path_with_namespace) AS project,
       coalesce(a.path_with_namespace, b.path_with_namespace) IS NOT NULL AS resolved
FROM f LEFT JOIN repo_projects a
       ON regexp_matches(f.identifier, '^[0-9]+$') AND TRY_CAST(f.identifier AS BIGINT) = a.id
     LEFT JOIN repo_projects b ON f.identifier = b.path_with_namespace
"""

_MERGED_SINCE_2025 = f"""
SELECT project, {_month('merged_at')} AS month, iid, title, state, nullif({_placeholder('author')}, '-') AS author,
       TRY_CAST(nullif(left(created_at, 10), '') AS DATE) AS created_at,
       TRY_CAST(left(merged_at, 10) AS DATE) AS merged_at, nullif({_placeholder('merged_by')}, '-') AS merged_by,
       NULL::VARCHAR AS approved_by, web_url, TIMESTAMP '2027-01-11 00:00:00' AS synced_at
FROM ({_LISTING})
WHERE project IN (SELECT path_with_namespace FROM repo_projects)
  AND TRY_CAST(left(merged_at, 10) AS DATE) >= DATE '2025-01-01'
"""

UPSERT_MERGE_REQUESTS_SQL = f"""
WITH a AS ({MR_TYPED_ROWS_SQL}), b AS ({_MERGED_SINCE_2025})
SELECT project, month, iid, title, state, author, created_at, merged_at, merged_by, approved_by, web_url, synced_at
FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.project = a.project AND b.iid = a.iid)
UNION ALL
SELECT project, month, iid, title, state, author, created_at, merged_at, merged_by, approved_by, web_url, synced_at
FROM b
"""


def _csv(c: str) -> str:
    text = f"coalesce(CAST({c} AS VARCHAR), '')"
    return (f"CASE WHEN regexp_matches({text}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' ELSE {text} END")


EXPORT_REPORT_CSV_SQL = f"""
SELECT 0::BIGINT AS line_no,
       'project,month,iid,title,state,author,created_at,merged_at,merged_by,approved_by,web_url' AS line
UNION ALL
SELECT report_rank, concat_ws(',', {', '.join(_csv(c) for c in ['project', 'month', 'iid', 'title', 'state',
                                                                 'author', 'created_at', 'merged_at', 'merged_by',
                                                                 'approved_by', 'web_url'])})
FROM ({MR_REPORT_SQL})
"""
