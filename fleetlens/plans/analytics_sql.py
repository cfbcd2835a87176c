"""Reference SQL (DuckDB dialect) for the analytics and relational queries."""

from fleetlens.plans.inventory_sql import _ENTRIES, _RECORDS, _install_time

_WINNERS = f"""
    SELECT * FROM ({_RECORDS}) WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, uuid
                               ORDER BY received_at DESC, source_file DESC, record_no DESC) = 1
"""
_LATEST_DAY = "(SELECT max(snapshot_date) FROM fleet_snapshots)"
_FIRST_DAY = "(SELECT min(snapshot_date) FROM fleet_snapshots)"
_REASON = _install_time("installtime_raw")[1]
_HOST = "(CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE naam END)"

SERVER_PACKAGE_CHANGES_SQL = f"""
WITH recs AS ({_WINNERS}),
    days AS (SELECT uuid, snapshot_date, lag(snapshot_date) OVER w AS prev FROM recs
             WINDOW w AS (PARTITION BY uuid ORDER BY snapshot_date)),
    s AS (SELECT uuid, snapshot_date, pkg_name AS name, list_sort(list_distinct(list((version, release, arch)))) AS b,
                 list_sort(list_distinct(list(version) FILTER (WHERE version IS NOT NULL))) AS v
          FROM ({_ENTRIES}) WHERE pkg_name IS NOT NULL GROUP BY ALL),
    pairs AS (SELECT d.uuid, d.snapshot_date, d.prev, n.name FROM days d JOIN s n
                ON n.uuid = d.uuid AND n.snapshot_date = d.snapshot_date WHERE d.prev IS NOT NULL
              UNION
              SELECT d.uuid, d.snapshot_date, d.prev, o.name FROM days d JOIN s o
                ON o.uuid = d.uuid AND o.snapshot_date = d.prev)
SELECT p.uuid, p.snapshot_date, p.name,
       CASE WHEN o.b IS NULL THEN 'added' WHEN n.b IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.v, []) AS old_versions, coalesce(n.v, []) AS new_versions
FROM pairs p
LEFT JOIN s n ON n.uuid = p.uuid AND n.snapshot_date = p.snapshot_date AND n.name = p.name
LEFT JOIN s o ON o.uuid = p.uuid AND o.snapshot_date = p.prev AND o.name = p.name
WHERE o.b IS NULL OR n.b IS NULL OR o.b <> n.b
"""

SERVER_ATTRIBUTE_HISTORY_SQL = f"""
WITH recs AS ({_WINNERS}),
    f AS (SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL
                        OR naam IS DISTINCT FROM lag(naam) OVER w OR "group" IS DISTINCT FROM lag("group") OVER w
                        OR owner IS DISTINCT FROM lag(owner) OVER w OR email IS DISTINCT FROM lag(email) OVER w
                        OR sl IS DISTINCT FROM lag(sl) OVER w OR managed IS DISTINCT FROM lag(managed) OVER w
                   THEN 1 ELSE 0 END AS new_version
          FROM recs WINDOW w AS (PARTITION BY uuid ORDER BY snapshot_date)),
    v AS (SELECT *, sum(new_version) OVER (PARTITION BY uuid ORDER BY snapshot_date) AS ver FROM f),
    r AS (SELECT uuid, ver, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_seen,
                 arg_min(naam, snapshot_date) AS naam, arg_min("group", snapshot_date) AS "group",
                 arg_min(owner, snapshot_date) AS owner, arg_min(email, snapshot_date) AS email,
                 arg_min(sl, snapshot_date) AS sl, arg_min(managed, snapshot_date) AS managed
          FROM v GROUP BY uuid, ver)
SELECT uuid, valid_from, lead(valid_from) OVER (PARTITION BY uuid ORDER BY valid_from) AS valid_to, last_seen,
       naam, "group", owner, email, sl, managed
FROM r
"""

PACKAGE_PRESENCE_INTERVALS_SQL = f"""
WITH recs AS ({_RECORDS})
SELECT uuid, pkg_name AS name, version, release, arch, min(snapshot_date) AS first_seen,
       max(snapshot_date) AS last_seen, count(DISTINCT snapshot_date)::BIGINT AS days_present
FROM ({_ENTRIES}) WHERE uuid IS NOT NULL AND pkg_name IS NOT NULL GROUP BY ALL
"""

MISSING_SERVERS_BY_DAY_SQL = f"""
WITH w AS ({_WINNERS}),
    d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
          FROM (SELECT DISTINCT snapshot_date FROM fleet_snapshots)),
    gone AS (SELECT d.snapshot_date, p.owner, 'gone' AS kind FROM d JOIN w p ON p.snapshot_date = d.prev
             WHERE NOT EXISTS (SELECT 1 FROM w c WHERE c.snapshot_date = d.snapshot_date AND c.uuid = p.uuid)),
    new AS (SELECT d.snapshot_date, c.owner, 'new' AS kind FROM d JOIN w c ON c.snapshot_date = d.snapshot_date
            WHERE d.prev IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM w p WHERE p.snapshot_date = d.prev AND p.uuid = c.uuid))
SELECT snapshot_date, owner, kind, count(*)::BIGINT AS servers FROM (SELECT * FROM gone UNION ALL SELECT * FROM new)
GROUP BY ALL
"""

SHARED_UUID_REPORT_SQL = f"""
SELECT snapshot_date, uuid, count(DISTINCT lower(trim(naam)))::BIGINT AS hosts, count(*)::BIGINT AS records
FROM ({_RECORDS}) WHERE uuid IS NOT NULL GROUP BY ALL HAVING count(DISTINCT lower(trim(naam))) > 1
"""

REDELIVERED_FILES_SQL = """
WITH r AS (SELECT source_file, record_no, count(*) AS n FROM fleet_snapshots GROUP BY ALL)
SELECT source_file, count(*)::BIGINT AS records, sum(n)::BIGINT AS rows, max(n)::BIGINT AS copies
FROM r GROUP BY source_file HAVING max(n) > 1
"""

LATE_FILES_SQL = """
WITH f AS (SELECT source_file, split_part(source_file, '/', 1) AS site, max(snapshot_date) AS snapshot_date,
                  min(received_at) AS received_at FROM fleet_snapshots GROUP BY source_file)
SELECT a.source_file, a.snapshot_date, a.received_at, count(*)::BIGINT AS overtaken_by,
       (epoch_us(a.received_at) - epoch_us(a.snapshot_date::TIMESTAMPTZ)) / 3600000000.0 AS delay_hours
FROM f a JOIN f b ON a.site = b.site AND b.snapshot_date > a.snapshot_date AND b.received_at < a.received_at
GROUP BY a.source_file, a.snapshot_date, a.received_at
"""

PACKAGE_COUNT_ANOMALIES_SQL = f"""
WITH w AS (SELECT uuid, snapshot_date, coalesce(len(extraPackages), 0)::INTEGER AS package_count FROM ({_WINNERS})),
    s AS (SELECT *, count(*) OVER e AS n, avg(package_count) OVER e AS mean, stddev_pop(package_count) OVER e AS sd
          FROM w WINDOW e AS (PARTITION BY uuid ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT uuid, snapshot_date, package_count, mean, sd AS stddev,
       CASE WHEN sd > 0 THEN (package_count - mean) / sd END AS z
FROM s WHERE n >= 5 AND ((sd > 0 AND abs((package_count - mean) / sd) >= 3) OR (sd = 0 AND package_count <> mean))
"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""
WITH recs AS ({_RECORDS}),
    r AS (SELECT source_file, count(*) AS records, count(*) FILTER (WHERE uuid IS NULL) AS null_uuid,
                 count(*) FILTER (WHERE extraPackages IS NULL) AS null_lists,
                 count(*) FILTER (WHERE len(extraPackages) = 0) AS empty_lists,
                 sum(coalesce(len(extraPackages), 0)) AS entries FROM recs GROUP BY source_file),
    u AS (SELECT source_file, sum(n) FILTER (WHERE n > 1) AS repeated_uuid
          FROM (SELECT source_file, uuid, count(*) AS n FROM recs WHERE uuid IS NOT NULL GROUP BY ALL)
          GROUP BY source_file),
    e AS (SELECT source_file, count(*) FILTER (WHERE pkg_name IS NULL) AS null_names,
                 count(*) FILTER (WHERE {_REASON} IS NOT NULL) AS rejected_times,
                 count(*) FILTER (WHERE installtime_raw IS NULL OR installtime_raw = ''
                                  OR NOT contains(installtime_raw, ' ')) AS null_times
          FROM ({_ENTRIES}) GROUP BY source_file)
SELECT r.source_file, records::BIGINT, null_uuid::BIGINT, coalesce(repeated_uuid, 0)::BIGINT AS repeated_uuid,
       null_lists::BIGINT, empty_lists::BIGINT, entries::BIGINT, coalesce(null_names, 0)::BIGINT AS null_names,
       coalesce(rejected_times, 0)::BIGINT AS rejected_times, coalesce(null_times, 0)::BIGINT AS null_times
FROM r LEFT JOIN u USING (source_file) LEFT JOIN e USING (source_file)
"""

CANONICAL_SERVERS_SQL = f"""
SELECT source_file, record_no, uuid AS id, {_HOST} AS hostname, "group" AS server_group, email, owner,
       sl AS lifecycle_status, managed
FROM ({_RECORDS})
"""

MARK_MISSING_SERVERS_SQL = f"""
SELECT id, hostname, owner, last_seen, last_inventory_run FROM server_registry
WHERE inventory_status = 'ACTIVE' AND last_inventory_run IS NOT NULL
  AND id NOT IN (SELECT uuid FROM fleet_snapshots WHERE snapshot_date = {_LATEST_DAY} AND uuid IS NOT NULL)
"""

APPLY_SNAPSHOT_TO_SERVERS_SQL = f"""
WITH day AS (SELECT * FROM ({_WINNERS}) WHERE snapshot_date = {_LATEST_DAY}),
    run AS (SELECT max(id) + 1 AS r FROM inventory_runs)
SELECT uuid AS id, {_HOST} AS hostname, "group" AS server_group, email, owner, sl AS lifecycle_status, managed,
       'ACTIVE' AS inventory_status, (snapshot_date + INTERVAL 1 DAY)::TIMESTAMP AS last_seen,
       (SELECT r FROM run)::BIGINT AS last_inventory_run
FROM day
UNION ALL
SELECT id, hostname, server_group, email, owner, lifecycle_status, managed,
       CASE WHEN inventory_status = 'ACTIVE' AND last_inventory_run IS NOT NULL
                 AND last_inventory_run <> (SELECT r FROM run) THEN 'MISSING' ELSE inventory_status END,
       last_seen, last_inventory_run
FROM server_registry WHERE id NOT IN (SELECT uuid FROM day)
"""

REGISTRY_RECONCILIATION_SQL = f"""
WITH day AS (SELECT uuid AS id, {_HOST} AS hostname, "group", owner, email, sl, managed
             FROM ({_WINNERS}) WHERE snapshot_date = {_FIRST_DAY}),
    joined AS (SELECT r.*, d.id AS sid, d.hostname AS s_hostname, d."group" AS s_group, d.owner AS s_owner,
                    d.email AS s_email, d.sl AS s_sl, d.managed AS s_managed
             FROM server_registry r FULL JOIN day d ON r.id = d.id),
    diffs AS (SELECT coalesce(id, sid) AS key, *, list_filter([
                 CASE WHEN hostname IS DISTINCT FROM s_hostname THEN 'hostname' END,
                 CASE WHEN server_group IS DISTINCT FROM s_group THEN 'server_group' END,
                 CASE WHEN owner IS DISTINCT FROM s_owner THEN 'owner' END,
                 CASE WHEN email IS DISTINCT FROM s_email THEN 'email' END,
                 CASE WHEN lifecycle_status IS DISTINCT FROM s_sl THEN 'lifecycle_status' END,
                 CASE WHEN managed IS DISTINCT FROM s_managed THEN 'managed' END], lambda x: x IS NOT NULL) AS d
              FROM joined)
SELECT key AS id, 'unregistered' AS finding, []::VARCHAR[] AS diff FROM diffs WHERE id IS NULL
UNION ALL SELECT key, 'unreported', []::VARCHAR[] FROM diffs WHERE sid IS NULL AND inventory_status = 'ACTIVE'
UNION ALL SELECT key, 'decommissioned_reporting', []::VARCHAR[] FROM diffs
          WHERE sid IS NOT NULL AND inventory_status = 'DECOMMISSIONED'
UNION ALL SELECT key, 'changed', d FROM diffs WHERE id IS NOT NULL AND sid IS NOT NULL AND len(d) > 0
"""

RUN_LEDGER_SQL = f"""
WITH f AS (SELECT source_file, min(received_at) AS received_at, count(*) AS n FROM ({_RECORDS}) GROUP BY source_file)
SELECT id, started_at, completed_at, source, server_count FROM inventory_runs
UNION ALL
SELECT (SELECT max(id) FROM inventory_runs) + row_number() OVER (ORDER BY received_at, source_file),
       received_at, received_at, source_file, n::INTEGER FROM f
"""
