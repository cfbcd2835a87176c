"""Reference SQL for the queries on advisories and version outliers."""

from fleetlens.plans.inventory_sql import LOAD_INVENTORY_CURRENT_SQL

ADVISORY_EXPOSURE_SQL = f"""
WITH rows AS ({LOAD_INVENTORY_CURRENT_SQL}),
seen AS (
  SELECT uuid, p.name AS package, p.version AS version, min(snapshot_date) AS since
  FROM (SELECT uuid, snapshot_date, unnest("extraPackages") AS p FROM fleet_snapshots)
  GROUP BY ALL)
SELECT a.advisory_id, r.id, a.severity, a.published, a.package, r.version, r.uuid, r.naam, r.owner, r.email, s.since
FROM package_advisories a JOIN rows r ON r.pkg_name = a.package
LEFT JOIN seen s ON s.uuid = r.uuid AND s.package = a.package AND s.version IS NOT DISTINCT FROM r.version
WHERE a.versions IS NULL OR list_contains(a.versions, r.version)
"""

DRIFT_OUTLIERS_SQL = f"""
WITH rows AS (SELECT * FROM ({LOAD_INVENTORY_CURRENT_SQL}) WHERE pkg_name IS NOT NULL AND version IS NOT NULL),
counts AS (SELECT pkg_name, version, count(*) AS n FROM rows GROUP BY ALL),
usual AS (
  SELECT pkg_name, version AS usual_version, n, sum(n) OVER (PARTITION BY pkg_name) AS total
  FROM counts QUALIFY row_number() OVER (PARTITION BY pkg_name ORDER BY n DESC, version) = 1)
SELECT id, uuid, naam, "group", owner, pkg_name, version, usual_version, round(n / total * 100, 2)
FROM rows JOIN usual USING (pkg_name) WHERE version <> usual_version
"""

ADVISORY_FIX_TIMES_SQL = """
WITH reports AS (
  SELECT uuid, snapshot_date, owner, "extraPackages" AS packages
  FROM fleet_snapshots WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uuid, snapshot_date ORDER BY received_at DESC, source_file DESC, record_no DESC) = 1),
states AS (
  SELECT a.advisory_id, a.severity, r.uuid, r.snapshot_date, r.owner, len(list_filter(coalesce(r.packages, []), lambda p:
    p.name = a.package AND (a.versions IS NULL OR coalesce(list_contains(a.versions, p.version), false)))) > 0 AS exposed
  FROM reports r JOIN (SELECT DISTINCT * FROM package_advisories) a ON r.snapshot_date >= a.published),
steps AS (
  SELECT *, lag(exposed) OVER w AS before, lead(snapshot_date) OVER w AS next_date,
    max(CASE WHEN exposed THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ever
  FROM states WINDOW w AS (PARTITION BY advisory_id, severity, uuid ORDER BY snapshot_date)),
spans AS (
  SELECT advisory_id, uuid, severity, arg_max(struct_pack(o := owner, n := next_date), snapshot_date) AS last,
    min(snapshot_date) AS first_exposed, max(snapshot_date) AS last_exposed,
    count(*) FILTER (WHERE ever = 1 AND NOT before) AS relapses
  FROM steps WHERE exposed GROUP BY ALL)
SELECT advisory_id, uuid, severity, last.o, first_exposed, last_exposed, last.n AS fixed_on,
  CASE WHEN last.n IS NOT NULL THEN 'fixed' WHEN last_exposed = (SELECT max(snapshot_date) FROM fleet_snapshots) THEN 'open'
    ELSE 'gone' END, last.n - first_exposed, relapses
FROM spans
"""
