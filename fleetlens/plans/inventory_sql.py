"""Reference SQL (DuckDB dialect) for the inventory queries.

Each constant states in plain SQL what the matching query in
``fleetlens.plans.inventory`` returns, over views named after the input
tables. They are written for clarity, not speed, and serve as independent
checks of the Spark plans on small tables.
"""

# Distinct delivered records and their package entries (0-based positions).
_RECORDS = "SELECT DISTINCT * FROM fleet_snapshots"
_ENTRIES = """
    SELECT source_file, record_no, received_at, snapshot_date, uuid, naam, "group", email, owner, sl, managed,
           entry_pos, pkg.name AS pkg_name, pkg.version AS version, pkg.release AS release, pkg.arch AS arch,
           pkg.installtime AS installtime_raw
    FROM (SELECT *, unnest(extraPackages) AS pkg, generate_subscripts(extraPackages, 1) - 1 AS entry_pos
          FROM recs)
"""
_LATEST_DAY = "(SELECT max(snapshot_date) FROM fleet_snapshots)"
_DOC_ID = ("concat_ws('_', coalesce(uuid, 'None'), coalesce(pkg_name, 'None'), coalesce(version, 'None'), "
           "coalesce(release, 'None'), coalesce(arch, 'None'))")
_ROUND2 = "printf('%.2f', {x})::DOUBLE"


def _install_time(raw: str) -> tuple[str, str]:
    """(utc, reason) expressions for an install-time text in DuckDB."""
    zone = f"upper(regexp_extract({raw}, ' ([^ ]*)$', 1))"
    head = f"regexp_extract({raw}, '(?s)^(.*) [^ ]*$', 1)"
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) +([AaPp][Mm])$'"

    def g(i: int) -> str:
        return f"TRY_CAST(regexp_extract({head}, {pat}, {i}) AS INTEGER)"

    offset = (f"CASE {zone} WHEN 'CET' THEN 1 WHEN 'CEST' THEN 2 WHEN 'UTC' THEN 0 WHEN 'GMT' THEN 0 "
              f"WHEN 'BST' THEN 1 WHEN 'EST' THEN -5 WHEN 'EDT' THEN -4 END")
    year = f"(CASE WHEN {g(3)} >= 69 THEN 1900 + {g(3)} ELSE 2000 + {g(3)} END)"
    hour = f"({g(4)} % 12 + CASE WHEN upper(regexp_extract({head}, {pat}, 7)) = 'PM' THEN 12 ELSE 0 END)"
    valid = (f"(regexp_matches({head}, {pat}) AND {g(1)} BETWEEN 1 AND 12 AND {g(4)} BETWEEN 1 AND 12 "
             f"AND {g(5)} <= 59 AND {g(6)} <= 59)")
    local = (f"(CASE WHEN {valid} THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {year}, {g(1)}, "
             f"{g(2)}, {hour}, {g(5)}, {g(6)}) AS TIMESTAMP) END)")
    readable = f"({raw} IS NOT NULL AND {raw} <> '' AND contains({raw}, ' '))"
    utc = f"(CASE WHEN {readable} AND {offset} IS NOT NULL THEN {local} - to_hours({offset}) END)"
    reason = (f"(CASE WHEN NOT coalesce({readable}, false) THEN NULL WHEN {offset} IS NULL THEN 'unknown_zone' "
              f"WHEN {local} IS NULL THEN 'bad_datetime' END)")
    return utc, reason


def _wall_clock(raw: str) -> tuple[str, str]:
    head = f"regexp_extract({raw}, '(?s)^(.*) [^ ]*$', 1)"
    pat = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) +([AaPp][Mm])$'"

    def g(i: int) -> str:
        return f"TRY_CAST(regexp_extract({head}, {pat}, {i}) AS INTEGER)"

    year = f"(CASE WHEN {g(3)} >= 69 THEN 1900 + {g(3)} ELSE 2000 + {g(3)} END)"
    hour = f"({g(4)} % 12 + CASE WHEN upper(regexp_extract({head}, {pat}, 7)) = 'PM' THEN 12 ELSE 0 END)"
    valid = (f"(contains({raw}, ' ') AND regexp_matches({head}, {pat}) AND {g(1)} BETWEEN 1 AND 12 "
             f"AND {g(4)} BETWEEN 1 AND 12 AND {g(5)} <= 59 AND {g(6)} <= 59)")
    local = (f"(CASE WHEN {valid} THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {year}, {g(1)}, "
             f"{g(2)}, {hour}, {g(5)}, {g(6)}) AS TIMESTAMP) END)")
    ok = f"(CASE WHEN {raw} = '' THEN true ELSE {local} IS NOT NULL END)"
    return local, ok


_UTC, _REASON = _install_time("installtime_raw")
_UTC_TEXT, _REASON_TEXT = _install_time("installtime")
_WALL, _OK = _wall_clock("installtime")

# Current package table of a date: per doc id, the last entry in input order.
_CURRENT = f"""
    recs AS ({_RECORDS}),
    e AS (SELECT *, {_DOC_ID} AS id FROM ({_ENTRIES})),
    cur AS (SELECT * FROM e WHERE snapshot_date = {_LATEST_DAY}
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC,
                                       record_no DESC, entry_pos DESC) = 1)
"""

LOAD_INVENTORY_CURRENT_SQL = f"""
WITH {_CURRENT}
SELECT id, uuid, naam, "group", email, owner, sl, managed, pkg_name, version, release, arch,
       {_UTC} AS installtime, snapshot_date
FROM cur
"""

VERSION_SHARES_SQL = f"""
WITH {_CURRENT},
    pv AS (SELECT pkg_name, version, count(*) AS n FROM cur WHERE pkg_name IS NOT NULL GROUP BY ALL),
    pk AS (SELECT pkg_name, sum(n) AS doc_count, count(version) AS listed FROM pv GROUP BY pkg_name)
SELECT pv.pkg_name AS package, version, n::BIGINT AS server_count,
       {_ROUND2.format(x="n / doc_count * 100")} AS pct_of_package,
       listed::INTEGER AS total_versions_seen, CASE WHEN listed > 1 THEN 'YES' ELSE 'NO' END AS drift_flag
FROM pv JOIN pk USING (pkg_name) WHERE version IS NOT NULL
"""

VERSION_BUCKETS_SQL = f"""
WITH {_CURRENT},
    pv AS (SELECT pkg_name, version, count(*) AS n FROM cur WHERE pkg_name IS NOT NULL GROUP BY ALL)
SELECT pkg_name AS package, sum(n)::BIGINT AS doc_count,
       coalesce(list({{'key': version, 'doc_count': n::BIGINT}} ORDER BY n DESC, version)
                FILTER (WHERE version IS NOT NULL), []) AS versions
FROM pv GROUP BY pkg_name
"""

DRIFT_REPORT_SQL = f"""
SELECT bucket_no, (v.pos - 1)::INTEGER AS version_pos, key AS package, v.b.key AS version,
       v.b.doc_count AS server_count,
       CASE WHEN doc_count = 0 THEN 0.0 ELSE {_ROUND2.format(x="v.b.doc_count / doc_count * 100")} END
           AS pct_of_package,
       len(versions.buckets)::INTEGER AS total_versions_seen,
       CASE WHEN len(versions.buckets) > 1 THEN 'YES' ELSE 'NO' END AS drift_flag
FROM drift_buckets,
     (SELECT unnest(versions.buckets) AS b, generate_subscripts(versions.buckets, 1) AS pos) v
"""

READ_VERSION_BUCKETS_SQL = """
SELECT key AS package, bucket_no, doc_count, coalesce(len(versions.buckets), 0)::INTEGER AS listed,
       coalesce(list_sum([b.doc_count FOR b IN versions.buckets]), 0)::BIGINT AS listed_total,
       versions.sum_other_doc_count AS other
FROM drift_buckets
"""

DRIFT_BY_GROUP_SQL = f"""
WITH {_CURRENT},
    g AS (SELECT "group", pkg_name, version, count(*) AS n FROM cur
          WHERE pkg_name IS NOT NULL AND version IS NOT NULL GROUP BY ALL)
SELECT "group", pkg_name AS package, version, n::BIGINT AS rows,
       {_ROUND2.format(x='n / sum(n) OVER (PARTITION BY "group", pkg_name) * 100')} AS pct_of_group_package,
       count(*) OVER (PARTITION BY "group", pkg_name)::BIGINT AS versions_in_group,
       CASE WHEN count(*) OVER (PARTITION BY "group", pkg_name) > 1 THEN 'YES' ELSE 'NO' END AS drift_flag
FROM g
"""

VERSION_SPREAD_OVER_TIME_SQL = f"""
WITH recs AS ({_RECORDS}),
    e AS (SELECT *, {_DOC_ID} AS id FROM ({_ENTRIES})),
    cur AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY snapshot_date, id
            ORDER BY received_at DESC, source_file DESC, record_no DESC, entry_pos DESC) = 1)
SELECT snapshot_date, pkg_name AS package, count(*)::BIGINT AS rows, count(DISTINCT version)::BIGINT AS versions,
       count(DISTINCT uuid)::BIGINT AS servers
FROM cur WHERE pkg_name IS NOT NULL GROUP BY ALL
"""

PACKAGE_DOC_IDS_SQL = f"""
WITH recs AS ({_RECORDS})
SELECT {_DOC_ID} AS id, count(*)::BIGINT AS entries, count(DISTINCT snapshot_date)::BIGINT AS dates
FROM ({_ENTRIES}) GROUP BY 1
"""

LATEST_PER_KEY_SQL = f"""
WITH recs AS ({_RECORDS})
SELECT snapshot_date, uuid, source_file, record_no, count(*) OVER (PARTITION BY snapshot_date, uuid)::BIGINT AS records
FROM recs WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, uuid
                           ORDER BY received_at DESC, source_file DESC, record_no DESC) = 1
"""

READ_INVENTORY_SQL = """
WITH r AS (SELECT source_file, record_no, any_value(snapshot_date) AS snapshot_date,
                  any_value(received_at) AS received_at, any_value(uuid) AS uuid,
                  any_value(len(extraPackages))::INTEGER AS package_count, count(*)::BIGINT AS deliveries
           FROM fleet_snapshots GROUP BY source_file, record_no)
SELECT *, row_number() OVER (ORDER BY received_at, source_file, record_no)::BIGINT AS input_rank FROM r
"""

PACKAGE_ROWS_SQL = f"""
WITH recs AS ({_RECORDS})
SELECT source_file, record_no, entry_pos::INTEGER AS entry_pos, uuid, naam, "group", email, owner, sl, managed,
       pkg_name, version, release, arch, {_UTC} AS installtime, snapshot_date
FROM ({_ENTRIES})
"""

FLEET_ROLLUP_SQL = f"""
WITH recs AS (SELECT * FROM ({_RECORDS}) WHERE snapshot_date = {_LATEST_DAY}),
    b AS (SELECT "group", owner, email, sl, managed, count(*) AS server_count,
                 sum(coalesce(len(extraPackages), 0)) AS package_count FROM recs GROUP BY ALL),
    u AS (SELECT "group", owner, email, sl, managed, count(DISTINCT coalesce(pkg_name, chr(0) || 'null'))
                 AS unique_package_count FROM ({_ENTRIES}) GROUP BY ALL)
SELECT b."group", b.owner, b.email, b.sl, b.managed, server_count::BIGINT AS server_count,
       package_count::BIGINT AS package_count, coalesce(unique_package_count, 0)::BIGINT AS unique_package_count
FROM b LEFT JOIN u ON b."group" IS NOT DISTINCT FROM u."group" AND b.owner IS NOT DISTINCT FROM u.owner
    AND b.email IS NOT DISTINCT FROM u.email AND b.sl IS NOT DISTINCT FROM u.sl
    AND b.managed IS NOT DISTINCT FROM u.managed
"""

LOAD_INVENTORY_HISTORY_SQL = f"""
WITH recs AS ({_RECORDS}),
    b AS (SELECT snapshot_date, "group", owner, email, sl, managed, count(*) AS server_count,
                 sum(coalesce(len(extraPackages), 0)) AS package_count FROM recs GROUP BY ALL),
    u AS (SELECT snapshot_date, "group", owner, email, sl, managed,
                 count(DISTINCT coalesce(pkg_name, chr(0) || 'null')) AS unique_package_count
          FROM ({_ENTRIES}) GROUP BY ALL)
SELECT b."group", b.owner, b.email, b.sl, b.managed, server_count::BIGINT AS server_count,
       package_count::BIGINT AS package_count, coalesce(unique_package_count, 0)::BIGINT AS unique_package_count,
       b.snapshot_date::TIMESTAMP AS run_timestamp
FROM b LEFT JOIN u ON b.snapshot_date = u.snapshot_date AND b."group" IS NOT DISTINCT FROM u."group"
    AND b.owner IS NOT DISTINCT FROM u.owner AND b.email IS NOT DISTINCT FROM u.email
    AND b.sl IS NOT DISTINCT FROM u.sl AND b.managed IS NOT DISTINCT FROM u.managed
"""

EXPIRE_HISTORY_SQL = f"""
SELECT * FROM ({LOAD_INVENTORY_HISTORY_SQL})
WHERE run_timestamp::DATE >= {_LATEST_DAY} - INTERVAL 7 DAY
"""

FLEET_TREND_SQL = f"""
SELECT run_timestamp, sl, sum(server_count)::BIGINT AS servers, sum(package_count)::BIGINT AS packages
FROM ({LOAD_INVENTORY_HISTORY_SQL})
WHERE run_timestamp::DATE > {_LATEST_DAY} - INTERVAL 14 DAY
GROUP BY ALL
"""

NORMALIZE_INSTALL_TIMES_SQL = f"""
SELECT installtime, {_UTC_TEXT} AS utc, {_REASON_TEXT} AS reason
FROM (SELECT DISTINCT unnest(extraPackages).installtime AS installtime FROM fleet_snapshots)
WHERE installtime IS NOT NULL
"""

WALL_CLOCK_INSTALL_TIMES_SQL = f"""
SELECT installtime, {_WALL} AS wall_clock, {_OK} AS ok
FROM (SELECT DISTINCT unnest(extraPackages).installtime AS installtime FROM fleet_snapshots)
WHERE installtime IS NOT NULL
"""

INSTALL_TIME_REJECTS_SQL = f"""
WITH recs AS ({_RECORDS})
SELECT source_file, record_no, entry_pos::INTEGER AS entry_pos, snapshot_date, uuid, pkg_name,
       installtime_raw AS installtime, {_REASON} AS reason
FROM ({_ENTRIES}) WHERE {_REASON} IS NOT NULL
"""

ERROR_SAMPLE_SQL = f"""
WITH recs AS (SELECT * FROM ({_RECORDS}) WHERE snapshot_date = {_LATEST_DAY})
SELECT row_number() OVER (ORDER BY received_at, source_file, record_no, entry_pos)::INTEGER AS rank,
       source_file, record_no, entry_pos::INTEGER AS entry_pos, installtime_raw AS installtime,
       {_REASON} AS reason
FROM ({_ENTRIES}) WHERE {_REASON} IS NOT NULL
ORDER BY received_at, source_file, record_no, entry_pos LIMIT 5
"""

SWEEP_STALE_ROWS_SQL = f"""
WITH recs AS ({_RECORDS}),
    ids AS (SELECT DISTINCT snapshot_date, {_DOC_ID} AS id FROM ({_ENTRIES})),
    d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
          FROM (SELECT DISTINCT snapshot_date FROM recs))
SELECT d.snapshot_date,
       (SELECT count(*) FROM ids p WHERE p.snapshot_date = d.prev
          AND p.id NOT IN (SELECT id FROM ids c WHERE c.snapshot_date = d.snapshot_date))::BIGINT AS swept,
       (SELECT count(*) FROM ids c WHERE c.snapshot_date = d.snapshot_date)::BIGINT AS remaining
FROM d
"""

LOAD_SUMMARY_SQL = """
WITH recs AS (SELECT DISTINCT * FROM fleet_snapshots)
SELECT snapshot_date, count(*)::BIGINT AS servers, sum(coalesce(len(extraPackages), 0))::BIGINT AS package_rows,
       count(DISTINCT ("group", owner, email, sl, managed))::BIGINT AS rollup_buckets,
       arg_min(source_file, (received_at, source_file, record_no)) AS sample_source_file,
       arg_min(record_no, (received_at, source_file, record_no)) AS sample_record_no,
       arg_min(uuid, (received_at, source_file, record_no)) AS sample_uuid
FROM recs GROUP BY snapshot_date
"""

WEEKLY_INSTALLS_SQL = f"""
WITH {_CURRENT},
    t AS (SELECT owner, {_UTC} AS ts FROM cur)
SELECT date_trunc('week', ts)::DATE AS week_start, owner, count(*)::BIGINT AS installs
FROM t WHERE ts IS NOT NULL AND owner IS NOT NULL GROUP BY ALL
"""

PACKAGE_AUDIT_SQL = f"""
WITH recs AS (SELECT * FROM ({_RECORDS}) WHERE snapshot_date = DATE '2026-11-15' AND uuid IS NOT NULL)
SELECT uuid, pkg_name, version, release, arch, count(*)::BIGINT AS entries, max({_UTC}) AS latest_install
FROM ({_ENTRIES}) GROUP BY ALL
"""

OWNER_PACKAGE_FOOTPRINT_SQL = f"""
WITH day AS (SELECT * FROM ({_RECORDS}) WHERE snapshot_date = {_LATEST_DAY}),
    recs AS (SELECT * FROM day WHERE uuid IS NULL
             UNION ALL
             SELECT * FROM day WHERE uuid IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY uuid
                                        ORDER BY received_at DESC, source_file DESC, record_no DESC) = 1),
    s AS (SELECT owner, count(*) AS servers, sum(coalesce(len(extraPackages), 0)) AS entries FROM recs GROUP BY owner),
    p AS (SELECT owner, count(DISTINCT pkg_name) AS packages,
                 count(DISTINCT CASE WHEN pkg_name IS NOT NULL AND version IS NOT NULL
                                     THEN (pkg_name, version) END) AS versions,
                 count(*) FILTER (WHERE {_REASON} IS NOT NULL) AS unreadable_times
          FROM ({_ENTRIES}) GROUP BY owner)
SELECT s.owner, servers::BIGINT AS servers, entries::BIGINT AS entries, coalesce(packages, 0)::BIGINT AS packages,
       coalesce(versions, 0)::BIGINT AS versions, coalesce(unreadable_times, 0)::BIGINT AS unreadable_times
FROM s LEFT JOIN p ON s.owner IS NOT DISTINCT FROM p.owner
"""

SERVERS_WITH_PACKAGE_SQL = f"""
WITH day AS (SELECT * FROM ({_RECORDS}) WHERE snapshot_date = {_LATEST_DAY}),
    recs AS (SELECT * FROM day WHERE uuid IS NULL
             UNION ALL
             SELECT * FROM day WHERE uuid IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY uuid
                                        ORDER BY received_at DESC, source_file DESC, record_no DESC) = 1),
    m AS (SELECT source_file, record_no, any_value(uuid) AS uuid, any_value(naam) AS naam,
                 count(*) FILTER (WHERE arch = 'i686' AND {_UTC} < TIMESTAMP '2016-01-01 00:00:00') AS matches
          FROM ({_ENTRIES}) GROUP BY source_file, record_no)
SELECT uuid, naam, matches::INTEGER AS matches FROM m WHERE matches > 0
"""
