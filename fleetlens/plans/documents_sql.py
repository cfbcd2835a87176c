"""Reference SQL (DuckDB dialect) for document-shaped inventory queries and relational rules."""

from fleetlens.plans.inventory_sql import _ENTRIES, _RECORDS, _install_time, _wall_clock

_LATEST_DAY = "(SELECT max(snapshot_date) FROM fleet_snapshots)"
_PKG_UTC = _install_time("p.installtime")[0]
_PACKAGES = (f"CASE WHEN extraPackages IS NULL THEN [] ELSE [{{'name': p.name, 'version': p.version, "
             f"'release': p.release, 'arch': p.arch, 'installtime': {_PKG_UTC}}} FOR p IN extraPackages] END")
_DAY_SERVERS = f"""
    day AS (SELECT * FROM ({_RECORDS}) WHERE snapshot_date = {_LATEST_DAY}),
    recs AS (SELECT * FROM day WHERE uuid IS NULL
             UNION ALL
             SELECT * FROM day WHERE uuid IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY received_at DESC, source_file DESC,
                                        record_no DESC) = 1)
"""
_HOST = "(CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE naam END)"
_UTC = _install_time("installtime_raw")[0]

UPSERT_CURRENT_SERVERS_SQL = f"""
WITH {_DAY_SERVERS}
SELECT uuid, naam, "group", email, owner, sl, managed, coalesce(len(extraPackages), 0)::INTEGER AS package_count,
       snapshot_date, {_PACKAGES} AS extra_packages
FROM recs
"""

NESTED_SERVER_INVENTORY_SQL = f"""
WITH {_DAY_SERVERS}
SELECT uuid, {_HOST} AS hostname, "group", owner, email, managed, sl AS lifecycle_status, {_PACKAGES} AS packages
FROM recs WHERE uuid IS NOT NULL
"""

SERVER_HISTORY_SQL = f"""
SELECT uuid, naam, "group", email, owner, sl, managed, coalesce(len(extraPackages), 0)::INTEGER AS package_count,
       {_PACKAGES} AS extra_packages, snapshot_date::TIMESTAMP AS run_timestamp
FROM ({_RECORDS})
"""

PACKAGE_DETAIL_HISTORY_SQL = f"""
WITH recs AS ({_RECORDS})
SELECT uuid, naam, "group", email, owner, sl, managed, pkg_name, version, release, arch, {_UTC} AS installtime,
       snapshot_date::TIMESTAMP AS run_timestamp
FROM ({_ENTRIES})
"""

_WALL_RAW, _OK_RAW = _wall_clock("installtime_raw")
_UUID = "'^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$'"


def _record_rule(rule: str, cond: str) -> str:
    return f"SELECT source_file, record_no, NULL::INTEGER AS entry_pos, '{rule}' AS rule FROM recs WHERE {cond}"


def _entry_rule(rule: str, cond: str) -> str:
    return f"SELECT source_file, record_no, entry_pos::INTEGER, '{rule}' AS rule FROM e WHERE {cond}"


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH recs AS ({_RECORDS}), e AS ({_ENTRIES})
""" + "\nUNION ALL\n".join([
    _record_rule("uuid_null", "uuid IS NULL"),
    _record_rule("uuid_format", f"uuid IS NOT NULL AND NOT regexp_matches(uuid, {_UUID})"),
    _record_rule("hostname_null", f"{_HOST} IS NULL OR {_HOST} = ''"),
    _record_rule("hostname_length", f"length({_HOST}) > 255"),
    _record_rule("group_length", 'length("group") > 100'),
    _record_rule("email_length", "length(email) > 255"),
    _record_rule("owner_length", "length(owner) > 100"),
    _record_rule("sl_length", "length(sl) > 20"),
    _record_rule("packages_null", "extraPackages IS NULL"),
    _entry_rule("name_null", "pkg_name IS NULL"),
    _entry_rule("name_length", "length(pkg_name) > 255"),
    _entry_rule("version_null", "version IS NULL"),
    _entry_rule("version_length", "length(version) > 100"),
    _entry_rule("release_null", "release IS NULL"),
    _entry_rule("release_length", "length(release) > 100"),
    _entry_rule("arch_null", "arch IS NULL"),
    _entry_rule("arch_length", "length(arch) > 50"),
    _entry_rule("installtime_format", f"installtime_raw IS NOT NULL AND installtime_raw <> '' AND NOT {_OK_RAW}"),
])

REPLACE_SERVER_PACKAGES_SQL = f"""
WITH day AS (SELECT * FROM fleet_snapshots WHERE snapshot_date = {_LATEST_DAY} AND uuid IS NOT NULL),
    recs AS (SELECT * FROM day QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY received_at DESC,
                                                           source_file DESC, record_no DESC) = 1),
    e AS (SELECT * FROM ({_ENTRIES}) WHERE pkg_name IS NOT NULL AND version IS NOT NULL AND release IS NOT NULL
          AND arch IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY uuid, pkg_name, version, release, arch
                                     ORDER BY entry_pos DESC) = 1)
SELECT uuid AS server_id, pkg_name AS name, version, release, arch,
       CASE WHEN installtime_raw IS NULL OR installtime_raw = '' THEN NULL ELSE {_WALL_RAW} END AS install_time
FROM e
"""
