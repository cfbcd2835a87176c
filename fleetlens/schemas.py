"""Explicit schemas of the input tables and of the stored tables.

Inputs are always read with these schemas: unknown fields are dropped and
missing ones come back null, so a changed delivery format never shifts columns.
"""

from pyspark.sql import types as T

PACKAGE_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("arch", T.StringType()),
    T.StructField("installtime", T.StringType()),
])

# A package entry once its install time has been normalised to a UTC instant.
PARSED_PACKAGE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("arch", T.StringType()),
    T.StructField("installtime", T.TimestampType()),
])

# One server record as the agent reports it (one element of a delivered JSON array).
SERVER_RECORD_FIELDS = [
    T.StructField("uuid", T.StringType()),
    T.StructField("naam", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("sl", T.StringType()),
    T.StructField("managed", T.BooleanType()),
    T.StructField("extraPackages", T.ArrayType(PACKAGE_ENTRY)),
]
SERVER_RECORD = T.StructType(SERVER_RECORD_FIELDS)

FLEET_SNAPSHOTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    *SERVER_RECORD_FIELDS,
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

SERVER_REGISTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("server_group", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("lifecycle_status", T.StringType()),
    T.StructField("managed", T.BooleanType()),
    T.StructField("inventory_status", T.StringType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("last_inventory_run", T.LongType()),
])

INVENTORY_RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("server_count", T.IntegerType()),
])

VERSION_BUCKET = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("doc_count", T.LongType()),
])

PACKAGE_ADVISORIES = T.StructType([
    T.StructField("advisory_id", T.LongType()),
    T.StructField("package", T.StringType()),
    T.StructField("versions", T.ArrayType(T.StringType())),
    T.StructField("severity", T.StringType()),
    T.StructField("published", T.DateType()),
])

DRIFT_BUCKETS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("bucket_no", T.IntegerType()),
    T.StructField("doc_count", T.LongType()),
    T.StructField("versions", T.StructType([
        T.StructField("doc_count_error_upper_bound", T.LongType()),
        T.StructField("sum_other_doc_count", T.LongType()),
        T.StructField("buckets", T.ArrayType(VERSION_BUCKET)),
    ])),
])

REPO_PROJECTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("path_with_namespace", T.StringType()),
])

USER = T.StructType([T.StructField("username", T.StringType())])

MERGE_REQUESTS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("iid", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("author", USER),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("merged_at", T.StringType()),
    T.StructField("merged_by", USER),
    T.StructField("web_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MR_APPROVALS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("iid", T.IntegerType()),
    T.StructField("approved_by", T.ArrayType(T.StructType([T.StructField("user", USER)]))),
])

# Answers of the code-review API as saved, their text not parsed yet.
MR_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("project", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("iid", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("next_page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Inventory files as delivered, their text not parsed yet.
INVENTORY_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

INPUT_TABLES = {
    "fleet_snapshots": FLEET_SNAPSHOTS,
    "inventory_files": INVENTORY_FILES,
    "server_registry": SERVER_REGISTRY,
    "inventory_runs": INVENTORY_RUNS,
    "drift_buckets": DRIFT_BUCKETS,
    "package_advisories": PACKAGE_ADVISORIES,
    "repo_projects": REPO_PROJECTS,
    "merge_requests": MERGE_REQUESTS,
    "mr_approvals": MR_APPROVALS,
    "mr_responses": MR_RESPONSES,
}

# The relational model (servers with status, insert-only dimensions, links, run ledger).
RELATIONAL_SCHEMAS = {
    "servers": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("hostname", T.StringType()),
        T.StructField("server_group", T.StringType()), T.StructField("email", T.StringType()),
        T.StructField("owner", T.StringType()), T.StructField("lifecycle_status", T.StringType()),
        T.StructField("managed", T.BooleanType()), T.StructField("inventory_status", T.StringType()),
        T.StructField("last_seen", T.TimestampType()), T.StructField("last_inventory_run", T.LongType())]),
    "packages": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
    "package_versions": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("package_id", T.LongType()),
        T.StructField("name", T.StringType()), T.StructField("version", T.StringType()),
        T.StructField("release", T.StringType()), T.StructField("arch", T.StringType())]),
    "server_packages": T.StructType([
        T.StructField("server_id", T.StringType()), T.StructField("package_version_id", T.LongType()),
        T.StructField("install_time", T.TimestampNTZType())]),
    "inventory_runs": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()), T.StructField("source", T.StringType()),
        T.StructField("server_count", T.IntegerType())]),
}

# What became of each raw inventory file: the run that imported it, or why it was rejected.
DELIVERIES = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("snapshot_date", T.DateType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
])

# Columns of the current package table (one row per package document id).
CURRENT_PACKAGE_COLUMNS = [
    "id", "uuid", "naam", "group", "email", "owner", "sl", "managed",
    "pkg_name", "version", "release", "arch", "installtime", "snapshot_date",
]

SERVER_FIELDS = ["uuid", "naam", "group", "email", "owner", "sl", "managed"]
ROLLUP_KEYS = ["group", "owner", "email", "sl", "managed"]

# The document tables: one current row per package and server, and what each run reported.
CURRENT_PACKAGES = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("uuid", T.StringType()),
    T.StructField("naam", T.StringType()), T.StructField("group", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("owner", T.StringType()),
    T.StructField("sl", T.StringType()), T.StructField("managed", T.BooleanType()),
    T.StructField("pkg_name", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("release", T.StringType()), T.StructField("arch", T.StringType()),
    T.StructField("installtime", T.TimestampType()), T.StructField("snapshot_date", T.DateType()),
])
_SERVER = [T.StructField(c, T.BooleanType() if c == "managed" else T.StringType()) for c in SERVER_FIELDS]
CURRENT_SERVERS = T.StructType([*_SERVER, T.StructField("package_count", T.IntegerType()),
                                T.StructField("snapshot_date", T.DateType()),
                                T.StructField("extra_packages", T.ArrayType(PARSED_PACKAGE))])
ROLLUP_HISTORY = T.StructType([
    *[T.StructField(c, T.BooleanType() if c == "managed" else T.StringType()) for c in ROLLUP_KEYS],
    T.StructField("server_count", T.LongType()), T.StructField("package_count", T.LongType()),
    T.StructField("unique_package_count", T.LongType()), T.StructField("run_timestamp", T.TimestampType())])
SERVER_HISTORY = T.StructType([f for f in CURRENT_SERVERS.fields if f.name != "snapshot_date"]
                              + [T.StructField("run_timestamp", T.TimestampType())])
PACKAGE_HISTORY = T.StructType([f for f in CURRENT_PACKAGES.fields if f.name not in ("id", "snapshot_date")]
                               + [T.StructField("run_timestamp", T.TimestampType())])
DOCUMENT_TABLES = {
    "servers": CURRENT_SERVERS, "server_packages": CURRENT_PACKAGES, "inventory_history_rollup": ROLLUP_HISTORY,
    "servers_history": SERVER_HISTORY, "server_packages_history": PACKAGE_HISTORY,
}
