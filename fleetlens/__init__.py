"""fleetlens: Spark jobs for server-fleet inventories and code-review activity.

Daily inventory snapshots (servers and their installed packages) become
current-state, history and normalised relational tables; package version
drift, install trends and fleet rollups are derived from them; saved
merge-request listings become monthly reports with approvers.

Layout:
    sources    read the input tables and delivered files with explicit schemas
    functions  column expressions (install-time parsing, ids, rounding, months)
    operators  DataFrame -> DataFrame building blocks
    plans      queries and end-to-end jobs over a folder of input tables
    streaming  Structured Streaming versions of the daily loads
"""

__version__ = "0.1.0"
