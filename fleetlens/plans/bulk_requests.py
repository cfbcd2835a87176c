"""Everything that a day's load sends to a document store, packed into bulk requests of limited size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import utc_iso_text
from fleetlens.operators.ordering import global_row_number
from fleetlens.operators.records import SERVER_FIELDS, current_package_rows, current_servers, records_of_day, resolve_day
from fleetlens.operators.rollup import ownership_rollup
from fleetlens.plans.inventory import Day, bulk_action_lines, snapshots
from fleetlens.session import new_work_dir

REQUEST_DOCUMENTS = 2_000
REQUEST = "index_name string, chunk long, part int, documents long, body string"
KEEP_NULLS = {"ignoreNullFields": "false"}


def _pairs(rows: DataFrame, index: str, operation: str, source: Column, doc_id: str | None = None) -> DataFrame:
    """(index_name, pair): each document's action and source, a line each. A document without an id gets none."""
    target = [F.lit(index).alias("_index"), *([F.col(doc_id).alias("_id")] if doc_id else [])]
    action = F.to_json(F.struct(F.struct(*target).alias(operation)))
    return rows.select(F.lit(index).alias("index_name"), F.concat(action, F.lit("\n"), source, F.lit("\n")).alias("pair"))


def load_documents(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """All documents of a day's load: current servers, current package rows, and the ownership rollup."""
    snaps = snapshots(spark, base_dir)
    d = resolve_day(snaps, day)
    records = records_of_day(snaps, d)
    packages = F.transform("extra_packages", lambda p: p.withField("installtime", utc_iso_text(p["installtime"])))
    server = F.to_json(F.struct(*SERVER_FIELDS, "package_count", F.date_format("snapshot_date", "yyyy-MM-dd").alias("snapshot_date"),
                                packages.alias("extraPackages")), KEEP_NULLS)
    rollup = ownership_rollup(records)
    counted = F.to_json(F.struct(*rollup.columns, F.lit(f"{d}T00:00:00Z").alias("@timestamp")), KEEP_NULLS)
    lines = bulk_action_lines(current_package_rows(records, d))
    return _pairs(current_servers(records, d), "servers", "index", server, "uuid").union(lines.select(
        F.lit("server_packages"), F.concat("action", F.lit("\n"), "source", F.lit("\n")))).union(
        _pairs(rollup, "inventory_history_rollup", "create", counted))


def packed_requests(documents: DataFrame, most_documents: int = REQUEST_DOCUMENTS, most_bytes: int | None = None) -> DataFrame:
    """Requests (index_name, request_no, documents, body) of up to ``most_documents`` documents (index_name, pair).

    With ``most_bytes`` a request also closes before a document that would make it longer; a document longer than that
    is sent alone. An action is never parted from its source.
    """
    numbered = global_row_number(documents, ["index_name", "pair"], "n")
    starts = numbered.groupBy("index_name").agg(F.min("n").alias("first"))
    chunks = numbered.join(F.broadcast(starts), "index_name").groupBy(
        "index_name", F.floor((F.col("n") - F.col("first")) / most_documents).alias("chunk")).agg(
        F.collect_list("pair").alias("pairs"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, chunk, pairs in zip(*[batch.column(c) for c in ("index_name", "chunk", "pairs")]):
                requests, size = [[]], 0
                for pair in pairs.as_py():
                    length = len(pair.encode()) if most_bytes else 0
                    if requests[-1] and most_bytes and size + length > most_bytes:
                        requests.append([])
                        size = 0
                    requests[-1].append(pair)
                    size += length
                for part, request in enumerate(requests):
                    yield pa.RecordBatch.from_pylist([{
                        "index_name": index.as_py(), "chunk": chunk.as_py(), "part": part, "documents": len(request),
                        "body": "".join(request)}], pa.schema([("index_name", pa.string()), ("chunk", pa.int64()),
                                                               ("part", pa.int32()), ("documents", pa.int64()), ("body", pa.string())]))

    path = new_work_dir(documents.sparkSession, "bulk-requests")
    chunks.mapInArrow(close, REQUEST).write.parquet(path)
    requests = documents.sparkSession.read.parquet(path)
    places = global_row_number(requests.select("index_name", "chunk", "part"), ["index_name", "chunk", "part"], "n")
    firsts = places.groupBy("index_name").agg(F.min("n").alias("first"))
    numbers = places.join(firsts, "index_name").select("index_name", "chunk", "part", (F.col("n") - F.col("first") + 1).alias("request_no"))
    return requests.join(numbers, ["index_name", "chunk", "part"]).select("index_name", "request_no", "documents", "body")


def write_requests(requests: DataFrame, path: str) -> None:
    """Write each body as a file of its own, in ``index_name=<index>/request_no=<n>/``, ready to be sent as it is."""
    # A body ends with a line end of its own, and the writer adds one to each row.
    body = F.expr("substr(body, 1, length(body) - 1)").alias("value")
    requests.select("index_name", "request_no", body).repartition("index_name", "request_no").write.partitionBy(
        "index_name", "request_no").text(path)


def bulk_load_requests(spark: SparkSession, base_dir: str, day: Day = None) -> DataFrame:
    """Ready-to-send bulk requests for everything that one day's load sends to the document store."""
    return packed_requests(load_documents(spark, base_dir, day))
