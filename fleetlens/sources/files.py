"""Readers for files as they are delivered: JSON-array inventories, bucket exports, saved API pages.

Every reader applies an explicit schema: fields outside it are dropped and
missing ones read as null. A JSON array file is one record per element; its
position in the array is kept, because keyed stores apply records in file
order. :func:`read_inventory_files` parses each file whole in one task, which
suits many moderate files; :func:`read_split_inventory_files` shares a huge one
among tasks. JSON Lines files (one record per line) split freely and are read
with :func:`read_inventory_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import DRIFT_BUCKETS, FLEET_SNAPSHOTS, MERGE_REQUESTS, MR_APPROVALS, SERVER_RECORD
from fleetlens.session import new_work_dir

# Delivered inventory file names carry the snapshot date: <site>/inventory_YYYYMMDD.json
SNAPSHOT_NAME = r"inventory_([0-9]{8})\.json$"


def json_objects(body: Column, item: T.StructType) -> Column:
    """The objects in a text, or null unless the text is one JSON array of objects.

    Spark's parser stops after the first value and takes a lone object for an array. So the text is parsed as a field
    of an object, and must also count as one element of an array: text after the array breaks one or the other.
    """
    schema = T.StructType([T.StructField("records", T.ArrayType(item))])
    wrapped = F.concat(F.lit('{"records":'), body, F.lit("}"))
    records = F.from_json(wrapped, schema, {"allowSingleQuotes": "false"})["records"]
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(single & ~F.exists(records, lambda r: r.isNull()), records)


def server_records(body: Column) -> Column:
    """The server records in a delivered file's text, or null if it is no JSON array of objects."""
    return json_objects(body, SERVER_RECORD)


def exploded_records(files: DataFrame) -> DataFrame:
    """One row per element of ``records``, with its place in the file and the file's other columns."""
    others = [c for c in files.columns if c != "records"]
    rows = files.select(*others, F.posexplode("records").alias("record_no", "r"))
    return rows.select(*others, F.col("record_no").cast("bigint"), "r.*")


def read_inventory_files(spark: SparkSession, root: str, pattern: str = "*/inventory_*.json") -> DataFrame:
    """Delivered JSON-array inventory files under ``root`` as snapshot rows.

    ``source_file`` is ``site/file``, ``record_no`` the element's position,
    ``snapshot_date`` comes from the file name and ``received_at`` is the
    file's modification time. A file that is not a JSON array of objects, such
    as one cut off in transfer, stops the job and is named in the error.
    """
    files = (spark.read.text(f"{root.rstrip('/')}/{pattern}", wholetext=True)
             .select(F.col("value"), F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("received_at")))
    unreadable = F.raise_error(F.concat(F.lit("not a JSON array of objects: "), "path"))
    parsed = exploded_records(files.select(
        F.substring_index("path", "/", -2).alias("source_file"),
        F.coalesce(server_records(F.col("value")), unreadable.cast(T.ArrayType(SERVER_RECORD))).alias("records"),
        "received_at"))
    day = F.to_date(F.regexp_extract("source_file", SNAPSHOT_NAME, 1), "yyyyMMdd")
    return parsed.withColumn("snapshot_date", day).select(*FLEET_SNAPSHOTS.fieldNames())


def _with_total_before(pieces: DataFrame, amount: Column, name: str, total: str) -> DataFrame:
    """Add ``name``, an amount per piece of a file, and ``total``, its sum over all earlier pieces; stored for the next step.

    Pieces are summed within their block, the byte range that one task reads, and blocks follow on from each other.
    """
    pieces = pieces.withColumn(name, amount)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("path", "block").agg(F.sum(name).alias("in_block")).select("path", "block", F.coalesce(F.sum(
        "in_block").over(earlier(Window.partitionBy("path").orderBy("block"))), F.lit(0)).alias("in_earlier_blocks"))
    inside = F.coalesce(F.sum(name).over(earlier(Window.partitionBy("path", "block").orderBy("place"))), F.lit(0))
    summed = pieces.join(blocks, ["path", "block"]).withColumn(total, F.col("in_earlier_blocks") + inside)
    folder = new_work_dir(pieces.sparkSession, "pieces")
    summed.drop("in_earlier_blocks").write.parquet(folder)
    return pieces.sparkSession.read.parquet(folder)


def read_split_inventory_files(spark: SparkSession, root: str, pattern: str = "*/inventory_*.json") -> DataFrame:
    """The same rows as :func:`read_inventory_files`, with each file shared among as many tasks as its size asks for.

    Tasks read byte ranges, cut into pieces after each closing brace. Whether a brace is part of a text or closes a record
    depends on all that comes before it. So quotes are counted first, then open braces outside of texts, then finished
    records, each as a running sum over the pieces of a file. The pieces of a record are then put together and parsed.
    """
    pieces = (spark.read.option("lineSep", "}").text(f"{root.rstrip('/')}/{pattern}").select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.monotonically_increasing_id().alias("place")))
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))
    unescaped = F.regexp_replace("value", r"\\.", "")
    pieces = _with_total_before(pieces, count(unescaped, '"'), "quotes", "quotes_before")
    begins_in_text = F.when(F.col("quotes_before") % 2 == 1, '"').otherwise("")
    outside = F.regexp_replace(F.concat(begins_in_text, unescaped), '"[^"]*("|$)', "")
    closes = ((F.col("quotes_before") + F.col("quotes")) % 2 == 0).cast("int")
    pieces = _with_total_before(pieces, count(outside, "{") - closes, "step", "depth")
    finishes = ((closes == 1) & (F.col("depth") + F.col("step") == 0)).cast("int")
    pieces = _with_total_before(pieces, finishes, "finishes", "record_no")

    # After its last record, a whole file holds nothing but the end of the array.
    ending = F.max_by(F.struct("value", "depth"), F.struct("block", "place"))
    files = pieces.groupBy("path", "received_at").agg(ending.alias("ending")).select("path", "received_at", (
        F.col("ending.value").rlike(r"^\s*(\[\s*)?\]\s*$") & (F.col("ending.depth") == 0)).alias("whole"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "place", "value"))),
                                      lambda p: F.concat(p["value"], F.lit("}"))), "")
    texts = pieces.groupBy("path", "record_no").agg(joined.alias("text"), F.max("finishes").alias("finished")).where("finished = 1")
    before = F.when(F.col("record_no") == 0, r"^\s*\[").otherwise(r"^\s*,")
    record = F.when(F.regexp_like("text", before), server_records(F.concat(
        F.lit("["), F.regexp_replace("text", r"^\s*[\[,]", ""), F.lit("]"))))
    unreadable = F.raise_error(F.concat(F.lit("not a JSON array of objects: "), "path"))
    rows = files.join(texts.select("path", "record_no", record.alias("record")), "path", "left").where(
        F.when(~F.col("whole") | (F.col("record_no").isNotNull() & (F.coalesce(F.size("record"), F.lit(0)) != 1)),
               unreadable.cast("boolean")).otherwise(F.col("record_no").isNotNull()))
    source_file = F.substring_index("path", "/", -2)
    day = F.to_date(F.regexp_extract(source_file, SNAPSHOT_NAME, 1), "yyyyMMdd")
    return rows.select(source_file.alias("source_file"), F.col("record_no").cast("bigint"), "received_at", day.alias("snapshot_date"),
                       F.col("record")[0].alias("r")).select("*", "r.*").select(*FLEET_SNAPSHOTS.fieldNames())


def read_inventory_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Inventory records as JSON Lines carrying their own ``source_file`` and ``record_no``."""
    return spark.read.schema(schema).json(path)


def read_bucket_export(spark: SparkSession, path: str) -> DataFrame:
    """A version-bucket export (``{"buckets": [...]}``) as one row per package, positions kept."""
    doc = T.StructType([T.StructField("buckets", T.ArrayType(T.StructType(
        [f for f in DRIFT_BUCKETS.fields if f.name != "bucket_no"])))])
    exported = spark.read.schema(doc).option("multiLine", True).json(path)
    return exported.select(F.posexplode("buckets").alias("bucket_no", "b")).select(
        "b.key", F.col("bucket_no").cast("int"), "b.doc_count", "b.versions")


def read_merge_request_pages(spark: SparkSession, root: str) -> DataFrame:
    """Saved listing pages under ``root/<group>/<name>/*.json`` (one JSON array per page).

    ``project`` is the folder path below ``root``; ``fetched_at`` the page's
    modification time.
    """
    item = T.StructType([f for f in MERGE_REQUESTS.fields if f.name not in ("project", "fetched_at")])
    pages = (spark.read.text(f"{root.rstrip('/')}/*/*/*.json", wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    project = F.regexp_extract("path", r"([^/]+/[^/]+)/[^/]+$", 1)
    rows = pages.select(project.alias("project"), F.explode(F.from_json("value", T.ArrayType(item))).alias("m"),
                        "fetched_at")
    return rows.select("project", *[F.col(f"m.{f.name}") for f in item.fields], "fetched_at")


def read_approval_pages(spark: SparkSession, root: str) -> DataFrame:
    """Saved approval lookups under ``root/<group>/<name>/<iid>.json``; a failed lookup has no file."""
    doc = T.StructType([f for f in MR_APPROVALS.fields if f.name == "approved_by"])
    pages = (spark.read.text(f"{root.rstrip('/')}/*/*/*.json", wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("path")))
    return pages.select(
        F.regexp_extract("path", r"([^/]+/[^/]+)/[^/]+$", 1).alias("project"),
        F.regexp_extract("path", r"([0-9]+)\.json$", 1).cast("int").alias("iid"),
        F.from_json("value", doc)["approved_by"].alias("approved_by"))
