"""Drift report over an exported version-bucket table, and its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import drift as drift_ops
from fleetlens.sources import read_table

DRIFT_CSV_COLUMNS = ["package", "version", "server_count", "pct_of_package", "total_versions_seen", "drift_flag"]


def drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed version of each exported package: count, share, versions listed, flag.

    ``bucket_no`` and ``version_pos`` carry the export order for the CSV.
    """
    buckets = read_table(spark, base_dir, "drift_buckets")
    return drift_report_rows(buckets)


def drift_report_rows(buckets: DataFrame) -> DataFrame:
    rows = drift_ops.drift_rows(buckets, package_col="key", total_col="doc_count",
                                versions_col="versions.buckets")
    return rows.select(
        "bucket_no", F.col("version_pos").cast("int").alias("version_pos"),
        F.col("package_out").alias("package"), "version",
        F.col("server_count").cast("bigint").alias("server_count"), "pct_of_package",
        F.col("total_versions_seen").cast("int").alias("total_versions_seen"), "drift_flag")


def read_version_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per exported package with its listed versions' count and total."""
    buckets = read_table(spark, base_dir, "drift_buckets")
    listed = F.coalesce(F.col("versions.buckets"), F.array())
    return buckets.select(
        F.col("key").alias("package"), "bucket_no", "doc_count",
        F.size(listed).cast("int").alias("listed"),
        F.aggregate(listed, F.lit(0).cast("bigint"),
                    lambda acc, b: acc + F.coalesce(b["doc_count"], F.lit(0).cast("bigint"))).alias("listed_total"),
        F.col("versions.sum_other_doc_count").alias("other"))


def write_drift_csv(rows: DataFrame, path: str) -> None:
    """Write the drift CSV (header, then rows in bucket and list order).

    Rows are range-partitioned by their export position so the part files,
    read in name order, follow the export order; an empty input writes a
    header-only file and does not fail.
    """
    ordered = rows.orderBy("bucket_no", "version_pos").select(*DRIFT_CSV_COLUMNS)
    (ordered.write.option("header", True).option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def drift_report_job(spark: SparkSession, buckets_dir: str, output_path: str) -> DataFrame:
    """Read an exported bucket table, compute shares and write the CSV; returns the rows."""
    rows = drift_report(spark, buckets_dir)
    write_drift_csv(rows, output_path)
    return rows
