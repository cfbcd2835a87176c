"""Package version drift: version-count buckets and per-version shares.

A package "drifts" when the fleet runs more than one version of it. The
bucket form (package -> doc_count and versions with counts) is what search
stores export; shares are computed against the package's own total, so they
may sum to less than 100 when only the top versions are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.rounding import share_pct


def version_buckets(package_rows: DataFrame) -> DataFrame:
    """Per non-null package name: row count and every non-null version with its count.

    Versions are ordered by count descending, then version by code point.
    Counting happens per (package, version) first, so only one small row per
    version ever reaches the per-package step.
    """
    per_version = (package_rows.where(F.col("pkg_name").isNotNull())
                   .groupBy("pkg_name", "version").agg(F.count(F.lit(1)).alias("n")))
    listed = F.sort_array(F.collect_list(F.when(
        F.col("version").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("version").alias("key")))))
    buckets = per_version.groupBy("pkg_name").agg(
        F.sum("n").alias("doc_count"), listed.alias("sorted"))
    return buckets.select(
        F.col("pkg_name").alias("package"),
        F.col("doc_count").cast("bigint").alias("doc_count"),
        F.transform("sorted", lambda s: F.struct(
            s["key"].alias("key"), (-s["neg"]).cast("bigint").alias("doc_count"))).alias("versions"),
    )


def drift_rows(buckets: DataFrame, package_col: str = "package", total_col: str = "doc_count",
               versions_col: str = "versions") -> DataFrame:
    """One row per listed version: count, share of the package, versions listed and flag.

    Narrow (no shuffle): each package row carries everything its versions need.
    """
    listed = F.size(F.col(versions_col))
    exploded = buckets.select(
        "*", listed.alias("total_versions_seen"),
        F.posexplode(F.col(versions_col)).alias("version_pos", "v"))
    return exploded.select(
        "*",
        F.col(package_col).alias("package_out"),
        F.col("v.key").alias("version"),
        F.col("v.doc_count").alias("server_count"),
        share_pct(F.col("v.doc_count"), F.col(total_col)).alias("pct_of_package"),
        F.when(F.col("total_versions_seen") > 1, "YES").otherwise("NO").alias("drift_flag"),
    )


def drift_by_group(package_rows: DataFrame) -> DataFrame:
    """Version shares of each package within each server group (null group is a group)."""
    counted = (package_rows.where(F.col("pkg_name").isNotNull() & F.col("version").isNotNull())
               .groupBy("group", "pkg_name", "version").agg(F.count(F.lit(1)).alias("rows")))
    per_package = Window.partitionBy("group", "pkg_name")
    return counted.select(
        "group", F.col("pkg_name").alias("package"), "version", "rows",
        share_pct(F.col("rows"), F.sum("rows").over(per_package)).alias("pct_of_group_package"),
        F.count(F.lit(1)).over(per_package).alias("versions_in_group"),
    ).withColumn("drift_flag", F.when(F.col("versions_in_group") > 1, "YES").otherwise("NO"))
