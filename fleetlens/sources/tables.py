"""Parquet input tables, one folder per delivery set (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import INPUT_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema.

    Columns outside the schema are dropped and absent ones read as null.
    Filters and projections applied later reach the Parquet scan.
    """
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))
