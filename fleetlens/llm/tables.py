"""Corpus tables, and intermediate results that outlive the executors that computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.session import ensure_checkpoint_dir, new_work_dir
from fleetlens.sources import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns doc_id, text, lang, source and whatever else the corpus carries."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def read_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "embeddings"))


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet to a new shared folder; takes less room than `settled` for many rows."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def numbered_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0, in a stable mixed order, however large a group is.

    Groups are split into chunks by a hash of `doc_id`. Each chunk is numbered on its own and continues after the
    rows of the group's earlier chunks. `rows` is read twice, the first time without its other columns.
    """
    chunks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + rows.count() // 100_000
    split = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = split.groupBy(group, "chunk").count().select(
        group, "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy(group, "chunk").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (split.withColumn("inside", F.row_number().over(inside) - 1).join(earlier, [group, "chunk"])
            .withColumn(name, F.col("earlier") + F.col("inside")).drop("chunk", "inside", "earlier"))
