"""Prepare a raw document corpus for training: what reads as no known language goes, one copy of near duplicates stays,
live credentials are masked, sources are mixed in their target proportions, and the texts are packed into sequences.

The result has a row for each piece of a document, with its token ids; the pieces of a sequence, in order of their offsets,
are its tokens. Null, empty and letterless texts read as no language and go. Rows may repeat, ids too: exact copies are
near duplicates. Columns of the documents' own are kept until packing, except `stream_slot` and `stream_place`, which hold
the mixed order. Without documents there are no sequences.

Each stage is a function of (spark, docs, base_dir). Its result is written as Parquet and read again as the next one's
documents, so a stage never runs twice and lost executors cost at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import language, mixing, near_duplicates, packing, secret_scan
from fleetlens.llm.tables import read_documents
from fleetlens.session import new_work_dir

ORDER = ["stream_slot", "stream_place"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return language.known_language_only(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their positions in the mixed stream, which the sequences follow."""
    mixed = mixing.source_positions(docs.drop(*ORDER)).orderBy("slot", "place")
    return mixed.select("document.*", F.col("slot").alias(ORDER[0]), F.col("place").alias(ORDER[1]))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packing.pack_documents(docs, order=ORDER, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of the whole corpus."""
    docs, folder = read_documents(spark, base_dir), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
