"""Group documents whose sets of word shingles are nearly equal.

Each set gets a small collection of minhash codes. Two sets become candidates if at least two codes agree, which is
what joint tables over all pairs of codes would find, at the cost of computing only as many codes as the square root
of the number of tables. Candidates are gathered into clusters, and links are then confirmed on the full sets:

* documents with equal sets are one class and are compared once;
* in each cluster a hub is chosen, and everything close enough to it is linked to it without further comparison;
* the others are compared in blocks, ordered by distance from the hub. The distance obeys the triangle inequality, so
  blocks whose distances differ too much cannot hold a link and never meet.

A null, empty or blank text has no shingles and is linked with nothing. Rows that repeat a doc_id count as one
document if their texts are equal. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components, joined_up
from fleetlens.llm.shingles import shingle_sets
from fleetlens.llm.tables import read_documents, settled, written
from fleetlens.llm.textblocks import mix64

SHINGLE_WORDS = 4
LEAST_PERCENT = 80
#: Codes per document, and minhashes that make up one code. A pair at 80 % similarity shares fewer than two codes with
#: a probability of 5 in 100,000.
CODES = 18
HASHES_PER_CODE = 3
BLOCK_DOCUMENTS = 64
#: Width of the bands of distance from the hub by which documents are put into blocks.
BAND = 0.05
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, (CODES, HASHES_PER_CODE), np.uint64) * np.uint64(2) + np.uint64(1)


def minhash_codes(sets: list[np.ndarray]) -> np.ndarray:
    """CODES codes for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    members = np.concatenate(sets)
    codes = np.zeros((len(sets), CODES), np.uint64)
    for code, factors in enumerate(_FACTORS):
        for factor in factors:
            codes[:, code] = mix64(codes[:, code] + np.minimum.reduceat(members * factor, starts))
    return codes


def summarise(docs: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest, codes): the size of each document's set, its fingerprint and its codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, codes, waiting = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                waiting += [shingles] if len(shingles) else []
                if sum(sizes[-len(waiting):]) > 500_000:
                    codes.append(minhash_codes(waiting))
                    waiting = []
            codes += [minhash_codes(waiting)] if waiting else []
            flat = np.zeros((len(batch), CODES), np.int64)
            if codes:
                flat[np.array(sizes) > 0] = np.concatenate(codes).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, CODES, np.int32)), pa.array(flat.ravel()))],
                ["doc_id", "n_shingles", "digest", "codes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, codes array<long>")


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links (a, b) that join all classes (doc_id, codes) with two codes in common, directly or through others.

    Codes that a single document has are dropped first, which leaves few pairs of codes to look at.
    """
    codes = classes.select("doc_id", F.posexplode("codes").alias("place", "code"))
    shared = codes.groupBy("place", "code").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    kept = codes.join(shared, ["place", "code"]).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "code"))).alias("codes"))
    pairs = F.flatten(F.transform("codes", lambda x: F.transform(
        F.filter("codes", lambda y: y["place"] > x["place"]),
        lambda y: F.xxhash64(x["place"], x["code"], y["place"], y["code"]))))
    keyed = settled(kept.select("doc_id", F.explode(pairs).alias("key")))
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(first, "key").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()


def full_sets(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """`members` (doc_id, cluster) with their whole shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("cluster"), batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values)],
                ["cluster", "doc_id", "shingles"])

    texts = docs.select("doc_id", "text").join(members, "doc_id").select("cluster", "doc_id", "text")
    return texts.mapInArrow(run, "cluster long, doc_id long, shingles array<long>")


def block_links(left: tuple[np.ndarray, list[np.ndarray]], right: tuple[np.ndarray, list[np.ndarray]],
                least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents, one from each block (ids, sets), whose sets are similar enough."""
    (a_ids, a_sets), (b_ids, b_sets) = left, right
    values, places = np.unique(np.concatenate([*a_sets, *b_sets]), return_inverse=True)
    owners = np.repeat(np.arange(len(a_ids) + len(b_ids)), [len(s) for s in (*a_sets, *b_sets)])
    shared = np.bincount(places, minlength=len(values)) > 1
    places, owners = (np.cumsum(shared) - 1)[places[shared[places]]], owners[shared[places]]
    both = np.zeros((len(a_ids), len(b_ids)))
    for start in range(0, int(shared.sum()), 1 << 15):
        own = (places >= start) & (places < start + (1 << 15))
        has = np.zeros((len(a_ids) + len(b_ids), 1 << 15), np.float32)
        has[owners[own], places[own] - start] = 1
        both += has[:len(a_ids)] @ has[len(a_ids):].T
    sizes = np.add.outer([len(s) for s in a_sets], [len(s) for s in b_sets])
    found = np.nonzero((100 * both >= least_percent * (sizes - both)) & np.not_equal.outer(a_ids, b_ids))
    return a_ids[found[0]], b_ids[found[1]]


def confirmed_links(sets: DataFrame, least_percent: int) -> DataFrame:
    """Links (a, b) that connect whatever is similar enough within each cluster of `sets` (materialised)."""
    reach = 1 - least_percent / 100
    hubs = sets.groupBy("cluster").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    hub_sets = hubs.join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_set")), "hub")
    common = F.size(F.array_intersect("shingles", "hub_set"))
    union = F.size("shingles") + F.size("hub_set") - common
    placed = settled(
        sets.join(hub_sets, "cluster").withColumn("common", common).withColumn("joint", union)
        .select("cluster", "doc_id", "shingles", "hub", "n", (1 - F.col("common") / F.col("joint")).alias("far"),
                (100 * F.col("common") >= least_percent * F.col("joint")).alias("near")))
    to_hub = placed.where("near AND doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))

    band = F.when(F.col("n") > BLOCK_DOCUMENTS, F.floor(F.col("far") / BAND)).otherwise(0)
    banded = placed.where("n > 2").withColumn("band", band)
    place = ["cluster", "band", "near"]
    parts = banded.groupBy(place).agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("parts"))
    blocks = settled(banded.join(parts, place).groupBy(*place, F.pmod(F.xxhash64("doc_id"), "parts").alias("part")).agg(
        F.min("far").alias("nearest"), F.max("far").alias("farthest"),
        F.collect_list(F.struct("doc_id", "shingles")).alias("docs")))
    name = F.struct("near", "band", "part")
    left = blocks.select("cluster", name.alias("left"), F.col("nearest").alias("l0"), F.col("farthest").alias("l1"), F.col("docs").alias("left_docs"))
    right = blocks.select("cluster", name.alias("right"), F.col("nearest").alias("r0"), F.col("farthest").alias("r1"), F.col("docs").alias("right_docs"))
    slack = reach + 1e-9
    meeting = left.join(right, "cluster").where(
        (F.col("left") <= F.col("right")) & ~(F.col("left.near") & F.col("right.near"))
        & (F.col("l0") <= F.col("r1") + slack) & (F.col("r0") <= F.col("l1") + slack))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(docs: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
            rows = docs.values
            return rows.field("doc_id").to_numpy(), [s.values.to_numpy() for s in rows.field("shingles")]

        for batch in batches:
            for a, b in zip(batch.column("left_docs"), batch.column("right_docs")):
                found = joined_up(*block_links(block(a), block(b), least_percent))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["a", "b"])

    return to_hub.union(meeting.select("left_docs", "right_docs").mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per document: `n_shingles`, `component_id` (the smallest doc_id it is linked with) and `kept`."""
    summary = settled(summarise(docs, words))
    classes = settled(summary.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("codes").alias("codes")))
    clusters = connected_components(candidate_links(classes.select(F.col("first").alias("doc_id"), "codes")))
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    sets = settled(full_sets(docs, members, words))
    components = connected_components(confirmed_links(sets, least_percent))
    component = F.coalesce("component", "first", "doc_id")
    return (summary.join(classes.select("digest", "first"), "digest", "left")
            .join(components, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole corpus."""
    return near_duplicate_groups(read_documents(spark, base_dir))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Every `document` with a `row_key` that tells rows apart whatever their ids: the number of its file and its place there.

    Rows that do not come straight from Parquet files are written to some first.
    """
    try:
        where = docs.select("_metadata.file_path")
    except AnalysisException:
        docs = written(docs, "near-duplicates")
        where = docs.select("_metadata.file_path")
    files = written(where.distinct().select("file_path", F.row_number().over(Window.orderBy("file_path")).alias("file_no")), "files")
    rows = docs.select(F.struct(*docs.columns).alias("document"), "_metadata.file_path", "_metadata.row_index")
    return rows.join(files, "file_path").select(
        "document", (F.col("file_no").cast("long") * F.lit(1 << 40) + F.col("row_index")).alias("row_key"))


def without_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """One row of each group of near duplicates; columns stay as they are, and null or repeated ids do no harm."""
    rows = keyed_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "document.text"), words)
    dropped = written(groups.where("NOT kept").select(F.col("doc_id").alias("row_key")), "near-duplicates")
    return rows.join(dropped, "row_key", "left_anti").select("document.*")
