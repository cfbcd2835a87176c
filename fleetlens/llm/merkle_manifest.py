"""A Merkle tree over a corpus, with a proof for every document.

Each row is a leaf: the digest of its fields. The leaves of a source stand in order of `doc_id`, and every three
neighbours become their common digest until one is left, the source's own. The sources, in order of their names, lead
to the root in the same way. Whoever knows the root can check a single document with the digests beside its way up.

Rows are never sorted to find their places. The ids of each source become a compressed bitmap: 64 ids share a word,
and words without ids are not stored. Running totals of the words are its directory, so the place of an id is the total
before its word plus the bits below its own. Four levels of the tree are then reduced at once, in arrays of up to 81
digests with a slot for each place.

A null source is a source of its own and comes first, a null field counts as missing, and a null `doc_id` comes before
all others. Rows that repeat a `doc_id` stand side by side, in order of their digests. A text may be as long as a row
may be. An empty table gives an empty manifest. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.tables import settled, written
from fleetlens.operators.ordering import global_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
LEVELS = 4
CHUNK = RUN ** LEVELS
#: Words of the bitmap whose totals are combined first.
WORDS_PER_PAGE = 512
#: Word of rows without an id, below that of any id.
NO_ID_WORD = -(1 << 58)


def digest_of(*fields: Column) -> Column:
    """Digest of a row's fields: the length in bytes and the value of each, or `-` where it is missing."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _bitmap_words(ids: DataFrame) -> DataFrame:
    """Directory of the ids (family, word, bit): `bits` of each word, rows `before` it, and all rows `n` of the family.

    `extra` lists how often ids of the word repeat, and is null for words whose ids are unique.
    """
    words = ids.groupBy("family", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("rows"))
    words = settled(words.withColumn("page", F.floor(F.col("word") / WORDS_PER_PAGE)))
    earlier = lambda w: F.coalesce(F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pages = words.groupBy("family", "page").agg(F.sum("rows").alias("rows")).select(
        "family", "page", earlier(Window.partitionBy("family").orderBy("page")).alias("pages_before"),
        F.sum("rows").over(Window.partitionBy("family")).alias("n"))
    inside = words.withColumn("before", earlier(Window.partitionBy("family", "page").orderBy("word")))
    directory = inside.join(pages, ["family", "page"]).select(
        "family", "word", "bits", "n", (F.col("before") + F.col("pages_before")).alias("before"))
    crowded = words.where(F.col("rows") > F.bit_count("bits")).select("family", "word")
    if crowded.isEmpty():
        return directory.withColumn("extra", F.lit(None).cast("array<struct<bit:int,more:bigint>>"))
    repeats = (ids.join(crowded, ["family", "word"], "left_semi").groupBy("family", "word", "bit").count()
               .groupBy("family", "word").agg(F.collect_list(F.struct("bit", (F.col("count") - 1).alias("more"))).alias("extra")))
    return directory.join(repeats, ["family", "word"], "left")


def placed_leaves(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Leaves (family, doc_id, digest, carried) with their `place` in the family and its size `n`, and the largest n."""
    word = F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID_WORD))
    bit = F.coalesce(F.col("doc_id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    keyed = leaves.withColumns({"word": word, "bit": bit})
    directory = settled(_bitmap_words(keyed.select("family", "word", "bit")))
    most, repeats = directory.agg(F.max("n"), F.count("extra")).first()
    below = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    found = keyed.join(directory, ["family", "word"]).withColumn("place", F.col("before") + below)
    columns = ["family", "place", "n", "digest", "carried"]
    if not repeats:
        return found.select(columns), most or 0
    more = F.aggregate(F.filter("extra", lambda x: x["bit"] < F.col("bit")), F.lit(0).cast("long"), lambda a, x: a + x["more"])
    copies = Window.partitionBy("family", "word", "bit").orderBy("digest")
    crowded = found.where("extra IS NOT NULL").withColumn(
        "place", F.col("place") + more + F.row_number().over(copies) - 1)
    return found.where("extra IS NULL").select(columns).union(crowded.select(columns)), most


def _chunks(nodes: DataFrame) -> DataFrame:
    """Up to CHUNK neighbouring nodes in one row: their slots, each with its way up through the chunk, and the `top`."""
    rows = nodes.groupBy("family", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "digest", "carried"))).alias("slots"))
    rows = rows.withColumn("level0", F.transform("slots", lambda s: s["digest"]))
    left_at = lambda level: F.ceil(F.col("n") / RUN ** level) > 1
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        parents = F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / RUN).cast("int")),
                              lambda i: F.sha2(F.array_join(F.slice(level, i * RUN + 1, RUN), ""), 256))
        rows = rows.withColumn(f"level{k + 1}", F.when(left_at(k), parents).otherwise(level))

    def step(k: int, slot: Column) -> Column:
        at = F.floor(slot / RUN ** k).cast("int")
        own = at % RUN
        return F.when(left_at(k), F.struct(
            F.array_join(F.slice(f"level{k}", at - own + 1, own), "").alias("left"),
            F.array_join(F.slice(f"level{k}", at + 2, RUN - 1 - own), "").alias("right")))

    way = lambda s: F.filter(F.array(*[step(k, s["place"] % CHUNK) for k in range(LEVELS)]), lambda x: x.isNotNull())
    slots = F.transform("slots", lambda s: F.struct(
        s["place"].alias("place"), s["digest"].alias("digest"), s["carried"].alias("carried"), way(s).alias("way")))
    return written(rows.withColumn("slots", slots).select(
        "family", "chunk", F.ceil(F.col("n") / CHUNK).alias("n"), "slots",
        F.element_at(f"level{LEVELS}", 1).alias("top")), "merkle")


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Chunks of each stage from the bottom to the one that leaves a single digest for each family."""
    stages = [_chunks(nodes)]
    while most > CHUNK:
        most = -(-most // CHUNK)
        tops = stages[-1].select("family", F.col("chunk").alias("place"), "n", F.col("top").alias("digest"),
                                 F.lit(None).cast("string").alias("carried"))
        stages.append(_chunks(tops))
    return stages


def _descend(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the lowest stage with their `path`, from what is `above` each family (family, chunk 0, path, ...)."""
    for stage in reversed(stages):
        others = [c for c in above.columns if c not in ("family", "chunk", "path")]
        nodes = stage.join(above, ["family", "chunk"]).select("family", "path", *others, F.explode("slots").alias("slot"))
        above = nodes.select("family", F.col("slot.place").alias("chunk"), F.concat("slot.way", "path").alias("path"),
                             *[c for c in others if c not in ("digest", "carried")], "slot.digest", "slot.carried")
    return above


def merkle_manifest(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, `leaf`, `path`, `subroot` of its source, and the `root`; then the columns `carried` along.

    `path` lists, from the leaf to the root, the digests to the left and to the right of its way.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("family"), "doc_id",
        digest_of(*[F.col(c) for c in FIELDS]).alias("digest"),
        F.struct("doc_id", *carried).alias("carried"))
    nodes, most = placed_leaves(leaves)
    by_source = _climb(nodes, most)
    subroots = settled(by_source[-1].select("family", F.col("top").alias("digest")))
    sources = global_row_number(subroots, ["family"], "place").select(
        F.lit("").alias("family"), (F.col("place") - 1).alias("place"), F.lit(subroots.count()).alias("n"), "digest",
        F.col("family").alias("carried"))
    of_sources = _climb(sources, subroots.count())
    root = of_sources[-1].select("family", "chunk", F.col("top").alias("root"), F.array().cast(
        "array<struct<left:string,right:string>>").alias("path"))
    above = _descend(of_sources, root).select(
        F.col("carried").alias("family"), F.lit(0).cast("long").alias("chunk"), "path", F.col("digest").alias("subroot"), "root")
    return _descend(by_source, above).select(
        "carried.doc_id", F.col("digest").alias("leaf"), "path", "subroot", "root", *[f"carried.{c}" for c in carried])


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to along a path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def proof_digest(path: Column | str) -> Column:
    """Digest of all digests that a path consists of."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
