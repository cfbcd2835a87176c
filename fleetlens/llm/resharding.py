"""Move a corpus to a new set of shards by rewriting as few bytes as possible.

Each old shard is divided into blocks of rows of like size. A minimum-cost flow from the blocks to the new shards'
capacities decides how many rows of each block stay and how many leave, where staying is free and leaving costs the
row's bytes. New shards then hold row counts at most one apart.

A null text has no bytes; repeated rows are placed as often as they occur; rows of a null old shard all move; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.tables import numbered_within, read_documents, settled
from fleetlens.session import new_work_dir

SHARDS = 24
#: Bytes that a row takes besides its text.
ROW_BYTES = 8
#: Shards of the layout that the corpus arrives in, where each source is kept together.
SOURCE_SHARDS = 16


def min_cost_flow(edges: list[tuple], source: str, sink: str) -> dict[tuple, int]:
    """Largest flow of least cost, by cheapest augmenting paths. `edges`: (from, to, capacity, cost); returns flows."""
    left = {(a, b): capacity for a, b, capacity, _ in edges}
    cost = {(a, b): c for a, b, _, c in edges}
    for a, b, _, c in edges:
        left.setdefault((b, a), 0)
        cost.setdefault((b, a), -c)
    beside = defaultdict(list)
    for a, b in left:
        beside[a].append(b)
    while True:
        best, came, queue, waiting = {source: 0}, {}, [source], {source}
        for node in queue:
            waiting.discard(node)
            for other in beside[node]:
                reached = best[node] + cost[node, other]
                if left[node, other] > 0 and reached < best.get(other, float("inf")):
                    best[other], came[other] = reached, node
                    if other not in waiting:
                        waiting.add(other)
                        queue.append(other)
        if sink not in came:
            return {(a, b): capacity - left[a, b] for a, b, capacity, _ in edges}
        path = [sink]
        while path[-1] != source:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(left[step] for step in steps)
        for a, b in steps:
            left[a, b] -= amount
            left[b, a] += amount


def plan_transfers(blocks: dict[tuple[int, int], tuple[int, int]], shards: int) -> list[tuple]:
    """Row ranges of blocks and where they go.

    `blocks` maps (old shard, size class) to (rows, bytes). Returns (old shard, size class, first row, row after last,
    new shard, slot of the first row).
    """
    total = sum(rows for rows, _ in blocks.values())
    room = {f"to {s}": total // shards + (s < total % shards) for s in range(shards)}
    edges = [(shard, "end", rows, 0) for shard, rows in room.items()]
    edges += [("moved", shard, total, 0) for shard in room]
    for key, (rows, size) in blocks.items():
        edges += [("begin", key, rows, 0), (key, "moved", rows, size // rows)]
        if f"to {key[0]}" in room:
            edges.append((key, f"to {key[0]}", rows, 0))
    flow = min_cost_flow(edges, "begin", "end")
    arriving = [[shard, flow["moved", f"to {shard}"]] for shard in range(shards)]
    filled, ranges = [0] * shards, []
    for key, (rows, _) in blocks.items():
        first = 0
        staying = flow.get((key, f"to {key[0]}"), 0)
        moves = [(key[0], staying)] if staying else []
        leaving = rows - staying
        while leaving:
            shard, wanted = arriving[-1]
            taken = min(wanted, leaving)
            arriving[-1][1] -= taken
            if arriving[-1][1] == 0:
                arriving.pop()
            if taken:
                moves.append((shard, taken))
            leaving -= taken
        for shard, taken in moves:
            ranges.append((*key, first, first + taken, shard, filled[shard]))
            first, filled[shard] = first + taken, filled[shard] + taken
    return ranges


def text_size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def text_checksum() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")))


def reshard(docs: DataFrame, old_shard: Column, shards: int = SHARDS) -> DataFrame:
    """Per document: size, checksum, old shard, new shard and slot in it. The driver handles one row per block."""
    sized = settled(docs.select(
        "doc_id", F.coalesce(old_shard.cast("int"), F.lit(-1)).alias("old_shard"),
        text_size().alias("size"), text_checksum().alias("text_crc32"))
        .withColumn("size_class", F.length(F.bin("size")))
        .withColumn("source_block", F.col("old_shard") * 64 + F.col("size_class")))
    blocks = {(r["old_shard"], r["size_class"]): (r["rows"], r["bytes"]) for r in
              sized.groupBy("old_shard", "size_class").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
              .orderBy("old_shard", "size_class").collect()}
    ranges = docs.sparkSession.createDataFrame(
        [(old * 64 + size_class, *where) for old, size_class, *where in plan_transfers(blocks, shards)],
        "moved_block int, first long, last long, shard int, first_slot long")
    return (numbered_within(sized, "source_block", "number")
            .join(F.broadcast(ranges), (F.col("source_block") == F.col("moved_block"))
                  & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
            .select("doc_id", "size", "text_crc32", "old_shard", "shard",
                    (F.col("first_slot") + F.col("number") - F.col("first")).alias("slot")))


def rewrite_shards(docs: DataFrame, placed: DataFrame, target_dir: str) -> list[int]:
    """Write the shards that gain or lose rows, one folder each under `target_dir`; returns their numbers.

    `placed` is the materialised result of `reshard` for `docs`. Rows that share id, size and checksum are told apart by
    counting them. Unaffected shards keep their files. Every task writes its own file of a shard, in the order of slots, so
    that texts are shuffled once and no shard has to pass through one task.
    """
    moved = placed.where(F.col("old_shard") != F.col("shard"))
    affected = sorted({r[0] for c in ("old_shard", "shard") for r in moved.select(c).distinct().collect() if r[0] >= 0})
    keys = ["doc_id", "size", "text_crc32"]
    known = docs.withColumns({"size": text_size(), "text_crc32": text_checksum()})
    places = placed.where(F.col("shard").isin(affected)).select(*keys, "shard", "slot")
    repeated = settled(placed.groupBy(*keys).count().where(F.col("count") > 1).select(*keys))
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]

    def matched(rows: DataFrame, where: DataFrame, also: list[Column]) -> DataFrame:
        return rows.alias("a").join(where.alias("b"), [*same, *also]).select(
            *[F.col(f"a.{c}") for c in docs.columns], "b.shard", "b.slot")

    def only(rows: DataFrame, how: str) -> DataFrame:
        return rows.alias("a").join(repeated.alias("b"), same, how)

    rows = matched(known, only(places, "left_anti"), [])
    if not repeated.isEmpty():
        copies = Window.partitionBy(*keys)
        all_places = placed.select(*keys, "shard", "slot")
        rows = rows.unionByName(matched(
            only(known, "left_semi").withColumn("copy", F.row_number().over(copies.orderBy(F.lit(0)))),
            only(all_places, "left_semi").withColumn("copy", F.row_number().over(copies.orderBy("shard", "slot"))),
            [F.col("a.copy") == F.col("b.copy")]).where(F.col("shard").isin(affected)))
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(target_dir)
    return affected


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move all documents from a layout that keeps each source in one shard, and return each one's new place.

    The files of the shards that change are written to a new folder of the session's shared working folder.
    """
    docs = read_documents(spark, base_dir)
    placed = settled(reshard(docs, F.pmod(F.crc32("source"), F.lit(SOURCE_SHARDS))))
    rewrite_shards(docs, placed, new_work_dir(spark, "shards"))
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
