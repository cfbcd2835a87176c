"""Interleave document sources so that every stretch of the stream holds them in target proportions.

The documents of a source are cut into blocks. A source with weight w (a share of the stream) owes its i-th block
between slot i / w (release) and slot (i + 1) / w (deadline). Filling each slot with the released block whose deadline
comes first keeps every source within one block of its exact share at all times. Weights are never rounded, so this
holds for a stream of any length. When a source has no blocks left, the others go on in their own proportions, so no
document is dropped or repeated.

A null source is a source of its own; repeated rows are placed as often as they occur; an empty table gives an empty
result. Sources without a given weight are weighted by the square root of their size.
"""

from __future__ import annotations

import math
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import numbered_within, read_documents

BLOCK_ROWS = 64
#: Blocks grow with the corpus, so that the schedule never has many more than this.
MOST_BLOCKS = 1_000_000
NO_SOURCE = "(none)"


def fair_cycle(weights: dict[str, int], length: int | None = None) -> dict[str, list[int]]:
    """Slots of each source among the first `length`, by earliest deadline among released blocks.

    The schedule repeats after sum(weights) slots, which is the length if none is given.
    """
    total = sum(weights.values())
    slots: dict[str, list[int]] = {source: [] for source in weights}
    waiting, released = [(0, source) for source in sorted(weights)], []
    for slot in range(total if length is None else length):
        while waiting and waiting[0][0] <= slot:
            source = heappop(waiting)[1]
            heappush(released, (-(-(len(slots[source]) + 1) * total // weights[source]), source))
        due = heappop(released)[1]
        slots[due].append(slot)
        heappush(waiting, (len(slots[due]) * total // weights[due], due))
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, int]) -> dict[str, list[int]]:
    """The slot of every block of each source.

    The stream has phases, each of which ends with the last block of a source. Sources of weight 0 come last.
    """
    placed: dict[str, list[int]] = {source: [] for source in blocks}
    begin = 0
    while left := {s: n - len(placed[s]) for s, n in blocks.items() if n > len(placed[s])}:
        active = {s: weights[s] for s in left if weights[s]} or dict.fromkeys(left, 1)
        total = sum(active.values())
        slots = fair_cycle(active, min(-(-left[s] * total // w) for s, w in active.items()))
        length = 1 + min(own[left[s] - 1] for s, own in slots.items() if len(own) >= left[s])
        for source, own in slots.items():
            placed[source] += [begin + slot for slot in own if slot < length]
        begin += length
    return placed


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the same proportions."""
    exact = {source: Fraction(weight) for source, weight in weights.items()}
    scale = math.lcm(*(weight.denominator for weight in exact.values()))
    return {source: int(weight * scale) for source, weight in exact.items()}


def source_positions(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int | None = None) -> DataFrame:
    """Every `document` with its `block` (of its source), `slot` (of the block in the stream) and `place` (in the block).

    The driver handles one number per block. `weights` gives target shares by source name; any scale will do.
    """
    named = docs.select(F.struct("*").alias("document"), "doc_id", F.coalesce(F.col("source").cast("string"), F.lit(NO_SOURCE)).alias("source_name"))
    counts = {r["source_name"]: r["count"] for r in named.groupBy("source_name").count().collect()}
    block_rows = block_rows or max(BLOCK_ROWS, -(-sum(counts.values()) // MOST_BLOCKS))
    wanted = {s: float((weights or {}).get(s, math.sqrt(n))) for s, n in sorted(counts.items())}
    slots = schedule({s: -(-n // block_rows) for s, n in counts.items()}, whole_weights(wanted))
    sizes = np.array([len(own) for own in slots.values()], np.int64)
    plan = docs.sparkSession.createDataFrame(pa.table({
        "planned": pa.array(list(slots), pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
        "block": pa.array(np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)]), pa.int64()),
        "slot": pa.array([slot for own in slots.values() for slot in own], pa.int64())}))
    numbered = numbered_within(named, "source_name", "number").withColumn(
        "own_block", (F.col("number") / block_rows).cast("long"))
    return (numbered.withColumn("place", (F.col("number") % block_rows).cast("int"))
            .join(plan, (F.col("source_name") == F.col("planned")) & (F.col("own_block") == F.col("block")))
            .select("document", "block", "slot", "place"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The same documents in stream order, each source in its target proportion throughout."""
    return source_positions(docs, weights).orderBy("slot", "place").select("document.*")


def mixed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document of the corpus stands in the mixed training stream."""
    return source_positions(read_documents(spark, base_dir).select("doc_id", "source")).select("document.*", "block", "slot", "place")
