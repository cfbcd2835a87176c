"""Connected components of links between documents, by contracting the graph piece by piece."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import settled

#: Links that one task joins up in memory.
LINKS_PER_TASK = 1_000_000


def joined_up(a: np.ndarray, b: np.ndarray) -> dict[int, int]:
    """The smallest node that each node is linked with by these links."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (above := root.setdefault(x, x)) != x:
            root[x] = x = root[above]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        low, high = sorted((find(x), find(y)))
        root[high] = low
    return {x: find(x) for x in root}


def connected_components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Rows (node, component) for every node in `links` (a, b); the component is its smallest node.

    Each task joins up its share of the links. A node that several tasks know then ties their results together, which
    leaves a graph of these results only, and that is solved in the same way.
    """
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    tasks = 1 + links.count() // links_per_task

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
        if shares:
            found = joined_up(*(np.concatenate(c) for c in zip(*shares)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                             ["node", "root"])

    dealt = links.coalesce(1) if tasks == 1 else links.repartition(tasks, "a")
    partial = dealt.mapInArrow(join_up, "node long, root long")
    if tasks == 1:
        return partial.withColumnRenamed("root", "component")
    labels = settled(partial.groupBy("node").agg(F.min("root").alias("label"), F.collect_set("root").alias("roots")))
    ties = labels.select(F.explode("roots").alias("a"), F.col("label").alias("b")).where("a != b").distinct()
    above = connected_components(ties, links_per_task).withColumnRenamed("node", "label")
    return labels.join(above, "label", "left").select("node", F.coalesce("component", "label").alias("component"))
