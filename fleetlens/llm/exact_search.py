"""Exact top-k search by inner product with vector-approximation files.

Vectors are whole numbers. Each is stored twice: as one small cell number per component, and exactly. A query first
scans the cells, which bound its score from above, and then reads exact vectors in the order of those bounds until the
k-th best score found is above every bound left.

Vectors that are null, empty or hold null or non-finite components take no part, neither as query nor as candidate.
Repeated ids are separate candidates, but never answer a query of their own id. Scores must fit in 64 bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_embeddings
from fleetlens.llm.vector_blocks import BLOCK_VECTORS, finite_vectors, search_blocks

CELLS = 64
READ_AT_ONCE = 64
#: Queries whose bounds are computed together.
BOUNDED_AT_ONCE = 128


class ApproximationFile(NamedTuple):
    """Ids and exact vectors of a block, cell borders (per component, CELLS + 1 of them) and the vectors' cell numbers."""

    ids: np.ndarray
    exact: np.ndarray
    borders: np.ndarray
    cells: np.ndarray


def approximation_file(ids: np.ndarray, exact: np.ndarray) -> ApproximationFile:
    low, high = exact.min(0), exact.max(0)
    borders = np.floor(low + (high - low) * np.arange(CELLS + 1)[:, None] / CELLS)
    borders[-1] = high
    cells = np.stack([np.searchsorted(b[1:-1], x, side="right") for b, x in zip(borders.T, exact.T)], 1)
    return ApproximationFile(ids, exact.astype(np.int64), borders, cells.astype(np.uint8))


def best_products(block: ApproximationFile, query_ids: np.ndarray, queries: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """The `best` largest inner products of each query with one block, whole ties included."""
    ids, exact, borders, cells = block
    component = np.arange(queries.shape[1])
    lower, upper = borders[cells, component], borders[cells + np.int64(1), component]
    found: list[tuple[np.ndarray, ...]] = []
    for k, (query_id, query) in enumerate(zip(query_ids, queries)):
        if k % BOUNDED_AT_ONCE == 0:
            together = queries[k:k + BOUNDED_AT_ONCE]
            all_bounds = np.maximum(together, 0) @ upper.T + np.minimum(together, 0) @ lower.T
        bounds = all_bounds[k % BOUNDED_AT_ONCE]
        bounds[ids == query_id] = -np.inf
        usable = np.count_nonzero(bounds > -np.inf)
        first = np.argpartition(-bounds, min(READ_AT_ONCE, len(bounds)) - 1)[:min(READ_AT_ONCE, usable)]
        whole = query.astype(np.int64)
        order, scores, kth = first, exact[first] @ whole, -np.inf
        if len(scores) >= best:
            kth = np.partition(scores, -best)[-best]
        bounds[first] = -np.inf
        left = np.flatnonzero((bounds >= kth) & (bounds > -np.inf))
        left = left[np.argsort(-bounds[left])]
        for at in range(0, len(left), READ_AT_ONCE):
            if bounds[left[at]] < kth:
                break
            order = np.concatenate([order, left[at:at + READ_AT_ONCE]])
            scores = np.concatenate([scores, exact[left[at:at + READ_AT_ONCE]] @ whole])
            if len(scores) >= best:
                kth = np.partition(scores, -best)[-best]
        read = ids[order]
        top = np.lexsort((read, -scores))[:best]
        found.append((np.full(len(top), query_id), read[top], scores[top]))
    return tuple(np.concatenate(c) for c in zip(*found))


def top_products(table: DataFrame, is_query: Column, best: int) -> DataFrame:
    """For each row (vec_id, finite whole-number embedding) that `is_query` picks: its `best` highest-scoring others."""
    vectors = table.where(F.size("embedding") > 0)
    return search_blocks(vectors, is_query, BLOCK_VECTORS, approximation_file,
                         lambda block, ids, queries: best_products(block, ids, queries, best), best, "long", largest=True)


def nearest_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, on components scaled to whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x * 256).cast("double"))
    vectors = finite_vectors(read_embeddings(spark, base_dir)).withColumn("embedding", whole)
    return top_products(vectors, F.col("vec_id") % 50 == 0, 5)
