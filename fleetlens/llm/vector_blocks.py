"""Meet every block of vectors with every query, on all cores and in bounded memory.

Each query must see all vectors, so both are dealt over a grid: vectors over its columns, queries over its rows. The
task of a cell first takes the cell's queries. Then its vectors arrive as single rows in the order of their blocks; each
full block is indexed, searched for all these queries and dropped, and only a query's best so far are kept. The number of
columns depends on the cluster and not on the data, so what is copied grows with the input and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_VECTORS = 8192
#: Queries that are searched together.
BLOCK_QUERIES = 1024
#: Columns of the grid at least, and how many times BLOCK_QUERIES queries one cell holds in memory.
GRID_COLUMNS = 32
CELL_QUERY_BLOCKS = 64
#: Partitions for each cell, so that few cells share one.
CELL_PARTITIONS = 4

CELL = ["width", "grid_column", "grid_row"]
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def finite_vectors(table: DataFrame) -> DataFrame:
    """Rows of vec_id and embedding whose vector is not null, not empty, and has only finite numbers."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~odd)


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Each block of rows sorted by CELL and block: this key, the ids and the matrix of vectors."""
    key, parts = None, []

    def block() -> tuple[tuple, np.ndarray, np.ndarray]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in rows.column("embedding").chunks])
        return key, rows.column("vec_id").to_numpy(), flat.reshape(len(rows), -1)

    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in (*CELL, "block")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if parts and tuple(keys[start]) != key:
                yield block()
                parts = []
            key = tuple(keys[start])
            parts.append(batch.slice(start, end - start))
    if parts:
        yield block()


def best_found(found: list[Found], best: int, largest: bool) -> Found:
    """The `best` rows (query id, vector id, score) of each query id; ties go to the smaller vector id."""
    query_ids, ids, scores = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, -scores if largest else scores, query_ids))
    _, first, counts = np.unique(query_ids[order], return_index=True, return_counts=True)
    kept = order[np.arange(len(order)) - np.repeat(first, counts) < best]
    return query_ids[kept], ids[kept], scores[kept]


def search_blocks(vectors: DataFrame, is_query: Column, block_rows: int, index: Callable, search: Callable, best: int,
                  score_type: str, largest: bool) -> DataFrame:
    """The `best` rows (query_id, rank, vec_id, score) over all of `vectors`, for each that `is_query` picks.

    `index(ids, vectors)` prepares a block of about `block_rows` vectors of one width, and
    `search(indexed, query_ids, query_vectors)` gives arrays of query ids, vector ids and scores. Ties go to the smaller
    vec_id. Vectors of different widths never meet.
    """
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = 1 + total // block_rows
    columns = min(blocks, max(GRID_COLUMNS, 2 * vectors.sparkSession.sparkContext.defaultParallelism))
    rows = 1 + asked // (BLOCK_QUERIES * CELL_QUERY_BLOCKS)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part_of = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    width = F.size("embedding").alias("width")
    candidates = vectors.select(width, (part_of(blocks) % columns).alias("grid_column"), every(rows).alias("grid_row"),
                                part_of(blocks).alias("block"), "vec_id", "embedding")
    queries = vectors.where(is_query).select(width, every(columns).alias("grid_column"), part_of(rows).alias("grid_row"),
                                             F.lit(-1).alias("block"), "vec_id", "embedding")
    dealt = candidates.union(queries).repartition(CELL_PARTITIONS * columns * rows, *CELL).sortWithinPartitions(
        *CELL, "block", "vec_id", "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "vec_id", "score"]
        cell, found = None, []
        for (*own, block), ids, rows_of_block in whole_blocks(batches):
            if block < 0:
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found[0]], names)
                cell, found, query_ids, query_vectors = own, [], ids, rows_of_block
            elif own == cell:
                indexed = index(ids, rows_of_block)
                for at in range(0, len(query_ids), BLOCK_QUERIES):
                    found.append(search(indexed, query_ids[at:at + BLOCK_QUERIES], query_vectors[at:at + BLOCK_QUERIES]))
                found = [best_found(found, best, largest)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found[0]], names)

    nearest = dealt.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
    score = F.desc("score") if largest else F.asc("score")
    ranked = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return (nearest.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))
