"""Approximate nearest neighbours with one navigable small-world graph per shard of vectors.

Each shard's graph has layers: all vectors in the lowest, ever fewer above. A search descends from the top layer to the
region of the query and then explores the lowest layer with a beam. Graphs are flat neighbour arrays. A task builds one
shard's graph at a time and answers its queries from it, and the nearest of all shards are merged. Equal vectors are one
node with a list of ids.

Vectors that are null, empty, zero or hold null or non-finite components take no part. Repeated ids are separate
candidates, but never answer a query of their own id. An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_embeddings
from fleetlens.llm.vector_blocks import finite_vectors, search_blocks

SHARD_VECTORS = 4096
LINKS = 32
#: Beam widths while building and while searching: wider finds more and takes longer.
BUILD_BEAM = 64
SEARCH_BEAM = 160
LAYER_SHARE = 16
INSERTED_AT_ONCE = 256
EXPANDED_AT_ONCE = 4


def distances(points: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own rows of `points`; row -1 is infinitely far."""
    apart = points[rows]
    apart -= queries[:, None]
    return np.where(rows < 0, np.inf, np.einsum("qrd,qrd->qr", apart, apart))


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes (and squared distances) nearest to each query, nearest first, found along the links of one layer.

    All queries advance together. `entry` gives each query's first nodes; -1 fills unused places.
    """
    nodes, seen = entry, np.zeros((len(queries), len(points) + 1), bool)
    each = np.arange(len(queries))[:, None]
    seen[each, nodes] = True
    seen[:, -1] = True
    far = distances(points, queries, nodes)
    open_nodes = nodes >= 0
    while open_nodes.any():
        waiting = np.where(open_nodes, far, np.inf)
        pick = np.argsort(waiting, axis=1)[:, :EXPANDED_AT_ONCE]
        chosen = np.where(np.isfinite(waiting[each, pick]), nodes[each, pick], -1)
        open_nodes[each, pick] = False
        fresh = np.sort(np.where(chosen[:, :, None] < 0, -1, links[chosen]).reshape(len(queries), -1), axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh[seen[each, fresh]] = -1
        seen[each, fresh] = True
        nodes = np.concatenate([nodes, fresh], axis=1)
        far = np.concatenate([far, distances(points, queries, fresh)], axis=1)
        open_nodes = np.concatenate([open_nodes, fresh >= 0], axis=1)
        kept = np.argsort(far, axis=1, kind="stable")[:, :beam]
        nodes, far, open_nodes = nodes[each, kept], far[each, kept], open_nodes[each, kept]
    return nodes, far


def spread_links(points: np.ndarray, nodes: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Up to LINKS of each row's nodes (nearest first), preferring those not closer to one already chosen."""
    near = points[nodes]
    near -= near[:, :1].copy()  # small numbers keep close neighbours apart
    squares = np.einsum("qrd,qrd->qr", near, near)
    between = squares[:, :, None] + squares[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, bool)
    for k in range(nodes.shape[1]):
        hidden = (chosen & (between[:, k] < far[:, k, None])).any(1)
        chosen[:, k] = ~hidden & (nodes[:, k] >= 0)
    order = np.argsort(np.where(chosen, 0, 1) + 2 * (nodes < 0), axis=1, kind="stable")[:, :LINKS]
    picked = np.take_along_axis(nodes, order, 1)
    return np.pad(picked, ((0, 0), (0, LINKS - picked.shape[1])), constant_values=-1)


def connect(points: np.ndarray, links: np.ndarray, new: np.ndarray, nodes: np.ndarray, far: np.ndarray) -> None:
    """Link new nodes to the neighbours found for them, and those neighbours back, in place."""
    links[new] = spread_links(points, nodes, far)
    sources, targets = np.repeat(new, LINKS), links[new].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    touched, first, counts = np.unique(targets[order], return_index=True, return_counts=True)
    incoming = np.full((len(touched), counts.max(initial=0)), -1)
    place = np.arange(len(order)) - np.repeat(first, counts)
    incoming[np.repeat(np.arange(len(touched)), counts), place] = sources[order]
    both = np.sort(np.concatenate([links[touched], incoming], axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    for at in range(0, len(touched), INSERTED_AT_ONCE):
        own, known = touched[at:at + INSERTED_AT_ONCE], both[at:at + INSERTED_AT_ONCE]
        gaps = distances(points, points[own], known)
        nearest = np.argsort(gaps, axis=1, kind="stable")[:, :2 * LINKS]
        links[own] = spread_links(points, np.take_along_axis(known, nearest, 1), np.take_along_axis(gaps, nearest, 1))


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbour array links[layer, node, place], -1 where there is none; layer 0 holds all nodes.

    Nodes are numbered by insertion, and layer k holds the first len(points) / LAYER_SHARE**k of them.
    """
    sizes = [len(points)]
    while sizes[-1] > LAYER_SHARE:
        sizes.append(sizes[-1] // LAYER_SHARE)
    links = np.full((len(sizes), len(points), LINKS), -1, np.int32)
    for start in range(0, len(points), INSERTED_AT_ONCE):
        new = np.arange(start, min(start + INSERTED_AT_ONCE, len(points)))
        for layer, size in enumerate(sizes):
            own = new[new < size]
            if not len(own):
                continue
            if start:
                nodes, far = descend(points, links, points[own], layer, BUILD_BEAM, start)
            else:
                nodes = np.broadcast_to(own, (len(own), len(own)))
                nodes = np.where(nodes == own[:, None], -1, nodes)
                far = distances(points, points[own], nodes)
                order = np.argsort(far, axis=1, kind="stable")[:, :BUILD_BEAM]
                nodes, far = np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1)
            connect(points, links[layer], own, nodes, far)
    return links


def descend(points: np.ndarray, links: np.ndarray, queries: np.ndarray, layer: int, beam: int,
            inserted: int) -> tuple[np.ndarray, np.ndarray]:
    """Search from the top layer down to `layer`, with a narrow beam above it."""
    nodes = np.zeros((len(queries), 1), np.int64)
    for upper in range(len(links) - 1, layer, -1):
        nodes, _ = beam_search(points[:inserted], links[upper], queries, nodes, EXPANDED_AT_ONCE)
    return beam_search(points[:inserted], links[layer], queries, nodes, beam)


class Shard(NamedTuple):
    """Distinct vectors and their graph; node n stands for ids[starts[n]:starts[n + 1]]."""

    ids: np.ndarray
    starts: np.ndarray
    vectors: np.ndarray
    links: np.ndarray


def shard_graph(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    mixed = np.random.default_rng(len(distinct)).permutation(len(distinct))
    number = np.argsort(mixed)[node.ravel()]
    order = np.lexsort((ids, number))
    starts = np.searchsorted(number[order], np.arange(len(distinct) + 1))
    return Shard(ids[order], starts, distinct[mixed], build_graph(distinct[mixed]))


def nearest_in_shard(shard: Shard, query_ids: np.ndarray, queries: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """The `best` nearest ids that the shard's graph finds for each query, with exact distances."""
    ids, starts, vectors, links = shard
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(queries), INSERTED_AT_ONCE):
        own = queries[at:at + INSERTED_AT_ONCE]
        nodes, _ = descend(vectors, links, own, 0, SEARCH_BEAM, len(vectors))
        for query_id, query, near in zip(query_ids[at:], own, nodes):
            near = near[near >= 0]
            far = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            close = far <= np.sort(far)[:best + 1][-1]
            near, far = near[close], far[close]
            reached = [(d, i) for d, n in zip(far, near) for i in ids[starts[n]:min(starts[n + 1], starts[n] + best + 1)]
                       if i != query_id]
            reached = sorted(reached)[:best]
            found.append((np.full(len(reached), query_id), np.array([i for _, i in reached], np.int64),
                          np.array([d for d, _ in reached], float)))
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest_neighbours(table: DataFrame, is_query: Column, best: int) -> DataFrame:
    """For each row of vec_id and embedding that `is_query` picks: its `best` nearest others by Euclidean distance."""
    vectors = finite_vectors(table).where(F.exists("embedding", lambda x: x != 0))
    return search_blocks(vectors, is_query, SHARD_VECTORS, shard_graph,
                         lambda shard, ids, queries: nearest_in_shard(shard, ids, queries, best), best, "double", largest=False)


def nearest_by_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, over all vectors."""
    return nearest_neighbours(read_embeddings(spark, base_dir), F.col("vec_id") % 100 == 0, 10)
