"""Remove passages that occur more than once in a corpus, byte for byte.

Every byte covered by a string of PASSAGE_BYTES bytes that also starts anywhere else goes, in all copies. The search
never compares texts in pairs:

* each window of PASSAGE_BYTES bytes is served by an anchor, a short string that its content picks, so equal windows
  have equal anchors. Neighbouring windows share one, which leaves a row for every hundred bytes or so;
* anchors whose whole surroundings occur again are settled at once;
* of the others, only those go on that share half a window beside the anchor with another place. Their windows are
  taken in groups of GROUP neighbours, counted from the anchor. Groups whose whole span occurs again are settled, and one
  of each goes on if what its windows have in common is found in another span too. Only these, at the edges of repeated
  passages, are compared window by window. Everything is counted across the cluster, so an anchor that many texts share is no
  burden to a single task.

A null text is an empty one, and no string crosses documents. Rows that repeat a doc_id and text are copies of each
other like any others. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.anchors import window_anchors
from fleetlens.llm.tables import read_documents, written
from fleetlens.llm.textblocks import PrefixHash, mix64

PASSAGE_BYTES = 400
GROUP = 16


def _anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for row, first, last, split, *hashes in window_anchors(batch.column("text"), window):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row]), *[pa.array(c.astype(np.int32)) for c in (first, last, split)],
                     *[pa.array(c.view(np.int64)) for c in hashes]],
                    ["text_key", "first", "last", "split", "before", "after", "context"])

    return texts.mapInArrow(
        run, "text_key long, first int, last int, split int, before long, after long, context long")


def _hashed(texts: DataFrame, places: DataFrame, schema: str, hashes_of: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """Rows of `schema`, as `hashes_of` makes them from a text's hashes and its `places` (text_key, first, last, split)."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, spots in zip(batch.column("text_key").to_pylist(), batch.column("text"), batch.column("spots")):
                bounds = [spots.values.field(c).to_numpy().astype(np.int64) for c in ("first", "last", "split")]
                found = hashes_of(PrefixHash(np.frombuffer(text.cast(pa.binary()).as_py(), np.uint8)), *bounds)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), key, np.int64)), *map(pa.array, found)], names)

    spots = written(places.groupBy("text_key").agg(F.collect_list(F.struct("first", "last", "split")).alias("spots")), "spots")
    return texts.join(spots, "text_key").select("text_key", "text", "spots").mapInArrow(run, schema)


def _group_hashes(texts: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Groups of window starts (text_key, first, last, split): the hash of their `common` bytes and of all they `span`."""

    def hashes_of(hashes: PrefixHash, first: np.ndarray, last: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, ...]:
        nearest, farthest = (split - last) // GROUP, (split - first) // GROUP
        counts = farthest - nearest + 1
        own = np.repeat(np.arange(len(first)), counts)
        group = nearest[own] + np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        high = split[own] - group * GROUP
        low = high - GROUP + 1
        a, b = np.maximum(low, first[own]), np.minimum(high, last[own])
        common = mix64(hashes.slices(high, low + window))
        span = mix64(hashes.slices(a, b + window)) + (b - a).astype(np.uint64)
        return (a.astype(np.int32), b.astype(np.int32), split[own].astype(np.int32), common.view(np.int64), span.view(np.int64))

    return _hashed(texts, places, "text_key long, first int, last int, split int, common long, span long", hashes_of)


def _window_hashes(texts: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """A row (text_key, start, hash) for each window that starts within `places`."""

    def hashes_of(hashes: PrefixHash, first: np.ndarray, last: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
        return starts.astype(np.int32), mix64(hashes.slices(starts, starts + window)).view(np.int64)

    return _hashed(texts, places, "text_key long, start int, hash long", hashes_of)


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` occurs more than once. Counts are combined before they meet, however common a key is."""
    return rows.join(rows.groupBy(key).count().where("count > 1").select(key), key, "left_semi")


def _one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """One row for each value of `key`."""
    return rows.groupBy(key).agg(*[F.first(c).alias(c) for c in rows.columns if c != key])


def repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs (text_key, first, last) of starts of `window`-byte strings that start elsewhere too."""
    anchors = written(_anchor_rows(texts, window), "anchors")
    contexts = written(_one_of_each(anchors, "context"), "contexts")
    sides = contexts.select("text_key", F.explode(F.array(
        F.struct(F.col("before").alias("half"), F.col("first"), F.least("last", "split").alias("last"), "split"),
        F.struct(F.col("after").alias("half"), F.greatest("first", F.col("split") + 1).alias("first"), F.col("last"), "split"),
    )).alias("side")).select("text_key", "side.*").where("first <= last")
    groups = written(_group_hashes(texts, _repeated(sides, "half"), window), "groups")
    spans = written(_one_of_each(groups, "span"), "spans")
    windows = written(_window_hashes(texts, _repeated(spans, "common"), window), "windows")
    whole = [_repeated(anchors.select("context", "text_key", "first", "last"), "context").drop("context"),
             _repeated(groups.select("span", "text_key", "first", "last"), "span").drop("span")]
    return whole[0].union(whole[1]).union(_repeated(windows, "hash").select("text_key", "start", "start"))


def _without_runs(data: bytes, runs: list[dict], window: int) -> tuple[bytes, int]:
    """The bytes outside all runs' strings, and the number of gapless stretches removed."""
    kept, done, stretches = [], 0, 0
    for run in sorted(runs, key=lambda r: r["first"]):
        if run["first"] > done or not stretches:
            kept.append(data[done:run["first"]])
            stretches += 1
        done = max(done, run["last"] + window)
    return b"".join([*kept, data[done:]]), stretches


def remove_repeated(docs: DataFrame, window: int = PASSAGE_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and `kept`, the remaining bytes."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(texts.select("text_key", "text"), window)
    by_text = written(runs.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("runs")):
                data = text.as_py()
                rest, stretches = _without_runs(data, found.as_py() or [], window)
                sizes.append(len(data))
                spans.append(stretches)
                kept.append(rest)
            removed = [n - len(k) for n, k in zip(sizes, kept)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (sizes, removed, spans)],
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(by_text, "text_key", "left").select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what remains."""
    return remove_repeated(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
