"""Find passages that repeat one short phrase over and over, and keep the phrase once.

A run is a stretch of words in which words `period` apart are identical, at least `LEAST_REPEATS` periods and
`LEAST_WORDS` words long, and extended as far as it goes. The search lays a grid over the words for each period, three
periods wide: every run holds a grid point and the word one period after it. Where these two agree, the common
extensions of both places to the right and to the left give the whole run. The grids of all periods together have
about n log n points; texts in which no point is followed or preceded by two or three more that agree go no further.

Many short texts are searched as one sequence, with a mark of its own between every two texts, which no run crosses.
A longer text is searched alone and needs about 500 bytes of memory for each word of it. A null, empty or blank text
has no runs and collapses to an empty text. Rows that repeat are treated alike. An empty table gives an empty result.
Other columns are kept, unless they are named like a column of the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common_extensions import CommonExtensions

LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Words searched as one sequence, unless a single text has more.
BLOCK_WORDS = 500_000
RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


def grid_pairs(items: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points whose item returns one period later, as (places, periods), for texts of up to `longest` items."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // LEAST_REPEATS + 1):
        step = (LEAST_REPEATS - 1) * period
        later = items[period::step]
        found = np.flatnonzero(items[::step][:len(later)] == later) * step
        places.append(found)
        periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def _agree(items: np.ndarray, at: np.ndarray, period: np.ndarray, steps: Iterable[int]) -> np.ndarray:
    """Whether the items at these steps from `at` return one period later."""
    same = np.ones(len(at), bool)
    for step in steps:
        place = np.clip(at + step, 0, len(items) - 1)
        same &= items[place] == items[np.minimum(place + period, len(items) - 1)]
    return same


def periodic_runs(items: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """All runs in `items` as rows (start, length, period), by start and then period.

    `marks` are the places before, between and behind the texts, each with an item that occurs nowhere else. A stretch
    that also repeats with a multiple of its period counts once, with the smallest.
    """
    at, period = grid_pairs(items, int(np.diff(marks).max()) - 1)
    # A run agrees with itself, one period on, over at least LEAST_WORDS - 1 words: three of them lie on one side.
    hopeful = _agree(items, at, period, (1, 2)) | _agree(items, at, period, (-1, -2, -3))
    text = np.searchsorted(marks, at)
    hopeful &= at + period < marks[np.minimum(text, len(marks) - 1)]
    at, period = at[hopeful], period[hopeful]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    chosen = np.zeros(len(marks) + 1, bool)
    chosen[text[hopeful]] = True
    chosen[-1] = True
    is_mark = np.zeros(len(items), np.int64)
    is_mark[marks] = 1
    places = np.flatnonzero(chosen[np.cumsum(is_mark)])
    items, at = items[places], np.searchsorted(places, at)
    onward, backward = CommonExtensions(items), CommonExtensions(items[::-1].copy())
    end = at + period + onward(at, at + period)
    mirror = len(items) - 1 - at
    start = at + 1 - backward(mirror - period, mirror)
    length = end - start
    whole = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.unique(np.column_stack([places[start], length, period])[whole], axis=0)
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside the runs, and each run's first period unless another run repeats it."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    block, size = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()  # ASCII white space only, as these are bytes.
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def find_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
    """(runs, collapsed text) of each text of a binary array."""
    for block in _blocks(texts):
        names, _ = pd.factorize(np.array([w for words in block for w in words] or [b""], object))
        sizes = np.array([len(words) for words in block])
        begins = np.cumsum(sizes + 1) - sizes
        items = np.zeros(sizes.sum() + len(block) + 1, np.int64)
        marks = np.append(begins - 1, len(items) - 1)
        inside = np.ones(len(items), bool)
        inside[marks] = False
        items[inside] = names[:sizes.sum()]
        items[marks] = names.max() + 1 + np.arange(len(marks))
        runs = periodic_runs(items, marks)
        cuts = np.searchsorted(runs[:, 0], np.append(begins, len(items)))
        for k, words in enumerate(block):
            own = runs[cuts[k]:cuts[k + 1]] - [begins[k], 0, 0]
            yield own, _collapsed(words, own) if len(own) else b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add `runs` (start, length and period in words) and `collapsed`, the text with each run's phrase kept once."""
    others = docs.drop("runs", "collapsed")
    schema = others.withColumns({"runs": F.lit(None).cast(RUNS_TYPE), "collapsed": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("start", "length", "period")
        for batch in batches:
            found = list(find_runs(batch.column("text").cast(pa.binary())))
            flat = np.concatenate([np.zeros((0, 3), np.int64), *[runs for runs, _ in found]])
            offsets = pa.array(np.cumsum([0, *[len(runs) for runs, _ in found]]), pa.int32())
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], fields))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, runs, pa.array([text for _, text in found], pa.binary()).cast(pa.string())],
                [*batch.schema.names, "runs", "collapsed"])

    return others.mapInArrow(run, schema)


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most repeats, and digests of all runs and of what remains."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    top = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.try_element_at("runs", F.lit(1)),
                      lambda best, r: F.when(more(r, best) > 0, r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
