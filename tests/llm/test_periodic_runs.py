"""Runs of repeated phrases against a search of every stretch and period."""

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm.common_extensions import CommonExtensions
from fleetlens.llm.periodic_runs import collapse_runs, find_runs, run_report


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_common_extensions_equal_a_comparison_item_by_item(letters):
    rng = np.random.default_rng(letters)
    for size in (1, 2, 8, 90):
        items = np.append(rng.integers(0, letters, size), 99)
        a, b = np.array([(i, j) for i in range(size + 1) for j in range(size + 1) if i != j]).T
        longest = lambda i, j: next(k for k in range(size + 1) if items[i + k] != items[j + k])
        assert CommonExtensions(items)(a, b).tolist() == [longest(i, j) for i, j in zip(a, b)]


def test_runs_equal_a_search_of_all_periods(make_docs):
    rng = np.random.default_rng(3)
    texts = [None, "", " \t\n", "la " * 5, "la " * 6, "a b " * 9, "x y " * 4 + "x", "x y " * 3 + "x"]
    for n in range(150):
        words = rng.choice(list("abcdefgh")[:1 + n % 8], rng.integers(1, 80)).tolist()
        at, period = rng.integers(0, len(words)), rng.integers(1, 9)
        texts.append(" ".join(words[:at] + (words[at:at + period] * 7)[:rng.integers(1, 50)] + words[at:]))
    texts += [" ".join(["one two three four five"] * 3000), texts[-1]]
    rows = {r["doc_id"]: r for r in collapse_runs(make_docs(*texts)).collect()}
    assert len(rows) == len(texts) and rows[0]["count"] == 0
    for k, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        expected = [(0, 15000, 5)] if len(words) == 15000 else plain_runs(words)
        assert [tuple(r) for r in rows[k]["runs"]] == expected, text
        assert rows[k]["collapsed"] == plain_collapse(words, expected)


def test_texts_that_share_passages_are_searched_apart():
    numbers = iter(range(100_000))
    text = lambda words: " ".join(str(next(numbers)) for _ in range(words))
    shared = text(300)  # A grid point of the first copy has the second copy one period later.
    texts = pa.array([text(3600), shared, text(900), shared, text(5000), "x " * 6], pa.binary())
    assert [runs.tolist() for runs, _ in find_runs(texts)] == [[]] * 5 + [[[0, 6, 1]]]


def test_report_names_the_run_with_most_repeats(make_docs):
    report = run_report(collapse_runs(make_docs("a b " * 5 + "c " * 9 + "d " * 9, "plain", None))).orderBy("doc_id").collect()
    assert report[0][1:6] == (3, 10, 9, 1, 9000)
    assert report[1][1:6] == report[2][1:6] == (0, None, None, None, None)
    assert collapse_runs(make_docs("a").where("false")).count() == 0
