"""Extract the main text of web pages with a pattern learned for each host.

The pages of a host come from few templates. Their common pattern, a regular expression without alternatives, is
inferred by aligning one page after the other with what is known so far: what both have in common stays, what only one
of them has becomes optional, neighbours that repeat become a repeated group, and texts that differ become slots. This
works level by level on the tree of a page's containers, so a mismatch stays within its container. Patterns of parts of
a host are aligned in the same way, so every page counts and no host is gathered in one task.

The pattern then tells where the main text stands: in the host's articles or, for pages without one, where the slots
hold most text that is no link. Menus, headers, footers, adverts, forms, comments and the like are left out by their
elements and names. In places found by amount of text, so are lists of links, and texts that are the same on all pages
unless they stand among repeated blocks of their kind.

A page that is null, empty or has no main text gives an empty text; long pages are read whole. A page without a URL
belongs to a host without a name. Repeated rows count as further pages. An empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.html_trees import Element, parse_page
from fleetlens.llm.tables import written
from fleetlens.sources import table_path

#: Containers that never hold main text, by element and by the words in their class, id and role.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu search".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu
breadcrumb breadcrumbs sidebar complementary related share sharing social cookie cookies consent notice notices alert newsletter
subscribe signup login popup modal dialog comment comments respond disqus discussion footer contentinfo copyright pager
pagination search toolbar widget""".split())
#: Hosts that one task keeps in memory before it hands its patterns on.
HOSTS_PER_TASK = 2_000
#: Pages from which on a text that never changes is taken for part of the template.
LEAST_PAGES = 5
MAIN, SECOND, ASIDE, FIXED = "main", "second", "aside", "fixed"

# A pattern node is [label, optional, repeated, count, plain characters, linked characters, fixed text, nodes inside].
LABEL, OPTIONAL, REPEATED, COUNT, PLAIN, LINKED, TEXT, KIDS = range(8)


def merged(a: list, b: list) -> list:
    """The pattern that covers both nodes, which have the same label."""
    return [a[LABEL], a[OPTIONAL] or b[OPTIONAL], a[REPEATED] or b[REPEATED], a[COUNT] + b[COUNT], a[PLAIN] + b[PLAIN],
            a[LINKED] + b[LINKED], a[TEXT] if a[TEXT] == b[TEXT] else None, aligned(a[KIDS], b[KIDS])]


def repeats_folded(nodes: list[list], longest: int = 4) -> list[list]:
    """Neighbouring groups of up to `longest` nodes that repeat become one repeated group."""
    for size in range(1, longest + 1):
        done: list[list] = []
        for node in nodes:
            done.append(node)
            while len(done) >= 2 * size and [n[LABEL] for n in done[-size:]] == [n[LABEL] for n in done[-2 * size:-size]]:
                group = [merged(a, b) for a, b in zip(done[-2 * size:-size], done[-size:])]
                done[-2 * size:] = [[*n[:REPEATED], size, *n[REPEATED + 1:]] for n in group]
        nodes = done
    return nodes


def aligned(a: list[list], b: list[list]) -> list[list]:
    """The pattern of a container that holds either nodes `a` or nodes `b`."""
    names = [n[LABEL] for n in a], [n[LABEL] for n in b]
    if names[0] == names[1]:
        return [merged(x, y) for x, y in zip(a, b)]
    nodes = []
    for what, a0, a1, b0, b1 in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if what == "equal":
            nodes += [merged(x, y) for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            nodes += [[n[LABEL], True, *n[REPEATED:]] for n in (*a[a0:a1], *b[b0:b1])]
    return repeats_folded(nodes)


def page_pattern(element: Element) -> list:
    """The pattern of a single page."""
    if element.label == "#":
        return ["#", False, 0, 1, len(element.text) - element.linked, element.linked, element.text[:200], []]
    return [element.label, False, 0, 1, 0, 0, "", repeats_folded([page_pattern(kid) for kid in element.kids])]


def expression(node: list) -> str:
    """A pattern as people read it: `#` is a slot, `+` follows what repeats, `?` what may be missing."""
    inside = " ".join(map(expression, node[KIDS]))
    text = (repr(node[TEXT]) if node[TEXT] is not None else "#") if node[LABEL] == "#" else f"<{node[LABEL]}>{inside}</>"
    return text + "+" * (node[REPEATED] > 0) + "?" * node[OPTIONAL]


def _is_aside(label: str, in_article: bool) -> bool:
    tag, *names = label.split(".")
    words = {w for name in names for w in re.split(r"[^a-z]+", name)}
    page_header = (tag == "header" or words & {"header", "masthead"}) and not in_article and not words & {"article", "post", "entry"}
    return tag in ASIDE_TAGS or bool(page_header) or bool(words & ASIDE_WORDS)


def _text_weight(node: list, pages: int) -> int:
    """Characters in slots of a container that are neither links nor aside."""
    if node[LABEL] == "#":
        return 0 if node[TEXT] is not None and pages >= LEAST_PAGES else node[PLAIN]
    return 0 if _is_aside(node[LABEL], False) else sum(_text_weight(kid, pages) for kid in node[KIDS])


def _marked(node: list, role: str, pages: int, strict: bool) -> list:
    """[label, role, nodes inside] for a region of main text; `strict` leaves out fixed texts and lists of links too."""
    if node[LABEL] == "#":
        fixed = strict and pages >= LEAST_PAGES and node[TEXT] is not None and node[COUNT] >= pages
        return ["#", FIXED if fixed else role, []]
    if _is_aside(node[LABEL], True) or (strict and _link_share(node) > 0.8):
        return [node[LABEL], ASIDE, []]
    return [node[LABEL], role, [_marked(kid, role, pages, strict) for kid in node[KIDS]]]


def _link_share(node: list) -> float:
    texts, queue = [0, 0], [node]
    while queue:
        top = queue.pop()
        queue += top[KIDS]
        texts[0] += top[PLAIN]
        texts[1] += top[LINKED]
    return texts[1] / max(1, sum(texts))


def reading_plan(pattern: list) -> list:
    """Where the main text of a host's pages stands, as nodes [label, role, nodes inside]."""
    pages = pattern[COUNT]
    region, inside = pattern, True
    while inside:  # Follow most of the text down, until it is spread over repeated or several containers.
        total = _text_weight(region, pages)
        inside = [k for k in region[KIDS] if k[LABEL].split(".")[0] in ("page", "html", "body", "main", "section", "div", "td", "tr", "tbody", "table", "center")
                  and not k[REPEATED] and 2 * _text_weight(k, pages) > total]
        region = inside[0] if inside else region

    def plan(node: list) -> list:
        tag, *names = node[LABEL].split(".")
        if node[LABEL] != "#" and _is_aside(node[LABEL], False):
            return [node[LABEL], ASIDE, []]
        if tag in ("article", "main") or "main" in names and tag != "body":
            nested = tag != "article" and _holds_article(node)
            if not nested:
                return _marked(node, MAIN, pages, strict=False)
        if node is region:
            kids = [plan(k) if _holds_article(k) else _marked(k, SECOND, pages, strict=True) for k in node[KIDS]]
            return [node[LABEL], SECOND, kids]
        return [node[LABEL], "", [plan(k) for k in node[KIDS]]]

    return plan(pattern)


def _holds_article(node: list) -> bool:
    tag = node[LABEL].split(".")[0]
    return tag == "article" or not _is_aside(node[LABEL], False) and any(map(_holds_article, node[KIDS]))


def main_text(page: Element, plan: list) -> str:
    """The blocks of a page that the plan of its host takes for main text."""
    found: dict[str, list[str]] = {MAIN: [], SECOND: []}
    seen = set()

    def read(element: Element, node: list) -> None:
        seen.add(node[1])
        if element.label == "#":
            found.get(node[1], []).append(element.text)
            return
        at = 0
        for kid in element.kids:
            # The next place for such a node, or an earlier one if a repeated group starts over.
            places = [k for k, inner in enumerate(node[2]) if inner[0] == kid.label]
            if places:
                at = next((k for k in places if k >= at), places[0])
                read(kid, node[2][at])

    read(page, plan)
    return "\n".join(found[MAIN] if MAIN in seen else found[SECOND])


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _all_merged(patterns: Iterable[str]) -> list:
    """One pattern for several, in an order that does not depend on where they come from."""
    first, *rest = map(json.loads, sorted(patterns))
    for other in rest:
        first = merged(first, other)
    return first


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Per host: its number of `pages`, its pattern as an `expression`, and the `plan` for reading its pages."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(known, pa.string()), pa.array(map(json.dumps, known.values()), pa.string())], ["host", "pattern"])

        for batch in batches:
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                pattern = page_pattern(parse_page(source or ""))
                known[host] = merged(known[host], pattern) if host in known else pattern
            if len(known) > HOSTS_PER_TASK:
                yield handed_on()
                known.clear()
        yield handed_on()

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": rows["host"][:1].to_numpy(), "pattern": [json.dumps(_all_merged(rows["pattern"]))]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        pattern = _all_merged(rows["pattern"])
        return pd.DataFrame({"host": rows["host"][:1].to_numpy(), "pages": [pattern[COUNT]], "expression": [expression(pattern)],
                             "plan": [json.dumps(reading_plan(pattern))]})

    parts = pages.select(_host(F.col("url")).alias("host"), "html").mapInArrow(infer, "host string, pattern string")
    shares = parts.withColumn("share", F.pmod(F.xxhash64("pattern"), F.lit(64)))
    joined = shares.groupBy("host", "share").applyInPandas(join, "host string, pattern string")
    return joined.groupBy("host").applyInPandas(finish, "host string, pages long, expression string, plan string")


@lru_cache(maxsize=1_000)
def _loaded(plan: str) -> list:
    return json.loads(plan)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, `text` and its number of characters `n_chars`."""
    plans = written(infer_wrappers(pages).select("host", "plan"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse_page(source or ""), _loaded(plan))
                     for source, plan in zip(batch.column("html").to_pylist(), batch.column("plan").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    named = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")).join(plans, "host")
    return named.select("page_id", "url", "html", "plan").mapInArrow(
        extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(spark.read.parquet(table_path(base_dir, "pages")))
