"""Main texts of pages made up for the test from templates whose parts are known."""

import random

import pytest

from fleetlens.llm.html_trees import parse_page
from fleetlens.llm.site_wrappers import aligned, expression, extract_main_text, infer_wrappers, page_pattern

PAGES = "page_id long, url string, html string, host string, plan int"


def blocks(rng, n):
    return [" ".join(rng.choice(["tea", "früh", "a &amp; b", "x&lt;y", "loaf"]) for _ in range(rng.randint(8, 30))) for _ in range(n)]


def with_article(rng, k, text):
    return (f"<!DOCTYPE html><html><head><title>{k}</title><script>if (a < b) '</p>';</script></head><body><header><h1>Site</h1></header>"
            f"<nav><ul><li><a href='/{k}'>menu</a></ul></nav><!-- <p>old</p> --><article><header><h2>{text[0]}</h2></header>"
            + "".join(f"<p><b>{t[:5]}</b>{t[5:]}<br>" for t in text[1:]) + f"<div class='ad-{k}'>buy {k}</div><section id=comments><p>first! {k}</p></section>"
            f"</article><aside>see {k}</aside><footer>&copy; {k}</footer>")


def without_article(rng, k, text):
    side = "".join(f"<li><a href=/{i}>other page {i} with a long and telling title</a></li>" for i in range(rng.randint(3, 9)))
    return (f"<div id=top><a href=/>Home</a></div><div id='cookie-notice'>We use cookies {k}</div><div class=wrap><div class=body><h3>Welcome to our pages</h3>"
            + "".join(f"<p>{t}</p>" for t in text) + f"</div><div class=links><ul>{side}</ul></div></div><form>Ask {k} <input></form>")


def expected(text):
    return "\n".join(t.replace("&amp;", "&").replace("&lt;", "<") for t in text)


@pytest.mark.parametrize("template", [with_article, without_article])
def test_text_of_every_page_of_a_template(spark, template):
    rng = random.Random(5)
    texts = [blocks(rng, rng.randint(2, 7)) for _ in range(40)]
    rows = [(k, f"https://Some.example:80/{k}", template(rng, k, text), "x", 1) for k, text in enumerate(texts)]
    found = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, PAGES).repartition(7)).collect()}
    assert {k: found[k]["text"] for k in found} == {k: expected(text) for k, text in enumerate(texts)}
    assert found[0]["n_chars"] == len(found[0]["text"])


def test_pages_with_and_without_an_article_share_a_host(spark):
    rng = random.Random(1)
    texts = [blocks(rng, 3) for _ in range(20)]
    rows = [(k, "http://a.example/", (with_article if k % 2 else without_article)(rng, k, t), "x", 1) for k, t in enumerate(texts)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[k] == expected(t) for k, t in enumerate(texts) if k % 2)
    assert all(expected(t) in found[k] and "cookies" not in found[k] for k, t in enumerate(texts))


def test_mismatches_become_optional_and_repeated_groups():
    inside = lambda source: page_pattern(parse_page(source))[7]
    known = aligned(inside("<dl><dt>name<dd>1</dl><h2>end</h2>"), inside("<dl><dt>name<dd>2</dl><p>a<p>b<h2>end</h2>"))
    known = aligned(known, inside("<dl><dt>name<dd>3<dt>name<dd>4</dl><h2>end</h2><ul><li>more</ul>"))
    assert " ".join(map(expression, known)) == (
        "<dl><dt>'name'</>+ <dd>#</>+</> <p>#</>+? <h2>'end'</> <ul><li>'more'</></>?")


def test_odd_pages(spark):
    rows = [(0, None, None, "x", 1), (1, None, "", "x", 1), (2, "u", "<p>a &nbsp; b\n c", "x", 1), (3, "http://h/", "<nav>only</nav>", "x", 1),
            (4, "http://long/", "<article>" + "<p>word word</p>" * 50_000, "x", 1), (4, "http://long/", "<article>" + "<p>word word</p>" * 50_000, "x", 1)]
    pages = spark.createDataFrame(rows, PAGES)
    found = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages).collect())
    assert found[:4] == [(0, "", 0), (1, "", 0), (2, "a b c", 5), (3, "", 0)]
    assert found[4] == found[5] and found[4][2] == 50_000 * 10 - 1
    assert infer_wrappers(pages.where("false")).count() == extract_main_text(pages.where("false")).count() == 0
