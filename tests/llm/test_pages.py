"""Main text of web pages made up for the tests: valid but unusual markup, broken markup, sites without declarations."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from martlens.llm.site_style_tree import extract_main_text, node_importance, page_nodes


def _text(page: str) -> list[str]:
    return [text for _, _, text, _ in page_nodes(page) if text]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>x</title><body><p>kept</p></body>", ["kept"]),
        ('<div class="overflow-hidden"><article><p>kept</p></article></div>', ["kept"]),
        ('<div class="has-sidebar"><article><p>kept</p></article></div>', ["kept"]),
        ('<div style="overflow:hidden"><p>kept</p></div>', ["kept"]),
        ('<p>see <a href="/hidden-gems">our list</a> now</p>', ["see our list now"]),
        ('<article><div class="entry-header"><h1>Title</h1></div><p>kept</p></article>', ["Title", "kept"]),
        ('<div class="site-header">no</div><div id="cookie-banner">no</div><p hidden>no</p><p style="display: none">no</p>', []),
        ('<p>a "quoted" <b class="x"">bold</b> 1 < 2</p><ul><li>x<li>y</ul>', ['a "quoted" bold 1 < 2', "x", "y"]),
        ("<p>before</p><svg><text>no</text>", ["before"]),
    ],
)
def test_declared_parts(page, text):
    assert _text(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<svg ", '<a "', "<a b='", "<", "<div>", "<li><ul>", "<div></section>", "<div><li></li>", "<p><b>"])
def test_time_follows_length(piece):
    """Four times the markup takes about four times as long, not sixteen."""
    def seconds(size: int) -> float:
        start = time.process_time()
        for _ in page_nodes(piece * (size // len(piece))):
            pass
        return time.process_time() - start

    assert seconds(400_000) < 8 * max(min(seconds(100_000), seconds(100_000)), 0.02)


def _site(host: str, pages: int) -> list[tuple[int, str, str]]:
    """A site whose markup names nothing: a menu, a notice that varies little, the text, and a list of links."""
    made = []
    for i in range(pages):
        menu = "".join(f"<li>Section {k}</li>" for k in range(12))
        text = "".join(f"<p>Paragraph {k} of story {i} on {host}.</p>" for k in range(2 + i % 5))
        links = "".join(f"<div>Popular story {(i + k) % 6}</div>" for k in range(4))
        made.append(
            f'<body><div class="a"><ul>{menu}</ul></div><div class="b">Offer {i % 3} ends soon</div>'
            f'<div class="c"><h1>Story {i}</h1>{text}</div><div class="d">{links}</div></body>'
        )
    return [(i, f"http://{host}/{i}", page) for i, page in enumerate(made)]


def test_sites_without_declarations(spark):
    rows = _site("plain.example", 60)
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in extract_main_text(frame).collect():
        i = row["page_id"]
        assert row["text"].split("\n\n") == [f"Story {i}", *(f"Paragraph {k} of story {i} on plain.example." for k in range(2 + i % 5))]


def test_inner_nodes_have_importances(spark):
    rows = _site("plain.example", 40)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select(
        F.lit("plain.example").alias("host"), "html", F.xxhash64("html").alias("digest")
    )
    found = {r["path"]: (r["m"], r["importance"]) for r in node_importance(pages).collect()}
    assert found["/body/div.a"] == (40, pytest.approx(0)) and found["/body/div.a/ul"] == (40, pytest.approx(0))
    assert found["/body/div.c/p"][1] > 0.9 > 0.5 > found["/body/div.d/div"][1]


def test_recurring_parts_of_articles_are_cut(spark):
    """A box that recurs inside articles goes; recurring headings, and articles published on many pages, stay."""
    box = '<div class="k"><p>Get our weekly letter.</p></div>'
    story = lambda i: f"<h2>Summary</h2><p>What happened in town {i} on that day.</p><h2>Details</h2><p>All that is known of case {i}.</p>"
    rows = [(i, "http://news.example/", f"<article>{story(i)}{box}</article>") for i in range(20)]
    copied = "<p>The same long report, word for word, on every page of this site.</p>"
    rows += [(100 + i, "http://copies.example/", f"<p>Page {i}</p><article><h1>Report {i}</h1><div>{copied}</div></article>") for i in range(20)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"].split("\n\n") for r in extract_main_text(frame).collect()}
    for i in range(20):
        assert got[i] == ["Summary", f"What happened in town {i} on that day.", "Details", f"All that is known of case {i}."]
        assert got[100 + i] == [f"Page {i}", f"Report {i}", copied[3:-4]]


def test_declared_content_is_in_the_tree(spark):
    rows = [(f"<article><p>Story {i}</p><ul><li>Send to a friend</ul></article>",) for i in range(10)]
    pages = spark.createDataFrame(rows, "html string").select(F.lit("a.example").alias("host"), "html", F.xxhash64("html").alias("digest"))
    found = {(r["main"], r["path"]): r["importance"] for r in node_importance(pages).collect()}
    assert found[True, "/article/p"] == pytest.approx(1) and found[True, "/article/ul/li"] == pytest.approx(0)
