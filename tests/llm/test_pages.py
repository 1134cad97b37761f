"""Archives, URL rules and main texts of pages made up for these tests."""

import random

import numpy as np
import pytest

from ticketscope.llm import extraction, url_rules, warc
from ticketscope.sources.tables import fresh_dir

PAGES = "page_id long, url string, html string, digest string"
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, "http://a.example.net/en/1", "<p>same</p>"),
        (2, "https://WWW.Example.NET/EN/1?x=/en/", "<p>same</p>"),
        (3, "http://xexample.net/en/", "é" * 70_000),
        (4, "http://example.com/de/x#y", None),
        (5, None, ""),
        (6, "no url", "other"),
        (6, "no url", "other"),
        (None, "http://example.net", "<p>same</p>"),
        (8, "http://casino-win.example.org/", "x"),
        (9, "http://example.com", "line\r\n\r\nbreaks"),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], PAGES)


def test_archives_come_back_whole(spark, pages):
    folder = fresh_dir(spark, "archive-test")
    index = warc.write(pages, folder)
    rows = warc.read(spark, folder, index).collect()
    assert len(rows) == pages.count()
    kinds = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in rows}
    assert kinds["1"] == ("revisit", "2") and kinds["2"] == ("response", None) and kinds[""] == ("response", None)
    assert kinds["4"] == ("revisit", "5") and kinds["6"] == ("response", None)
    stored = {r["page_id"]: r["payload"] for r in rows if r["record_type"] == "response"}
    for page in pages.collect():
        if str(page["page_id"]) in stored:
            assert bytes(stored[str(page["page_id"])]) == (page["html"] or "").encode()
    some = warc.read(spark, folder, index.where("page_id = '3'")).collect()
    assert [r["payload_bytes"] for r in some] == [140_000]
    assert warc.read(spark, folder, index.limit(0)).count() == 0


def test_range_reads_are_joined():
    assert list(warc.ranges([(0, 10), (10, 5), (warc.GAP + 100, 5)])) == [[(0, 10), (10, 5)], [(warc.GAP + 100, 5)]]


def test_longest_rule_wins(spark, pages):
    judged = url_rules.judge(pages, url_rules.rule_table(spark, RULES)).collect()
    got = sorted((r["page_id"] or 0, r["host"], r["path"], r["rule"], r["verdict"]) for r in judged if r["page_id"] != 6)
    assert got == [
        (0, "example.net", "", None, "allow"),
        (1, "a.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "www.example.net", "/EN/1", "net/", "block"),
        (3, "xexample.net", "/en/", "net/", "block"),
        (4, "example.com", "/de/x", "example.com/de/", "block"),
        (5, "", "", None, "allow"),
        (8, "casino-win.example.org", "/", None, "block"),
        (9, "example.com", "", None, "allow"),
    ]
    assert sum(r["page_id"] == 6 for r in judged) == 2
    assert url_rules.judge(pages.limit(0), url_rules.rule_table(spark, RULES)).count() == 0


def test_main_text_of_held_out_layouts():
    rng, trees, right = random.Random(12345), extraction.trained(), 0
    for _ in range(200):
        html = extraction.compose(rng)
        dom = extraction.Dom(html)
        main = {node for node, text in dom.blocks() if text.isupper()}
        want = dom.text([node in main for node in range(len(dom.tags))])
        right += extraction.main_texts([html], trees)[0] == want
    assert right >= 190


def test_main_text(spark, pages):
    html = (
        "<!DOCTYPE html><title>t</title><nav><a href=/>Home</a></nav><article><h1>Cats &amp; dogs</h1><p>First"
        "\n  <b>bold</b> line<br>goes on.<p>Second, &eacute;t&#233;.<ul><li>one thing<li>another</ul></article>"
        "<script>var x = '</p>';</script><footer>All rights reserved</footer>"
    )
    assert extraction.main_texts([html], extraction.trained()) == [
        "Cats & dogs\nFirst bold line goes on.\nSecond, été.\none thing\nanother"
    ]
    texts = pages.select("page_id", extraction.main_text().alias("text")).collect()
    assert len(texts) == pages.count() and all(r["text"] is not None for r in texts)


def test_formulas_stay_in_their_block():
    dom = extraction.Dom("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>")
    assert [text for _, text in dom.blocks()] == ["If x=2 holds"]


def test_siblings_have_places_in_long_articles():
    dom = extraction.Dom("<article>" + "".join(f"<p>{'x' * k}</p>" for k in range(1, 101)) + "</article>")
    rows = extraction.features(dom, dom.blocks())[2:]
    assert sorted(rows[:, 3]) == [k / 100 for k in range(100)]
    assert {*rows[49, 11:13]} == {49, 51}


def test_no_element_is_kept_inside_a_dropped_one():
    assert extraction.decode([-1, 0, 1, 1, 0], np.array([1.0, -2, 3, -1, -1])) == [True, True, True, False, False]
    assert extraction.decode([-1, 0, 1], np.array([1.0, -5, 3])) == [True, False, False]


#: Made-up pages in forms other than those the trees are trained on.
STORY = "<p>The museum opened its new wing on Monday, after three years of work.</p><p>Tickets cost ten euros; children enter free.</p>"
LINES = "The museum opened its new wing on Monday, after three years of work.\nTickets cost ten euros; children enter free."
FORMS = {
    "loose menu": (f'<body><a href="/">Home</a> <a href="/n">News</a><article><h1>New wing</h1>{STORY}</article>', f"New wing\n{LINES}"),
    "custom menu": (f'<site-nav><a href="/">Home</a> <a href="/n">News</a></site-nav><article><h1>New wing</h1>{STORY}</article><footer>Imprint</footer>', f"New wing\n{LINES}"),
    "inline advert": (f'<nav><a href="/">Home</a></nav><article><h1>New wing</h1><p>It opened <span class="advert">Buy cheap shoes!</span> on Monday.</p>{STORY}</article>', f"New wing\nIt opened on Monday.\n{LINES}"),
    "short article": ('<nav><ul><li><a href="/">Home</a></li></ul></nav><article><p>Closed today.</p></article><footer>Copyright 2026 Museum</footer>', "Closed today."),
    "nameless wrapper": (f'<div class="menu"><a href="/">Home</a></div><div class="x1"><h1>New wing</h1>{STORY}</div><div class="footer">Copyright</div>', f"New wing\n{LINES}"),
    "deep inline elements": (f"<main><h1>New wing</h1><p><b><i><u><em><strong>Open now, at last.</strong></em></u></i></b><div>The next block goes on for a while.</div>{STORY}</main>", f"New wing\nOpen now, at last.\nThe next block goes on for a while.\n{LINES}"),
    "comments": (f'<article><h1>New wing</h1>{STORY}</article><section id="comments"><p>Great news!</p><p>I was there, it is lovely.</p></section>', f"New wing\n{LINES}"),
    "notice before": (f'<div class="cookie-consent">We use cookies. <button>Accept</button></div><main><h1>New wing</h1>{STORY}</main>', f"New wing\n{LINES}"),
    "references": ("<article><h1>Q&amp;A</h1><p>5 &lt; 6 &#8364; and\n  more&nbsp;text, all of it worth reading.</p></article>", "Q&A\n5 < 6 \u20ac and more text, all of it worth reading."),
    "table": (f"<article><h2>Prices</h2>{STORY}<table><tr><td>Adults</td><td>10 euros</td></tr></table></article>", f"Prices\n{LINES}\nAdults\n10 euros"),
    "script inside": (f"<article><h1>New wing</h1><script>var p = '<p>no</p>';</script>{STORY}<style>p {{ color: red }}</style></article>", f"New wing\n{LINES}"),
}


@pytest.mark.parametrize("form", FORMS)
def test_hand_written_pages(form):
    html, text = FORMS[form]
    assert extraction.main_texts([html], extraction.trained()) == [text]
